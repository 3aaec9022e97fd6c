"""Tests for sharding along a Hilbert curve."""

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tarmac.llm.corpus import read_table
from tarmac.llm.sharding import (
    assign_shards,
    document_shards,
    hilbert_index,
    write_shards,
)
from tests.llm.support import DOCUMENT_SCHEMA, with_conflicting_columns


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small tables are not sorted in a single task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def assert_balanced_contiguous_shards(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_allow_data_skipping_on_either_dimension(spark, tmp_path, many_tasks):
    grid = spark.range(64 * 64).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "format_string('%02d', id div 64) AS y"
    )
    write_shards(assign_shards(grid, ["x", "y"], shards=16), str(tmp_path / "shards"))
    shards = [
        pq.read_table(path).to_pydict()
        for path in (tmp_path / "shards").glob("shard=*")
    ]
    assert len(shards) == 16
    assert all(len(set(shard["x"])) == len(set(shard["y"])) == 16 for shard in shards)


@pytest.mark.parametrize("count", [0, 5, 500])
def test_assigns_slots_to_all_edge_case_rows(spark, count, many_tasks):
    distinct_rows = [
        (n, None, ("de", None, "é")[n % 3], None, n % 7 or None) for n in range(count)
    ]
    rows = distinct_rows + [
        (1, "same", "en", "hot", 4),
        (None, None, None, None, None),
    ] * (count // 4)
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assigned = assign_shards(
        documents.selectExpr("*", "-1 AS slot"), ["lang", "source", "n_chars"], 24
    )
    assert assigned.columns == [*documents.columns, "slot", "curve_index", "shard"]
    assigned_rows = assigned.collect()
    assert sorted(map(repr, (row[:5] for row in assigned_rows))) == sorted(
        map(repr, rows)
    )
    assert_balanced_contiguous_shards(assigned_rows, 24)


def test_sample_corpus_shards_are_balanced_and_complete(spark, sample_archive):
    rows = document_shards(spark, sample_archive).collect()
    assert_balanced_contiguous_shards(rows, 24)
    assert {row[:3] for row in rows} == {
        (row.doc_id, len(row.text.encode()) + 8, zlib.crc32(row.text.encode()))
        for row in read_table(spark, sample_archive, "documents").collect()
    }
