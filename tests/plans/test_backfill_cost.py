"""Test the scan, write and shuffle costs of backfilling from the flight details feed."""

from pathlib import Path

import pytest

from tarmac.operators import lookup
from tarmac.plans.backfill import apply_details, unmatched_details_journal
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import data_files, make_facts_df, flight, make_raw_df
from tests.support.writes import capture_scanned_columns


@pytest.mark.usefixtures("without_broadcasts")
def test_join_does_not_recount_stored_keys(spark, warehouse, monkeypatch):
    scanned_files = []
    original_frequent_keys = lookup._frequent_keys

    def spy_frequent_keys(counts_df):
        scanned_files.extend(counts_df.inputFiles())
        return original_frequent_keys(counts_df)

    monkeypatch.setattr(lookup, "_frequent_keys", spy_frequent_keys)
    warehouse.flights.append(make_facts_df(spark, [flight(1), flight(1)]))
    feed = [flight(number) | {"tail_num": f"N{number}"} for number in (1, 2, "x")]
    apply_details(warehouse, make_raw_df(spark, feed, "flight_details"))
    assert collect_values(warehouse.extended_flights.read(), "tail_number") == [
        "N1",
        "N1",
    ]
    assert collect_values(unmatched_details_journal(warehouse).read(), "tail_num") == [
        "N2",
        "Nx",
    ]
    assert not scanned_files


def test_feed_is_scanned_once(spark, warehouse, tmp_path):
    warehouse.flights.append(make_facts_df(spark, [flight(1)]))
    make_raw_df(spark, [flight(1), flight(2)], "flight_details").write.parquet(
        str(tmp_path / "feed")
    )
    feed_df = spark.read.parquet(str(tmp_path / "feed"))
    assert (
        len(
            capture_scanned_columns(
                spark, lambda: apply_details(warehouse, feed_df), "fl_date"
            )
        )
        == 1
    )


def test_unmatched_rows_are_preserved_and_null_keys_rewrite_no_partitions(
    spark, warehouse
):
    # These unparseable values are synthetic test data.
    null_key_rows = [
        flight(3, "2016-01-05", op_carrier=None),
        flight(4, "n/a"),
        flight(5, None),
    ]
    unknown_key_rows = [
        flight(2),
        flight(2),
        flight(2, batch="2016-01-09", crs_dep_time="930"),
    ]
    matching_rows = [
        flight(1) | {"tail_num": tail} for tail in ("N1", "N2", "N2", "", None)
    ]
    warehouse.flights.append(
        make_facts_df(spark, [flight(1), flight(1), *null_key_rows])
    )
    unaffected_files = {
        item for item in data_files(warehouse.flights).items() if "01-01" not in item[0]
    }
    for feed in (
        [*null_key_rows, *null_key_rows, *unknown_key_rows, *matching_rows],
        [],
    ):
        apply_details(warehouse, make_raw_df(spark, feed, "flight_details"))
    unmatched_df = make_raw_df(
        spark, [*null_key_rows, *null_key_rows, *unknown_key_rows], "flight_details"
    )
    assert collect_rows(unmatched_details_journal(warehouse).read()) == collect_rows(
        unmatched_df
    )
    assert (
        collect_values(warehouse.extended_flights.read(), "tail_number")
        == [None] * 3 + ["N2"] * 2
    )
    assert unaffected_files <= data_files(warehouse.flights).items()


@pytest.mark.usefixtures("without_broadcasts")
def test_backfill_leaves_no_shuffle_files(spark, warehouse):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        local_dirs = [
            Path(directory.getPath()) for directory in block_manager.localDirs()
        ]
        return {
            file
            for directory in local_dirs
            for file in directory.rglob("shuffle_*.data")
        }

    warehouse.flights.append(make_facts_df(spark, [flight(1)]))
    files_before = list_shuffle_files()
    apply_details(
        warehouse,
        make_raw_df(spark, [flight(1) | {"tail_num": "N1"}], "flight_details"),
    )
    assert collect_values(warehouse.extended_flights.read(), "tail_number") == ["N1"]
    assert list_shuffle_files() <= files_before
