import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse
from tarmac.streaming.runner import StreamRunner
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import data_files, make_df

SCHEMA = "dt date, amount int"
MONDAY = date(2016, 1, 4)
TUESDAY = date(2016, 1, 5)
FRIDAY = date(2016, 1, 8)
INITIAL_ROWS = [(None, 0), (MONDAY, 1), (TUESDAY, 2)]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("amounts", SCHEMA, "dt")
    table.append(make_df(spark, INITIAL_ROWS, SCHEMA))
    return table


def plus_ten(rows):
    return rows.withColumn("amount", F.col("amount") + 10)


def test_unwritten_table_reads_as_empty(warehouse):
    table = warehouse.table("amounts", SCHEMA, "dt")
    assert table.read().dtypes == [("dt", "date"), ("amount", "int")]
    assert (
        collect_rows(table.read())
        == collect_rows(table.read([MONDAY]))
        == table.stored_days()
        == []
    )


def test_read_prunes_unrequested_partitions(table):
    pruned_df = table.read([None, TUESDAY, FRIDAY])
    assert collect_rows(pruned_df) == [(None, 0), (TUESDAY, 2)]
    assert len(pruned_df.inputFiles()) == 2
    assert set(table.stored_days()) == {None, MONDAY, TUESDAY}


def test_replace_removes_old_partitions(spark, table):
    table.replace(make_df(spark, [(FRIDAY, 5)], SCHEMA))
    assert table.stored_days() == [FRIDAY]


def test_replace_partitions_preserves_other_partitions(spark, table):
    other_files = {
        name: mtime
        for name, mtime in data_files(table).items()
        if str(MONDAY) not in name
    }
    table.replace_partitions(make_df(spark, [(MONDAY, 7), (FRIDAY, 8)], SCHEMA))
    assert collect_values(table.read(), "amount") == [0, 2, 7, 8]
    assert other_files.items() <= data_files(table).items()


def test_small_partition_is_written_as_one_file_regardless_of_input_partitioning(
    spark, warehouse
):
    table = warehouse.table("amounts", SCHEMA, "dt")
    table.append(make_df(spark, INITIAL_ROWS * 20, SCHEMA).repartition(4))
    assert collect_values(table.file_sizes(), "file_count") == [1, 1, 1]


@pytest.mark.parametrize("streaming", [False, True])
def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, streaming):
    session = spark.newSession()
    landing_path = str(tmp_path / "landing")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    single_day_df = session.range(40_000, numPartitions=4).select(
        F.lit(MONDAY), F.hash("id")
    )
    single_day_df.toDF("dt", "amount").write.parquet(landing_path)

    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    table = warehouse.table("amounts", SCHEMA, "dt")
    if streaming:
        runner = StreamRunner(warehouse)
        runner.append(session.readStream.schema(SCHEMA).parquet(landing_path), table)
        runner.wait()
    else:
        table.append(session.read.parquet(landing_path))
    assert len(data_files(table)) > 1 and table.read().count() == 40_000


def test_append_does_not_commit_leftover_output_of_killed_job(spark, table):
    root = Path(table.path)
    committed_task_dir = root / "_temporary" / "0" / "task_201601050300_0001_m_000000"
    shutil.copytree(root / f"dt={MONDAY}", committed_task_dir / f"dt={FRIDAY}")
    table.append(make_df(spark, [(FRIDAY, 5)], SCHEMA))
    assert collect_rows(table.read([FRIDAY])) == [(FRIDAY, 5)]


def test_rewrite_changes_only_target_partitions_and_cleans_up_staging(table, warehouse):
    table.rewrite(plus_ten, [MONDAY])
    assert collect_values(table.read(), "amount") == [0, 2, 11]
    assert not list(Path(warehouse.folder("_staging")).rglob("part-*"))


def test_rewrite_interrupted_after_partition_delete_is_recovered_once(
    spark, table, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(Path(table.path) / f"dt={MONDAY}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", delete_partition_and_fail)
        table.rewrite(plus_ten, [MONDAY, TUESDAY])

    table.append(make_df(spark, [(MONDAY, 5)], SCHEMA))
    table.finish_interrupted_rewrite()
    assert collect_values(table.read(), "amount") == [0, 5, 11, 12]


def test_rewrite_failure_during_staging_leaves_table_unchanged(table):
    files_before = data_files(table)
    with pytest.raises(Exception, match="stopped"):
        table.rewrite(
            lambda rows: rows.withColumn("amount", F.raise_error("stopped").cast("int"))
        )
    table.finish_interrupted_rewrite()
    assert data_files(table) == files_before
