"""Shuffle cost tests for the streaming fact load."""

from tarmac.streaming.facts import start_fact_load
from tarmac.streaming.landing import landed_parquet
from tarmac.streaming.runner import StreamRunner
from tests.support.compare import collect_rows
from tests.support.rows import data_files, make_facts_df, flight, make_raw_df
from tests.support.writes import capture_shuffled_columns


def test_streaming_load_derives_primary_key_after_shuffle_by_date(
    spark, warehouse, tmp_path
):
    flights = [
        flight(1),
        flight(1),
        flight(2, dep_delay="7.0"),
        flight(3, None, dep_time=None),
    ]
    make_raw_df(spark, flights).write.parquet(str(tmp_path / "landing"))

    def run_load():
        runner = StreamRunner(warehouse)
        start_fact_load(runner, landed_parquet(spark, str(tmp_path / "landing")))
        runner.wait()

    shuffled_columns = capture_shuffled_columns(spark, run_load, "air_time")
    assert "dt" in shuffled_columns and not shuffled_columns & {"pk", "is_delayed"}
    assert collect_rows(warehouse.flights.read()) == collect_rows(
        make_facts_df(spark, flights)
    )
    assert len(data_files(warehouse.flights)) == 2
