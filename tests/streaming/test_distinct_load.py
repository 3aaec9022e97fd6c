"""Shuffle and scan cost tests for streaming deduplication."""

import pytest

from tarmac.model.flights import FACT_COLUMNS
from tarmac.sources.schemas import FLIGHT_COLUMNS
from tarmac.streaming.facts import append_new_rows, deduplicated_flights_table
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import make_facts_df, flight, make_raw_df
from tests.support.writes import capture_scanned_columns, shuffles, capture_write_plans


@pytest.mark.usefixtures("without_broadcasts")
def test_rows_are_shuffled_once(spark, warehouse):
    table = deduplicated_flights_table(warehouse)
    incoming_df = make_raw_df(spark, [flight(1), flight(2), flight(2)])
    append_new_rows(table, make_raw_df(spark, [flight(1)]))
    (plan,) = capture_write_plans(
        spark, lambda: append_new_rows(table, incoming_df), table.name
    )
    assert shuffles(plan) == 1 and collect_values(table.read(), "flight_number") == [
        1,
        2,
    ]


def test_dates_and_row_counts_are_computed_in_one_scan(spark, warehouse, tmp_path):
    table = deduplicated_flights_table(warehouse)
    append_new_rows(table, make_raw_df(spark, [flight(1)]))
    make_raw_df(spark, [flight(1), flight(2)]).write.parquet(str(tmp_path / "landed"))
    incoming_df = spark.read.parquet(str(tmp_path / "landed"))
    assert (
        len(
            capture_scanned_columns(
                spark, lambda: append_new_rows(table, incoming_df), "fl_date"
            )
        )
        == 2
    )
    assert (
        len(
            capture_scanned_columns(
                spark, lambda: append_new_rows(table, incoming_df), "pk"
            )
        )
        == 1
    )


def test_rows_without_key_are_deduplicated_and_empty_batch_is_noop(spark, warehouse):
    # The malformed values are synthetic.
    null_row = flight(1) | dict.fromkeys(FLIGHT_COLUMNS)
    malformed_rows = [
        null_row,
        flight(1, "n/a"),
        flight(1, None),
        flight("x", op_carrier=None),
    ]
    table = deduplicated_flights_table(warehouse)
    versions = [flight(1), flight(1, crs_dep_time="930")]
    for batch in ([], malformed_rows * 2, [], malformed_rows + versions):
        append_new_rows(table, make_raw_df(spark, batch))
    expected_df = make_facts_df(spark, malformed_rows + versions)
    assert collect_rows(table.read(), *FACT_COLUMNS) == collect_rows(
        expected_df, *FACT_COLUMNS
    )
