"""Test which partitions fact table loads modify and how the loads recover from failures."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from tarmac.plans.append import PendingBatches
from tarmac.plans.compaction import compact_days, find_days_with_late_rows
from tarmac.plans.quarantine import load_sound_flights, quarantined_flights_table
from tarmac.plans.reconciliation import reconcile
from tarmac.plans.reload import reload_days, undated_flights_table
from tarmac.plans.upsert import merge_flights, null_key_flights_table
from tarmac.storage.table import Table
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import data_files, make_facts_df, flight, make_raw_df

JAN_1, JAN_2, JAN_3, JAN_4 = (f"2016-01-0{day}" for day in range(1, 5))


def files_of_day(table, day):
    return {
        name: mtime for name, mtime in data_files(table).items() if f"dt={day}" in name
    }


@pytest.fixture
def stop_while_publishing(monkeypatch):
    """Return a runner that fails a job's first fact table write, leaving one partition missing."""

    def run_with_failure(job, missing_day):
        original_write = Table._write

        def simulate_partial_write(table, *args):
            original_write(table, *args)
            if table.name == "fct_flights":
                shutil.rmtree(Path(table.path) / f"dt={missing_day}")
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "_write", simulate_partial_write)
            job()

    return run_with_failure


def test_restarted_append_loads_only_pending_batches(spark, warehouse):
    flights_df = make_facts_df(
        spark, [flight(1, batch=JAN_2), flight(1, batch=JAN_3), flight(2, batch=JAN_4)]
    )
    PendingBatches(warehouse, flights_df).append(max_batches=1)
    first_batch_files = data_files(warehouse.flights)
    for _ in range(2):
        PendingBatches(warehouse, flights_df).append()
        assert collect_values(warehouse.flights.read(), "flight_number") == [1, 1, 2]
    assert first_batch_files.items() < data_files(warehouse.flights).items()


def test_partially_written_batch_is_detected_and_recovered(
    spark, warehouse, stop_while_publishing
):
    flights_df = make_facts_df(
        spark, [flight(1, JAN_1), flight(2, JAN_2), flight(3, day=None)]
    )
    stop_while_publishing(
        PendingBatches(warehouse, flights_df).append, missing_day=JAN_2
    )
    assert collect_rows(reconcile(warehouse).drop("batch_date")) == [
        ("started", 3, 2, False)
    ]

    PendingBatches(warehouse, flights_df).append()
    assert collect_values(warehouse.flights.read(), "flight_number") == [1, 2, 3]
    assert collect_rows(reconcile(warehouse).drop("batch_date")) == [
        ("loaded", 3, 3, True)
    ]


def test_rejected_batch_loads_after_correction(spark, warehouse):
    colliding_rows = [flight(12, op_carrier="Q7"), flight(712, op_carrier="Q")]
    PendingBatches(warehouse, make_facts_df(spark, colliding_rows)).append()
    assert collect_rows(reconcile(warehouse).drop("batch_date")) == [
        ("refused", 2, 0, True)
    ]

    PendingBatches(warehouse, make_facts_df(spark, colliding_rows[:1])).append()
    assert collect_rows(reconcile(warehouse).drop("batch_date")) == [
        ("loaded", 1, 1, True)
    ]


def test_reload_overwrites_only_incoming_partitions(
    spark, warehouse, stop_while_publishing
):
    warehouse.flights.append(
        make_facts_df(spark, [flight(1, JAN_1), flight(2, JAN_2), flight(3, None)])
    )
    unaffected_files = files_of_day(warehouse.flights, JAN_1)
    superseded_row = flight(4, JAN_2, batch=JAN_3)
    rejected_row = flight(7, JAN_1, batch="2016-01-05")
    latest_rows = [flight(5, JAN_2, batch=JAN_4), flight(6, None, batch=JAN_4)]
    incoming_df = make_facts_df(
        spark, [superseded_row, *latest_rows, rejected_row, rejected_row]
    )

    stop_while_publishing(
        lambda: reload_days(warehouse, incoming_df), missing_day=JAN_2
    )
    for _ in range(2):
        assert list(reload_days(warehouse, incoming_df).refused) == [date(2016, 1, 5)]
        assert collect_values(warehouse.flights.read(), "flight_number") == [1, 3, 5]
        assert collect_values(
            undated_flights_table(warehouse).read(), "flight_number"
        ) == [6]
    assert files_of_day(warehouse.flights, JAN_1) == unaffected_files


def test_upsert_keeps_latest_version_per_key(spark, warehouse, stop_while_publishing):
    existing_rows = [
        flight(1, JAN_1),
        *[flight(number, JAN_2, JAN_3) for number in (2, 3, 4)],
    ]
    merge_flights(warehouse, make_raw_df(spark, existing_rows), load="first")
    unaffected_files = files_of_day(warehouse.flights, JAN_1)
    newer = flight(2, JAN_2, JAN_4, dep_delay="9")
    older = flight(3, JAN_2, JAN_2, dep_delay="9")
    incoming_df = make_raw_df(
        spark, [newer, older, flight(5, JAN_3, JAN_4), flight("TBD", JAN_1)]
    )

    stop_while_publishing(
        lambda: merge_flights(warehouse, incoming_df, "second"), missing_day=JAN_2
    )
    merge_flights(warehouse, incoming_df, "second")
    select_exprs = (
        "flight_number",
        "delay_time",
        "day(batch_date)",
        "day(first_batch_date)",
    )
    assert collect_rows(
        warehouse.extended_flights.read().selectExpr(*select_exprs)
    ) == [
        (1, 0, 2, 2),
        (2, 9, 4, 3),
        (3, 0, 3, 2),
        (4, 0, 3, 3),
        (5, 0, 4, 4),
    ]
    assert collect_values(
        null_key_flights_table(warehouse).read(), "op_carrier_fl_num"
    ) == ["TBD"]
    assert files_of_day(warehouse.flights, JAN_1) == unaffected_files


def test_next_load_completes_interrupted_upsert(
    spark, warehouse, stop_while_publishing
):
    merge_flights(warehouse, make_raw_df(spark, [flight(batch=JAN_2)]), "first")
    incoming_df = make_raw_df(spark, [flight(batch=JAN_3)])
    stop_while_publishing(
        lambda: merge_flights(warehouse, incoming_df, "second"), missing_day=JAN_1
    )
    warehouse.flights.append(make_facts_df(spark, []))
    dates = collect_rows(
        warehouse.extended_flights.read(), "first_batch_date", "batch_date"
    )
    assert dates == [(date(2016, 1, 2), date(2016, 1, 3))]


def test_each_row_is_loaded_or_quarantined_with_raw_values(spark, warehouse):
    raw_rows = [
        flight(1, day="2016-02-30", op_carrier=None),
        flight(2, crs_dep_time="975.0"),
        flight(3, op_carrier=""),
        flight("4x"),
        flight(5),
        flight("5.0"),
        *[flight(6, batch=batch) for batch in (JAN_3, JAN_2, JAN_2)],
        flight(7),
    ]
    load_sound_flights(warehouse, make_raw_df(spark, raw_rows))
    loaded_rows = collect_rows(warehouse.flights.read(), "flight_number", "batch_date")
    assert loaded_rows == [(6, date(2016, 1, 2)), (7, date(2016, 1, 2))]
    assert collect_rows(
        quarantined_flights_table(warehouse).read(), "op_carrier_fl_num", "outcome"
    ) == [
        ("1", "bad_date"),
        ("2", "bad_departure_time"),
        ("3", "bad_airline"),
        ("4x", "bad_flight_number"),
        ("5", "key_conflict"),
        ("5.0", "key_conflict"),
        ("6", "repeat"),
        ("6", "repeat"),
    ]


def test_compaction_merges_files_and_preserves_rows(
    spark, warehouse, stop_while_publishing
):
    table = warehouse.flights
    table.append(
        make_facts_df(spark, [flight(1, JAN_1, JAN_2), flight(2, JAN_2, JAN_3)])
    )
    table.append(make_facts_df(spark, [flight(3, JAN_2, JAN_4)] * 2))
    rows_before = collect_rows(table.read())
    unaffected_files = files_of_day(table, JAN_1)

    def compact():
        compact_days(table, find_days_with_late_rows(table))

    stop_while_publishing(compact, missing_day=JAN_2)
    compact()
    assert collect_rows(table.read()) == rows_before
    assert len(files_of_day(table, JAN_2)) == 1
    assert files_of_day(table, JAN_1) == unaffected_files

    compacted_files = data_files(table)
    compact()
    assert data_files(table) == compacted_files


@pytest.mark.parametrize("day", [JAN_1, None])
def test_large_partition_is_compacted_into_multiple_files(spark, warehouse, day):
    table = warehouse.flights
    for start in range(0, 200, 40):
        table.append(
            make_facts_df(
                spark, [flight(number, day) for number in range(start, start + 40)]
            )
        )
    compact_days(
        table, table.stored_days(), file_bytes=table.file_sizes().first().bytes // 3 + 1
    )
    assert 1 < len(data_files(table)) <= 3
    assert collect_values(table.read(), "flight_number") == list(range(200))
