"""Streaming tests that stop each query after every input batch and replay its last micro-batch."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tarmac.model.airlines import airline_dimension
from tarmac.streaming import daily, disruptions, facts, track_record
from tarmac.streaming.landing import landed_csv
from tarmac.streaming.runner import StreamRunner
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import airline, flight, make_raw_df, write_csv, write_flights
from tests.support.rows import make_facts_df as fact_rows


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def run(spark, warehouse, landing):
    def run_once(job):
        runner = StreamRunner(warehouse)
        job(runner, landed_csv(spark, str(landing)))
        runner.wait()

    return run_once


@pytest.fixture
def feed(run, warehouse, landing):
    def run_batches_with_replay(job, *batches):
        for batch_id, batch in enumerate(batches):
            write_flights(
                landing / f"batch_date={batch[0]['batch_date']}" / f"{batch_id}.csv",
                batch,
            )
            run(job)
            # Simulate a crash after the output is written but before the checkpoint commit.
            for commit_file in Path(warehouse.root).glob(
                f"_streams/*/commits/*{batch_id}*"
            ):
                commit_file.unlink()
        run(job)

    return run_batches_with_replay


def test_fact_load_writes_each_row_exactly_once(feed, warehouse):
    feed(
        facts.start_fact_load,
        [flight(1), flight(2, "n/a")],
        [flight(1, batch="2016-01-09")],
    )
    assert collect_rows(
        warehouse.flights.read(), "flight_number", "dt", "batch_date"
    ) == [
        (1, date(2016, 1, 1), date(2016, 1, 2)),
        (1, date(2016, 1, 1), date(2016, 1, 9)),
        (2, None, date(2016, 1, 2)),
    ]
    assert collect_values(warehouse.flights.read([None]), "flight_number") == [2]
    with pytest.raises(RuntimeError, match="written by a stream"):
        warehouse.flights.append(warehouse.flights.read())


def test_stream_rejects_table_written_by_batch_loads(spark, run, warehouse):
    warehouse.flights.append(fact_rows(spark, [flight()]))
    with pytest.raises(RuntimeError, match="rows of batch loads"):
        run(facts.start_fact_load)


def test_header_mismatch_fails_job(spark, run, landing):
    write_csv(landing / "other.csv", ["DAY", "AIRLINE"], [["2016-01-01", "AA"]])
    with pytest.raises(Exception, match="other.csv"):
        run(daily.start_closed_days)
    assert not spark.streams.active


def test_only_exact_duplicates_are_dropped(feed, warehouse):
    first_batch = [flight(1), flight(1), flight(2, day=None)]
    second_batch = [
        flight(1, batch="2016-06-01"),
        flight(1, dep_delay="0"),
        flight(2, day=None),
    ]
    feed(facts.start_distinct_load, first_batch, second_batch)
    assert collect_values(
        facts.deduplicated_flights_table(warehouse).read(), "flight_number"
    ) == [1, 1, 2]


def test_daily_rates_include_late_arriving_rows(spark, feed, warehouse):
    warehouse.airlines.replace(
        airline_dimension(make_raw_df(spark, [airline("AA")], "raw_airlines"))
    )
    first_batch = [flight(dep_delay="10"), flight(op_carrier=None), flight(day=None)]
    second_batch = [flight(cancelled="1", batch="2016-06-01"), flight(op_carrier=None)]
    feed(daily.start_daily_airline_rates, first_batch, second_batch)
    assert collect_rows(
        daily.daily_airline_rates_table(warehouse).read().drop("dt", "month_start")
    ) == [
        (None, None, 2, 0, 0, 0.0, 0.0, 0.0),
        ("AA", "Air AA", 2, 1, 1, 0.5, 0.5, 5.0),
    ]


def test_rows_over_a_week_late_are_dead_lettered_regardless_of_arrival_order(
    feed, warehouse
):
    rejected_rows = [flight(1, batch="2016-01-09", dep_delay="5"), flight(2, None)]
    feed(daily.start_closed_days, rejected_rows, [flight(3, batch="2016-01-08")])
    metrics_df = daily.closed_days_table(warehouse).read().drop("dt", "month_start")
    assert collect_rows(metrics_df) == [(1, 0, 0, 1, 8)]
    dead_letter_df = daily.dead_letter_flights_table(warehouse).read()
    assert collect_rows(dead_letter_df, "flight_number", "reason") == [
        (1, "too_late"),
        (2, "undated"),
    ]


def test_alert_is_retracted_when_disruption_rate_drops_below_threshold(feed, warehouse):
    disruption_fields = [{"dep_delay": "60"}, {"cancelled": "1"}]
    first_batch = [
        flight(origin=origin, **fields)
        for origin in ("AAA", "CCC")
        for fields in disruption_fields
    ]
    second_batch = [flight(origin="AAA")] * 6 + [flight(origin="CCC")] * 7
    feed(disruptions.start_airport_alerts, first_batch, second_batch)
    expected_alerts = [("AAA", datetime(2016, 1, 1, hour), 8, 2) for hour in (7, 8, 9)]
    assert collect_rows(disruptions.airport_alerts(warehouse)) == expected_alerts


def test_late_arriving_cancellation_merges_two_waves(feed, warehouse):
    first_batch = [
        flight(crs_dep_time=time, cancelled="1") for time in ("100", "1300", "1901")
    ]
    late_cancellation = flight(crs_dep_time="700", cancelled="1", origin=None)
    feed(disruptions.start_cancellation_waves, first_batch, [late_cancellation])
    expected_wave = ("AA", datetime(2016, 1, 1, 1), datetime(2016, 1, 1, 13), 3, 1)
    assert collect_rows(disruptions.cancellation_waves(warehouse)) == [expected_wave]


def test_recent_days_are_selected_by_event_date_not_arrival_order(feed, warehouse):
    first_batch = [flight(day=f"2016-01-{day}") for day in range(3, 14)]
    second_batch = [
        flight(day="2016-01-02", dep_delay="99"),
        flight(day="2016-01-04", dep_delay="7", cancelled="1"),
    ]
    feed(track_record.start_track_records, first_batch, second_batch)
    records_df = track_record.track_records(warehouse).read().drop("recent", "bucket")
    assert collect_rows(records_df) == [
        ("AA", 1, "AAA", 10, date(2016, 1, 4), date(2016, 1, 13), 1, 1, 7)
    ]


def test_single_airline_spans_all_buckets_and_upsert_recomputes_only_affected_record(
    spark, warehouse
):
    table = track_record.track_records(warehouse)
    track_record.upsert_track_records(
        table, fact_rows(spark, list(map(flight, range(40)))), buckets=4
    )
    assert set(table.partitions_of(table.read())) == {0, 1, 2, 3}

    # Set a sentinel value that is overwritten when a record is recomputed.
    table.rewrite(lambda df: df.drop("days").selectExpr("*", "-1 AS days"))
    track_record.upsert_track_records(
        table, fact_rows(spark, [flight(7, "2016-01-02")]), buckets=4
    )
    assert collect_rows(table.read().filter("days > 0"), "flight_number", "days") == [
        (7, 2)
    ]
    assert table.read().count() == 40
