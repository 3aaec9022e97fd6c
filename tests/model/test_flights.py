from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from tarmac.functions.clock import minutes_to_timestamp_ntz
from tarmac.model.flights import (
    DELAY_REASONS,
    FACT_SCHEMA,
    arrival_delay,
    has_complete_key,
    has_parsable_key,
    scheduled_arrival,
    scheduled_departure_hour,
    to_facts,
)
from tarmac.sources.archive import read_raw
from tests.support.compare import collect_rows
from tests.support.rows import make_facts_df, flight


def make_fact_row(spark, **changes):
    return make_facts_df(spark, [flight(**changes)]).first()


def test_converts_raw_row_to_typed_fact(spark):
    row = make_fact_row(
        spark, number="12.0", dep_time="5.0", dep_delay="875.0", nas_delay="875.0"
    )
    assert row.asDict() == {
        "pk": "2016-01-0109:30AA12",
        "dt": date(2016, 1, 1),
        "airline_iata_code": "AA",
        "flight_number": 12,
        "origin_airport": "AAA",
        "destination_airport": "BBB",
        "crs_departure_time": "09:30",
        "departure_time": "00:05",
        "crs_arrival_time": "10:30",
        "arrival_time": "10:30",
        "wheels_off_time": "09:40",
        "wheels_on_time": "10:25",
        "air_time": 45,
        "crs_elapsed_time": 60,
        "actual_elapsed_time": 60,
        "delay_time": 875,
        "is_delayed": True,
        "delay_is_carrier": False,
        "main_delay_reason": "nas",
        "is_cancelled": False,
        "cancellation_code": None,
        "batch_date": date(2016, 1, 2),
    }


def test_column_types_match_fact_schema(spark):
    expected = [
        (f.name, f.dataType.simpleString()) for f in StructType.fromDDL(FACT_SCHEMA)
    ]
    assert make_facts_df(spark, []).drop("batch_date").dtypes == expected


def test_missing_key_fields_become_dashes(spark):
    assert (
        make_fact_row(
            spark, number="TBD", day="n/a", crs_dep_time=None, op_carrier=""
        ).pk
        == "----"
    )


def test_only_the_cancellation_flag_can_be_null(spark):
    row = make_fact_row(spark, dep_delay=None, cancelled="false", dep_time=None)
    assert (row.is_delayed, row.delay_is_carrier) == (False, False)
    assert (row.is_cancelled, row.departure_time) == (None, None)


@pytest.mark.parametrize(
    ("minutes", "reason"),
    [
        (("1", "9", "2", "3"), "weather"),
        (("5", "5", "5", "5"), "carrier"),
        (("0", None, "7.2", "7.9"), "nas"),
        ((None, "junk", None, "-4"), "security"),
        (("0", "-3", None, "0"), None),
        ((None, None, None, None), None),
    ],
)
def test_main_delay_reason(spark, minutes, reason):
    delays = {f"{name}_delay": value for name, value in zip(DELAY_REASONS, minutes)}
    assert make_fact_row(spark, **delays).main_delay_reason == reason


def test_carrier_delay_is_flagged_even_when_not_the_main_reason(spark):
    row = make_fact_row(spark, carrier_delay="1.0", weather_delay="30.0")
    assert (row.delay_is_carrier, row.main_delay_reason) == (True, "weather")


@pytest.mark.parametrize(
    ("departure", "arrival", "minutes", "hour", "expected"),
    [
        ("2330", "630", "240", 23, datetime(2016, 1, 2, 6, 30)),
        ("10", "2355", "45", 0, datetime(2015, 12, 31, 23, 55)),
        ("2400", "100", "60", 0, datetime(2016, 1, 2, 1, 0)),
        ("975", "1100", "60", None, None),
    ],
)
def test_scheduled_times_across_midnight_and_time_zones(
    spark, departure, arrival, minutes, hour, expected
):
    row = flight(crs_dep_time=departure, crs_arr_time=arrival, crs_elapsed_time=minutes)
    actual = collect_rows(
        make_facts_df(spark, [row]),
        scheduled_departure_hour(),
        minutes_to_timestamp_ntz(scheduled_arrival()),
    )
    assert actual == [(hour, expected)]


def test_arrival_delay_does_not_overflow_int32(spark):
    int32_max = 2**31 - 1
    row = flight(
        dep_delay=str(int32_max),
        actual_elapsed_time=str(int32_max),
        crs_elapsed_time=str(-int32_max),
    )
    assert collect_rows(make_facts_df(spark, [row]), arrival_delay()) == [
        (3 * int32_max,)
    ]


def test_has_parsable_key_matches_has_complete_key(spark, messy_archive):
    raw_flights = read_raw(spark, messy_archive, "raw_flights")
    flights = to_facts(raw_flights.withColumn("readable", has_parsable_key()))
    key_flags = flights.select("readable", has_complete_key()).distinct()
    assert collect_rows(key_flags) == [(False, False), (True, True)]
