"""Test that data quality checks detect injected defects without flagging valid rows.

All flights, airports and malformed files are synthetic.
"""

from datetime import date
from itertools import combinations

import pytest

from tarmac.model.airlines import airline_dimension
from tarmac.model.airports import airport_dimension
from tarmac.plans.append import PendingBatches
from tarmac.plans.reconciliation import reconcile
from tarmac.quality.codes import dropped_dimension_rows, location_checks, unlisted_codes
from tarmac.quality.deliveries import reporting_lags, restatements
from tarmac.quality.files import audit_delivery, audit_files
from tarmac.reports.services import timetable
from tarmac.sources.delivery import Delivery
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import (
    FLIGHT_HEADER,
    airline,
    airport,
    make_facts_df,
    flight,
    make_df,
    make_raw_df,
)


def test_location_check_flags_only_airport_with_wrong_coordinates(spark):
    locations = {
        "AAA": "10, 50",
        "BBB": "15, 50",
        "CCC": "12, 53",
        "BAD": "-12, -47",
        "NUL": "n/a",
    }
    airport_rows = [
        airport(code, coordinates=location) for code, location in locations.items()
    ]
    rows = [
        flight(origin=origin, dest=dest) for origin, dest in combinations(locations, 2)
    ] * 2
    rows.append(flight(origin="AAA", dest="BBB", air_time="1"))
    airports_df = airport_dimension(make_raw_df(spark, airport_rows, "raw_airports"))
    assert collect_rows(location_checks(make_facts_df(spark, rows), airports_df)) == [
        ("AAA", 3, 1, False),
        ("BAD", 3, 3, True),
        ("BBB", 3, 1, False),
        ("CCC", 3, 1, False),
    ]


def test_reporting_lag_outliers_affect_only_high_percentiles(spark):
    rows = [flight(op_carrier="AA")] * 100 + [flight(op_carrier="AA", day="n/a")]
    rows += [flight(op_carrier="BB")] * 96 + [
        flight(op_carrier="BB", batch="2016-01-31")
    ] * 4
    assert collect_rows(reporting_lags(make_facts_df(spark, rows))) == [
        ("AA", 100, 1, 1, 1, 1),
        ("BB", 100, 1, 1, 30, 30),
    ]


def test_reverted_schedule_change_across_midnight_creates_three_periods(spark):
    departures = [
        ("2350", "20"),
        ("2350", "0"),
        ("10", "0"),
        ("10", "0"),
        ("2350", "5"),
    ]
    rows = [
        flight(day=f"2016-01-{day}", crs_dep_time=time, dep_delay=delay)
        for day, (time, delay) in enumerate(departures, start=1)
    ]
    columns = (
        "first_dt",
        "flights",
        "shift_minutes",
        "previous_delay_rate",
        "delay_rate",
    )
    assert collect_rows(timetable(make_facts_df(spark, rows)), *columns) == [
        (date(2016, 1, 1), 2, None, None, 0.5),
        (date(2016, 1, 3), 2, 20, 0.5, 0.0),
        (date(2016, 1, 5), 1, -20, 0.0, 1.0),
    ]


def test_reconciliation_flags_writes_that_bypass_load_log(spark, warehouse):
    loaded_rows = [flight(1, batch="2016-01-02"), flight(2, batch="2016-01-03")]
    PendingBatches(warehouse, make_facts_df(spark, loaded_rows)).append()
    warehouse.flights.append(
        make_facts_df(spark, [loaded_rows[1], flight(3, batch="2016-01-04")])
    )
    assert collect_rows(reconcile(warehouse)) == [
        (date(2016, 1, 2), "loaded", 1, 1, True),
        (date(2016, 1, 3), "loaded", 1, 2, False),
        (date(2016, 1, 4), "unlogged", None, 1, False),
    ]


def test_misspelled_and_null_codes_are_reported_as_orphans_by_role(spark):
    airlines_df = airline_dimension(make_raw_df(spark, [airline("AA")], "raw_airlines"))
    airports_df = airport_dimension(
        make_raw_df(spark, [airport("AAA"), airport("BBB")], "raw_airports")
    )
    rows = [
        flight(),
        flight(op_carrier="aa"),
        flight(origin="AA"),
        *[flight(dest=None)] * 2,
    ]
    orphans_df = unlisted_codes(make_facts_df(spark, rows), airlines_df, airports_df)
    assert collect_rows(orphans_df, "role", "code", "flights") == [
        ("airline", "aa", 1),
        ("destination", None, 2),
        ("origin", "AA", 1),
    ]


def test_dropped_dimension_rows_include_reason(spark):
    raw_airlines_df = make_raw_df(
        spark, [airline(code) for code in ("AA", "AA", "BB", "&T", "")], "raw_airlines"
    )
    raw_airports_df = make_raw_df(
        spark, [airport(code) for code in ("AAA", "0", "0")], "raw_airports"
    )
    assert collect_rows(
        dropped_dimension_rows(
            raw_airlines_df, raw_airports_df, make_facts_df(spark, [flight()] * 3)
        )
    ) == [
        ("airlines", None, "no_code", 1, 0),
        ("airlines", "&T", "junk_code", 1, 0),
        ("airlines", "AA", "shared_code", 1, 3),
        ("airports", "0", "junk_code", 2, 0),
    ]


def test_restatements_report_changes_and_ignore_formatting_differences(spark):
    existing_df = make_facts_df(
        spark, [flight(1), flight(2), flight(3), flight(5, "2016-01-02")]
    )
    incoming_df = make_facts_df(
        spark, [flight(1, dep_delay=" 0"), flight(2, dep_delay="9"), flight(4)]
    )
    assert collect_values(restatements(existing_df, incoming_df), "change") == [
        "added",
        "changed",
        "removed",
    ]


@pytest.mark.parametrize("split_bytes", ["1k", "128m"])
def test_file_audit_finds_same_defects_in_directory_and_dataframe(
    spark, tmp_path, split_bytes
):
    header = ",".join(FLIGHT_HEADER)
    valid_lines = [f'{n},"a,b"' + "," * 19 for n in range(100)]
    contents = {
        "a +1%.csv": "\n".join([header, *valid_lines]),
        "blank.csv": "\ufeff \n\n",
        "empty.csv": "",
        "headless.csv": "\n".join([*valid_lines, header]),
        "late.csv": "\n" * 2000 + header,
        "ragged.csv": "\ufeff"
        + "\r\n".join([header.lower(), *valid_lines, "\t", "a,b", "," * 21]),
        "resent/a.csv": "\n".join([header, *valid_lines]),
        "swapped.csv": "\n".join([",".join(FLIGHT_HEADER[::-1]), *valid_lines]),
    }
    for name, content in contents.items():
        path = tmp_path / "flights" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    expected = [
        ("a +1%.csv", "ok", 100, 0, 0, None),
        ("blank.csv", "empty", 0, 0, 0, None),
        ("empty.csv", "empty", 0, 0, 0, None),
        ("headless.csv", "other", 100, 0, 0, None),
        ("late.csv", "ok", 0, 0, 0, None),
        ("ragged.csv", "ok", 103, 2, 1, None),
        ("resent/a.csv", "ok", 100, 0, 0, "a +1%.csv"),
        ("swapped.csv", "reordered", 100, 0, 0, None),
    ]
    assert collect_rows(audit_delivery(Delivery(session, str(tmp_path)))) == expected
    files_df = make_df(spark, contents.items(), "file_name string, content string")
    assert collect_rows(audit_files(files_df)) == expected
