"""Boundary tests for reports, using hand-written rows on either side of each threshold."""

from datetime import date, datetime, timedelta

from tarmac.quality.deliveries import daily_volumes
from tarmac.reports.advice import advice_outcomes
from tarmac.reports.aircraft import rotation_delays
from tarmac.reports.airlines import monthly_ranking
from tarmac.reports.airports import disruption_days
from tarmac.reports.backlogs import backlogs
from tarmac.reports.passengers import connection_outcomes, replacement_flights
from tarmac.reports.services import bad_streaks
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import make_facts_df, flight, make_raw_df


def test_daily_volumes_flag_only_partial_doubled_and_missing_days(spark):
    mondays = [date(2016, 1, 4) + timedelta(weeks=week) for week in range(12)]
    row_counts = [20, 20, 20, 20, 1, 20, 40, 0, 20, 21, 19, 20]
    rows = [
        flight(day=str(day))
        for day, count in zip(mondays, row_counts)
        for _ in range(count)
    ]
    anomalies_df = daily_volumes(make_facts_df(spark, rows)).filter(
        "verdict NOT IN ('usual', 'unknown')"
    )
    assert collect_rows(anomalies_df, "dt", "verdict") == [
        (mondays[4], "thin"),
        (mondays[6], "swollen"),
        (mondays[7], "absent"),
    ]


def test_connections_require_45_to_180_minute_layover_and_are_missed_below_30(spark):
    # Each airline's inbound flight is scheduled to arrive at 10:30.
    cases = {
        "44": "1114",
        "45": "1115",
        "180": "1330",
        "181": "1331",
        "30": "1115",
        "29": "1115",
    }
    inbound_delays = {"30": "15", "29": "16"}
    rows = [
        flight(op_carrier=name, dep_delay=inbound_delays.get(name, "0"))
        for name in cases
    ]
    for name, time in cases.items():
        rows.append(
            flight(2, op_carrier=name, origin="BBB", dest="CCC", crs_dep_time=time)
        )
    actual = collect_rows(
        connection_outcomes(make_facts_df(spark, rows)), "airline_iata_code", "missed"
    )
    assert actual == [("180", 0), ("29", 1), ("30", 0), ("45", 0)]


def test_replacement_flight_departs_later_and_within_two_days(spark):
    candidates = {
        "now": ("2016-01-01", "930"),
        "just": ("2016-01-03", "930"),
        "past": ("2016-01-03", "931"),
    }
    rows = [flight(dest=dest, cancelled="1") for dest in candidates]
    rows += [
        flight(2, day, dest=dest, crs_dep_time=time)
        for dest, (day, time) in candidates.items()
    ]
    actual = collect_rows(
        replacement_flights(make_facts_df(spark, rows)),
        "destination_airport",
        "wait_minutes",
    )
    assert actual == [("just", 2880), ("now", None), ("past", None)]


def test_tied_airlines_share_rank(spark):
    monthly_counts = {"AA": (10, 1), "BB": (20, 2), "CC": (10, 2), "too few": (9, 0)}
    rows = [
        flight(op_carrier=code, dep_delay=str(delayed_count - n))
        for code, (flight_count, delayed_count) in monthly_counts.items()
        for n in range(flight_count)
    ]
    actual = collect_rows(
        monthly_ranking(make_facts_df(spark, rows)), "airline_iata_code", "position"
    )
    assert actual == [("AA", 1), ("BB", 1), ("CC", 3)]


def test_disruption_day_requires_more_than_three_times_baseline_rate(spark):
    # Per airport: baseline flight count, disrupted count and date, then delays four weeks later.
    cases = {
        "hit": (20, 6, "2016-01-01", [60, 60]),
        "just three times": (21, 7, "2016-01-01", [60, 60]),
        "short baseline": (19, 0, "2016-01-01", [60, 60]),
        "old baseline": (20, 0, "2015-12-31", [60, 60]),
        "only one": (20, 0, "2016-01-01", [60, 59]),
    }
    rows = []
    for code, (flight_count, disrupted_count, day, delays) in cases.items():
        rows += [
            flight(1, day, origin=code, cancelled=str(int(n < disrupted_count)))
            for n in range(flight_count)
        ]
        rows += [
            flight(1, "2016-01-29", origin=code, dep_delay=str(delay))
            for delay in delays
        ]
    assert collect_values(
        disruption_days(make_facts_df(spark, rows)), "origin_airport"
    ) == ["hit"]


def test_streak_requires_five_delayed_days_ignoring_calendar_gaps(spark):
    rows = [
        flight(flight_number, f"2016-01-{1 + 3 * index}", dep_delay=delay)
        for flight_number, delays in enumerate(["0111110", "111101111"])
        for index, delay in enumerate(delays)
    ]
    actual = collect_rows(
        bad_streaks(make_facts_df(spark, rows)), "flight_number", "first_dt", "days"
    )
    assert actual == [(0, date(2016, 1, 4), 5)]


def test_adjacent_delay_intervals_merge_into_one_backlog(spark):
    delays_by_time = {"2330": "30", "2350": "20", "2400": "15"}
    rows = [
        flight(crs_dep_time=time, dep_delay=delay)
        for time, delay in delays_by_time.items()
    ]
    rows += [
        flight(1, "2016-01-02", crs_dep_time=time, dep_delay="5")
        for time in ("15", "21")
    ]
    start = datetime(2016, 1, 1, 23, 30)
    peak = datetime(2016, 1, 1, 23, 50)
    end = datetime(2016, 1, 2, 0, 20)
    assert collect_rows(backlogs(make_facts_df(spark, rows * 2))) == [
        ("AAA", start, end, 4, 70, 2, peak)
    ]


def test_ground_time_over_30_minutes_absorbs_inherited_delay(spark):
    legs = [
        ("AAA", "BBB", 8, 90),
        ("BBB", "CCC", 10, 70),
        ("CCC", "AAA", 12, 20),
        ("X", "Y", 14, 9),
    ]
    rows = [
        flight(hour, origin=origin, dest=dest, dep_delay=str(delay))
        | {
            "crs_dep_time": f"{hour}00",
            "crs_arr_time": f"{hour + 1}00",
            "tail_num": "N1",
        }
        for origin, dest, hour, delay in legs
    ]
    result_df = rotation_delays(
        make_facts_df(spark, rows), make_raw_df(spark, rows, "flight_details")
    )
    actual = [
        row[1:] for row in collect_rows(result_df, "pk", "inherited_minutes", "depth")
    ]
    assert actual == [(0, 0), (60, 1), (20, 2), (0, 0)]


def test_recommendation_uses_only_previously_reported_flights(spark):
    rows = [flight(op_carrier="AA", dep_delay=str(n - 14)) for n in range(20)]
    rows += [flight(op_carrier="BB", batch="2016-02-01")] * 20
    rows += [
        flight(day="2016-02-10", op_carrier=code, batch="2016-02-11")
        for code in ("AA", "BB")
    ]
    (row,) = advice_outcomes(make_facts_df(spark, rows)).collect()
    assert row[3:] == (1, "AA", 0.75, 1, 1.0, 1, 1.0)
