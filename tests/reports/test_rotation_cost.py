"""Shuffle cost tests for the aircraft rotation delay report."""

from tarmac.reports import aircraft
from tests.support.compare import final_plan, collect_rows
from tests.support.rows import make_facts_df, flight, make_raw_df


def test_legs_are_shuffled_once_unless_tail_number_is_skewed(spark, monkeypatch):
    legs = [flight(1), flight(2, "2016-01-02")]
    flights_df = make_facts_df(spark, legs * 3)
    details_df = make_raw_df(
        spark, [leg | {"tail_num": "N1"} for leg in legs], "flight_details"
    )
    baseline_df = aircraft.rotation_delays(flights_df, details_df)
    assert final_plan(baseline_df).count("Exchange hashpartitioning(tail_number") == 1
    monkeypatch.setattr(aircraft, "_CROWDED_ROWS", 5)
    skewed_df = aircraft.rotation_delays(flights_df, details_df)
    assert final_plan(skewed_df).count("Exchange hashpartitioning(tail_number") == 2
    assert (
        collect_rows(skewed_df) == collect_rows(baseline_df)
        and baseline_df.count() == 2
    )
