"""Shuffle cost tests for upserting flights by key."""

from tarmac.plans.upsert import merge_flights
from tests.support.compare import collect_values
from tests.support.rows import flight, make_raw_df
from tests.support.writes import shuffles, capture_write_plans


def test_rows_are_shuffled_once(spark, warehouse):
    merge_flights(warehouse, make_raw_df(spark, [flight(1)]), "first")
    incoming_df = make_raw_df(spark, [flight(1), flight(2), flight(2)])
    plans = capture_write_plans(
        spark, lambda: merge_flights(warehouse, incoming_df, "second"), "fct_flights"
    )
    assert sum(map(shuffles, plans)) == 1
    assert collect_values(warehouse.flights.read(), "flight_number") == [1, 2]
