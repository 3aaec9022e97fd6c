"""Shuffle cost tests for the batch flight load."""

from datetime import date

from tarmac.plans.load import load_flights
from tarmac.sources.delivery import Delivery
from tests.support.compare import collect_rows
from tests.support.rows import data_files, make_facts_df, flight, write_delivery
from tests.support.writes import capture_shuffled_columns


def test_primary_key_is_derived_after_shuffle_by_date(spark, warehouse, tmp_path):
    # The malformed values are synthetic.
    flights = [
        flight(1, dep_delay="7.0", carrier_delay="7.0"),
        flight(2, batch="2016-01-05", crs_dep_time="-5", arr_time="12345"),
        flight(3, "n/a", op_carrier=None, dep_time=None),
    ]
    delivery = Delivery(spark, write_delivery(tmp_path / "in", flights))

    def run_load():
        load_flights(delivery, warehouse, date(2016, 1, 9))

    shuffled_columns = capture_shuffled_columns(spark, run_load, "air_time")
    assert "dt" in shuffled_columns and not shuffled_columns & {"pk", "is_delayed"}
    assert collect_rows(warehouse.flights.read()) == collect_rows(
        make_facts_df(spark, flights)
    )
    assert len(data_files(warehouse.flights)) == 2
