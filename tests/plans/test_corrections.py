"""Test that detail backfills, code repairs and releases can be retried after a partial failure."""

from contextlib import contextmanager
from datetime import date

import pytest

from tarmac.model.airlines import airline_dimension
from tarmac.model.airports import airport_dimension
from tarmac.plans.backfill import apply_details, unmatched_details_journal
from tarmac.plans.publishing import publish_nightly_release
from tarmac.plans.repair import code_repairs, repair_codes
from tarmac.storage.releases import ReleaseStore
from tarmac.storage.table import Table
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import (
    airline,
    airport,
    data_files,
    make_facts_df,
    flight,
    make_raw_df,
)


@contextmanager
def stopped_after_writing(name):
    original_write = Table._write

    def write_then_fail(table, *args):
        original_write(table, *args)
        if table.name == name:
            raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_write", write_then_fail)
        yield


def test_out_of_order_backfill_keeps_latest_details_and_skips_other_partitions(
    spark, warehouse
):
    def make_details_df(*rows):
        return make_raw_df(spark, list(rows), "flight_details")

    warehouse.flights.append(
        make_facts_df(spark, [flight(1), flight(1), flight(2, "2016-01-05")])
    )
    unaffected_files = {
        item for item in data_files(warehouse.flights).items() if "01-05" in item[0]
    }
    correction_df = make_details_df(
        flight(1, batch="2016-01-09", crs_dep_time="930") | {"diverted": "1"}, flight(7)
    )
    with stopped_after_writing("fct_flights"):
        apply_details(warehouse, correction_df)
    apply_details(warehouse, correction_df)
    apply_details(
        warehouse, make_details_df(flight(1) | {"tail_num": "N1", "diverted": "0"})
    )
    actual = collect_rows(
        warehouse.extended_flights.read(), "flight_number", "tail_number", "is_diverted"
    )
    assert actual == [(1, None, True), (1, None, True), (2, None, None)]
    assert collect_values(
        unmatched_details_journal(warehouse).read(), "op_carrier_fl_num"
    ) == ["7"]
    assert unaffected_files <= data_files(warehouse.flights).items()


@pytest.mark.parametrize("last_written", ["code_repairs", "fct_flights"])
def test_retried_repair_logs_each_change_once(spark, warehouse, last_written):
    unaffected_row = flight(2, "2016-01-05", origin="zzz")
    warehouse.flights.append(
        make_facts_df(
            spark, [*[flight(op_carrier=" aa", dest="bBb")] * 2, unaffected_row]
        )
    )
    airlines_df = airline_dimension(make_raw_df(spark, [airline()], "raw_airlines"))
    airports_df = airport_dimension(
        make_raw_df(spark, [airport("BBB")], "raw_airports")
    )
    with stopped_after_writing(last_written):
        repair_codes(warehouse, airlines_df, airports_df)
    repair_codes(warehouse, airlines_df, airports_df)
    changes = collect_rows(
        code_repairs(warehouse).read(), "old_airline", "pk", "destination_airport"
    )
    assert changes == [(" aa", "2016-01-0109:30AA1", "BBB")] * 2
    stored_rows = collect_rows(
        warehouse.flights.read(), "airline_iata_code", "origin_airport"
    )
    assert stored_rows == [("AA", "AAA"), ("AA", "AAA"), ("AA", "zzz")]


def test_releases_are_published_atomically_and_support_rollback(spark, warehouse):
    store = ReleaseStore(warehouse)
    run_dates = [date(2016, 1, 3), date(2016, 1, 4)]
    valid_airlines_df, invalid_airlines_df = (
        make_raw_df(spark, [airline(code)], "raw_airlines") for code in ("AA", "-")
    )
    history_df = make_facts_df(spark, [flight(1), flight(2, "2016-01-02")])
    first_release = publish_nightly_release(
        store, run_dates[0], history_df, [valid_airlines_df]
    )
    batch_df = make_facts_df(spark, [flight(3, "2016-01-02")])
    with stopped_after_writing("fct_flights"):
        publish_nightly_release(store, run_dates[1], batch_df, [invalid_airlines_df])
    assert store.current() == first_release

    second_release = publish_nightly_release(
        store, run_dates[1], batch_df, [invalid_airlines_df]
    )
    assert (
        publish_nightly_release(store, run_dates[1], batch_df)
        == store.current()
        == second_release
    )
    assert collect_values(store.flights(second_release), "flight_number") == [1, 3]
    assert collect_values(store.dimension(second_release, "airlines"), "iata_code") == [
        "AA"
    ]
    assert store.tables(second_release.version).flights.stored_days() == [
        date(2016, 1, 2)
    ]
    store.make_current(first_release)
    assert collect_values(store.flights(store.current()), "flight_number") == [1, 2]
