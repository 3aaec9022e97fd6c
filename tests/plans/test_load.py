import logging
from datetime import date, timedelta
from pathlib import Path

import pytest
from tarmac.plans import nightly
from tarmac.plans.load import (
    collect_table_stats,
    load_airlines,
    load_airports,
    load_flights,
    load_warehouse,
)
from tarmac.plans.nightly import attempt, run_nightly_load
from tarmac.plans.reconciliation import reconcile
from tarmac.plans.setup import SetupError, run_setup_checks, validate_setup
from tarmac.sources.delivery import Delivery
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import airline, airport, flight, write_delivery, write_flights

RUN_DATE = date(2016, 1, 9)
NO_RETRY_DELAY = timedelta()


@pytest.fixture
def deliver(spark, tmp_path_factory):
    def make_delivery(flights=(), **sources):
        return Delivery(
            spark, write_delivery(tmp_path_factory.mktemp("in"), flights, **sources)
        )

    return make_delivery


def test_full_load_is_idempotent(deliver, warehouse, caplog):
    duplicate = flight(day="2016-01-02", batch="2016-01-03")
    delivery = deliver([flight(1), flight(2, day="n/a"), duplicate, duplicate])
    for _ in range(2):
        with caplog.at_level(logging.INFO, "tarmac"):
            result = load_warehouse(delivery, warehouse, RUN_DATE)
        assert result.refused == {date(2016, 1, 3): "pk is repeated in 1 row(s)"}
        assert collect_rows(collect_table_stats(warehouse)) == [
            ("dim_airlines", 1, 1, 1),
            ("dim_airports", 2, 2, 1),
            ("dim_date", 3, 3, 0),
            ("fct_flights", 2, 2, 2),
        ]

    root = Path(warehouse.root)
    assert sorted(str(path.relative_to(root)) for path in root.glob("*/*=*")) == [
        "dim_airlines.parquet/country=Utopia",
        "dim_airports.parquet/iso_country=UT",
        "fct_flights.parquet/dt=2016-01-01",
        "fct_flights.parquet/dt=__HIVE_DEFAULT_PARTITION__",
    ]
    assert f"reading {delivery.root}/flights" in caplog.messages
    assert f"writing {warehouse.flights.path}" in caplog.messages


def test_special_country_values_round_trip_as_partition_values(deliver, warehouse):
    countries = [None, "007", "50%", "A/B", "C:D", "NA", "x=y "]
    delivery = deliver(
        airlines=[
            airline(f"A{n}", country=country) for n, country in enumerate(countries)
        ],
        airports=[
            airport(f"AA{n}", iso_country=country)
            for n, country in enumerate(countries)
        ],
    )
    load_airlines(delivery, warehouse)
    load_airports(delivery, warehouse)
    assert collect_values(warehouse.airlines.read(), "country") == countries
    assert collect_values(warehouse.airports.read(), "iso_country") == countries


def test_date_dimension_retains_loaded_dates_missing_from_source(deliver, warehouse):
    days = [date(2016, 1, 1), date(2016, 1, 2)]
    for day in days:
        delivery = deliver([flight(day=str(day))], batch_folders=False)
        load_flights(delivery, warehouse, day + timedelta(1))
    assert collect_values(warehouse.flights.read(), "dt") == days
    assert collect_values(warehouse.dates.read(), "dt") == days


def test_late_file_in_loaded_batch_is_appended_unless_keys_conflict(deliver, warehouse):
    delivery = deliver([flight(1)])
    batch_dir = Path(delivery.root, "flights", "batch_date=2016-01-02")
    load_flights(delivery, warehouse, RUN_DATE)
    write_flights(batch_dir / "late +1%.csv", [flight(2)])
    assert not load_flights(delivery, warehouse, RUN_DATE).refused
    assert collect_rows(reconcile(warehouse), "stored_rows", "is_consistent") == [
        (2, True)
    ]

    write_flights(batch_dir / "clashing.csv", [flight(1), flight(3)])
    assert list(load_flights(delivery, warehouse, RUN_DATE).refused) == [
        date(2016, 1, 2)
    ]
    assert collect_rows(reconcile(warehouse), "stored_rows", "is_consistent") == [
        (2, False)
    ]


def test_unpartitioned_files_are_not_reloaded_on_later_run_date(deliver, warehouse):
    delivery = deliver([flight(1)], batch_folders=False)
    for day_offset in range(2):
        assert not load_flights(
            delivery, warehouse, RUN_DATE + timedelta(day_offset)
        ).refused
    assert collect_values(warehouse.flights.read(), "flight_number") == [1]

    write_flights(
        Path(delivery.root, "flights", "2016-01-02.csv"), [flight(1), flight(2)]
    )
    write_flights(Path(delivery.root, "flights", "new.csv"), [flight(3)])
    result = load_flights(delivery, warehouse, RUN_DATE + timedelta(2))
    assert "2016-01-02.csv has changed" in result.refused[RUN_DATE]
    assert collect_values(warehouse.flights.read(), "flight_number") == [1, 3]


@pytest.mark.parametrize(
    ("load", "file"),
    [
        (load_airlines, "airlines/airlines.csv"),
        (load_airports, "airports/register.json"),
    ],
)
def test_zero_byte_source_raises_and_preserves_dimension(
    deliver, warehouse, load, file
):
    delivery = deliver()
    load(delivery, warehouse)
    Path(delivery.root, file).write_bytes(b"")
    with pytest.raises(ValueError, match="has no header|is empty"):
        load(delivery, warehouse)
    assert not getattr(warehouse, file.partition("/")[0]).read().isEmpty()


def test_invalid_setup_is_reported_before_any_write(spark, deliver, warehouse):
    delivery = deliver([flight()])
    assert all(check.passes for check in run_setup_checks(delivery, warehouse))
    assert not list(Path(warehouse.root).iterdir())
    with pytest.raises(
        SetupError, match="source: .*nowhere does not exist; warehouse: .*hadoop-aws"
    ):
        validate_setup(
            Delivery(spark, f"{delivery.root}/nowhere"),
            Warehouse(spark, "s3a://made-up"),
        )
    with pytest.raises(SetupError, match="^warehouse: .*airlines.csv"):
        validate_setup(
            delivery, Warehouse(spark, f"{delivery.root}/airlines/airlines.csv")
        )


def test_malformed_airport_file_preserves_existing_airports(deliver, warehouse):
    delivery = deliver([flight()])
    load_airports(delivery, warehouse)
    # Simulate a truncated file.
    Path(delivery.root, "airports", "register.json").write_text('[{"iata_code": "CCC"')
    results = run_nightly_load(delivery, warehouse, RUN_DATE, retries=0)
    assert [name for name in results if results[name].status == "failed"] == [
        "airports"
    ]
    assert collect_values(warehouse.airports.read(), "iata_code") == ["AAA", "BBB"]


def test_retry_after_write_does_not_duplicate_rows(deliver, warehouse, monkeypatch):
    original_append = Table.append
    failures = [ConnectionError()]

    def append_and_fail_once(table, df):
        original_append(table, df)
        if table.name == "fct_flights" and failures:
            raise failures.pop()

    monkeypatch.setattr(Table, "append", append_and_fail_once)
    delivery = deliver([flight(1), flight(2)])
    result = run_nightly_load(delivery, warehouse, RUN_DATE, pause=NO_RETRY_DELAY)[
        "flights"
    ]
    assert (result.status, result.attempts) == ("success", 2)
    assert collect_values(warehouse.flights.read(), "flight_number") == [1, 2]


def test_retry_delay_applies_only_between_attempts(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(nightly.time, "sleep", sleep_calls.append)
    result = attempt("failing", lambda: 1 / 0, retries=2, pause=timedelta(minutes=5))
    assert (result.status, result.attempts, sleep_calls) == ("failed", 3, [300, 300])
