"""Test the dimension tables, the SCD Type 2 airline history and the monthly summary."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarmac.model.editions import build_scd2_history, list_snapshot_dates
from tarmac.plans.dimensions import extend_date_dimension, refresh_airlines
from tarmac.plans.history import dimension_history_table, merge_edition
from tarmac.plans.summary import build_summary, monthly_summary_table, refresh_summary
from tarmac.sources.archive import read_raw
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import airline, data_files, make_facts_df, flight, make_raw_df


def test_date_dimension_inserts_each_date_once(spark, warehouse):
    extend_date_dimension(
        warehouse, make_facts_df(spark, [flight(day="2016-01-01"), flight(day=None)])
    )
    incoming_df = make_facts_df(spark, [flight(day="2016-01-02"), flight(day="n/a")])
    assert collect_values(extend_date_dimension(warehouse, incoming_df), "dt") == [
        date(2016, 1, 2)
    ]
    assert extend_date_dimension(warehouse, incoming_df).isEmpty()
    assert collect_values(warehouse.dates.read(), "day") == [None, 1, 2]


def test_airline_refresh_removes_stale_country_partition(spark, warehouse):
    old_rows = [airline("AA"), airline("BB"), airline("CC", country="Atlantis")]
    new_rows = [
        airline("AA", airline_id="2"),
        airline("BB", active=None),
        airline("DD"),
    ]
    refresh_airlines(warehouse, make_raw_df(spark, old_rows, "raw_airlines"))
    changes_df = refresh_airlines(
        warehouse, make_raw_df(spark, new_rows, "raw_airlines")
    )
    expected = {"AA": "same", "BB": "changed", "CC": "removed", "DD": "added"}
    assert dict(collect_rows(changes_df, "iata_code", "change")) == expected
    assert collect_values(warehouse.airlines.read(), "iata_code") == ["AA", "BB", "DD"]
    assert [path.name for path in Path(warehouse.airlines.path).glob("*=*")] == [
        "country=Utopia"
    ]


def test_incremental_scd2_merge_matches_full_rebuild(spark, warehouse, messy_archive):
    snapshots_df = read_raw(spark, messy_archive, "airline_editions")
    dates = list_snapshot_dates(snapshots_df)
    for day in [*dates, dates[-1]]:
        merge_edition(warehouse, snapshots_df.filter(F.col("edition_date") == day), day)
    assert collect_rows(dimension_history_table(warehouse).read()) == collect_rows(
        build_scd2_history(snapshots_df)
    )

    with pytest.raises(ValueError, match="older than the history"):
        merge_edition(
            warehouse, snapshots_df.filter(F.col("edition_date") == dates[0]), dates[0]
        )


def test_summary_refresh_can_lower_maximum_and_remove_airline(spark, warehouse):
    february_rows = [
        flight(day="2016-02-01", dep_delay="5"),
        flight(day="2016-02-02", dep_delay="90"),
        flight(day="2016-02-02", op_carrier="BB"),
    ]
    build_summary(
        warehouse, make_facts_df(spark, [flight(day="2016-01-31"), *february_rows])
    )
    table = monthly_summary_table(warehouse)
    january_files = {
        name: mtime for name, mtime in data_files(table).items() if "2016-01" in name
    }

    for _ in range(2):
        refresh_summary(
            warehouse, make_facts_df(spark, [flight(day="2016-02-02", cancelled="1.0")])
        )
        assert collect_rows(table.read()) == [
            (date(2016, 1, 1), "AA", 1, 0, 0, 0),
            (date(2016, 2, 1), "AA", 2, 1, 1, 5),
        ]
    assert january_files and january_files.items() < data_files(table).items()
