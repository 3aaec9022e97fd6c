"""Test how table statistics count distinct keys in a large fact table."""

from tarmac import session
from tarmac.plans.load import collect_table_stats
from tests.support.compare import final_plan, collect_rows
from tests.support.rows import make_facts_df, flight, make_df
from tests.support.writes import capture_scanned_tables


def test_distinct_key_count_avoids_expand_and_bounds_task_size(
    spark, warehouse, monkeypatch
):
    warehouse.flights.append(
        make_facts_df(spark, [*map(flight, range(10)), flight(1), flight(1, None)])
    )
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 2)
    stats_df = collect_table_stats(warehouse)
    assert stats_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "6"
    assert "Expand" not in final_plan(stats_df)
    assert collect_rows(stats_df)[-2:] == [
        ("dim_date", 0, 0, 0),
        ("fct_flights", 12, 11, 2),
    ]


def test_scans_dimensions_once_and_fact_table_twice(spark, warehouse):
    warehouse.flights.append(make_facts_df(spark, [flight(1)]))
    for table in (warehouse.airlines, warehouse.dates):
        table.append(make_df(spark, [{}], table.schema))
    scanned_tables = capture_scanned_tables(
        spark, lambda: collect_table_stats(warehouse).collect()
    )
    assert sorted(scanned_tables) == [
        "dim_airlines",
        "dim_date",
        "fct_flights",
        "fct_flights",
    ]


def test_distinct_counts_include_null_and_deduplicate_keys_across_partitions(
    spark, warehouse
):
    codes = [
        ("AA", "Utopia"),
        ("AA", "Utopia"),
        ("AA", "Oz"),
        (None, "Oz"),
        (None, None),
    ]
    airline_rows = [{"iata_code": code, "country": country} for code, country in codes]
    warehouse.airlines.append(make_df(spark, airline_rows, warehouse.airlines.schema))
    for table in (warehouse.dates, warehouse.flights):
        table.append(make_df(spark, [{}, {}], table.schema))
    stats_df = collect_table_stats(warehouse)
    assert [dtype for _, dtype in stats_df.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert collect_rows(stats_df) == [
        ("dim_airlines", 5, 2, 3),
        ("dim_airports", 0, 0, 0),
        ("dim_date", 2, 1, 0),
        ("fct_flights", 2, 1, 1),
    ]
