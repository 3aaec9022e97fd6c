"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tarmac.model.dates import build_date_dimension
from tarmac.model.views import read_archive_flights
from tarmac.plans.quarantine import load_sound_flights
from tarmac.quality import codes, deliveries, keys, values
from tarmac.reports import airlines, airports, passengers, periods, routes, services
from tests.support.compare import final_plan
from tests.support.rows import make_facts_df, flight, make_raw_df

# The JVM interprets methods above this bytecode size (in bytes) instead of JIT-compiling them.
JIT_LIMIT = 8000


def test_fact_casting_codegen_stays_below_jit_limit(spark, messy_archive, capsys):
    read_archive_flights(spark, messy_archive).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < JIT_LIMIT


def test_report_prunes_unused_columns(spark, messy_archive):
    plan = final_plan(airlines.rates_by_airline(spark, messy_archive))
    assert (
        "ReadSchema: struct<op_carrier:string,dep_delay:string,cancelled:string>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        codes.orphan_codes,
        values.flight_rule_checks,
        airlines.rates_by_airline_as_of,
        airports.rates_by_airport,
        airports.departure_congestion,
        passengers.connection_reliability,
        periods.performance_cube,
        routes.rates_by_country_pair,
        services.knock_on_delay,
    ],
)
def test_scans_flights_once_without_python_udfs_or_nested_loop_joins(
    spark, messy_archive, query
):
    plan = final_plan(query(spark, messy_archive))
    assert len(re.findall(r"FileScan parquet \[[^]]*(op_carrier|origin)#", plan)) == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "job", [load_sound_flights, lambda _, df: keys.key_duplicates(df).collect()]
)
def test_duplicate_key_jobs_scan_source_twice(spark, warehouse, job):
    rows = [flight(number) for number in range(20)] + [flight(0)] * 10
    raw_df = make_raw_df(spark, rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(warehouse, raw_df.mapInArrow(count_rows, raw_df.schema))
    assert rows_read.value == 2 * len(rows)


def test_restatements_scan_only_redelivered_partitions(spark, warehouse):
    warehouse.flights.append(
        make_facts_df(spark, [flight(day="2016-01-01"), flight(day="2016-01-02")])
    )
    changes_df = deliveries.restatements(
        warehouse.flights.read(), make_facts_df(spark, [flight(2)])
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*dt#\d+ = 2016-01-01", final_plan(changes_df)
    )


def test_date_dimension_filter_prunes_fact_partitions(spark, warehouse):
    days = ["2016-03-31", "2016-04-01", "2016-04-02", None]
    warehouse.flights.append(make_facts_df(spark, [flight(day=day) for day in days]))
    warehouse.dates.replace(build_date_dimension(warehouse.flight_days()))
    (input_file,) = periods.daily_rates(warehouse, F.col("quarter") == 1).inputFiles()
    assert "dt=2016-03-31" in input_file
