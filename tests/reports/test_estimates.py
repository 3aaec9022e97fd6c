import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.functions.periods import month_start
from tarmac.model.flights import ROUTE_COLUMNS, is_flight_cancelled
from tarmac.model.views import read_archive_flights
from tarmac.quality.keys import preview_flight_keys
from tarmac.reports import estimates
from tests.support.compare import collect_rows

on_all_archives = pytest.mark.parametrize(
    "archive", ["sample", "messy", "empty"], indirect=True
)


@on_all_archives
def test_approx_distinct_services_are_within_tolerance_at_each_rollup_level(
    spark, archive
):
    flights_df = read_archive_flights(spark, archive).select(
        "dt", "airline_iata_code", "flight_number", *ROUTE_COLUMNS
    )
    services_by_period = defaultdict(list)
    for day, *service in flights_df.dropna().collect():
        year, month = day.year, day.month
        for period in (
            ("month", year, month),
            ("year", year, None),
            ("total", None, None),
        ):
            services_by_period[period].append(tuple(service))

    actual = estimates.approx_distinct_services(spark, archive).collect()
    assert {row[:3]: row[3:] for row in actual} == {
        period: (len(services), pytest.approx(len(set(services)), rel=0.05))
        for period, services in services_by_period.items()
    }


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    flights_df = spark.range(400_000).selectExpr(
        "make_date(2016, 1 + id div 200000, 1) AS dt",
        "'AA' AS airline_iata_code",
        "id % 300000 AS flight_number",
        *[f"'AAA' AS {column}" for column in ROUTE_COLUMNS],
    )
    sketches_df = estimates.build_service_sketches(flights_df)
    assert all(len(row.sketch) < 2**18 for row in sketches_df.collect())
    total = estimates.distinct_services(sketches_df).filter("level = 'total'").first()
    assert total.services == pytest.approx(300_000, rel=0.03)


@on_all_archives
def test_approx_quantiles_are_observed_delays_within_rank_tolerance(spark, archive):
    operated_df = (
        read_archive_flights(spark, archive)
        .filter(~is_flight_cancelled())
        .dropna(subset=["dt", "delay_time"])
    )
    groups = defaultdict(list)
    for row in collect_rows(
        operated_df, "airline_iata_code", month_start(F.col("dt")), "delay_time"
    ):
        groups[row[:2]].append(row[2])

    actual = estimates.approx_delay_quantiles(spark, archive).collect()
    assert {row[:2]: row.flights for row in actual} == {
        key: len(groups[key]) for key in groups
    }
    for row in actual:
        delays = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            lower_rank = bisect_left(delays, estimate)
            upper_rank = bisect_right(delays, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * len(delays) + 1
            assert upper_rank >= (quantile - 0.005) * len(delays) - 1


@on_all_archives
def test_stratified_sample_covers_all_strata_and_is_representative(spark, archive):
    month = month_start(F.col("dt"))
    flights_df = read_archive_flights(spark, archive)
    population = collect_rows(
        flights_df, "airline_iata_code", month, "pk", *ROUTE_COLUMNS, "delay_time"
    )
    sample = estimates.stratified_flight_sample(spark, archive).collect()

    stratum_sizes = Counter(row[:2] for row in population)
    assert Counter(row[:2] for row in sample) == {
        key: math.ceil(stratum_sizes[key] / 50) for key in stratum_sizes
    }
    assert Counter(row[:-1] for row in sample) <= Counter(population)
    estimate = sum(row.weight for row in sample if (row.delay_time or 0) > 0)
    error = abs(estimate - flights_df.filter("is_delayed").count())
    assert error * math.sqrt(len(sample)) <= 3 * len(population)


@on_all_archives
def test_key_preview_returns_up_to_twenty_flights(spark, archive):
    all_rows = collect_rows(
        read_archive_flights(spark, archive), "pk", "dt", "crs_departure_time"
    )
    preview_rows = collect_rows(preview_flight_keys(spark, archive))
    assert len(preview_rows) == min(20, len(all_rows))
    assert Counter(preview_rows) <= Counter(all_rows)
