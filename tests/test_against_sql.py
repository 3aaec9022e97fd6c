"""Compare each deterministic query with the reference SQL file of the same name in its package."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from operator import itemgetter

import pytest

from tarmac.network import journeys, structure
from tarmac.plans import (
    append,
    backfill,
    dimensions,
    history,
    publishing,
    quarantine,
    reconciliation,
    reload,
    repair,
    summary,
    upsert,
    wide,
)
from tarmac.quality import codes, deliveries, files, keys, values
from tarmac.reports import (
    advice,
    aircraft,
    airlines,
    airports,
    backlogs,
    causes,
    estimates,
    passengers,
    periods,
    routes,
    services,
)
from tests.support.compare import assert_matches_sql

LOADS = [
    publishing.publish_warehouse_releases,
    backfill.backfill_fact_details,
    repair.repair_flight_codes,
    history.airport_history,
    append.append_flight_batches,
    dimensions.extend_dim_date,
    dimensions.refresh_dim_airlines,
    history.airline_history,
    quarantine.quarantine_flights,
    reconciliation.reconcile_flight_batches,
    reload.reload_flight_days,
    summary.refresh_monthly_summary,
    upsert.upsert_flights,
    wide.publish_wide_flights,
    periods.quarter_daily_rates,
]

REPORTS = [
    aircraft.aircraft_rotation_delay,
    aircraft.diversion_rates,
    backlogs.departure_backlogs,
    advice.backtest_airline_advice,
    codes.airport_location_check,
    codes.dimension_drop_audit,
    codes.orphan_codes,
    deliveries.daily_volume_check,
    deliveries.delivery_lag,
    deliveries.flight_restatements,
    deliveries.reporting_gaps,
    files.audit_flight_files,
    keys.flight_key_duplicates,
    keys.flight_key_report,
    values.flight_rule_checks,
    values.raw_value_profile,
    airlines.airline_delay_trend,
    airlines.airline_monthly_ranking,
    airlines.rates_by_airline,
    airlines.rates_by_airline_as_of,
    airlines.route_adjusted_airline_delay,
    airlines.schedule_padding,
    airports.airport_delay_correlation,
    airports.airport_disruption_days,
    airports.airport_taxi_times,
    airports.departure_congestion,
    airports.nearby_alternative_airports,
    airports.rates_by_airport,
    airports.rolling_airport_rates,
    causes.cancellation_code_mix,
    causes.delay_reason_mix,
    causes.frequent_delay_patterns,
    estimates.frequent_delayed_routes,
    passengers.connection_reliability,
    passengers.rebooking_wait,
    periods.delay_by_weekday_hour,
    periods.performance_cube,
    periods.period_rollup,
    routes.active_airline_route_rates,
    routes.best_airline_per_route,
    routes.rates_by_country_pair,
    routes.rates_by_distance_band,
    routes.route_delay_percentiles,
    routes.worst_routes,
    services.chronically_late_flights,
    services.delay_streaks,
    services.knock_on_delay,
    services.timetable_periods,
    journeys.earliest_arrivals,
    structure.airline_network_components,
]

# Queries that use a fallback code path when a table is too large to broadcast.
WITH_LOOKUPS = [
    backfill.backfill_fact_details,
    quarantine.quarantine_flights,
    reload.reload_flight_days,
    wide.publish_wide_flights,
    deliveries.flight_restatements,
    files.audit_flight_files,
    keys.flight_key_duplicates,
    airports.nearby_alternative_airports,
    causes.cancellation_code_mix,
    passengers.rebooking_wait,
    journeys.earliest_arrivals,
]


def check(query, spark, archive):
    package = query.__module__.rpartition(".")[0]
    return assert_matches_sql(query(spark, archive), archive, package, query.__name__)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, as each uses only one core on data this small."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.obj is test_result
    ]
    archives = {
        case["data"]: request.getfixturevalue(case["data"]) for case in selected
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (query, data): pool.submit(check, query, spark, archives[data])
            for query, data in map(itemgetter("query", "data"), selected)
        }


@pytest.mark.parametrize(
    ("query", "data"),
    [
        *product(REPORTS, ["sample_archive"]),
        *product(LOADS + REPORTS, ["messy_archive", "empty_archive"]),
    ],
)
def test_result(comparisons, query, data):
    rows_compared = comparisons[query, data].result()
    assert rows_compared > 0 or data == "empty_archive"


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("query", WITH_LOOKUPS)
def test_with_tables_too_large_to_broadcast(spark, messy_archive, query):
    assert check(query, spark, messy_archive) > 0
