"""Registries of the reports, streams and models that the CLI exposes by name."""

from __future__ import annotations

from tarmac.learning import attribution, clusters, forecast, predictors
from tarmac.network import itineraries, journeys, structure, time_zones
from tarmac.plans import reconciliation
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
from tarmac.streaming import daily, disruptions, facts, track_record

# `Inputs.call` injects each report's input tables by parameter name.
REPORTS = {
    # Source files
    "audit_flight_files": files.audit_delivery,
    "raw_value_profile": values.value_profile,
    "flight_key_duplicates": keys.key_duplicates,
    "dimension_drop_audit": codes.dropped_dimension_rows,
    "flight_restatements": deliveries.restatements,
    # Flight data quality
    "preview_flight_keys": keys.key_preview,
    "flight_key_report": keys.key_report,
    "flight_rule_checks": values.rule_checks,
    "orphan_codes": codes.unlisted_codes,
    "airport_location_check": codes.location_checks,
    "reporting_gaps": deliveries.missing_days,
    "daily_volume_check": deliveries.daily_volumes,
    "delivery_lag": deliveries.reporting_lags,
    "reconcile_flight_batches": reconciliation.reconcile,
    # Airlines
    "rates_by_airline": airlines.airline_rates,
    "rates_by_airline_as_of": airlines.code_holder_counts,
    "airline_monthly_ranking": airlines.monthly_ranking,
    "route_adjusted_airline_delay": airlines.route_adjusted_delay,
    "schedule_padding": airlines.padding,
    "airline_delay_trend": airlines.delay_trend,
    # Airports
    "rates_by_airport": airports.airport_rates,
    "rolling_airport_rates": airports.rolling_rates,
    "airport_disruption_days": airports.disruption_days,
    "airport_delay_correlation": airports.delay_correlation,
    "airport_taxi_times": airports.taxi_times,
    "departure_congestion": airports.congestion,
    "departure_backlogs": backlogs.backlogs,
    "nearby_alternative_airports": airports.alternative_airports,
    # Routes
    "rates_by_country_pair": routes.country_pair_rates,
    "rates_by_distance_band": routes.distance_band_rates,
    "active_airline_route_rates": routes.major_route_rates,
    "worst_routes": routes.most_delayed_routes,
    "route_delay_percentiles": routes.delay_percentiles,
    "best_airline_per_route": routes.best_airlines,
    "backtest_airline_advice": advice.advice_outcomes,
    # Reports that require the flight details feed
    "aircraft_rotation_delay": aircraft.rotation_delays,
    "diversion_rates": aircraft.diversions,
    # Periods and causes
    "period_rollup": periods.calendar_rollup,
    "quarter_daily_rates": periods.quarter_rates,
    "delay_by_weekday_hour": periods.weekday_hour_rates,
    "performance_cube": periods.dashboard_cube,
    "delay_reason_mix": causes.reason_mix,
    "cancellation_code_mix": causes.cancellation_mix,
    "frequent_delay_patterns": causes.delay_patterns,
    # Services and passengers
    "chronically_late_flights": services.chronic_delays,
    "delay_streaks": services.bad_streaks,
    "timetable_periods": services.timetable,
    "knock_on_delay": services.turn_delays,
    "connection_reliability": passengers.connection_outcomes,
    "rebooking_wait": passengers.replacement_flights,
    # Approximate aggregates and sampling
    "approx_distinct_services": estimates.distinct_services,
    "approx_delay_quantiles": estimates.delay_quantiles,
    "frequent_delayed_routes": estimates.heavy_delay_routes,
    "stratified_flight_sample": estimates.flight_sample,
    # Route network
    "airport_pagerank": structure.airport_importance,
    "airline_network_components": structure.airline_networks,
    "fewest_legs": journeys.leg_counts,
    "most_reliable_paths": journeys.reliable_paths,
    "earliest_arrivals": journeys.first_arrivals,
    "itinerary_recommendations": itineraries.recommend_itineraries,
    "airport_clock_offsets": time_zones.clock_offsets,
    # Models fitted at report time
    "delay_effects": attribution.factor_effects,
    "cluster_airports": clusters.airport_types,
    "forecast_airport_delays": forecast.delay_forecast,
    # Views over streaming output tables
    "airport_alerts": disruptions.airport_alerts,
    "cancellation_waves": disruptions.cancellation_waves,
}

STREAMS = {
    "facts": facts.start_fact_load,
    "distinct_flights": facts.start_distinct_load,
    "daily_airline_rates": daily.start_daily_airline_rates,
    "closed_days": daily.start_closed_days,
    "airport_alerts": disruptions.start_airport_alerts,
    "cancellation_waves": disruptions.start_cancellation_waves,
    "track_records": track_record.start_track_records,
}

MODELS = {
    "departure_delay": predictors.DepartureDelayPredictor,
    "cancellation": predictors.CancellationPredictor,
    "arrival_delay": predictors.ArrivalDelayPredictor,
    "delay_reason": predictors.DelayReasonPredictor,
}
