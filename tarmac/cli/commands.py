"""CLI command handlers. Each returns True on success, and its docstring is its help text."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame

from tarmac.cli.catalog import MODELS, REPORTS, STREAMS
from tarmac.cli.inputs import Inputs, UsageError
from tarmac.learning.explanations import explain_delay_risk
from tarmac.learning.predictors import DepartureDelayPredictor
from tarmac.model.editions import AIRPORTS
from tarmac.model.flights import to_facts
from tarmac.plans.backfill import apply_details
from tarmac.plans.compaction import compact_days
from tarmac.plans.dimensions import extend_date_dimension, refresh_airlines
from tarmac.plans.file_load import load_new_files
from tarmac.plans.history import merge_edition
from tarmac.plans.load import load_airlines, load_airports, load_flights, load_warehouse
from tarmac.plans.nightly import build_nightly_report, run_nightly_load
from tarmac.plans.publishing import publish_nightly_release
from tarmac.plans.quarantine import load_sound_flights
from tarmac.plans.reload import reload_days
from tarmac.plans.repair import repair_codes
from tarmac.plans.setup import run_setup_checks, validate_setup
from tarmac.plans.summary import build_summary, refresh_summary
from tarmac.plans.upsert import merge_flights
from tarmac.plans.wide import write_wide_table
from tarmac.reports.estimates import service_sketch_table, build_service_sketches
from tarmac.storage.releases import ReleaseStore
from tarmac.streaming.landing import landed_csv, landed_parquet
from tarmac.streaming.runner import StreamRunner


def check(inputs: Inputs, options: Namespace) -> bool:
    """Check that the source, warehouse and checkpoint directory are accessible."""
    results = run_setup_checks(
        inputs.delivery, inputs.warehouse, bool(options.credentials)
    )
    for result in results:
        print(f"{result.subject}, {result.check}: {result.problem or 'ok'}")
    return all(result.passes for result in results)


def load(inputs: Inputs, options: Namespace) -> bool:
    """Load all three sources into the four tables of the star schema."""
    validate_setup(inputs.delivery, inputs.warehouse, bool(options.credentials))
    return not load_warehouse(
        inputs.delivery, inputs.warehouse, inputs.run_date
    ).refused


def airlines(inputs: Inputs, options: Namespace) -> bool:
    """Overwrite dim_airlines with the source airline data."""
    load_airlines(inputs.delivery, inputs.warehouse)
    return True


def airports(inputs: Inputs, options: Namespace) -> bool:
    """Overwrite dim_airports with the source airport data."""
    load_airports(inputs.delivery, inputs.warehouse)
    return True


def flights(inputs: Inputs, options: Namespace) -> bool:
    """Update dim_date and append new flight batches that pass key validation."""
    return not load_flights(inputs.delivery, inputs.warehouse, inputs.run_date).refused


def nightly(inputs: Inputs, options: Namespace) -> bool:
    """Run the three loads independently, with all flights as one batch, and retry failures."""
    retry_delay = timedelta(seconds=options.pause_seconds)
    results = run_nightly_load(
        inputs.delivery, inputs.warehouse, inputs.run_date, options.retries, retry_delay
    )
    build_nightly_report(inputs.warehouse, results).show()
    return all(result.error is None for result in results.values())


def reload(inputs: Inputs, options: Namespace) -> bool:
    """Overwrite only the date partitions present in the source data."""
    check_result = reload_days(inputs.warehouse, to_facts(inputs.delivered))
    extend_date_dimension(inputs.warehouse, check_result.days)
    return not check_result.refused


def merge(inputs: Inputs, options: Namespace) -> bool:
    """Upsert source flights into the fact table, keeping the latest version of each key."""
    merge_flights(inputs.warehouse, inputs.delivered, load=inputs.run_date.isoformat())
    extend_date_dimension(inputs.warehouse, to_facts(inputs.delivered))
    return True


def quarantine(inputs: Inputs, options: Namespace) -> bool:
    """Overwrite the entire fact table with the valid source rows and quarantine the rest."""
    load_sound_flights(inputs.warehouse, inputs.delivered)
    extend_date_dimension(inputs.warehouse, to_facts(inputs.delivered))
    return True


def files(inputs: Inputs, options: Namespace) -> bool:
    """Append each new flight file in a directory once, skipping duplicate and invalid files."""
    rejections = load_new_files(inputs.warehouse, options.landing)
    extend_date_dimension(inputs.warehouse, inputs.warehouse.flight_days())
    return not rejections


def details(inputs: Inputs, options: Namespace) -> bool:
    """Backfill stored flights with tail numbers and diversions from the details feed."""
    apply_details(inputs.warehouse, inputs.delivery.details(inputs.run_date))
    return True


def repair(inputs: Inputs, options: Namespace) -> bool:
    """Normalize padded and lowercase codes in the stored flights and log each change."""
    repair_codes(inputs.warehouse, inputs.airlines, inputs.airports)
    return True


def release(inputs: Inputs, options: Namespace) -> bool:
    """Publish the source data as the run date's release; without --source, roll back to it."""
    release_store = ReleaseStore(inputs.warehouse)
    if inputs.delivery_root:
        snapshots = [inputs.delivery.airlines()], [inputs.delivery.airports()]
        result = publish_nightly_release(
            release_store, inputs.run_date, to_facts(inputs.delivered), *snapshots
        )
        return result.batch_accepted
    if not (target_release := release_store.by_night().get(inputs.run_date)):
        raise UsageError(f"there is no release of {inputs.run_date}")
    release_store.make_current(target_release)
    return True


def register(inputs: Inputs, options: Namespace) -> bool:
    """Load the airport snapshot and merge it into the history, effective from the run date."""
    load_airports(inputs.delivery, inputs.warehouse)
    merge_edition(
        inputs.warehouse, inputs.delivery.airports(), inputs.run_date, AIRPORTS
    )
    return True


def edition(inputs: Inputs, options: Namespace) -> bool:
    """Load the airline snapshot and merge it into the history, effective from the run date."""
    snapshot_df = inputs.delivery.airlines()
    merge_edition(inputs.warehouse, snapshot_df, inputs.run_date)
    refresh_airlines(inputs.warehouse, snapshot_df).groupBy("change").count().show()
    return True


def compact(inputs: Inputs, options: Namespace) -> bool:
    """Compact date partitions that have more files than their size requires."""
    # The extended view includes every column written by any load, so compaction drops none.
    table = inputs.warehouse.extended_flights
    compact_days(
        table, [day for day in table.stored_days() if day], options.file_mb * 2**20
    )
    return True


def summary(inputs: Inputs, options: Namespace) -> bool:
    """Build the monthly airline summary; with --source, refresh it for the incoming dates."""
    if inputs.delivery_root:
        refresh_summary(inputs.warehouse, to_facts(inputs.delivered))
    else:
        build_summary(inputs.warehouse, inputs.flights)
    return True


def publish(inputs: Inputs, options: Namespace) -> bool:
    """Rebuild the wide table and the service sketches from the star schema."""
    write_wide_table(inputs.warehouse, inputs.flights, inputs.airlines, inputs.airports)
    service_sketch_table(inputs.warehouse).replace(
        build_service_sketches(inputs.flights)
    )
    return True


def stream(inputs: Inputs, options: Namespace) -> bool:
    """Update a table by streaming flight files from a landing directory."""
    read_stream = {"csv": landed_csv, "parquet": landed_parquet}[options.format]
    runner = StreamRunner(inputs.warehouse, options.every)
    STREAMS[options.name](runner, read_stream(inputs.spark, options.landing))
    runner.wait()
    return True


def report(inputs: Inputs, options: Namespace) -> bool:
    """Run a report on the warehouse or directly on the source files."""
    return _write_result(inputs.call(REPORTS[options.name], dict(options.set)), options)


def sql(inputs: Inputs, options: Namespace) -> bool:
    """Run Spark SQL over fct_flights, dim_airlines, dim_airports and dim_date."""
    inputs.warehouse.create_views()
    return _write_result(inputs.spark.sql(options.query), options)


def train(inputs: Inputs, options: Namespace) -> bool:
    """Train a model on the stored flights and save it."""
    MODELS[options.name](options.model).train(inputs.flights)
    return True


def predict(inputs: Inputs, options: Namespace) -> bool:
    """Score warehouse or source flights with a saved model."""
    return _write_result(
        MODELS[options.name](options.model).predict(inputs.flights), options
    )


def explain(inputs: Inputs, options: Namespace) -> bool:
    """Break down each flight's risk by contributing factor using a saved departure_delay model."""
    flights_df = inputs.flights
    return _write_result(
        explain_delay_risk(
            DepartureDelayPredictor(options.model), flights_df, flights_df
        ),
        options,
    )


def _write_result(result_df: DataFrame, options: Namespace) -> bool:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)
    return True
