"""The flight fact table and row-level expressions derived from it."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clock import (
    parse_minute_of_day,
    clock_text,
    to_epoch_minutes,
    nearest_epoch_minute,
)
from tarmac.functions.labels import composite_key, argmax_label
from tarmac.functions.parsing import blank_to_null, is_positive, to_date, to_number
from tarmac.sources.schemas import (
    FLIGHT_CODE_COLUMNS,
    FLIGHT_COLUMNS,
    FLIGHT_NUMBER_COLUMNS,
    column_names,
)

FACT_SCHEMA = (
    "pk string, dt date, airline_iata_code string, flight_number int, origin_airport string, "
    "destination_airport string, crs_departure_time string, departure_time string, "
    "crs_arrival_time string, arrival_time string, wheels_off_time string, "
    "wheels_on_time string, air_time int, crs_elapsed_time int, actual_elapsed_time int, "
    "delay_time int, is_delayed boolean, delay_is_carrier boolean, main_delay_reason string, "
    "is_cancelled boolean, cancellation_code string"
)
FACT_COLUMNS = column_names(FACT_SCHEMA)

# The fields that make up pk, in concatenation order.
KEY_FIELDS = ("dt", "crs_departure_time", "airline_iata_code", "flight_number")

ORIGIN = "origin_airport"
DESTINATION = "destination_airport"
ROUTE_COLUMNS = (ORIGIN, DESTINATION)

# Delay reasons in tie-break order; each has a source column <reason>_delay.
DELAY_REASONS = ("carrier", "weather", "nas", "security")

# Maps each time-of-day fact column to its source column.
TIME_SOURCE_COLUMNS = {
    "crs_departure_time": "crs_dep_time",
    "departure_time": "dep_time",
    "crs_arrival_time": "crs_arr_time",
    "arrival_time": "arr_time",
    "wheels_off_time": "wheels_off",
    "wheels_on_time": "wheels_on",
}


def to_facts(delivered: DataFrame) -> DataFrame:
    """Convert each raw row, batch or streaming, to a fact row without dropping or rejecting any.

    Columns other than the source CSV columns, such as ``batch_date``, pass through. A query
    that uses only some fact columns reads and parses only the source columns they depend on.
    """
    extra_cols = [name for name in delivered.columns if name not in FLIGHT_COLUMNS]
    return delivered.select(*_fact_columns().values(), *extra_cols)


def facts_by_day(delivered: DataFrame) -> DataFrame:
    """Return `to_facts` rows rebalanced by date: one task for a small day, many for a large one.

    Values are shuffled in numeric form. The key and time strings are formatted after the shuffle,
    even if the input comes from `with_key`.
    """
    extra_cols = [
        name
        for name in delivered.columns
        if name not in (*FLIGHT_COLUMNS, *FACT_COLUMNS)
    ]
    parsed_df = delivered.select(
        *[value.alias(name) for name, value in _parse_source_columns().items()],
        *extra_cols,
    )
    rebalanced_df = parsed_df.hint("rebalance", "dt")
    if not rebalanced_df.isStreaming:
        # Sort here so the writer does not sort the wider fact rows. Not supported in streaming.
        rebalanced_df = rebalanced_df.sortWithinPartitions("dt")
    return rebalanced_df.select(
        *_derive_fact_columns(
            {name: F.col(name) for name in _parse_source_columns()}
        ).values(),
        *extra_cols,
    )


def with_key(delivered: DataFrame) -> DataFrame:
    """Add ``pk`` and the typed key fields to raw rows, leaving the source columns as strings."""
    return delivered.select(
        "*", *[_fact_columns()[name] for name in ("pk", *KEY_FIELDS)]
    )


@cache
def _fact_columns() -> dict[str, Column]:
    """Return the fact column expressions as a single projection.

    Spark then parses each value once, in its own small generated method. With chained projections,
    codegen puts all parsing in one method, which is too large for the JVM to compile.
    """
    return _derive_fact_columns(_parse_source_columns())


@cache
def _parse_source_columns() -> dict[str, Column]:
    """Return expressions that parse raw rows into typed fact inputs, with times of day as hhmm."""
    numbers = {name: to_number(F.col(name)) for name in FLIGHT_NUMBER_COLUMNS}
    codes = {name: blank_to_null(F.col(name)) for name in FLIGHT_CODE_COLUMNS}
    return {
        "dt": to_date(F.col("fl_date")),
        "airline_iata_code": codes["op_carrier"],
        "flight_number": numbers["op_carrier_fl_num"],
        "origin_airport": codes["origin"],
        "destination_airport": codes["dest"],
        **{name: numbers[source] for name, source in TIME_SOURCE_COLUMNS.items()},
        **{
            name: numbers[name]
            for name in ("air_time", "crs_elapsed_time", "actual_elapsed_time")
        },
        "delay_time": numbers["dep_delay"],
        "delay_is_carrier": is_positive(numbers["carrier_delay"]),
        "main_delay_reason": argmax_label(
            {name: numbers[f"{name}_delay"] for name in DELAY_REASONS}
        ),
        "is_cancelled": numbers["cancelled"] == 1,
        "cancellation_code": codes["cancellation_code"],
    }


def _derive_fact_columns(parsed_cols: dict[str, Column]) -> dict[str, Column]:
    fact_cols = parsed_cols | {
        name: clock_text(parsed_cols[name]) for name in TIME_SOURCE_COLUMNS
    }
    fact_cols["is_delayed"] = is_positive(fact_cols["delay_time"])
    fact_cols["pk"] = composite_key([fact_cols[name] for name in KEY_FIELDS])
    return {name: fact_cols[name].alias(name) for name in FACT_COLUMNS}


def raw_row_text() -> Column:
    """Combine a raw row's CSV columns into one array, equal only for exact duplicates."""
    return F.array(*[blank_to_null(F.col(name)) for name in FLIGHT_COLUMNS])


def raw_row_hash() -> Column:
    """Return a 64-bit hash of `raw_row_text`, sufficient to distinguish versions of one flight."""
    return F.xxhash64(*[F.ifnull(F.col(name), F.lit("")) for name in FLIGHT_COLUMNS])


def has_parsable_key() -> Column:
    """Evaluate the equivalent of `has_complete_key` on raw rows, parsing only the key columns."""
    key_cols = [
        to_date(F.col("fl_date")),
        to_number(F.col("crs_dep_time")),
        blank_to_null(F.col("op_carrier")),
        to_number(F.col("op_carrier_fl_num")),
    ]
    return F.least(*[column.isNotNull() for column in key_cols])


def has_complete_key() -> Column:
    """Return whether all key fields are non-null."""
    return F.least(*[F.col(name).isNotNull() for name in KEY_FIELDS])


def is_flight_cancelled() -> Column:
    """Return whether the flight was cancelled; a null status counts as operated."""
    return F.col("is_cancelled").eqNullSafe(True)


def is_flight_disrupted(min_delay: int = 60) -> Column:
    """Return whether the flight was cancelled or departed at least ``min_delay`` minutes late."""
    return is_flight_cancelled() | (F.col("delay_time") >= min_delay).eqNullSafe(True)


def lag_days() -> Column:
    """Return the number of days from the flight date to its batch date; normally 1."""
    return F.datediff("batch_date", "dt")


def is_late_arriving_row() -> Column:
    """Return whether the row arrived more than one day after its flight date; false if undated."""
    return (lag_days() > 1).eqNullSafe(True)


def arrival_delay() -> Column:
    """Return the arrival delay in minutes: the departure delay plus the en-route delay."""
    en_route_delay = F.col("actual_elapsed_time").cast("long") - F.col(
        "crs_elapsed_time"
    )
    return en_route_delay + F.col("delay_time")


def scheduled_departure_hour() -> Column:
    """Return the scheduled departure hour, 0 to 23; ``24:00`` is hour 0."""
    return (F.floor(parse_minute_of_day(F.col("crs_departure_time")) / 60) % 24).cast(
        "int"
    )


def scheduled_departure() -> Column:
    """Return the scheduled departure as epoch minutes in the origin's local time."""
    return to_epoch_minutes(
        F.col("dt"), parse_minute_of_day(F.col("crs_departure_time"))
    )


def scheduled_arrival() -> Column:
    """Return the scheduled arrival as epoch minutes in the destination's local time.

    The source has neither arrival dates nor time zones, so this picks the occurrence of the
    scheduled arrival time nearest to the scheduled departure plus the scheduled duration.
    """
    estimate = scheduled_departure() + F.col("crs_elapsed_time")
    return nearest_epoch_minute(
        estimate, parse_minute_of_day(F.col("crs_arrival_time"))
    )
