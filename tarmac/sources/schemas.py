"""Column definitions for the three source datasets. All raw values are strings."""

from __future__ import annotations

from collections.abc import Iterable

# Flight CSV columns in their expected order. The source headers are uppercase.
FLIGHT_COLUMNS = (
    "fl_date",
    "op_carrier",
    "op_carrier_fl_num",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "wheels_off",
    "wheels_on",
    "crs_arr_time",
    "arr_time",
    "cancelled",
    "cancellation_code",
    "crs_elapsed_time",
    "actual_elapsed_time",
    "air_time",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
)
FLIGHT_CODE_COLUMNS = ("op_carrier", "origin", "dest", "cancellation_code")
FLIGHT_NUMBER_COLUMNS = tuple(
    name for name in FLIGHT_COLUMNS if name not in ("fl_date", *FLIGHT_CODE_COLUMNS)
)

# Flight details feed columns: the flight's key fields, tail number and diversion flag.
DETAIL_COLUMNS = (
    "fl_date",
    "op_carrier",
    "op_carrier_fl_num",
    "crs_dep_time",
    "tail_num",
    "diverted",
)

# Airline CSV columns. The first appears as "Airline ID" in the source header.
AIRLINE_COLUMNS = (
    "airline_id",
    "name",
    "iata",
    "icao",
    "callsign",
    "country",
    "active",
)

# Field names of the airport JSON records.
AIRPORT_COLUMNS = (
    "iata_code",
    "name",
    "type",
    "elevation_ft",
    "gps_code",
    "iso_country",
    "iso_region",
    "municipality",
    "coordinates",
)


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that types every column as a string."""
    return ", ".join(f"{name} string" for name in columns)


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema such as ``"a int, b string"``."""
    return tuple(field.split()[0] for field in schema.split(","))
