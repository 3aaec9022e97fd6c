"""The airport dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.geo import position
from tarmac.functions.labels import is_valid_code, rank_by_order
from tarmac.functions.parsing import blank_to_null, float_piece, to_number
from tarmac.operators.dedup import keep_first
from tarmac.sources.schemas import column_names

AIRPORT_SCHEMA = (
    "iata_code string, name string, elevation int, gps_code string, iso_country string, "
    "iso_region string, municipality string, type string, longitude float, latitude float"
)

# Placeholders that the source uses for airports without an IATA code.
JUNK_AIRPORT_CODES = ("-", "0")

# Airport types in priority order, from the most to the least likely owner of a duplicate code.
AIRPORT_TYPES = (
    "large_airport",
    "medium_airport",
    "small_airport",
    "heliport",
    "seaplane_base",
    "closed",
)

_TIE_BREAKERS = (
    "name",
    "gps_code",
    "iso_region",
    "municipality",
    "iso_country",
    "type",
    "elevation",
    "longitude",
    "latitude",
)


def airport_dimension(
    register: DataFrame, unknown_type_first: bool = True, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate airports to one row per IATA code and optional ``per`` columns.

    Rows are ranked by type, then by the tie-breaker columns. Null or unknown types rank first,
    or last if ``unknown_type_first`` is false.
    """
    candidates = (
        register.filter(is_valid_code(F.col("iata_code"), JUNK_AIRPORT_CODES))
        .withColumns(
            {
                "elevation": to_number(F.col("elevation_ft")),
                "iso_country": blank_to_null(F.col("iso_country")),
                "longitude": float_piece(F.col("coordinates"), 0),
                "latitude": float_piece(F.col("coordinates"), 1),
            }
        )
        .select(*per, *column_names(AIRPORT_SCHEMA))
    )
    unknown_rank = 0 if unknown_type_first else len(AIRPORT_TYPES) + 1
    sort_cols = [
        rank_by_order(F.col("type"), AIRPORT_TYPES, unknown_rank),
        *_TIE_BREAKERS,
    ]
    return keep_first(candidates, [*per, "iata_code"], sort_cols)


def get_airport_coordinates(airports: DataFrame) -> DataFrame:
    """Return ``iata_code`` and ``place`` for airports with valid coordinates."""
    coordinates = position(F.col("longitude"), F.col("latitude"))
    return airports.select("iata_code", coordinates.alias("place")).filter(
        F.col("place").isNotNull()
    )
