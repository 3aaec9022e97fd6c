"""The airline dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.labels import is_valid_code
from tarmac.functions.parsing import blank_to_null
from tarmac.operators.dedup import keep_first
from tarmac.sources.schemas import AIRLINE_COLUMNS

AIRLINE_SCHEMA = (
    "iata_code string, icao_code string, name string, callsign string, country string, "
    "active boolean"
)
AIRLINE_ATTRIBUTES = ("icao_code", "name", "callsign", "country", "active")

# Placeholders that the source uses for airlines without an IATA code.
JUNK_AIRLINE_CODES = ("&T", "++", "-+", "--", "..", "-")


def airline_dimension(listed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate airlines to one row per IATA code and optional ``per`` columns.

    Codes are reassigned when airlines close, so active airlines rank first, then inactive ones,
    then those of unknown status. Ties are broken by the smallest id, compared as a string.
    """
    candidates = (
        listed.withColumns(
            {name: blank_to_null(F.col(name)) for name in AIRLINE_COLUMNS}
        )
        .withColumnsRenamed({"iata": "iata_code", "icao": "icao_code"})
        .filter(is_valid_code(F.col("iata_code"), JUNK_AIRLINE_CODES))
        .withColumn("active", F.col("active") == "Y")
    )
    status_rank = F.when(F.col("active"), 0).when(~F.col("active"), 1).otherwise(2)
    sort_cols = [status_rank, "airline_id", "name", "icao_code", "callsign", "country"]
    keys = [*per, "iata_code"]
    return keep_first(candidates, keys, sort_cols).select(*keys, *AIRLINE_ATTRIBUTES)
