"""The flight details feed, which provides each flight's tail number and diversion status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import blank_to_null, to_number
from tarmac.model.flights import KEY_FIELDS, with_key
from tarmac.operators.lookup import Lookup
from tarmac.operators.projection import select_without_inlining

# Fields of the detail struct, in order of precedence for deduplication.
DETAIL_FIELDS = ("detail_batch_date", "tail_number", "diverted_number")


def parse_details(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse the ``feed`` into key fields and a ``detail`` struct, passing ``extra_cols`` through."""
    values = (
        F.col("batch_date"),
        blank_to_null(F.col("tail_num")),
        to_number(F.col("diverted")),
    )
    detail = F.struct(
        *(value.alias(name) for name, value in zip(DETAIL_FIELDS, values))
    )
    return select_without_inlining(
        with_key(feed), *extra_cols, *KEY_FIELDS, detail=detail
    )


def deduplicate_details(feed: DataFrame, size: int | None = None) -> Lookup:
    """Build a lookup of the maximum ``detail`` struct for each flight key in the ``feed``.

    If the output of `parse_details` is already materialized, pass it as ``feed`` along with its
    ``size`` (see `Lookup`) to avoid parsing and materializing it again.
    """
    parsed_df = parse_details(feed) if size is None else feed
    by_flight = parsed_df.dropna(subset=KEY_FIELDS).groupBy(*KEY_FIELDS)
    return Lookup(by_flight.agg(F.max("detail").alias("detail")), KEY_FIELDS, size)


def with_details(flights: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``tail_number`` and ``is_diverted`` to ``flights``, null where the feed has no data."""
    return join_details(flights, deduplicate_details(feed))


def join_details(
    flights: DataFrame, details: Lookup, counts: DataFrame | None = None
) -> DataFrame:
    """Like `with_details`, but take the result of `deduplicate_details`.

    ``counts`` is passed to `Lookup.join`.
    """
    joined_df = details.join(flights, counts=counts)
    is_diverted = (F.col("detail.diverted_number") == 1).alias("is_diverted")
    return joined_df.select(*flights.columns, "detail.tail_number", is_diverted)
