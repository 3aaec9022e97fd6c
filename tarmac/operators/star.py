"""Star-schema joins from flights or flight aggregates to the airline and airport dimensions.

Reports aggregate before joining, which removes the skew from hub airports and lets Spark choose
the join strategy from runtime statistics. Only `join_dimension_to_flights` joins unaggregated
flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.lookup import Lookup


def join_dimension(
    agg_df: DataFrame, dimension: DataFrame, join_key: str, **attributes: str
) -> DataFrame:
    """Add ``new_name="dimension column"`` attributes by ``join_key``; null if there is no match."""
    return agg_df.join(
        _alias_dimension(dimension, join_key, attributes), join_key, "left"
    )


def join_dimension_to_flights(
    flights: DataFrame, dimension: DataFrame, join_key: str, **attributes: str
) -> DataFrame:
    """Like `join_dimension`, but for unaggregated rows where the join key may be heavily skewed."""
    return Lookup(_alias_dimension(dimension, join_key, attributes), [join_key]).join(
        flights
    )


def filter_by_dimension(
    agg_df: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Keep the rows whose ``join_key`` is in ``dimension``, which the caller has filtered."""
    return agg_df.join(_alias_dimension(dimension, join_key, {}), join_key, "left_semi")


def _alias_dimension(
    dimension: DataFrame, join_key: str, attributes: dict[str, str]
) -> DataFrame:
    aliased = [F.col(column).alias(name) for name, column in attributes.items()]
    return dimension.select(F.col("iata_code").alias(join_key), *aliased)
