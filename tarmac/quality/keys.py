"""Data quality reports on the fact table's primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.model.flights import KEY_FIELDS, has_complete_key, raw_row_hash, with_key
from tarmac.model.views import read_archive_flights, get_session_for_flights
from tarmac.operators.keys import repeated_keys
from tarmac.operators.lookup import Lookup
from tarmac.sources.archive import read_raw


def key_report(flights: DataFrame) -> DataFrame:
    """Compute primary key check metrics per batch, plus a total row with a null ``batch_date``.

    The total also detects duplicate keys across batches, so it can fail when every batch passes.
    """
    key_counts = flights.groupBy("batch_date", "pk").agg(
        F.count("*").alias("rows"), F.count_if(~has_complete_key()).alias("incomplete")
    )
    metrics = [
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.count_distinct("pk").alias("distinct_keys"),
        F.zeroifnull(F.sum(F.when(F.col("pk").isNull(), F.col("rows")))).alias(
            "null_keys"
        ),
        F.zeroifnull(F.sum("incomplete")).alias("incomplete_keys"),
    ]
    per_batch = key_counts.groupBy("batch_date").agg(*metrics)
    report = per_batch.unionByName(key_counts.agg(*metrics), allowMissingColumns=True)
    return report.withColumn("passes", F.col("row_count") == F.col("distinct_keys"))


def flight_key_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report whether the primary key check passes for each batch and overall.

    Runs `key_report` on an archive's flights.
    """
    return key_report(
        read_archive_flights(get_session_for_flights(spark, archive), archive)
    )


def key_duplicates(delivered: DataFrame) -> DataFrame:
    """Find duplicate primary keys in the delivered rows and classify each by ``kind``.

    A ``collision`` means different key fields concatenate to the same key, such as airline Q7's
    flight 12 and airline Q's flight 712. A ``conflict`` is one flight with differing versions, and
    a ``repeat`` is an exact duplicate. The input is scanned twice, and no raw row text is shuffled.
    """
    flights = with_key(delivered)
    duplicate_keys = Lookup(repeated_keys(flights, "pk"), ["pk"])
    row_hashes = flights.select(
        "pk", *KEY_FIELDS, "batch_date", raw_row_hash().alias("text")
    )
    duplicate_counts = (
        duplicate_keys.join(row_hashes, "left_semi", duplicate_keys.table)
        .groupBy(*row_hashes.columns)
        .count()
    )
    version_count = F.count_distinct("text")
    duplicate_type = (
        F.when(F.count_distinct(F.struct(*KEY_FIELDS)) > 1, "collision")
        .when(version_count > 1, "conflict")
        .otherwise("repeat")
    )
    return duplicate_counts.groupBy("pk").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("batch_date").alias("batches"),
        version_count.alias("versions"),
        duplicate_type.alias("kind"),
    )


def flight_key_duplicates(spark: SparkSession, archive: str) -> DataFrame:
    """Classify each duplicate key as an exact duplicate, a conflict or a collision.

    Runs `key_duplicates` on an archive's flights.
    """
    return key_duplicates(read_raw(spark, archive, "raw_flights"))


def key_preview(flights: DataFrame, count: int = 20) -> DataFrame:
    """Preview the key, date and scheduled time of ``count`` arbitrary flights before loading."""
    return flights.select("pk", "dt", "crs_departure_time").limit(count)


def preview_flight_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Return a preview of the flight keys.

    Runs `key_preview` on an archive's flights.
    """
    return key_preview(read_archive_flights(spark, archive))
