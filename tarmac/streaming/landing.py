"""Streaming sources for flight files in a landing folder: string columns plus ``batch_date``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.archive import BATCHED_FLIGHT_SCHEMA
from tarmac.sources.delivery import CSV_DIALECT
from tarmac.sources.schemas import FLIGHT_COLUMNS, text_schema


def landed_parquet(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream raw flights from Parquet, with reader ``options`` such as ``maxBytesPerTrigger``."""
    reader = spark.readStream.schema(BATCHED_FLIGHT_SCHEMA).options(**options)
    return reader.parquet(folder, recursiveFileLookup=True)


def landed_csv(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream raw flights from CSV. The stream fails if a header does not match the schema.

    ``batch_date`` comes from the ``batch_date=`` folder, falling back to the file modification date.
    """
    reader = spark.readStream.schema(text_schema(FLIGHT_COLUMNS)).options(
        **CSV_DIALECT | options
    )
    df = reader.csv(folder, header=True, enforceSchema=False, recursiveFileLookup=True)
    path_date = F.regexp_extract(
        "_metadata.file_path", r"/batch_date=(\d{4}-\d\d-\d\d)/", 1
    )
    modified_date = F.col("_metadata.file_modification_time").cast("date")
    batch_date = F.when(path_date != "", path_date.cast("date")).otherwise(
        modified_date
    )
    return df.withColumn("batch_date", batch_date)
