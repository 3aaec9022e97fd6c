"""Readers for the landing directory or bucket that receives the three source datasets.

::

    airlines/airlines.csv
    airports/*.json
    flights/*.csv   or   flights/batch_date=2016-01-31/*.csv
    details/*.csv   optional flight details feed, same layouts as flights

These readers fail fast on a misaligned column or malformed JSON. For readers that quarantine
invalid files, see `tarmac.sources.flight_files` and `tarmac.sources.airport_files`.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.session import limit_listing_parallelism
from tarmac.sources.schemas import (
    AIRLINE_COLUMNS,
    AIRPORT_COLUMNS,
    DETAIL_COLUMNS,
    FLIGHT_COLUMNS,
    text_schema,
)
from tarmac.sources.text_files import file_stamp, with_path, written_since
from tarmac.storage.folders import Location

log = logging.getLogger(__name__)

# Per RFC 4180, quotes in a quoted field are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {"escape": '"'}


@dataclass(frozen=True)
class Delivery:
    """The delivered files under ``root``. The options go to Spark's CSV and JSON readers."""

    spark: SparkSession
    root: str
    csv_options: Mapping[str, str] = field(default_factory=dict)
    json_options: Mapping[str, str] = field(default_factory=dict)

    def airlines(self) -> DataFrame:
        """Read the airlines CSV. An empty file indicates a truncated transfer and is an error."""
        path = self.locate("airlines/airlines.csv")
        if Location(self.spark, path).first_data_file() is None:
            raise ValueError(f"{path} has no header")
        return read_csv(self.spark, path, AIRLINE_COLUMNS, self.csv_options)

    def airports(self) -> DataFrame:
        """Read the airports JSON: one object or array per line, unless ``multiLine`` is set."""
        reader = self.spark.read.schema(text_schema(AIRPORT_COLUMNS)).option(
            "mode", "FAILFAST"
        )
        return reader.options(**self.json_options).json(self.locate("airports"))

    def flights(self, default_batch_date: date | None = None) -> DataFrame:
        """Read all flights, taking ``batch_date`` from the partition path or the default."""
        df = self._flight_rows()
        batch_date = (
            _folder_date(df)
            if "batch_date" in df.columns
            else F.lit(default_batch_date)
        )
        return df.select(*FLIGHT_COLUMNS, batch_date.cast("date").alias("batch_date"))

    def details(self, default_batch_date: date) -> DataFrame:
        """Read flight details, taking ``batch_date`` from the partition path or the default."""
        df = read_csv(
            self.spark, self.locate("details"), DETAIL_COLUMNS, self.csv_options
        )
        batch_date = F.coalesce(_folder_date(df), F.lit(default_batch_date))
        return df.select(*DETAIL_COLUMNS, batch_date.alias("batch_date"))

    def flights_by_file(self, modified_since: int | None) -> DataFrame:
        """Read flights from files matching `written_since`, adding ``path`` and ``folder_date``."""
        df = with_path(self._flight_rows().filter(written_since(modified_since)))
        return df.select(*FLIGHT_COLUMNS, "path", _folder_date(df))

    def flight_listing(self) -> DataFrame:
        """Return the `file_stamp` and ``folder_date`` of each non-empty flight file."""
        flights_dir, options = self._flight_folder()
        with limit_listing_parallelism(self.spark):
            files_df = self.spark.read.load(flights_dir, "binaryFile", **options)
        return files_df.select(*file_stamp(), _folder_date(files_df))

    def locate(self, name: str) -> str:
        """Return the path of a required file or directory, raising an error if it is missing."""
        path = f"{self.root.rstrip('/')}/{name}"
        if not Location(self.spark, path).exists():
            raise FileNotFoundError(f"the delivery lacks {path}")
        log.info("reading %s", path)
        return path

    def _flight_rows(self) -> DataFrame:
        flights_dir, options = self._flight_folder()
        return read_csv(self.spark, flights_dir, FLIGHT_COLUMNS, options)

    def _flight_folder(self) -> tuple[str, dict[str, str]]:
        path = self.locate("flights")
        names = [
            name
            for name in Location(self.spark, path).child_names()
            if name[0] not in "_."
        ]
        is_partition = [name.startswith("batch_date=") for name in names]
        if any(is_partition) and not all(is_partition):
            raise ValueError(
                f"{path} has files beside its batch folders, which Spark would skip"
            )
        return path, {
            "recursiveFileLookup": str(not any(is_partition)),
            **self.csv_options,
        }


def _folder_date(df: DataFrame) -> Column:
    batch_date = F.col("batch_date") if "batch_date" in df.columns else F.lit(None)
    return batch_date.cast("date").alias("folder_date")


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``columns`` from a CSV file or directory as strings, followed by any partition columns.

    Columns are matched by header name, ignoring case and treating spaces as underscores, so any
    column order and extra columns are accepted. All files must share the same header because Spark
    unions them by position. A mismatched header fails the read instead of misaligning values.
    """
    reader = spark.read.options(**{**CSV_DIALECT, **(options or {}), "header": "true"})
    sample_file = Location(spark, path).first_data_file()
    if sample_file is None:
        return reader.csv(path, schema=text_schema(columns))

    header = reader.csv(sample_file).columns
    normalized_names = [
        raw_name.strip().lower().replace(" ", "_") for raw_name in header
    ]
    if missing := [name for name in columns if name not in normalized_names]:
        raise ValueError(f"{sample_file} lacks the columns {', '.join(missing)}")

    schema = StructType([StructField(raw_name, StringType()) for raw_name in header])
    with limit_listing_parallelism(spark):
        df = reader.csv(path, schema=schema, enforceSchema=False)
    partition_columns = df.columns[len(header) :]
    return df.toDF(*normalized_names, *partition_columns).select(
        *columns, *partition_columns
    )
