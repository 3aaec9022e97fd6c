"""Read airport files in JSON Lines or JSON array format and quarantine malformed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.lookup import Lookup
from tarmac.session import combine_small_file_reads
from tarmac.sources.schemas import AIRPORT_COLUMNS, text_schema
from tarmac.sources.text_files import (
    folder_reader,
    line_kinds,
    name_within,
    with_path,
    without_byte_order_mark,
)
from tarmac.workspace import checkpoint

_WHITE_SPACE = r" \t\r\n"
_MAX_FILTER_FILES = 10_000
_AIRPORT_SCHEMA = f"struct<{text_schema(AIRPORT_COLUMNS)}>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def read_airport_folder(
    spark: SparkSession, folder: str, quarantine_path: str
) -> DataFrame:
    """Read each JSON object under ``folder`` as a row of ``file_name`` and airport string columns.

    A file starting with ``[`` is parsed as one array and accepted only if all of it is valid.
    Other files are parsed line by line. Malformed arrays and lines are written to a new Parquet
    directory at ``quarantine_path``, with ``file_name``, ``part`` (file or line) and raw ``text``.

    JSON Lines files are splittable, but an array must be parsed whole, so very large extracts
    should be delivered as JSON Lines.
    """
    with combine_small_file_reads(spark):
        parsed = checkpoint(_parse_folder(spark, folder))
    malformed = parsed.filter(F.col("text").isNotNull()).drop("airports")
    malformed.hint("rebalance").write.parquet(quarantine_path)
    return parsed.select("file_name", F.inline("airports"))


def _parse_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each JSON line or array file into one row.

    Rows hold ``file_name``, ``part`` and either the parsed ``airports`` or the malformed ``text``.
    """
    lines = (
        folder_reader(spark)
        .text(folder)
        .filter(F.col("value").rlike(f"[^{_WHITE_SPACE}]"))
    )
    line_stats = checkpoint(
        line_kinds(lines, F.col("value").rlike(rf"^[{_WHITE_SPACE}]*\["))
    )
    line_counts = line_stats.groupBy("path").agg(F.sum("count").alias("count"))
    first_lines = line_stats.filter("is_first").withColumnRenamed("kind", "is_array")
    file_lookup = Lookup(
        first_lines.select("path", "size", name_within(spark, folder), "is_array"),
        ["path"],
    )

    parsed_lines = (
        file_lookup.join(with_path(lines), "inner", line_counts)
        .filter(~F.col("is_array"))
        .withColumn("envelope", _parse_wrapped_json(F.col("value"), _AIRPORT_SCHEMA))
        .withColumn("airports", F.slice("envelope.items", 1, 1))
    )
    whole_files = folder_reader(spark).text(folder, wholetext=True)
    whole_files = whole_files.filter(
        _file_pruning_filter(file_lookup.table.filter("is_array"))
    )
    array_text = without_byte_order_mark(F.col("value"))
    parsed_arrays = (
        file_lookup.join(
            with_path(whole_files), "inner", line_counts.withColumn("count", F.lit(1))
        )
        .filter("is_array")
        .withColumn(
            "envelope", _parse_wrapped_json(array_text, f"array<{_AIRPORT_SCHEMA}>")
        )
        .withColumn("airports", F.get("envelope.items", 0))
    )

    is_valid = _is_valid_json(F.col("envelope"))
    output_columns = [
        F.col("file_name"),
        F.when(F.col("is_array"), "file").otherwise("line").alias("part"),
        F.when(is_valid, F.col("airports")).alias("airports"),
        F.when(~is_valid, F.col("value")).alias("text"),
    ]
    return parsed_lines.select(*output_columns).unionByName(
        parsed_arrays.select(*output_columns)
    )


def _file_pruning_filter(files: DataFrame) -> Column:
    """Build a predicate that prunes a scan to ``files``.

    If there are too many paths to list, skip only files larger than the largest of ``files``.
    """
    paths = [row.path for row in files.select("path").take(_MAX_FILTER_FILES + 1)]
    if len(paths) <= _MAX_FILTER_FILES:
        return F.col("_metadata.file_path").isin(paths)
    return F.col("_metadata.file_size") <= files.agg(F.max("size")).first()[0]


def _parse_wrapped_json(text: Column, schema: str) -> Column:
    """Parse ``text`` inside a JSON envelope, as an array item followed by a null sentinel.

    Spark stops parsing after one JSON value and would accept trailing garbage. Inside the
    envelope, trailing content either causes a syntax error or displaces the sentinel.
    """
    wrapped_json = F.concat(F.lit('{"items":['), text, F.lit(',null],"closed":true}'))
    envelope_schema = f"items array<{schema}>, closed boolean, unparsed string"
    return F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_valid_json(envelope: Column) -> Column:
    items = envelope["items"]
    has_single_value = (F.size(items) == 2) & F.get(items, 0).isNotNull()
    return (
        envelope["unparsed"].isNull() & envelope["closed"] & has_single_value
    ).eqNullSafe(True)
