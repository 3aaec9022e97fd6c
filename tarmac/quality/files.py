"""Pre-load audit of delivered flight files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.lookup import Lookup
from tarmac.sources.archive import read_raw
from tarmac.sources.delivery import Delivery
from tarmac.sources.digests import with_digests
from tarmac.sources.flight_files import could_be_header, field_count, header_verdict
from tarmac.sources.schemas import FLIGHT_COLUMNS
from tarmac.sources.text_files import (
    folder_reader,
    line_kinds,
    list_files,
    name_within,
    without_byte_order_mark,
)
from tarmac.workspace import checkpoint


def audit_delivery(delivery: Delivery) -> DataFrame:
    """Check each delivered flight file for a bad header, wrong field counts and duplicate content.

    For a duplicate file, ``copy_of`` is the first file by name with the same content. Lines are
    counted within each input split, so no file is held in memory whole, sorted or shuffled.
    """
    spark = delivery.spark
    folder = delivery.locate("flights")
    lines = folder_reader(spark).text(folder).filter(F.trim("value") != "")
    line_counts = line_kinds(lines, _classify_line(F.col("value"))).select(
        "*", name_within(spark, folder)
    )
    return _build_audit_report(
        with_digests(list_files(spark, folder), folder), line_counts
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Run the `audit_delivery` checks on a DataFrame of ``file_name`` and ``content``."""
    numbered_lines = F.posexplode(
        F.split(without_byte_order_mark(F.col("content")), r"\r?\n")
    )
    first_line_number = F.min("number").over(Window.partitionBy("file_name"))
    line_counts = (
        files.select("file_name", numbered_lines.alias("number", "line"))
        .filter(F.trim("line") != "")
        .groupBy("file_name", _classify_line(F.col("line")).alias("kind"))
        .agg(F.min("number").alias("number"), F.count("*").alias("count"))
        .withColumn("is_first", F.col("number") == first_line_number)
    )
    return _build_audit_report(
        files.select("file_name", F.sha2("content", 256).alias("digest")), line_counts
    )


def _classify_line(line: Column) -> Column:
    """Return a struct of the line's text (empty unless it could be a header) and field count."""
    header_text = F.when(could_be_header(line), line).otherwise("")
    return F.struct(header_text.alias("title"), field_count(line).alias("fields"))


def _build_audit_report(file_digests: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Build the audit report from each file's ``digest`` and `line_kinds` counts."""
    actual_fields = F.col("kind.fields")
    expected_fields = len(FLIGHT_COLUMNS)
    data_lines = F.col("count") - F.col("is_first").cast("int")
    counts = {
        "data_lines": data_lines,
        "short_lines": F.when(actual_fields < expected_fields, data_lines),
        "long_lines": F.when(actual_fields > expected_fields, data_lines),
    }
    file_metrics = line_counts.groupBy("file_name").agg(
        F.max(F.when(F.col("is_first"), F.col("kind.title"))).alias("first_line"),
        *(F.sum(count).alias(name) for name, count in counts.items()),
    )
    audited_files = checkpoint(
        file_digests.join(file_metrics, "file_name", "left").select(
            "file_name",
            "digest",
            header_verdict(F.col("first_line")).alias("header"),
            *(F.zeroifnull(name).alias(name) for name in counts),
        )
    )

    duplicate_digests = (
        audited_files.groupBy("digest")
        .agg(F.min("file_name").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    copy_of = F.nullif(F.col("original"), F.col("file_name")).alias("copy_of")
    with_originals = Lookup(duplicate_digests, ["digest"]).join(audited_files)
    return with_originals.select("file_name", "header", *counts, copy_of)


def audit_flight_files(spark: SparkSession, archive: str) -> DataFrame:
    """Which delivered files have a wrong header or ragged lines, or came twice?

    Runs `audit_files` on the flight files kept in an archive.
    """
    return audit_files(read_raw(spark, archive, "flight_files"))
