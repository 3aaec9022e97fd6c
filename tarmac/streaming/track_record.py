"""Recent delay and cancellation statistics per flight number, as a booking site would show them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.model.flights import is_flight_cancelled, to_facts
from tarmac.operators.lookup import Lookup
from tarmac.operators.projection import select_without_inlining
from tarmac.storage.folders import Location
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse
from tarmac.streaming.runner import StreamRunner
from tarmac.workspace import checkpoint

DEPARTURE_KEY = ("airline_iata_code", "flight_number", "origin_airport")
RECENT_DAYS = 10
DEFAULT_BUCKETS = 16
BUCKETS_SETTING = "spark.tarmac.trackRecordBuckets"


def track_records(warehouse: Warehouse) -> Table:
    """Return the table of statistics per flight number and origin, with their ``recent`` days."""
    schema = (
        "airline_iata_code string, flight_number int, origin_airport string, days int, "
        "first_dt date, last_dt date, delayed_days int, cancelled_days int, max_delay int, "
        "recent array<struct<dt date, delayed boolean, cancelled boolean, delay_time int>>, "
        "bucket int"
    )
    return warehouse.table("track_records", schema, "bucket")


def start_track_records(runner: StreamRunner, delivered: DataFrame) -> None:
    """Start a stream that upserts each micro-batch into `track_records`.

    The bucket count is fixed on the first run, from ``spark.tarmac.trackRecordBuckets``.
    """
    table = track_records(runner.warehouse)
    marker_dir = Location(
        table.spark, runner.warehouse.folder(f"_buckets/{table.name}")
    )
    if not marker_dir.child_names():
        marker_dir.mark(
            str(int(table.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))))
        )
    buckets = int(marker_dir.child_names()[0])
    runner.each_batch(
        delivered,
        table,
        lambda batch: upsert_track_records(table, to_facts(batch), buckets),
    )


def upsert_track_records(table: Table, flights: DataFrame, buckets: int) -> None:
    """Upsert ``flights`` into the table. Other records in affected buckets are copied unchanged.

    Recency is based on flight date, so an evicted day can never return and the stored days are the
    only state needed. Daily values are merged by maximum, which makes the upsert idempotent.
    """
    flags = {"delayed": F.col("is_delayed"), "cancelled": is_flight_cancelled()}
    updates = select_without_inlining(
        flights, *DEPARTURE_KEY, "dt", "delay_time", **flags
    )
    new_days = checkpoint(
        _select_recent_days(updates.dropna(subset=[*DEPARTURE_KEY, "dt"]))
    )
    changed = Lookup(new_days.select(*DEPARTURE_KEY).distinct(), DEPARTURE_KEY)
    bucket = F.pmod(F.xxhash64(*DEPARTURE_KEY), F.lit(buckets)).cast("int")

    def merge_updates(stored: DataFrame) -> DataFrame:
        stored_days = changed.join(stored, "left_semi").select(
            *DEPARTURE_KEY, F.inline("recent")
        )
        records = _summarise(_select_recent_days(stored_days.unionByName(new_days)))
        return records.withColumn("bucket", bucket).unionByName(
            changed.join(stored, "left_anti")
        )

    table.rewrite(
        merge_updates, table.partitions_of(changed.table.withColumn("bucket", bucket))
    )


def _select_recent_days(days: DataFrame) -> DataFrame:
    """Return one row per key and recent day. Older days are pruned before the only shuffle."""
    recency_window = Window.partitionBy(*DEPARTURE_KEY).orderBy(F.desc("dt"))
    ranked = days.withColumn("age", F.dense_rank().over(recency_window))
    max_exprs = [
        F.max(name).alias(name) for name in ("delayed", "cancelled", "delay_time")
    ]
    return (
        ranked.filter(F.col("age") <= RECENT_DAYS)
        .groupBy(*DEPARTURE_KEY, "dt")
        .agg(*max_exprs)
    )


def _summarise(days: DataFrame) -> DataFrame:
    day_struct = F.struct("dt", "delayed", "cancelled", "delay_time")
    return days.groupBy(*DEPARTURE_KEY).agg(
        F.count("*").cast("int").alias("days"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_if("delayed").cast("int").alias("delayed_days"),
        F.count_if("cancelled").cast("int").alias("cancelled_days"),
        F.max("delay_time").alias("max_delay"),
        F.sort_array(F.collect_list(day_struct)).alias("recent"),
    )
