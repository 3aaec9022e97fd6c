"""Reports that use the flight details feed: aircraft delay propagation and diversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import safe_divide
from tarmac.functions.clock import minutes_to_timestamp_ntz
from tarmac.functions.labels import composite_key
from tarmac.functions.periods import month_start
from tarmac.model.details import deduplicate_details, join_details, with_details
from tarmac.model.flights import (
    DESTINATION,
    KEY_FIELDS,
    ORIGIN,
    ROUTE_COLUMNS,
    arrival_delay,
    is_flight_cancelled,
    scheduled_arrival,
    scheduled_departure,
)
from tarmac.model.views import read_archive_flights, get_session_for_flights
from tarmac.operators.dedup import keep_first
from tarmac.operators.lookup import Lookup
from tarmac.operators.projection import select_without_inlining
from tarmac.sources.archive import read_raw

_CROWDED_ROWS = 250_000


def rotation_delays(
    flights: DataFrame, feed: DataFrame, turnaround: int = 30
) -> DataFrame:
    """Return each aircraft leg with its inherited delay and the leg where that delay originated.

    The previous leg is the *inbound* leg if it ends at this leg's origin, was not diverted and is
    scheduled to arrive no later than this leg's scheduled departure. Ground time beyond
    ``turnaround`` minutes absorbs the inbound delay, and the rest is inherited. ``depth`` counts
    the legs back to ``root_pk``, the most recent leg with no inherited delay. Rows are deduplicated
    by tail number and scheduled departure, keeping the latest batch, so even a placeholder tail
    number has at most one leg per minute.
    """
    arrival_columns = {"late": arrival_delay(), "arrival": scheduled_arrival()}
    base_columns = (*KEY_FIELDS, *ROUTE_COLUMNS, "delay_time", "batch_date")
    operated_flights = flights.filter(~is_flight_cancelled())
    details = deduplicate_details(feed)
    duplicate_keys = Lookup(
        operated_flights.groupBy(*KEY_FIELDS).count().filter("count > 1"), KEY_FIELDS
    )
    # Derive these from the key fields after the join to keep the join input narrow.
    derived_columns = {
        "pk": composite_key([*map(F.col, KEY_FIELDS)]),
        "departure": scheduled_departure(),
    }
    rows = join_details(
        select_without_inlining(operated_flights, *base_columns, **arrival_columns),
        details,
        duplicate_keys.table,
    )
    rows = rows.withColumns(derived_columns).drop(*KEY_FIELDS)
    rows = rows.dropna(subset=["tail_number", "departure", *ROUTE_COLUMNS])
    nullable_columns = map(F.col, ("delay_time", "late", "arrival", "is_diverted"))
    nulls_last = [
        sort_key
        for column in nullable_columns
        for sort_key in (column.isNull(), column)
    ]
    dedup_order = [-F.unix_date("batch_date"), "pk", *ROUTE_COLUMNS, *nulls_last]
    dedup_keys = ["tail_number", "departure"]
    if skewed_tail_numbers := _find_skewed_tail_numbers(details.table, duplicate_keys):
        is_skewed = F.col("tail_number").isin(skewed_tail_numbers)
        rows = rows.filter(~is_skewed).unionByName(
            keep_first(rows.filter(is_skewed), dedup_keys, dedup_order)
        )
    legs = keep_first(rows.repartition("tail_number"), dedup_keys, dedup_order)

    rotation_window = Window.partitionBy("tail_number").orderBy("departure")
    previous_leg = F.lag(
        F.struct("pk", DESTINATION, "late", "arrival", "is_diverted")
    ).over(rotation_window)
    arrives_at_origin = (previous_leg[DESTINATION] == F.col(ORIGIN)) & ~previous_leg[
        "is_diverted"
    ].eqNullSafe(True)
    inbound_leg = F.when(
        arrives_at_origin & (previous_leg["arrival"] <= F.col("departure")),
        previous_leg,
    )
    ground_minutes = F.col("departure") - F.col("inbound.arrival")
    residual_delay = F.col("inbound.late") - F.greatest(
        ground_minutes - turnaround, F.lit(0)
    )
    inherited_delay = F.when(
        (residual_delay > 0) & (F.col("delay_time") > 0),
        F.least(residual_delay, "delay_time"),
    )
    root_leg = F.last(
        F.when(F.col("inherited") == 0, F.struct("pk", "leg")), True
    ).over(rotation_window)
    return (
        legs.withColumns(
            {"inbound": inbound_leg, "leg": F.row_number().over(rotation_window)}
        )
        .withColumn("inherited", inherited_delay.otherwise(0).cast("int"))
        .withColumn("root", root_leg)
        .select(
            "tail_number",
            minutes_to_timestamp_ntz(F.col("departure")).alias("planned_departure"),
            "pk",
            "delay_time",
            F.col("inbound.pk").alias("inbound_pk"),
            F.col("inbound.late").alias("inbound_delay"),
            ground_minutes.alias("ground_minutes"),
            F.col("inherited").alias("inherited_minutes"),
            F.col("root.pk").alias("root_pk"),
            (F.col("leg") - F.col("root.leg")).alias("depth"),
        )
    )


def _find_skewed_tail_numbers(details: DataFrame, repeated: Lookup) -> list[str]:
    """Return tail numbers with too many rows for one task, counting duplicates in ``repeated``."""
    base_counts = details.select("detail.tail_number", F.lit(1).alias("rows"))
    duplicate_counts = repeated.join(details, "inner", counts=repeated.table.limit(0))
    duplicate_counts = duplicate_counts.select("detail.tail_number", F.col("count") - 1)
    totals = (
        base_counts.union(duplicate_counts)
        .dropna()
        .groupBy("tail_number")
        .agg(F.sum("rows").alias("rows"))
    )
    return [
        tail_number
        for tail_number, _ in totals.filter(F.col("rows") > _CROWDED_ROWS).collect()
    ]


def aircraft_rotation_delay(spark: SparkSession, archive: str) -> DataFrame:
    """Trace each flight's delay to the leg of the aircraft's rotation where it originated.

    Runs `rotation_delays` on an archive.
    """
    spark = get_session_for_flights(spark, archive)
    return rotation_delays(
        read_archive_flights(spark, archive), read_raw(spark, archive, "flight_details")
    )


def diversions(flights: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the diversion rate of operated flights at each ``level``: route, month, and both.

    The denominator, ``reported``, counts flights with a non-null diversion flag in the feed.
    ``unexplained`` counts flights that have no recorded arrival but are not flagged as diverted.
    """
    operated_flights = flights.filter(~is_flight_cancelled()).select(
        *KEY_FIELDS, *ROUTE_COLUMNS, "actual_elapsed_time"
    )
    is_diverted = F.col("is_diverted").eqNullSafe(True)
    counts = {
        "flights": F.count("*"),
        "reported": F.count("is_diverted"),
        "diverted": F.count_if(is_diverted),
        "unexplained": F.count_if(F.col("actual_elapsed_time").isNull() & ~is_diverted),
    }
    group_keys = [*ROUTE_COLUMNS, "month_start"]
    level = (
        F.when(F.grouping("month_start") == 1, "route")
        .when(F.grouping(ORIGIN) == 1, "month")
        .otherwise("route_month")
    )
    return (
        with_details(operated_flights, feed)
        .groupBy(*ROUTE_COLUMNS, month_start(F.col("dt")).alias("month_start"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupingSets([ROUTE_COLUMNS, ["month_start"], group_keys], *group_keys)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in counts))
        .withColumn("diversion_rate", safe_divide("diverted", "reported"))
        .select(
            "level",
            *group_keys,
            "flights",
            "reported",
            "diverted",
            "diversion_rate",
            "unexplained",
        )
    )


def diversion_rates(spark: SparkSession, archive: str) -> DataFrame:
    """Report diversion rates by route and month.

    Runs `diversions` on an archive.
    """
    return diversions(
        read_archive_flights(spark, archive), read_raw(spark, archive, "flight_details")
    )
