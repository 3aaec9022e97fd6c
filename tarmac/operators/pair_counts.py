"""Count range join matches without materializing the join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.tallies import sum_metrics
from tarmac.operators.timeline import assign_time_slices

_RANGES_PER_SLICE = 16
_RANGE_COUNT_COLUMNS = ("pairs", "valued_pairs")


def count_pairs(events: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Count (probe, target) pairs with the target in the probe's range, grouped by ``keys``.

    ``events`` must have ``keys``, ``is_probe``, a non-null ``kin``, an integer ``position`` and a
    nullable integer ``value``. A probe's range is ``[position, position + width)``. Events with
    the same ``kin`` are never paired. Returns ``pairs`` (all pairs), ``valued_pairs`` (both values
    are non-null) and ``lower_pairs`` (the target's value is less than the probe's). Groups with
    no pairs are omitted.

    Cost scales with the number of events and the logarithm of ``width``, not with the number of
    pairs. Duplicate events are pre-aggregated.
    """
    group_cols = [*keys, "kin", "is_probe", "position", "value"]
    event_counts = events.groupBy(*group_cols).agg(F.count("*").alias("n"))
    # Count each row overall (null kin) and within its kin, then subtract the same-kin pairs.
    sliced = (
        assign_time_slices(
            event_counts, "position", width * _RANGES_PER_SLICE, ahead=width - 1
        )
        .filter(F.col("is_home") | ~F.col("is_probe"))
        .repartition("slice", *keys)
        .withColumn("kin", F.explode(F.array(F.lit(None), "kin")))
    )
    window_keys = ["slice", *keys, "kin"]
    partials = _count_lower_values(
        _count_in_range(sliced, window_keys, width), window_keys, width
    )
    sign = F.when(F.col("kin").isNull(), 1).otherwise(-1)
    counts = [
        F.zeroifnull(F.sum(sign * F.col(name))).alias(name)
        for name in (*_RANGE_COUNT_COLUMNS, "lower_pairs")
    ]
    return partials.groupBy(*keys).agg(*counts).filter(F.col("pairs") > 0)


def _count_in_range(
    event_counts: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Add `_RANGE_COUNT_COLUMNS` as differences of running sums, then collapse non-candidates.

    Only probes with a higher value than some later target, and targets with a lower value than
    some such probe, are candidates for ``lower_pairs``. All other rows, usually the vast majority,
    are aggregated into one row per group with a null position and value.
    """
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("position"))
    from_current = desc_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    past_range = desc_window.rangeBetween(Window.unboundedPreceding, -width)
    is_probe = F.col("is_probe")
    value = F.col("value")

    def count_pairs_where(condition: Column) -> Column:
        targets = F.sum(F.when(~is_probe & condition, F.col("n")).otherwise(0))
        in_range = targets.over(from_current) - F.coalesce(
            targets.over(past_range), F.lit(0)
        )
        return F.when(is_probe & condition, F.col("n") * in_range).otherwise(0)

    range_counts = event_counts.withColumns(
        {
            "pairs": count_pairs_where(F.lit(True)),
            "valued_pairs": count_pairs_where(value.isNotNull()),
            "lowest_ahead": F.min(F.when(~is_probe, value)).over(from_current),
        }
    )
    is_high_probe = (F.col("valued_pairs") > 0) & (value > F.col("lowest_ahead"))
    asc_window = Window.partitionBy(*keys).orderBy("position")
    is_low_target = ~is_probe & (
        value < F.max(F.when(is_high_probe, value)).over(asc_window)
    )
    candidate_cols = [
        F.when(F.col("is_open"), F.col(name)).alias(name)
        for name in ("is_probe", "position", "value")
    ]
    grouped = range_counts.withColumn("is_open", is_high_probe | is_low_target).groupBy(
        *keys, *candidate_cols
    )
    return sum_metrics(grouped, "n", *_RANGE_COUNT_COLUMNS)


def _count_lower_values(
    event_counts: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Add partial counts of the targets that are in a probe's range and have a lower value.

    Uses dyadic decomposition: level k splits positions into blocks of 2**k. A target falls in one
    block per level, and a range is covered exactly by at most two blocks per level. Position is
    irrelevant within a block, so a running sum ordered by value gives the count. Each row is
    replicated to its blocks; only the first copy keeps its input counts, to avoid double counting.
    """
    size = F.col("block_size")
    position = F.col("position")
    is_probe = F.col("is_probe")
    start = F.ceil(position / size)
    end = F.floor((position + width) / size)

    def get_boundary_block(boundary: Column, block: Column) -> Column:
        return F.when(
            is_probe & (start < end) & (F.pmod(boundary, F.lit(2)) == 1), block
        )

    target_block = F.when(~is_probe, F.floor(position / size))
    blocks = F.array(
        target_block, get_boundary_block(start, start), get_boundary_block(end, end - 1)
    )
    block_sizes = F.lit([2**level for level in range(width.bit_length())])
    in_block = F.col("block").isNotNull()
    is_first_copy = (size == 1) & (F.col("slot") == 0)
    exploded = (
        event_counts.withColumn("block_size", F.explode(block_sizes))
        .select("*", F.posexplode(blocks).alias("slot", "block"))
        .filter(in_block | is_first_copy)
    )
    lower_values_window = (
        Window.partitionBy(*keys, "block_size", "block")
        .orderBy("value")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    lower_target_count = F.sum(F.when(~is_probe, F.col("n"))).over(lower_values_window)
    return exploded.select(
        *keys,
        *[
            F.when(is_first_copy, F.col(name)).alias(name)
            for name in _RANGE_COUNT_COLUMNS
        ],
        F.when(is_probe & in_block, F.col("n") * lower_target_count).alias(
            "lower_pairs"
        ),
    )
