import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators.dedup import keep_first, keep_last
from tarmac.operators.ranking import cumulative_histogram, median, percentile
from tarmac.operators.timeline import assign_time_slices
from tests.support.compare import collect_rows
from tests.support.rows import make_df

VERSIONS = [
    ("a", 2, "x"),
    ("a", None, "z"),
    ("a", None, "y"),
    ("a", 2, "w"),
    (None, 1, "v"),
]


def test_deduplication_sorts_nulls_first_and_breaks_ties_deterministically(spark):
    df = make_df(spark, VERSIONS, "key string, rank int, note string").repartition(3)
    assert collect_rows(keep_first(df, ["key"], ["rank"])) == [
        (None, 1, "v"),
        ("a", None, "y"),
    ]
    last_df = keep_last(df, ["key"], ["rank"], versions=F.count("*"))
    assert collect_rows(last_df) == [(None, 1, "v", 1), ("a", 2, "x", 4)]


def test_histogram_percentiles_match_sorted_values(spark):
    rng = random.Random(1)
    groups = {
        size: sorted(rng.choices(range(-9, 60), k=size)) for size in (1, 2, 7, 100, 101)
    }
    df = make_df(
        spark, [(key, v) for key in groups for v in groups[key]], "key int, value int"
    )
    grouped_histogram = cumulative_histogram(df, ["key"], "value").groupBy("key")
    assert collect_rows(
        grouped_histogram.agg(median("value"), percentile("value", 90))
    ) == [
        (size, statistics.median(values), values[math.ceil(size * 9 / 10) - 1])
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("width", [2, 10, 1000])
def test_time_sliced_window_matches_unpartitioned_window(spark, width):
    times = random.Random(2).choices(range(-40, 40), k=60)
    sliced_df = assign_time_slices(
        make_df(spark, [(t,) for t in times], "time long"), "time", width, 3, 5
    )
    window_count = F.count("*").over(
        Window.partitionBy("slice").orderBy("time").rangeBetween(-3, 5)
    )
    result_df = sliced_df.withColumn("nearby", window_count).filter("is_home")
    expected = [
        (time, sum(time - 3 <= other <= time + 5 for other in times)) for time in times
    ]
    assert collect_rows(result_df, "time", "nearby") == sorted(expected)
