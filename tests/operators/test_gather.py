"""Test that repartitioning by day co-locates keys and keeps partitions small."""

from datetime import date

from pyspark.sql import functions as F

from tarmac.operators.gather import count_rows_by_day, repartition_by_day
from tests.support.rows import make_df


def test_splits_large_days_and_pre_aggregates_hot_keys(spark):
    small_day = date(2016, 1, 1)
    large_day = date(2016, 1, 2)
    base_rows = [
        (day, key)
        for day, n in ((small_day, 5), (large_day, 99), (None, 99))
        for key in range(n)
    ] * 2
    input_df = make_df(spark, base_rows + [(small_day, -1)] * 500, "dt date, key long")
    result_df = repartition_by_day(
        input_df, "key", lambda df: df.distinct(), rows_per_piece=20
    )
    assert result_df.count() == len(base_rows) + 1
    assert result_df.distinct().count() == len(set(base_rows)) + 1
    assert (
        result_df.filter(F.col("dt") == small_day).select("piece").distinct().count()
        == 1
    )
    assert (
        max(row["count"] for row in result_df.groupBy("dt", "piece").count().collect())
        <= 40
    )


def test_sums_partial_row_counts(spark):
    day = date(2016, 1, 1)
    first_df = make_df(
        spark, [(day, n) for n in range(15)] + [(None, -1)] * 50, "dt date, key long"
    )
    second_df = make_df(spark, [(day, n) for n in range(15, 30)], "dt date, key long")
    counts_df = count_rows_by_day(first_df, "key", 20).union(
        count_rows_by_day(second_df, "key", 20)
    )
    result_df = repartition_by_day(
        first_df.union(second_df), "key", lambda df: df.distinct(), 20, counts_df
    )
    assert result_df.count() == 31
    assert result_df.filter(F.col("dt") == day).select("piece").distinct().count() == 2
