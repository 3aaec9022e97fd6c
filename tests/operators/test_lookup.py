import pytest
from pyspark.sql import functions as F

from tarmac.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from tests.support.compare import final_plan, collect_rows
from tests.support.rows import make_df


@pytest.fixture
def names(spark):
    rows = [
        ("hub", "Hub"),
        ("hub", "Twin"),
        ("k1", "One"),
        ("unused", "?"),
        (None, "Nobody"),
    ]
    return make_df(spark, rows, "code string, name string")


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third share one join key and a third have a null key."""
    remainder = F.col("id") % 3
    code = F.when(remainder == 0, "hub").when(
        remainder == 1, F.concat(F.lit("k"), "id")
    )
    return spark.range(3000, numPartitions=4).withColumn("code", code)


def test_small_table_uses_broadcast_join(names, skewed):
    assert "BroadcastHashJoin" in final_plan(Lookup(names, ["code"]).join(skewed))


def test_string_length_counts_towards_broadcast_limit(spark):
    df = make_df(spark, [("a", "x" * 5000)], "code string, name string")
    spark.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    try:
        assert Lookup(df.select("code"), ["code"]).is_small
        assert not Lookup(df, ["code"]).is_small
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(names, skewed, how):
    joined_df = Lookup(names, ["code"]).join(skewed, how)
    assert "SortMergeJoin" in final_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(skewed.join(names, "code", how))


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_keys_are_spread_across_all_partitions(spark, names, skewed):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    try:
        rows = collect_rows(
            Lookup(names, ["code"]).join(skewed), "code", F.spark_partition_id()
        )
    finally:
        spark.conf.unset(config_key)
    partition_ids = set(range(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    for hot_key in ("hub", None):
        assert {
            partition_id for code, partition_id in rows if code == hot_key
        } == partition_ids
