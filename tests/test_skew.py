"""Test that skew-safe operators match their standard equivalents and balance partitions."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tallyward.operators.skew import HotKeys, lookup_join, repeat_rows
from tallyward.operators.thresholds import exact_median
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    create_df,
    get_max_partition_size,
    plan_of,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Yield 90,000 rows: a third with key 7, a third with a null key, and the rest unique."""
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
        yield spark.range(90_000, numPartitions=8).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(1, 60_000, 2).selectExpr(
        "cast(id AS int) AS key", "-id AS value"
    )
    checksum_aggs = F.count("*"), F.sum(F.hash("*"))
    assert_rows_equal(
        lookup_join(skewed, lookup_df, ["key"], how).agg(*checksum_aggs),
        skewed.join(lookup_df, "key", how).agg(*checksum_aggs),
    )


def test_lookup_join_avoids_partition_skew(spark, skewed):
    lookup_df = spark.range(90_000).selectExpr("id AS key", "-id AS value")
    assert get_max_partition_size(skewed.join(lookup_df, "key", "left")) >= 30_000
    assert (
        get_max_partition_size(lookup_join(skewed, lookup_df, ["key"], "left")) < 10_000
    )


def test_lookup_join_respects_broadcast_threshold(spark):
    df = spark.range(10).toDF("key")
    lookup_df = spark.range(1_000).toDF("key")

    def get_join_plan(threshold: int) -> str:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
            return plan_of(lookup_join(df, lookup_df, ["key"], "left"))

    assert "Broadcast" in get_join_plan(100_000) and "Broadcast" not in get_join_plan(
        1_000
    )


def test_hot_key_split_preserves_all_rows(skewed):
    hot_keys = HotKeys(skewed, ["key"])
    assert_rows_equal(
        hot_keys.hot(skewed).groupBy("key").count(), [(7, 30_000), (None, 30_000)]
    )
    assert hot_keys.ordinary(skewed).count() == 30_000


def test_large_uniformly_distributed_keys_are_not_hot(spark):
    assert not HotKeys(
        spark.range(2_000_000).selectExpr("id % 100 AS key"), ["key"]
    ).exist()


def test_per_key_matches_standard_aggregation_and_avoids_skew(skewed):
    def count_distinct_digits(df):
        return df.groupBy("key").agg(F.count_distinct(F.col("id") % 10))

    hot_keys = HotKeys(skewed, ["key"])
    assert_rows_equal(
        hot_keys.per_key(skewed, count_distinct_digits), count_distinct_digits(skewed)
    )
    assert get_max_partition_size(hot_keys.per_key(skewed, lambda df: df)) < 10_000


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    counts = [("none", 0), ("one", 1), ("piece", 10_000), ("many", 200_001)]
    repeated_df = repeat_rows(create_df(spark, "id string, n long", counts), "n")
    assert_rows_equal(repeated_df.groupBy("id").count(), counts[1:])
    assert (
        get_max_partition_size(repeated_df) < 200_001
        or spark.sparkContext.defaultParallelism == 1
    )


def test_exact_median(spark):
    rng = random.Random(3)
    groups = {
        "one": [4.0],
        "two": [1.0, 4.0],
        "ties": [0.0] * 6 + [1.0] * 6,
        "long even": [rng.expovariate(1) for _ in range(60_000)],
        "long odd": [round(rng.gauss(0, 1), 2) for _ in range(40_001)],
    }
    df = create_df(
        spark, "key string, x double", [(k, x) for k, xs in groups.items() for x in xs]
    )
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows_equal(exact_median(df, ["key"], "x"), expected)
