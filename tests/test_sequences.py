"""Test that ordered operators match a per-key window while splitting hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyward.operators.sequences import as_of_join, apply_ordered_window
from tests.support import assert_rows_equal, create_df, large_table_routes, settings


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(2)
    rows = [
        (key, position, rng.choice([None, None, rng.randrange(1000)]))
        for key, size in (("dense", 150), (None, 40), ("sparse", 12), ("single", 1))
        for position in rng.sample(range(-100, 100), size)
    ]
    return create_df(spark, "key string, at long, value long", rows)


@pytest.fixture(
    params=[(1_000, 8), (30, 2), (30, 32)],
    ids=["whole keys", "long slices", "tiny slices"],
)
def slicing(request, spark):
    hot_key_rows, num_partitions = request.param
    with (
        large_table_routes(spark, hot_key_rows),
        settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}),
    ):
        yield


def _window_by_key():
    return Window.partitionBy("key").orderBy("at")


def test_look_back_matches_rolling_window(events, slicing):
    def add_rolling_sum(df, window):
        return df.withColumn("recent", F.sum("value").over(window.rowsBetween(-4, 0)))

    def transform(df, ordering):
        return ordering.look_back(df, add_rolling_sum, reach=4)

    assert_rows_equal(
        apply_ordered_window(events, ["key"], F.col("at"), transform),
        add_rolling_sum(events, _window_by_key()),
    )


def test_with_previous_on_negated_position_matches_lead(events, slicing):
    def transform(df, ordering):
        return ordering.with_previous(df, following="value")

    assert_rows_equal(
        apply_ordered_window(events, ["key"], -F.col("at"), transform),
        events.withColumn("following", F.lead("value").over(_window_by_key())),
    )


def test_running_max(events, slicing):
    def transform(df, ordering):
        return ordering.with_running_max(df, "top", F.col("value"))

    assert_rows_equal(
        apply_ordered_window(events, ["key"], F.col("at"), transform),
        events.withColumn("top", F.max("value").over(_window_by_key())),
    )


def test_as_of_join_includes_events_at_same_position(events, slicing):
    tied_df = events.selectExpr(
        "key", "floor(at / 3) AS at", "at AS point", "value AS event"
    )
    points_df = tied_df.filter("point % 5 < 2").drop("event")
    event_rows = tied_df.dropna(subset="event").collect()
    max_points = {
        (key, position): point
        for key, position, point in points_df.orderBy("point").collect()
    }

    def get_max_event_as_of(key, position):
        return max(
            (row.event for row in event_rows if row.key == key and row.at <= position),
            default=None,
        )

    assert_rows_equal(
        as_of_join(points_df, tied_df.drop("point"), ["key"]),
        [
            (*key_position, point, get_max_event_as_of(*key_position))
            for key_position, point in max_points.items()
        ],
    )


def test_hot_key_burst_is_distributed_across_tasks(spark):
    # One key has half of the rows, nearly all clustered in a tiny part of its time range.
    skewed_df = spark.range(400_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "if(id % 1000 = 0, id * 1000000000, id) AS at"
    )

    def transform(df, ordering):
        return ordering.with_previous(df, previous="at")

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lagged_df = apply_ordered_window(skewed_df, ["key"], F.col("at"), transform)
        partition_counts = (
            lagged_df.groupBy(F.spark_partition_id()).agg(F.count("previous")).collect()
        )
    pair_counts = [count for _, count in partition_counts]
    assert sum(pair_counts) == 199_999 and max(pair_counts) < 70_000
