"""Tests that an incremental batch scans only the part of the history it can affect."""

from tallyward.operators.increments import (
    prefilter_by_incoming_keys,
    filter_to_incoming_ranges,
)
from tallyward.sources.workspace import materialize
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    create_df,
    minutes_ago,
    plan_of,
    settings,
)


def test_reads_only_incoming_ranges(spark):
    times = [minutes_ago(minutes) for minutes in range(5)]
    history_df = materialize(create_df(spark, "at timestamp", zip([*times, None])))

    def filter_history(*incoming_times):
        return filter_to_incoming_ranges(
            history_df, create_df(spark, "at timestamp", zip(incoming_times)), "at"
        )

    assert_rows_equal(filter_history(times[1], times[3]), zip([times[1], times[3]]))
    assert_rows_equal(filter_history(None), [(None,)])
    assert_rows_equal(filter_history(), [])


def test_late_arriving_row_pushes_down_separate_range_filter(spark):
    history_df = materialize(spark.range(10_000))
    filtered_df = filter_to_incoming_ranges(
        history_df, spark.range(9_998, 10_002).union(spark.range(5, 6)), "id"
    )
    assert_rows_equal(filtered_df, zip([5, 9_998, 9_999]))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "And(GreaterThanOrEqual(id,5),LessThanOrEqual(id,5))" in plan_of(
            filtered_df.select("*")
        )


def test_prefilters_by_key_for_small_batch_and_by_range_for_large_batch(spark):
    history_df = create_df(spark, "id long", zip([1, 2, 2, 3, 4, 5, None]))
    incoming_df = create_df(spark, "id long", zip([2, 4, 4, 100, None]))
    assert_rows_equal(
        prefilter_by_incoming_keys(history_df, incoming_df, ["id"]),
        zip([2, 2, 4, None]),
    )
    with settings(spark, NO_BROADCAST):
        assert_rows_equal(
            prefilter_by_incoming_keys(history_df, incoming_df, ["id"]),
            zip([2, 2, 3, 4, None]),
        )
