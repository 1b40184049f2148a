"""Tests that approximate jobs stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallyward.jobs import estimates
from tallyward.operators import membership, sketches
from tallyward.sources.workspace import materialize
from tests.support import (
    connect_duckdb,
    create_df,
    large_table_routes,
    query,
    collect_sorted_rows,
)


@pytest.fixture(scope="module", params=["large", "odd"])
def lake(request, data_root, odd_lake) -> str:
    return str(data_root / "sf0.1") if request.param == "large" else odd_lake


def _query_exact_values(lake: str, sql: str) -> dict:
    """Run a DuckDB query and return its rows keyed by the first column."""
    with connect_duckdb(lake) as connection:
        return {
            key: tuple(values)
            for key, *values in collect_sorted_rows(query(connection, sql))
        }


def _collect_estimates(df) -> dict:
    rows = collect_sorted_rows(df)
    by_key = {key: tuple(values) for key, *values in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_distinct_keys_per_feed(spark, lake):
    exact = _query_exact_values(
        lake,
        "SELECT feed_id, count(*), count(DISTINCT (meter_id, read_at)) "
        "FROM staged_readings GROUP BY ALL",
    )
    actual = _collect_estimates(estimates.approx_uniqueness_by_feed(spark, lake))
    assert actual.keys() == exact.keys()
    for feed, (row_count, key_count) in exact.items():
        total_rows, approx_keys, approx_duplicates = actual[feed]
        assert total_rows == row_count and approx_duplicates == max(
            row_count - approx_keys, 0
        )
        assert abs(approx_keys - key_count) <= max(0.02 * key_count, 2)


def test_key_overlap_per_feed(spark, lake):
    exact = _query_exact_values(
        lake,
        """
        SELECT feed_id, sum(s), sum(t), count(reading_id), count(reading_id) FILTER (s > 0),
            count(reading_id) FILTER (t > 0), count(reading_id) FILTER (s > 0 AND t > 0)
        FROM (
            SELECT feed_id, reading_id, count(landing_id) AS s, count(created_at) AS t
            FROM (FROM staged_readings UNION ALL BY NAME FROM warehouse_readings) GROUP BY ALL)
        GROUP BY ALL""",
    )
    actual = _collect_estimates(estimates.approx_key_overlap(spark, lake))
    assert actual.keys() == exact.keys()
    for feed, (source_rows, target_rows, union_size, *key_counts) in exact.items():
        *row_counts, source_keys, target_keys, shared_keys = actual[feed]
        assert row_counts == [source_rows, target_rows] and 0 <= shared_keys <= min(
            source_keys, target_keys
        )
        for estimate, key_count in zip(
            (source_keys, target_keys, shared_keys), key_counts
        ):
            assert abs(estimate - key_count) <= max(0.02 * union_size, 2)


@pytest.mark.parametrize("slices", [1, 3, membership.MAX_SLICES + 1])
def test_present_keys_are_never_reported_missing(spark, lake, monkeypatch, slices):
    monkeypatch.setattr(membership, "_slices", lambda *_: slices)
    exact = _query_exact_values(
        lake,
        "SELECT reading_id, count(*), min(loaded_at) FROM staged_readings "
        "ANTI JOIN warehouse_readings USING (reading_id) WHERE reading_id IS NOT NULL GROUP BY ALL",
    )
    actual = _collect_estimates(estimates.approx_missing_keys(spark, lake))
    assert exact and actual.items() <= exact.items()
    assert len(exact) - len(actual) <= max(0.005 * len(exact), 2)


def test_large_filter_counts_all_rows_of_hot_key(spark):
    filter_df = materialize(membership.key_filter(spark.range(3), ["id"]))
    df = create_df(spark, "id long", zip([1, 7, None] * 20 + [2, 8, 8]))
    with large_table_routes(spark, hot_key_rows=10):
        assert collect_sorted_rows(
            membership.find_absent_keys(df, filter_df, ["id"])
        ) == [(7, 20), (8, 2)]


def test_empty_filter_reports_all_keys_missing(spark):
    empty_filter_df = materialize(membership.key_filter(spark.range(0), ["id"]))
    assert (
        membership.find_absent_keys(spark.range(5), empty_filter_df, ["id"]).count()
        == 5
    )


def test_finds_heavy_hitter_meters(spark, lake):
    counts = _query_exact_values(
        lake, "SELECT meter_id, count(*) FROM staged_readings GROUP BY ALL"
    )
    total = sum(row_count for (row_count,) in counts.values())
    actual = _collect_estimates(estimates.approx_heavy_keys(spark, lake))
    heavy_hitters = {
        meter for meter, (row_count,) in counts.items() if row_count >= 0.002 * total
    }
    assert heavy_hitters and heavy_hitters <= actual.keys()
    for meter, (approx_rows, total_rows) in actual.items():
        (row_count,) = counts[meter]
        assert total_rows == total and row_count >= 0.001 * total
        assert abs(approx_rows - row_count) <= 0.0005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 500 = 0 THEN NULL WHEN id % 1002 = 1 THEN -1 ELSE id END AS key"
    )
    df = spark.range(2_000_000, numPartitions=300).selectExpr(key_expr)
    ((heavy_key, approx_rows, total_rows),) = sketches.approx_heavy_keys(
        df, "key", 0.002
    ).collect()
    assert (heavy_key, total_rows) == (None, 2_000_000) and abs(
        approx_rows - 4_000
    ) <= 1_000


def test_overlapping_daily_sketches_merge_without_double_counting(spark):
    df = spark.range(3_000_000).select(
        F.lit(1).alias("feed"),
        (F.col("id") % 7).alias("day"),
        (F.col("id") % 10**6).alias("key"),
    )
    sketches_df = sketches.build_key_sketches(df, ["feed", "day"], ["key"])
    merged = sketches.approx_uniqueness(sketches_df, ["feed"]).first()
    assert merged.approx_keys == pytest.approx(10**6, rel=0.02)


def test_delay_quantiles(spark, lake):
    delays = _query_exact_values(
        lake,
        "SELECT feed_id, list_sort(list(floor((epoch_us(loaded_at) - epoch_us(read_at)) / 1e6))) "
        "FROM staged_readings WHERE read_at IS NOT NULL GROUP BY ALL",
    )
    actual = _collect_estimates(estimates.approx_delay_quantiles(spark, lake))
    assert actual.keys() == delays.keys()
    for feed, (sorted_delays,) in delays.items():
        sample_count, *quantiles = actual[feed]
        assert sample_count == len(sorted_delays) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(
                bisect_left(sorted_delays, value) + 1,
                bisect_right(sorted_delays, value) + 1,
            )
            assert any(
                abs(rank - probability * sample_count) <= 0.005 * sample_count + 1
                for rank in ranks
            )


def test_sampled_reconciliation_is_exact_unbiased_and_deterministic(spark, lake):
    exact = _query_exact_values(
        lake,
        """
        SELECT reading_id, count(landing_id) AS s, count(created_at) AS t,
            sum(kwh) FILTER (created_at IS NULL) AS s_kwh,
            sum(kwh) FILTER (landing_id IS NULL) AS t_kwh,
            s = t AND s_kwh IS NOT DISTINCT FROM t_kwh
        FROM (FROM staged_readings UNION ALL BY NAME FROM warehouse_readings)
        WHERE reading_id IS NOT NULL GROUP BY reading_id""",
    )
    actual = _collect_estimates(estimates.sampled_reconciliation(spark, lake))
    assert actual.items() <= exact.items()
    assert actual == _collect_estimates(estimates.sampled_reconciliation(spark, lake))
    for is_match in (True, False):
        total_count, sample_count = (
            sum(row[-1] == is_match for row in rows.values())
            for rows in (exact, actual)
        )
        assert abs(sample_count - total_count / 10) <= 1.5 * math.sqrt(total_count) + 1
