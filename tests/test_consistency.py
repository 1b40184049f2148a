"""Tests for comparing metrics and reconciling keys between a source and a target."""

import math

import pytest

from tallyward import (
    check_consistency,
    metric_diff,
    reconcile_keys,
    reconciliation_verdict,
)
from tests.support import assert_rows_equal, create_df


def _create_metrics_df(spark, **metrics):
    return create_df(spark, ", ".join(f"{name} double" for name in metrics), [metrics])


@pytest.mark.parametrize(
    "source, target, threshold, difference, result",
    [
        (100, 100, 0.05, 0.0, "OK"),
        (100, 105, 0.05, 0.05, "OK"),
        (100, 106, 0.05, 0.06, "KO"),
        (0, 0, 0.05, 0.0, "OK"),
        (0, 7, 0.05, 1.0, "KO"),
        (7, 0, 0.05, 1.0, "KO"),
        (100, 80, 0.2, 0.2, "OK"),
        (80, 100, 0.2, 0.25, "KO"),
        (-10, 10, 0.05, 2.0, "KO"),
        (100, 103, None, 0.03, "KO"),
        (100, 103, math.nan, 0.03, "KO"),
        (1000, 1005, 0, 0.005, "OK"),
        (1, 1.25, 0.05, 0.25, "KO"),
        (5, None, 0.05, None, "OK"),
        (0, None, 0.05, None, "OK"),
        (5, math.nan, 0.05, math.nan, "KO"),
    ],
)
def test_consistency_result(spark, source, target, threshold, difference, result):
    result_df = check_consistency(
        _create_metrics_df(spark, n=source),
        _create_metrics_df(spark, n=target),
        threshold,
    )
    assert_rows_equal(
        result_df.select("result", "max_rel_diff"), [(result, difference)]
    )


def test_metrics_match_by_name_ignoring_case_and_column_order(spark):
    source_df = _create_metrics_df(spark, rows=10, Total=2.5, only_here=1)
    target_df = _create_metrics_df(spark, TOTAL=3.4, rows=10)
    assert_rows_equal(
        metric_diff(source_df, target_df),
        [("ROWS", 10.0, 10.0, 0.0), ("TOTAL", 2.5, 3.4, 0.36)],
    )
    assert_rows_equal(
        metric_diff(source_df, target_df, scale=0).select("rel_diff"), [(0.0,), (0.0,)]
    )


@pytest.mark.parametrize(
    "target, strict_result",
    [
        ("select 1 as n, 2 as total", "OK"),
        ("select 1 as n, null as total", "KO"),
        ("select 1 as other", "KO"),
        ("select 1 as n, 2 as total where false", "KO"),
    ],
)
def test_missing_metrics_fail_only_in_strict_mode(spark, target, strict_result):
    source = spark.sql("select 1 as n, 2 as total")
    target = spark.sql(target)
    assert check_consistency(source, target).first().result == "OK"
    assert (
        check_consistency(source, target, strict=True).first().result == strict_result
    )


def test_multiple_metric_rows_raise_error(spark):
    with pytest.raises(Exception, match="more than one row"):
        check_consistency(spark.range(2), spark.range(1)).collect()


def test_keys_are_compared_as_sets_with_null_safe_equality(spark):
    source_df = create_df(spark, "k int", zip([1, 1, 2, 2, None]))
    target_df = create_df(spark, "k int", zip([2, 3, None]))
    unmatched_df = reconcile_keys(source_df, target_df, ["k"])
    assert_rows_equal(unmatched_df, [(1, "SOURCE_ONLY", 2), (3, "TARGET_ONLY", 1)])
    assert_rows_equal(reconciliation_verdict(unmatched_df), [(1, 1, "KO")])
    assert_rows_equal(
        reconciliation_verdict(reconcile_keys(source_df, source_df, ["k"])),
        [(0, 0, "OK")],
    )
