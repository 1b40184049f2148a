"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from tallyward import check_freshness, check_uniqueness, reconcile_keys
from tallyward.jobs import estimates, history, learning, readings, suites, warehouse
from tallyward.jobs.lake import Lake
from tallyward.operators.changes import capture_changes, merge_rows
from tallyward.operators.freshness import measure_freshness
from tallyward.operators.shared_scans import measure_table
from tests.support import (
    NO_BROADCAST,
    large_table_routes,
    plan_of,
    settings,
    write_lake,
)


@pytest.fixture(autouse=True)
def full_plans(spark):
    with settings(spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture
def staged(spark, small_lake):
    return Lake(spark, small_lake).read("staged_readings")


def _get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_freshness_pushes_down_filter_and_avoids_hash_shuffle(staged):
    plan = plan_of(check_freshness(staged, "loaded_at", 60, "feed_id = 7"))
    assert "EqualTo(feed_id,7)" in plan and "hashpartitioning" not in plan
    assert _get_scanned_columns(plan) == [{"feed_id", "loaded_at"}]


def test_shared_scan_pushes_down_combined_filters(staged):
    probes = [("loaded_at", "feed_id = 7"), ("read_at", "feed_id = 8")]
    plan = plan_of(measure_freshness(staged, probes))
    assert "Or(EqualTo(feed_id,7),EqualTo(feed_id,8))" in plan
    assert _get_scanned_columns(plan) == [{"feed_id", "loaded_at", "read_at"}]


def test_uniqueness_counts_keys_and_rows_in_one_scan(staged):
    plan = plan_of(check_uniqueness(staged, "meter_id, read_at", "feed_id = 7"))
    assert "EqualTo(feed_id,7)" in plan and plan.count("hashpartitioning") == 1
    assert _get_scanned_columns(plan) == [{"feed_id", "meter_id", "read_at"}]


def test_freshness_and_uniqueness_checks_share_one_table_scan(staged):
    filters = ["feed_id = 7", "feed_id = 8", "feed_id = 7"]
    keys = {1: "reading_id", 2: "meter_id"}
    plan = plan_of(measure_table(staged, filters, {0: "loaded_at"}, keys))
    assert "Or(EqualTo(feed_id,7),EqualTo(feed_id,8))" in plan
    assert _get_scanned_columns(plan) == [
        {"feed_id", "loaded_at", "reading_id", "meter_id"}
    ]
    assert plan.count("hashpartitioning") == 1


def test_hot_key_detection_samples_once_and_pushes_down_filter(
    spark, odd_lake, monkeypatch
):
    sample_calls, df_class = [], type(spark.range(0))
    original_sample = df_class.sample
    monkeypatch.setattr(
        df_class,
        "sample",
        lambda *a, **kw: sample_calls.append(a) or original_sample(*a, **kw),
    )
    counts_df = Lake(spark, odd_lake).read("check_results").groupBy("check_id").count()
    hot_key_row = counts_df.dropna().orderBy("count", ascending=False).first()
    with large_table_routes(spark, hot_key_rows=20):
        plan = plan_of(history.flapping_checks(spark, odd_lake))
    assert (
        re.search(rf"PushedFilters: .*{hot_key_row.check_id}", plan)
        and len(sample_calls) == 1
    )


def test_key_reconciliation_uses_one_shuffle_and_no_join(spark, small_lake):
    plan = plan_of(
        reconcile_keys(*Lake(spark, small_lake).source_and_target(), ["reading_id"])
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert _get_scanned_columns(plan) == [{"reading_id"}] * 2


def test_alert_scan_is_filtered_to_reconciled_days(spark, tmp_path):
    plan = plan_of(suites.reconcile_and_alert(spark, write_lake(tmp_path)))
    (alert_filters,) = re.findall(
        r"PushedFilters: (.*) ReadSchema: .*previous_result", plan
    )
    assert "In(executed_at, [2024-01-30" in alert_filters


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (history.failure_incidents, 1),
        (history.flapping_checks, 1),
        (history.metric_drift_daily, 1),
        (history.row_count_jumps, 1),
        (history.results_with_definition_version, 1),
        (learning.learn_metric_thresholds, 1),
        (history.missed_runs, 2),
    ],
)
def test_windowed_reports_shuffle_each_input_once(spark, small_lake, job, shuffles):
    assert plan_of(job(spark, small_lake)).count("Exchange") == shuffles


def test_merge_and_change_capture_shuffle_each_side_once(spark, small_lake):
    lake = Lake(spark, small_lake)
    target_df = lake.read("warehouse_readings")
    latest_df = lake.latest_readings()
    merged_df = merge_rows(target_df, latest_df, ["reading_id"])
    before_df = target_df.select(*latest_df.columns)
    changes_df = capture_changes(
        before_df, latest_df, ["reading_id"], after_is_grouped=True
    )
    assert [plan_of(df).count("Exchange") for df in (merged_df, changes_df)] == [2, 2]


def test_nested_key_scan_prunes_unused_fields(spark, small_lake):
    plan = plan_of(readings.duplicate_keys_normalized(spark, small_lake))
    assert _get_scanned_columns(plan) == [{"meter_id", "serial_no", "site", "region"}]


def test_backfill_limits_rows_per_key_before_shuffle(spark, small_lake):
    plan = plan_of(readings.uniqueness_backfill(spark, small_lake))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("job", [history.metric_drift_daily, history.threshold_what_if])
def test_details_are_parsed_once_per_row(spark, small_lake, job):
    assert plan_of(job(spark, small_lake)).count("parseJson") == 1


@pytest.mark.parametrize(
    "job",
    [
        readings.duplicate_keys,
        readings.stale_intervals,
        readings.batch_control_totals,
        warehouse.reconcile_row_values,
        warehouse.explain_missing_readings,
        estimates.sampled_reconciliation,
    ],
)
def test_unused_remark_column_is_pruned(spark, small_lake, job):
    scans = _get_scanned_columns(plan_of(job(spark, small_lake)))
    assert scans and not any("remark" in columns for columns in scans)
