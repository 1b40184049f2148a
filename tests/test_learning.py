"""Evaluate the failure model on holdout runs and test the learning operators for data leakage."""

from datetime import datetime, timedelta
from statistics import fmean

import pytest

from tallyward.jobs import learning
from tallyward.jobs.lake import TABLES
from tallyward.jobs.lake_sql import RUNS
from tallyward.operators import forecasts
from tallyward.sources.tables import Table
from tests.support import (
    NOW,
    assert_rows_equal,
    connect_duckdb,
    create_df,
    minutes_ago,
    query,
    collect_sorted_rows,
)

LAST_DAY = datetime(2024, 1, 30)


@pytest.mark.parametrize(
    "size, allowed_ratio", [("sf0.001", 1.05), ("sf0.01", 1), ("sf0.1", 1)]
)
def test_failure_model_brier_score_against_baseline(
    spark, data_root, tmp_path, size, allowed_ratio
):
    lake = str(data_root / size)
    with connect_duckdb(lake) as connection:
        sql = f"""
            SELECT check_id, executed_at, result <> 'OK' AS failed,
                lag(failed) OVER (PARTITION BY check_id ORDER BY executed_at) AS failed_last
            FROM ({RUNS}) QUALIFY failed_last IS NOT NULL"""
        examples = collect_sorted_rows(query(connection, sql))
    baseline_rates = {
        outcome: fmean(
            failed
            for _, ts, failed, prev_failed in examples
            if ts < LAST_DAY and prev_failed == outcome
        )
        for outcome in (True, False)
    }
    holdout = [example for example in examples if example[1] >= LAST_DAY]
    baseline_brier = fmean(
        (baseline_rates[prev_failed] - failed) ** 2
        for _, _, failed, prev_failed in holdout
    )

    predictions = collect_sorted_rows(
        learning.predict_check_failure(spark, lake, store=str(tmp_path))
    )
    assert_rows_equal(
        [row[:3] for row in predictions], [example[:3] for example in holdout]
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
    model_brier = fmean(
        (probability - failed) ** 2 for _, _, failed, probability in predictions
    )
    assert model_brier <= allowed_ratio * baseline_brier
    metrics_df = Table(spark, f"{tmp_path}/failure_model_errors").read()
    assert_rows_equal(metrics_df, [(len(holdout), model_brier, baseline_brier)])


def _create_history_df(spark, results: list[str]):
    rows = [
        ("a", minutes_ago(-40 * index), result) for index, result in enumerate(results)
    ]
    return create_df(
        spark, "check_id string, executed_at timestamp, result string", rows
    )


def test_features_depend_only_on_earlier_runs(spark):
    prior_results = ["OK", "KO", "OK", "ERROR", "KO", "OK", "OK", "OK"]
    passing_df, failing_df = (
        forecasts.build_failure_examples(
            _create_history_df(spark, [*prior_results, latest])
        )
        for latest in ("OK", "KO")
    )
    assert_rows_equal(passing_df.drop("failed"), failing_df.drop("failed"))


def test_model_without_training_data_predicts_50_percent(spark):
    examples_df = forecasts.build_failure_examples(
        _create_history_df(spark, ["KO"] * 9)
    )
    model = forecasts.fit_failure_model(examples_df.filter("false"))
    assert_rows_equal(
        forecasts.score_failures(examples_df, model).select("probability"), [(0.5,)] * 8
    )


def test_forecasts_extrapolate_linear_trends(spark):
    def make_series(
        check_id: str, num_points: int, step: timedelta, growth: int
    ) -> list[dict]:
        return [
            {
                "check_id": check_id,
                "executed_at": NOW - index * step,
                "details": f'{{"TOTAL_ROWS":{1000 - index * growth}}}',
            }
            for index in range(num_points)
        ]

    interval = timedelta(minutes=15)
    rows = [
        *make_series("growing", 5, interval, 10),
        *make_series("constant", 5, interval, 0),
        *make_series("too few", 4, 4 * interval, 10),
        *make_series("too brief", 5, interval - timedelta(microseconds=1), 10),
    ]
    assert_rows_equal(
        forecasts.forecast_row_counts(create_df(spark, TABLES["check_results"], rows)),
        [("growing", 5, NOW, 1000.0, 1960.0), ("constant", 5, NOW, 1000.0, 1000.0)],
    )
