"""Compare jobs that run configured SQL checks against the same checks evaluated in DuckDB."""

import json
import math
import re
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from tallyward.jobs import suites
from tallyward.jobs.history_sql import due_checks_query
from tallyward.jobs.lake import Lake
from tallyward.jobs.lake_sql import validation_query
from tallyward.plans.results import ResultHistory
from tallyward.plans.suite import run_checks
from tests.support import NOW, assert_rows_equal, connect_duckdb, minutes_ago, query


def _relative_difference(source: float, target: float) -> float:
    return (
        abs(source - target) / abs(source)
        if source and target
        else float(source != target)
    )


def _round_half_up(value: float) -> float:
    return math.copysign(math.floor(abs(value) + 0.5), value)


def _query_metrics(connection, sql: str) -> dict[str, float]:
    rows = query(connection, sql).to_pylist()
    values = {
        name.upper(): v for row in rows for name, v in row.items() if v is not None
    }
    if len(rows) > 1 or any(
        type(value) not in (int, float, Decimal) for value in values.values()
    ):
        raise ValueError(sql)
    return {name: float(value) for name, value in values.items()}


def _evaluate_check(connection, check: dict) -> dict:
    where = (check["where_clause"] or "").strip() or "true"
    from_clause = f"FROM {check['target_table']} WHERE {where}"
    key = check["columns_key"]
    if check["check_type"] == "FRESHNESS":
        stats = connection.sql(f"SELECT max({key})::TIMESTAMP, count(*) {from_clause}")
        ((max_date, total_rows),) = stats.fetchall()
        passed = max_date is not None and max_date >= minutes_ago(
            check["reference_value"]
        )
        return {"passed": passed, "max_date": max_date, "total_rows": total_rows}
    if check["check_type"] == "UNIQUENESS":
        key_counts = [
            n
            for (n,) in connection.sql(
                f"SELECT count(*) {from_clause} GROUP BY {key}"
            ).fetchall()
        ]
        duplicate_counts = [count for count in key_counts if count > 1]
        return {
            "passed": not duplicate_counts,
            "repeats": duplicate_counts,
            "duplicated_keys": len(duplicate_counts),
            "total_rows": sum(key_counts),
        }
    source = _query_metrics(connection, check["consistency_source_query"])
    target = _query_metrics(connection, check["consistency_target_query"])
    metric_pairs = {
        name: (source[name], target[name]) for name in source.keys() & target.keys()
    }
    differences = [_relative_difference(*pair) for pair in metric_pairs.values()]
    failed_count = sum(difference > check["threshold"] for difference in differences)
    return {
        "passed": not failed_count,
        "pairs": metric_pairs,
        "metrics_compared": len(metric_pairs),
        "metrics_failed": failed_count,
        "max_rel_diff": max(differences, default=None),
        "source_only": ",".join(sorted(source.keys() - target.keys())),
        "target_only": ",".join(sorted(target.keys() - source.keys())),
    }


@pytest.fixture(scope="module", params=["small_lake", "odd_lake"])
def lake(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def checks(lake) -> list[dict]:
    """Return each check with its expected result and metrics; inapplicable fields are None."""
    with connect_duckdb(lake) as connection:
        rows = query(connection, validation_query("check_suite")).to_pylist()
        checks = [defaultdict(lambda: None, row, executed_at=NOW) for row in rows]
        for check in checks:
            threshold = check["threshold_diff"]
            check["threshold"] = threshold if threshold and threshold > 0 else 0.01
            if check["is_active"] is False:
                continue
            check["result"], check["error"] = "ERROR", check["reason"]
            if not check["reason"]:
                try:
                    check.update(_evaluate_check(connection, check))
                    check["result"] = "OK" if check["passed"] else "KO"
                except (duckdb.Error, ValueError):
                    check["error"] = "EVALUATION_FAILED"
    return checks


def _filter_by_type(checks: list[dict], check_type: str) -> list[dict]:
    executed_checks = [
        check for check in checks if check["result"] and not check["reason"]
    ]
    matching_checks = [
        check for check in executed_checks if check["check_type"] == check_type
    ]
    assert {check["result"] for check in matching_checks} == {"OK", "KO", "ERROR"}
    return matching_checks


def _select_columns(checks: list[dict], columns: str) -> list[tuple]:
    return [tuple(check[name] for name in columns.split()) for check in checks]


def test_full_suite_matches_duckdb(spark, lake, checks):
    results_df = suites.run_checks(spark, lake)
    expected = [
        (
            c["check_id"],
            f"TASK_{c['check_id']}",
            c["check_type"],
            c["result"],
            c["error"],
            NOW,
        )
        for c in checks
        if c["result"]
    ]
    assert_rows_equal(results_df.drop("details"), expected)
    assert all(
        isinstance(json.loads(row.details), dict) for row in results_df.collect()
    )


@pytest.mark.parametrize(
    "job, check_type, measures",
    [
        (
            suites.run_freshness_checks,
            "FRESHNESS",
            "max_date reference_value total_rows executed_at",
        ),
        (
            suites.run_uniqueness_checks,
            "UNIQUENESS",
            "duplicated_keys columns_key total_rows executed_at",
        ),
        (
            suites.run_consistency_checks,
            "CONSISTENCY",
            "threshold metrics_compared metrics_failed max_rel_diff",
        ),
    ],
)
def test_single_type_job_returns_and_stores_results(
    spark, lake, checks, tmp_path, job, check_type, measures
):
    expected = _filter_by_type(checks, check_type)
    results_df = job(spark, lake, store=str(tmp_path))
    assert_rows_equal(
        results_df, _select_columns(expected, f"check_id result {measures}")
    )
    history_df = ResultHistory(spark, f"{tmp_path}/results").read()
    assert_rows_equal(
        history_df.select("check_id", "result"),
        _select_columns(expected, "check_id result"),
    )


def test_reports_duplicate_keys_for_failed_uniqueness_checks(spark, lake, checks):
    expected = [
        (check["check_id"], count)
        for check in checks
        for count in check["repeats"] or ()
    ]
    errors = [
        check
        for check in _filter_by_type(checks, "UNIQUENESS")
        if check["result"] == "ERROR"
    ]
    report_df = suites.declared_duplicate_keys(spark, lake)
    duplicates_df = report_df.filter("result = 'KO'")
    assert_rows_equal(
        report_df.filter("result != 'KO'").select("check_id"),
        _select_columns(errors, "check_id"),
    )
    assert_rows_equal(duplicates_df.select("check_id", "row_count"), expected)
    assert (
        duplicates_df.select("check_id", "key_values").distinct().count()
        == len(expected)
        > 0
    )


def test_metric_differences(spark, lake, checks):
    expected = [
        (
            check["check_id"],
            name,
            s,
            t,
            _relative_difference(s, t),
            _relative_difference(_round_half_up(s), _round_half_up(t)),
        )
        for check in _filter_by_type(checks, "CONSISTENCY")
        for name, (s, t) in (check["pairs"] or {}).items()
    ]
    assert_rows_equal(suites.metric_diff(spark, lake), expected)


def test_strict_consistency(spark, lake, checks):
    expected = [check.copy() for check in _filter_by_type(checks, "CONSISTENCY")]
    for check in expected:
        has_missing_metrics = (
            check["source_only"] or check["target_only"] or not check["pairs"]
        )
        if check["result"] == "OK" and has_missing_metrics:
            check["result"] = "KO"
    assert_rows_equal(
        suites.check_consistency_strict(spark, lake),
        _select_columns(
            expected, "check_id result metrics_compared source_only target_only"
        ),
    )


def test_run_due_checks_is_idempotent(spark, lake, checks, tmp_path):
    results = {
        check["check_id"]: check["result"] for check in checks if check["result"]
    }
    with connect_duckdb(lake) as connection:
        due_checks = query(connection, due_checks_query("check_suite")).to_pylist()
    assert 0 < len(due_checks) < len(results)
    expected = [
        (
            row["check_id"],
            row["check_type"],
            results[row["check_id"]],
            NOW,
            row["last_run"],
        )
        for row in due_checks
    ]
    for _ in range(2):
        assert_rows_equal(
            suites.run_due_checks(spark, lake, store=str(tmp_path)), expected
        )
        assert ResultHistory(spark, f"{tmp_path}/results").read().count() == len(
            due_checks
        )


def test_deploy_and_run_checks_end_to_end(spark, lake, checks, tmp_path):
    expected = set()
    for check in checks:
        reason = "DUPLICATE_ID" if check["copies"] > 1 else check["reason"]
        if reason:
            state = "REMOVED" if reason == "MISSING_KEY" else "REJECTED"
        else:
            state = "SUSPENDED" if check["is_active"] is False else "DEPLOYED"
        result = check["result"] if state == "DEPLOYED" else None
        expected.add((check["check_id"], state, reason, state != "REMOVED", result))
    for _ in range(2):
        assert_rows_equal(
            suites.deploy_and_run_checks(spark, lake, store=str(tmp_path)), expected
        )


def _compute_expected_reconciliation(connection, spec: dict, params: dict) -> tuple:
    key_sets = []
    for sql in (spec["source_query"], spec["target_query"]):
        bound_params = {name: params[name] for name in re.findall(r":([a-z_]+)", sql)}
        keys_sql = (
            f"SELECT {spec['key_fields']} FROM ({re.sub(r':(?=[a-z])', '$', sql)})"
        )
        key_sets.append(
            {
                tuple(row.values())
                for row in query(connection, keys_sql, bound_params).to_pylist()
            }
        )
    source, target = key_sets
    return (
        "OK" if source == target else "KO",
        len(source - target),
        len(target - source),
    )


def test_parameterized_reconciliation(spark, lake):
    error_result, expected = ("ERROR", None, None), []
    with connect_duckdb(lake) as connection:
        for spec in query(connection, "FROM reconciliation_specs").to_pylist():
            try:
                parsed = json.loads(spec["params"] or "{}")
            except ValueError:
                expected.append((spec["spec_id"], 1, *error_result))
                continue
            for run_number, params in enumerate(
                parsed if isinstance(parsed, list) else [parsed], 1
            ):
                try:
                    result = _compute_expected_reconciliation(connection, spec, params)
                except (duckdb.Error, KeyError):
                    result = error_result
                expected.append((spec["spec_id"], run_number, *result))
    assert {row[2] for row in expected} == {"OK", "KO", "ERROR"}
    assert_rows_equal(suites.reconcile_parameterized(spark, lake), expected)


def test_suggestions_include_expected_checks_and_run_without_errors(spark, data_root):
    lake = str(data_root / "sf0.01")
    suggestions_df = suites.suggest_checks(spark, lake)
    suggested_checks = {
        (row.check_type, row.target_table, row.columns_key or row.source_table)
        for row in suggestions_df.collect()
    }
    assert suggested_checks >= {
        ("FRESHNESS", "staged_readings", "loaded_at"),
        ("FRESHNESS", "batch_manifests", "sent_at"),
        ("UNIQUENESS", "staged_readings", "reading_id"),
        ("UNIQUENESS", "staged_readings", "meter_id, read_at"),
        ("UNIQUENESS", "meters", "meter_id"),
        ("UNIQUENESS", "feeds", "feed_id"),
        ("CONSISTENCY", "warehouse_readings", "staged_readings"),
    }
    assert ("UNIQUENESS", "staged_readings", "feed_id") not in suggested_checks

    results_df = run_checks(suggestions_df, Lake(spark, lake).catalog(), as_of=NOW)
    results = [row.result for row in results_df.select("result").collect()]
    assert len(results) == len(suggested_checks) and "ERROR" not in results
