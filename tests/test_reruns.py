"""Test that stateful jobs are idempotent on unchanged input and process new input incrementally."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from tallyward import CheckRegistry
from tallyward.jobs import catalog, history, streams, suites, warehouse
from tallyward.jobs.lake import Lake
from tallyward.plans.releases import GuardedTable
from tests.support import (
    NOW,
    assert_rows_equal,
    crash_after,
    definition,
    minutes_ago,
    add_row_index,
    make_result_row,
    write_lake,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that rewrites the lake tables and runs a job, reusing the same store."""

    def run(job, **tables):
        return job(
            spark,
            write_lake(tmp_path / "lake", **tables),
            store=str(tmp_path / "store"),
        )

    return run


@pytest.fixture
def run_twice(run, tmp_path):
    """Wrap `run` to assert that a second run returns the same rows and writes no tables."""

    def run_twice(job, **tables):
        first_rows = run(job, **tables).collect()
        success_markers = set(tmp_path.rglob("_SUCCESS"))
        assert_rows_equal(rerun_df := run(job, **tables), first_rows)
        assert set(tmp_path.rglob("_SUCCESS")) == success_markers
        return rerun_df

    return run_twice


def test_append_results_adds_only_new_rows(run, run_twice):
    old = [
        make_result_row("a", "OK", 3000, details='{"TOTAL_ROWS":1}'),
        make_result_row("a", "KO", 5, details="{"),
    ]
    new = [*old, make_result_row(None, None, None), make_result_row("late", "OK", 9000)]
    assert run_twice(history.append_results, check_results=old).count() == 2
    assert_rows_equal(
        run(history.append_results, check_results=old + new).select(
            "check_id", "total_rows"
        ),
        [("a", 1), ("a", 1), ("a", None), ("a", None), (None, None), ("late", None)],
    )


def test_new_snapshot_appends_to_change_log(run, run_twice):
    job = catalog.capture_definition_changes
    checks = [definition("a"), definition("b")]
    assert run_twice(job, check_definitions=checks[:1]).count() == 1
    change_log_df = run(job, check_definitions=checks).select(
        "check_id", "action", "version"
    )
    assert_rows_equal(change_log_df, [("a", "INSERT", 1), ("b", "INSERT", 2)])


def test_check_added_to_suite_is_deployed_and_run(spark, tmp_path, run, run_twice):
    suite = [
        definition("keyless", columns_key=""),
        *(definition(n, "CONSISTENCY") for n in "ab"),
    ]
    assert run_twice(suites.deploy_and_run_checks, check_suite=suite[:2]).count() == 2
    assert_rows_equal(
        run(suites.deploy_and_run_checks, check_suite=suite).select(
            "check_id", "state", "result"
        ),
        [
            ("keyless", "REMOVED", None),
            ("a", "DEPLOYED", "OK"),
            ("b", "DEPLOYED", "OK"),
        ],
    )
    assert CheckRegistry(spark, str(tmp_path / "store")).results.read().count() == 2


def test_dispatch_is_incremental_and_late_change_does_not_override_newer(
    run, run_twice
):
    changes = [
        ("a", "INSERT", 5),
        ("b", "INSERT", 5),
        ("c", "INSERT", 6),
        ("a", "DELETE", 4),
    ]
    change_feed = add_row_index(
        "change_id", (definition(i, action=a, version=v) for i, a, v in changes)
    )
    job = catalog.dispatch_definition_changes
    assert run_twice(job, definition_changes=change_feed[:2]).count() == 2
    report_df = run(job, definition_changes=change_feed).select(
        "check_id", "version", "outcome"
    )
    assert_rows_equal(report_df, [("c", 6, "CREATED"), ("a", 5, "REPLACED")])


def _make_request_row(
    check_id: str | None, age_minutes: int, operation: str = "UPSERT", **overrides
) -> dict:
    body = json.dumps(definition("ignored", **overrides))
    requested_at = minutes_ago(age_minutes)
    return {
        "check_id": check_id,
        "requested_at": requested_at,
        "operation": operation,
        "body": body,
    }


def test_streamed_edits_update_tasks_despite_crash_and_late_arrival(run):
    existing = [
        definition(name)
        for name in ("untouched", "edited", "dropped", "twice", "twice")
    ]
    existing += [definition(name, columns_key=" ") for name in ("keyless", "mended")]
    requests = add_row_index(
        "request_id",
        [
            _make_request_row("edited", 5, columns_key="loses the tie"),
            _make_request_row("edited", 5, columns_key="wins"),
            _make_request_row("edited", 1, schedule=15),
            _make_request_row("dropped", 5, "DROP"),
            _make_request_row("unknown", 5, "DROP"),
            _make_request_row("untouched", 5, "drop"),
            _make_request_row(None, 5, "DROP"),
            _make_request_row("mended", 5, is_active=False),
            _make_request_row("emptied", 5, columns_key=""),
            _make_request_row("dropped", 9),
            _make_request_row("new", 0),
        ],
    )
    job = streams.stream_edits_to_tasks
    with crash_after(7):
        run(job, check_definitions=existing, definition_requests=requests[:9])
    tasks_df = run(job, check_definitions=existing, definition_requests=requests)
    assert_rows_equal(
        tasks_df.select(
            "check_id", "request_id", "still_defined", "state", "reason", "columns_key"
        ),
        [
            ("untouched", None, True, "DEPLOYED", None, "id"),
            ("twice", None, True, "REJECTED", "DUPLICATE_ID", None),
            ("keyless", None, False, "REMOVED", "MISSING_KEY", None),
            ("edited", 1, True, "DEPLOYED", None, "wins"),
            ("dropped", 3, False, "DROPPED", None, None),
            ("unknown", 4, False, "DROPPED", None, None),
            ("mended", 7, True, "SUSPENDED", None, "id"),
            ("emptied", 8, False, "REMOVED", "MISSING_KEY", None),
            ("new", 10, True, "DEPLOYED", None, "id"),
        ],
    )


def test_reconciliation_alert_opens_on_failure_and_closes_on_recovery(run_twice):
    query_template = "select reading_id from {}_readings where feed_id = :feed"
    spec = {
        "spec_id": "R",
        "source_query": query_template.format("staged"),
        "target_query": query_template.format("warehouse"),
        "key_fields": "reading_id",
        "params": json.dumps([{"feed": 1}, {"feed": 2}, {}]),
    }
    yesterday = NOW - timedelta(days=1)
    results_df = run_twice(
        suites.reconcile_and_alert,
        reconciliation_specs=[spec],
        staged_readings=[
            {"reading_id": 1, "feed_id": 1, "loaded_at": yesterday},
            {"reading_id": 2, "feed_id": 2, "loaded_at": minutes_ago(1439)},
        ],
        warehouse_readings=[
            {"reading_id": 1, "feed_id": 1, "created_at": minutes_ago(1)}
        ],
        check_results=[make_result_row("R#3", "KO", 9000)],
    )
    assert_rows_equal(
        results_df.drop("check_name", "check_type"),
        [
            ("R#1", yesterday, "KO", 1, 0, "OPENED"),
            ("R#1", NOW, "OK", 0, 0, "RECOVERED"),
            ("R#2", yesterday, "OK", 0, 0, None),
            ("R#2", NOW, "KO", 1, 0, "OPENED"),
            ("R#3", yesterday, "ERROR", None, None, "CHANGED"),
            ("R#3", NOW, "ERROR", None, None, None),
        ],
    )


def test_candidate_is_published_only_if_no_check_regresses(
    spark, tmp_path, run, run_twice
):
    def make_check(check_id: str, check_type: str, key: str) -> dict:
        return definition(
            check_id, check_type, columns_key=key, target_table="warehouse_readings"
        )

    def get_published_ids() -> list[int]:
        lake = Lake(spark, tmp_path / "lake")
        table_name = "warehouse_readings"
        df = GuardedTable(
            f"{tmp_path}/store/{table_name}", lake, "lake", table_name
        ).read()
        return sorted(row.reading_id for row in df.collect())

    tables = {
        "check_suite": [
            make_check("fresh", "FRESHNESS", "updated_at"),
            make_check("unique", "UNIQUENESS", "meter_id"),
            make_check("broken", "UNIQUENESS", "no_such_column"),
            definition("elsewhere"),
        ],
        "warehouse_readings": [
            {"reading_id": 1, "meter_id": 1, "updated_at": minutes_ago(90.01)}
        ],
    }
    new_readings = [{"reading_id": n, "meter_id": 2, "kwh": Decimal(1)} for n in (2, 3)]
    staged = add_row_index("landing_id", new_readings)
    job = warehouse.audit_before_publish

    with crash_after(3):
        run(job, staged_readings=staged[:1], **tables)
    assert get_published_ids() == [1]
    assert_rows_equal(
        run_twice(job, staged_readings=staged[:1], **tables).drop("check_type"),
        [
            ("fresh", "KO", "OK", 5400.6, 0.0, False, True),
            ("unique", "OK", "OK", 0.0, 0.0, False, True),
            ("broken", "ERROR", "ERROR", None, None, False, True),
        ],
    )
    assert get_published_ids() == [1, 2]
    regressed_df = run(job, staged_readings=staged, **tables).filter("regressed")
    assert_rows_equal(
        regressed_df.select("check_id", "measure_after", "published"),
        [("unique", 1.0, False)],
    )
    assert get_published_ids() == [1, 2]
