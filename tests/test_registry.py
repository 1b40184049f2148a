"""Test the check lifecycle in the control tables."""

import json
from datetime import timedelta

import pytest

from tallyward import Catalog, CheckRegistry, Dispatcher
from tallyward.jobs.lake import TABLES
from tests.support import (
    NOW,
    assert_rows_equal,
    crash_after,
    definition,
    definitions,
    create_df,
)


def _collect_tasks(registry) -> dict[str, tuple]:
    return {
        t.check_id: (t.state, t.columns_key) for t in registry.tasks.read().collect()
    }


def _collect_defined_check_ids(registry) -> list[str]:
    return sorted(row.check_id for row in registry.definitions.read().collect())


def _create_requests_df(spark, *bodies: dict):
    rows = [
        {
            "request_id": request_id,
            "requested_at": NOW,
            "requested_by": "me",
            "operation": "UPSERT",
            "check_id": body["check_id"],
            "body": json.dumps(body),
        }
        for request_id, body in enumerate(bodies)
    ]
    return create_df(spark, TABLES["definition_requests"], rows)


def test_load_resets_registry_and_records_rejected_requests(spark, tmp_path):
    registry = CheckRegistry(
        spark, str(tmp_path), definitions(spark, definition("earlier"))
    )
    registry.results.append(
        create_df(spark, TABLES["check_results"], [{"check_id": "earlier"}])
    )
    malformed = definition("refused", schedule=15)
    registry.load(
        _create_requests_df(spark, definition("a"), definition("a"), malformed), NOW
    )

    assert _collect_defined_check_ids(registry) == ["a", "a"]
    assert registry.results.read().isEmpty()
    assert_rows_equal(
        registry.refusals.read().select("body", "status"),
        [(json.dumps(malformed), "MALFORMED")],
    )


def test_deploy_is_idempotent_and_drop_removes_checks(spark, tmp_path):
    registry = CheckRegistry(spark, str(tmp_path))
    registry.declare(
        definitions(
            spark,
            definition("on"),
            definition("off", is_active=False),
            definition("keyless", columns_key=" "),
            definition("odd", "OTHER"),
        )
    )
    for _ in range(2):
        registry.deploy()
        assert _collect_tasks(registry) == {
            "on": ("DEPLOYED", "id"),
            "off": ("SUSPENDED", "id"),
        }
        assert _collect_defined_check_ids(registry) == ["odd", "off", "on"]

    report_df = registry.drop(
        create_df(spark, "check_id string", zip(["on", "on", "odd", "ON", None]))
    )
    assert_rows_equal(
        report_df, [("on", "DROPPED"), ("odd", "DROPPED"), ("ON", "NOT_FOUND")]
    )
    assert (
        list(_collect_tasks(registry))
        == _collect_defined_check_ids(registry)
        == ["off"]
    )


def test_task_keeps_parameters_until_redeployed(spark, tmp_path):
    def make_check(target_value: int) -> dict:
        return definition(
            "c", "CONSISTENCY", consistency_target_query=f"select {target_value} as n"
        )

    registry = CheckRegistry(spark, str(tmp_path), definitions(spark, make_check(1)))
    registry.upsert(_create_requests_df(spark, make_check(2)), NOW)
    assert registry.run(Catalog(spark)).first().result == "OK"
    registry.deploy()
    assert registry.run(Catalog(spark)).first().result == "KO"


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_batch_is_dispatched_exactly_once_after_crash(spark, tmp_path, writes):
    check_ids = ["untouched", "edited", "deleted", "emptied", "spoiled"]
    registry = CheckRegistry(
        spark, str(tmp_path), definitions(spark, *map(definition, check_ids))
    )
    cases = [
        (definition("edited", columns_key="other"), "INSERT", "REPLACED"),
        (definition("deleted"), "DELETE", "DROPPED"),
        (definition("emptied", columns_key=""), "INSERT", "REMOVED"),
        (definition("spoiled", "OTHER"), "INSERT", "REJECTED"),
        (definition("new"), "INSERT", "CREATED"),
        (definition("paused", is_active=False), "INSERT", "SUSPENDED"),
        (definition("unknown"), "DELETE", "NOT_FOUND"),
    ]
    rows = [
        row | {"action": action, "version": 1, "change_id": change_id}
        for change_id, (row, action, _) in enumerate(cases)
    ]
    changes_df = create_df(spark, TABLES["definition_changes"], rows)
    with crash_after(writes):
        registry.dispatch(changes_df, "first")
    report_df = registry.dispatch(changes_df, "first")

    assert_rows_equal(
        report_df.select("check_id", "outcome"),
        [(row["check_id"], outcome) for row, _, outcome in cases],
    )
    assert _collect_defined_check_ids(registry) == [
        "edited",
        "new",
        "paused",
        "spoiled",
        "untouched",
    ]
    assert _collect_tasks(registry) == {
        "untouched": ("DEPLOYED", "id"),
        "edited": ("DEPLOYED", "other"),
        "new": ("DEPLOYED", "id"),
        "paused": ("SUSPENDED", "id"),
    }
    output_tables = registry.tasks, registry.definitions, registry.dispatches
    assert [table.version() for table in output_tables] == [1] * 3


def test_dispatcher_applies_changes_and_is_noop_when_none_are_pending(spark, tmp_path):
    registry = CheckRegistry(spark, str(tmp_path))
    keyless = definition("keyless", columns_key=None)
    registry.declare(definitions(spark, *map(definition, ["a", "b", "c"]), keyless))
    with crash_after(3):
        Dispatcher(registry).dispatch_pending()
    Dispatcher(registry).dispatch_pending()
    assert (
        sorted(_collect_tasks(registry))
        == _collect_defined_check_ids(registry)
        == ["a", "b", "c"]
    )

    registry.upsert(
        _create_requests_df(spark, definition("a", columns_key="other")), NOW
    )
    registry.declare(definitions(spark, definition("b", columns_key="again")))
    registry.definitions.replace(registry.definitions.read().filter("check_id != 'c'"))
    states_df = Dispatcher(registry).dispatch_pending()
    assert _collect_tasks(registry) == {"a": ("DEPLOYED", "other")}
    assert_rows_equal(
        states_df,
        [
            ("a", "DEPLOYED", None),
            ("b", "REJECTED", "DUPLICATE_ID"),
            ("c", "DROPPED", None),
            ("keyless", "REMOVED", "MISSING_KEY"),
        ],
    )

    tables = (registry.definitions, registry.tasks, registry.changes)
    versions = [table.version() for table in tables]
    Dispatcher(registry).dispatch_pending()
    assert [table.version() for table in tables] == versions


def test_redeclaring_dropped_check_recreates_task(spark, tmp_path):
    registry = CheckRegistry(spark, str(tmp_path))
    assert Dispatcher(registry).dispatch_pending().isEmpty()
    check_df = definitions(spark, definition("a"))
    registry.declare(check_df)
    Dispatcher(registry).dispatch_pending()

    registry.drop(check_df)
    registry.declare(check_df)
    Dispatcher(registry).dispatch_pending()
    assert _collect_tasks(registry) == {"a": ("DEPLOYED", "id")}


def test_running_dispatcher_applies_changes_automatically(spark, tmp_path):
    registry = CheckRegistry(spark, str(tmp_path))
    with Dispatcher(registry).running("100 milliseconds"):
        keyless = definition("keyless", columns_key="")
        registry.declare(definitions(spark, *map(definition, ["a", "b", "c"]), keyless))
        registry.upsert(
            _create_requests_df(spark, definition("a", columns_key="other")), NOW
        )
        registry.drop(create_df(spark, "check_id string", [("b",)]))
    assert _collect_tasks(registry) == {
        "a": ("DEPLOYED", "other"),
        "c": ("DEPLOYED", "id"),
    }
    assert _collect_defined_check_ids(registry) == ["a", "c"]


def test_daily_cron_check_runs_once_per_day(spark, tmp_path):
    daily_check = definition(
        "daily", "CONSISTENCY", schedule="USING CRON 0 6 * * * UTC"
    )
    registry = CheckRegistry(spark, str(tmp_path), definitions(spark, daily_check))
    run_times = [NOW + timedelta(hours=hours) for hours in (7, 29.9, 30)]
    assert [registry.run_due(Catalog(spark), time).count() for time in run_times] == [
        1,
        0,
        1,
    ]
