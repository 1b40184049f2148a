"""Test jobs on tiny lakes against hand-computed results, covering ties, nulls and boundaries."""

from datetime import date, datetime, timedelta
from itertools import accumulate
from math import nan

import pytest

from tallyward.jobs import catalog, history, learning, lineage, warehouse
from tests.support import (
    NOW,
    assert_rows_equal,
    definition,
    minutes_ago,
    add_row_index,
    make_result_row,
    write_lake,
)

START = datetime(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_lake(tmp_path, **tables))


def _make_run_rows(check_id: str, result_codes: str) -> list[dict]:
    """Build one result row per code (O, K or E), one minute apart, starting 100 minutes ago."""
    result_by_code = {"O": "OK", "K": "KO", "E": "ERROR"}
    return [
        make_result_row(check_id, result_by_code[code], 100 - i)
        for i, code in enumerate(result_codes)
    ]


def _make_update_rows(check_id: str, version: int, old: dict, new: dict) -> list[dict]:
    commit = {"version": version, "committed_at": minutes_ago(50)}
    row_images = {"DELETE": old, "INSERT": new}.items()
    return [
        definition(check_id, action=action, **commit, **row)
        for action, row in row_images
    ]


def test_table_health(run):
    tables = {"ko": "a b c", "error": "b d", "unknown": "c c d", "ok": "c"}
    checks = [
        definition(i, target_table=t) for t, ids in tables.items() for i in ids.split()
    ]
    checks += [definition("a", target_table="ok", is_active=False)]
    checks += [definition("a", target_schema=None)]
    results = [
        *(make_result_row("a", result, 5) for result in ("OK", "KO")),
        *(make_result_row("b", result, 7) for result in ("KO", "ERROR")),
        *(
            make_result_row("c", *args)
            for args in (("KO", 10), ("OK", 9), ("ko", 1), ("KO", None))
        ),
    ]
    assert_rows_equal(
        run(history.table_health, check_definitions=checks, check_results=results),
        [
            ("lake", "ko", 1, 1, 1, 0, minutes_ago(5), "KO"),
            ("lake", "error", 0, 0, 1, 1, minutes_ago(7), "ERROR"),
            ("lake", "unknown", 1, 0, 0, 1, minutes_ago(9), "UNKNOWN"),
            ("lake", "ok", 1, 0, 0, 0, minutes_ago(9), "OK"),
        ],
    )


def test_quality_scorecard(run):
    checks = [definition("a"), definition("twice"), definition("twice")]
    results = [
        make_result_row("a", "OK", 0),
        make_result_row("a", "OK", 1),
        make_result_row("a", "KO", 1),
    ]
    results += [
        make_result_row("twice", "ERROR", 1),
        make_result_row("unknown", "OK", 1),
        make_result_row(None, "KO", 1),
    ]
    today = date(2024, 1, 31)
    yesterday = date(2024, 1, 30)
    assert_rows_equal(
        run(history.quality_scorecard, check_definitions=checks, check_results=results),
        [
            (3, "lake", "UNIQUENESS", today, 1, 1, 0, 0, 1.0),
            (3, "lake", "UNIQUENESS", yesterday, 1, 1, 1, 0, 0.0),
            (3, None, None, yesterday, 2, 2, 0, 1, 0.5),
            (2, "lake", "UNIQUENESS", None, 2, 1, 1, 0, 0.5),
            (2, None, None, None, 2, 2, 0, 1, 0.5),
            (1, "lake", None, None, 2, 1, 1, 0, 0.5),
            (1, None, None, None, 2, 2, 0, 1, 0.5),
            (0, None, None, None, 4, 3, 1, 1, 0.5),
        ],
    )


def test_failure_incidents(run):
    results = _make_run_rows("a", "KEOOK") * 2 + _make_run_rows("fine", "OO")
    results += [
        make_result_row("b", "OK", 2),
        make_result_row("b", "KO", 2),
        make_result_row("b", "OK", 1.99),
    ]
    assert_rows_equal(
        run(history.failure_incidents, check_results=results),
        [
            ("a", minutes_ago(100), minutes_ago(99), 2, 1, minutes_ago(98), 120),
            ("a", minutes_ago(96), minutes_ago(96), 1, 0, None, None),
            ("b", minutes_ago(2), minutes_ago(2), 1, 0, minutes_ago(1.99), 0),
        ],
    )


def test_flapping_checks(run):
    results = _make_run_rows("just within ten", "OKOOOOOOKO") + _make_run_rows(
        "just beyond", "OKOOOOOOOKO"
    )
    results += _make_run_rows("errors aside", "OKEOKEOKK") + _make_run_rows(
        "only errors", "OEOEOEO"
    )
    assert_rows_equal(
        run(history.flapping_checks, check_results=results),
        [
            ("just within ten", 10, 4, 4, minutes_ago(91), minutes_ago(91)),
            ("errors aside", 7, 5, 5, minutes_ago(94), minutes_ago(92)),
        ],
    )


def test_orphaned_tasks(run):
    changes = _make_update_rows("deleted", 1, {}, {})[:1] + _make_update_rows(
        "updated", 1, {}, {}
    )
    changes += _make_update_rows("paused", 1, {}, {"is_active": False})
    checks = [definition(name, is_active=False) for name in ("off", "half off")]
    check_ids = [
        "deleted",
        "updated",
        "paused",
        "off",
        "half off",
        "of suite",
        "unknown",
        None,
    ]
    results = [
        make_result_row(i, None, minutes) for i in check_ids for minutes in (50, 10, 10)
    ]
    orphaned_df = run(
        history.orphaned_tasks,
        check_definitions=[*checks, definition("half off")],
        check_suite=[definition("of suite", is_active=False)],
        definition_changes=add_row_index("change_id", changes),
        check_results=results,
    )
    assert_rows_equal(
        orphaned_df,
        [
            ("deleted", "DELETED", minutes_ago(50), 1, minutes_ago(10)),
            ("paused", "INACTIVE", minutes_ago(50), 1, minutes_ago(10)),
            ("off", "INACTIVE", START, 2, minutes_ago(10)),
            ("unknown", "UNDEFINED", START, 2, minutes_ago(10)),
        ],
    )


def test_redundant_checks(run):
    checks = [
        definition("a"),
        definition(
            "B",
            columns_key="\xa0id\t",
            where_clause=" ",
            reference_value=1,
            schedule="x",
        ),
        definition("upper", columns_key="ID"),
        definition("A off", is_active=False),
        *[definition("A twice")] * 2,
        *(definition(f"f{sla}", "FRESHNESS", reference_value=sla) for sla in (1, 2)),
        *(
            definition(
                f"c{n}", "CONSISTENCY", threshold_diff=threshold, target_table=f"t{n}"
            )
            for n, threshold in enumerate((0.01, nan, 0.0, 0.02))
        ),
    ]
    assert_rows_equal(
        run(catalog.redundant_checks, check_definitions=checks),
        [
            ("a", "UNIQUENESS", "B", 2),
            *((i, "CONSISTENCY", "c0", 3) for i in ("c1", "c2")),
        ],
    )


def test_check_coverage(run):
    checks = [
        definition(t, t, target_table="full") for t in ("FRESHNESS", "CONSISTENCY")
    ]
    checks += [
        definition("u", target_table="full", source_schema="raw", source_table="feed")
    ]
    checks += [
        definition("on"),
        definition("off", is_active=False, source_table="half named"),
    ]
    checks += [definition("twice", target_table="Things")] * 2
    assert_rows_equal(
        run(catalog.check_coverage, check_definitions=checks),
        [
            ("lake", "full", 1, 1, 1, 0, "FULL"),
            ("raw", "feed", 0, 0, 0, 0, "NONE"),
            ("lake", "things", 0, 1, 0, 1, "PARTIAL"),
            ("lake", "Things", 0, 0, 0, 2, "NONE"),
        ],
    )


def test_definition_field_changes(run):
    changes = [
        *_make_update_rows(
            "a",
            1,
            {"threshold_diff": None},
            {"threshold_diff": 0.02, "updated_by": "kim"},
        ),
        *_make_update_rows("a", 2, {"threshold_diff": -1.0}, {"threshold_diff": 0.005}),
        *_make_update_rows(
            "a", 3, {"threshold_diff": nan}, {"threshold_diff": nan, "updated_at": NOW}
        ),
        *_make_update_rows("b", 1, {"reference_value": None}, {"is_active": False}),
        *_make_update_rows("c", 1, {}, {"schedule": "superseded"}),
        *_make_update_rows("c", 1, {}, {"reference_value": 61})[1:],
        *_make_update_rows("inserted", 1, {}, {"is_active": False})[1:],
    ]
    audit_df = run(
        catalog.definition_field_changes,
        definition_changes=add_row_index("change_id", changes),
    )
    assert_rows_equal(
        audit_df.drop("old_value", "new_value"),
        [
            ("a", 1, "threshold_diff", "kim", True),
            ("a", 2, "threshold_diff", None, False),
            ("b", 1, "reference_value", None, False),
            ("b", 1, "is_active", None, True),
            ("c", 1, "reference_value", None, True),
        ],
    )


def test_failure_root_causes(run):
    edges = "ab ba bc cd ad rd xe rx ee".split()
    checks = [
        definition(dst, target_table=dst, source_schema="lake", source_table=src)
        for src, dst in edges
    ]
    results = [make_result_row(table, "KO", 5) for table in "abcderx"]
    results += [make_result_row("x", "OK", 4), make_result_row("a", "OK", 5)]
    root_causes_df = run(
        lineage.failure_root_causes,
        check_definitions=[*checks, definition("r", target_table="r")],
        check_results=results,
    )
    expected = "aa0 ab1 ba1 bb0 ca2 cb1 da1 db2 dr1 rr0 ee0".split()
    assert_rows_equal(
        root_causes_df,
        [(f"lake.{t}", f"lake.{root}", int(hops)) for t, root, hops in expected],
    )


def test_explain_missing_readings(run):
    # Feed 1 is missing 5 of 10 readings and feed 2 is missing 0 of 10, so feed 1's lift is exactly 2.
    staged = [
        {"reading_id": n, "feed_id": 1 + n // 10, "loaded_at": START} for n in range(20)
    ]
    staged += [
        {"reading_id": 0, "feed_id": 2, "loaded_at": START},
        {"loaded_at": START},
    ]
    slices_df = run(
        warehouse.explain_missing_readings,
        staged_readings=add_row_index("landing_id", staged),
        warehouse_readings=[{"reading_id": n} for n in range(5, 20)],
    )
    assert_rows_equal(
        slices_df,
        [
            ("feed_id", 1, None, None, 10, 5, 2.0),
            ("feed_id,status", 1, None, None, 10, 5, 2.0),
            ("feed_id,load_day", 1, None, START.date(), 10, 5, 2.0),
        ],
    )


def test_learn_freshness_sla(run):
    def make_staged_rows(
        feed_id: int | None, minutes_before_split: float, gaps: list[float]
    ) -> list[dict]:
        offsets = accumulate(gaps, initial=-minutes_before_split)
        load_times = (
            datetime(2024, 1, 24) + timedelta(minutes=offset) for offset in offsets
        )
        return [
            {"feed_id": feed_id, "loaded_at": loaded_at} for loaded_at in load_times
        ]

    # The SLA must cover 19 of the 20 training gaps. The next gap ends exactly at the train/test
    # split, so it belongs to the test set.
    staged = make_staged_rows(1, 225, [*range(1, 19), 18.5, 20.5, 15, 19, 19.5]) * 2
    staged += (
        make_staged_rows(2, 100, [1, 2])
        + make_staged_rows(None, 100, [1, 2, 3])
        + make_staged_rows(3, 9, [1, 2, 3])
    )
    slas_df = run(learning.learn_freshness_sla, staged_readings=staged)
    assert_rows_equal(slas_df, [(1, 20, 19, 3, 1), (3, 3, 3, 0, 0)])


def test_feed_volume_anomalies(run):
    volumes_by_feed = {
        1: [20] * 23 + [20, 10, 9, 40, 41, 0, 20],
        2: [0] * 23 + [9, 10] + [0] * 5,
    }
    staged = (
        {"feed_id": feed_id, "loaded_at": START + timedelta(days=day)}
        for feed_id, daily_volumes in volumes_by_feed.items()
        for day, volume in enumerate(daily_volumes)
        for _ in range(volume)
    )
    daily_volumes_df = run(
        learning.feed_volume_anomalies,
        staged_readings=add_row_index("landing_id", staged) * 2,
        feeds=[{"feed_id": feed_id} for feed_id in (1, 2, 3)],
    )
    assert daily_volumes_df.count() == 21
    assert_rows_equal(
        daily_volumes_df.filter("anomaly IS NOT NULL"),
        [
            (1, date(2024, 1, 26), 9, 20.0, "LOW"),
            (1, date(2024, 1, 28), 41, 20.0, "HIGH"),
            (1, date(2024, 1, 29), 0, 20.0, "LOW"),
            (2, date(2024, 1, 25), 10, 0.0, "HIGH"),
        ],
    )


def test_silenced_failures(run):
    check_ids = ["failing", "just then", "recovered", "broken", "only later"]
    changes = [
        row
        for i in check_ids
        for row in _make_update_rows(i, 1, {}, {"is_active": False})
    ]
    changes += _make_update_rows("tightened", 1, {}, {"reference_value": 1})
    results = [
        make_result_row(i, "KO", 60)
        for i in ("failing", "recovered", "broken", "tightened")
    ]
    results += [
        make_result_row("just then", "KO", 50),
        make_result_row("only later", "KO", 49),
    ]
    results += [
        make_result_row("recovered", "OK", 55),
        make_result_row("broken", "ERROR", 60),
    ]
    silenced_df = run(
        history.silenced_failures,
        definition_changes=add_row_index("change_id", changes),
        check_results=results,
    )
    assert_rows_equal(
        silenced_df.select("check_id", "column_name", "failed_at"),
        [
            ("failing", "is_active", minutes_ago(60)),
            ("just then", "is_active", minutes_ago(50)),
        ],
    )


def test_batches_to_reload(run):
    reading_batches = [(1, 10), (2, 10), (3, 10), (3, 20), (4, 30), (None, 30)]
    staged = [
        {"reading_id": n, "batch_id": batch, "loaded_at": START}
        for n, batch in reading_batches
    ]
    batches_df = run(
        warehouse.batches_to_reload,
        staged_readings=add_row_index("landing_id", staged),
        warehouse_readings=[{"reading_id": n} for n in (1, 1, 4)],
    )
    assert_rows_equal(batches_df, [(10, 2, 1, False), (20, 1, 1, True)])


def test_purge_unsourced_readings(run):
    remaining_df = run(
        warehouse.purge_unsourced_readings,
        staged_readings=[{"reading_id": n} for n in (1, 3)],
        warehouse_readings=[{"reading_id": n} for n in (1, 1, 2, 2, None)],
    )
    assert_rows_equal(remaining_df.select("reading_id"), [(1,), (1,), (None,)])


def test_sync_meter_register(run):
    meter_feeds = [(1, 7), (2, 7), (2, 8), (2, None), (4, 9), (0, 9), (None, 9)]
    staged = [
        {"meter_id": meter, "feed_id": feed, "loaded_at": START}
        for meter, feed in meter_feeds
    ]
    meter_defaults = {"feed_id": 7, "serial_no": "S", "updated_at": START}
    meters = [meter_defaults | {"meter_id": n} for n in (1, 2, 3)]
    register_df = run(
        warehouse.sync_meter_register,
        staged_readings=add_row_index("landing_id", staged),
        meters=meters,
    )
    assert_rows_equal(
        register_df.select("meter_id", "feed_id", "serial_no", "updated_at"),
        [(1, 7, "S", START), (2, 8, "S", NOW), (3, 7, "S", START), (4, 9, None, NOW)],
    )
