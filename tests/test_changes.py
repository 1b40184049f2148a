"""Tests for upserts, change data capture and the invariants between them."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyward import apply_changes, capture_changes, drop_rows, upsert_rows
from tallyward.operators.changes import merge_rows, compute_net_changes
from tests.support import NOW, assert_rows_equal, create_df, minutes_ago

TABLE_SCHEMA = "id string, value double"
CHANGE_LOG_SCHEMA = f"{TABLE_SCHEMA}, action string, version long, change_id long"
KEY_COLUMNS = ["id"]

snapshots = st.dictionaries(
    st.sampled_from("abcdef"), st.sampled_from([None, math.nan, 1.0, 2.0])
)
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def test_update_is_captured_as_delete_and_insert(spark, either_route):
    before_df = create_df(
        spark,
        TABLE_SCHEMA,
        [("a", 1), ("b", 2), ("c", None), ("c", None), ("n", math.nan)],
    )
    after_df = create_df(
        spark, TABLE_SCHEMA, [("b", 3), ("c", None), ("d", 4), ("n", math.nan)]
    )
    assert_rows_equal(
        capture_changes(before_df, after_df, KEY_COLUMNS, version=7),
        [
            ("a", 1.0, "DELETE", False, 7),
            ("b", 2.0, "DELETE", True, 7),
            ("b", 3.0, "INSERT", True, 7),
            ("d", 4.0, "INSERT", False, 7),
        ],
    )


@few_examples
@given(snapshots, snapshots)
def test_apply_changes_reproduces_snapshot_idempotently(spark, before, after):
    current_df = create_df(spark, TABLE_SCHEMA, before.items())
    changes_df = capture_changes(
        current_df, create_df(spark, TABLE_SCHEMA, after.items()), KEY_COLUMNS
    )
    for _ in range(2):
        current_df = apply_changes(
            current_df, changes_df.union(changes_df), KEY_COLUMNS
        )
        assert_rows_equal(current_df, after.items())


@few_examples
@given(snapshots, snapshots, snapshots)
def test_net_changes_match_direct_snapshot_diff(spark, first, second, third):
    first, second, third = (
        create_df(spark, TABLE_SCHEMA, s.items()) for s in (first, second, third)
    )
    change_log_df = capture_changes(first, second, KEY_COLUMNS, 1).union(
        capture_changes(second, third, KEY_COLUMNS, 2)
    )
    expected_df = capture_changes(first, third, KEY_COLUMNS)
    assert_rows_equal(
        compute_net_changes(change_log_df, KEY_COLUMNS, ["value"]).drop("version"),
        expected_df.drop("version"),
    )


def test_changes_are_ordered_by_version_action_and_change_id(spark):
    current_df = create_df(
        spark,
        TABLE_SCHEMA,
        [("late", 0), ("late", 0), ("odd", 0), ("kept", 0), ("kept", 0)],
    )
    changes = [
        ("late", 1, "DELETE", 5, 1),
        ("late", 2, "INSERT", 4, 2),
        ("pair", 3, "INSERT", 1, 3),
        ("pair", 4, "DELETE", 1, 4),
        ("tie", 5, "INSERT", 1, 6),
        ("tie", 6, "INSERT", 1, 5),
        ("odd", 7, "delete", 9, 7),
        ("unknown", 8, "DELETE", 1, 8),
    ]
    assert_rows_equal(
        apply_changes(
            current_df, create_df(spark, CHANGE_LOG_SCHEMA, changes), KEY_COLUMNS
        ),
        [("pair", 3.0), ("tie", 5.0), ("odd", 0.0), ("kept", 0.0), ("kept", 0.0)],
    )


def test_drop_rows_ignores_unknown_null_and_duplicate_ids(spark):
    current_df = create_df(
        spark, TABLE_SCHEMA, [("a", 1), ("a", 2), ("A", 3), (None, 4)]
    )
    ids_df = create_df(spark, "id string", zip(["a", "a", "z", None]))
    assert_rows_equal(
        drop_rows(current_df, ids_df, KEY_COLUMNS), [("A", 3.0), (None, 4.0)]
    )


def test_upsert_preserves_creation_metadata_of_oldest_row(spark):
    old, older = minutes_ago(1), minutes_ago(2)
    audit_schema = f"{TABLE_SCHEMA}, created_at timestamp, created_by string"
    current = [
        ("a", 1, None, "ann"),
        ("a", 1, older, None),
        ("a", 1, older, "zoe"),
        ("a", 1, old, "bo"),
        ("b", 1, None, None),
        ("c", 1, old, "cy"),
    ]
    current = create_df(spark, audit_schema, current).selectExpr(
        "*", "created_at AS updated_at", "created_by AS updated_by"
    )
    incoming_df = create_df(spark, TABLE_SCHEMA, [("a", 2), ("b", 2), ("d", 2)])
    assert_rows_equal(
        upsert_rows(current, incoming_df, KEY_COLUMNS, F.lit("me"), NOW),
        [
            ("a", 2.0, older, "zoe", NOW, "me"),
            ("b", 2.0, None, None, NOW, "me"),
            ("c", 1.0, old, "cy", old, "cy"),
            ("d", 2.0, NOW, "me", NOW, "me"),
        ],
    )


def test_merge_is_idempotent(spark, either_route):
    old, older = minutes_ago(10), minutes_ago(20)
    current_rows = [
        ("same", math.nan, older, old),
        ("repeated", 1, old, old),
        ("repeated", 1, older, older),
        ("repeated", 1, None, old),
        ("edited", None, old, old),
        *[(None, 1, old, old), ("left alone", 1, old, old)] * 3,
    ]
    current_df = create_df(
        spark,
        f"{TABLE_SCHEMA}, created_at timestamp, updated_at timestamp",
        current_rows,
    )
    incoming_rows = [("same", math.nan), ("repeated", 1), ("edited", 2), ("new", None)]
    incoming_df = create_df(spark, TABLE_SCHEMA, incoming_rows)
    merged_df = merge_rows(current_df, incoming_df, KEY_COLUMNS, NOW)
    assert_rows_equal(
        merged_df,
        [
            ("same", math.nan, older, old, "UNCHANGED"),
            ("repeated", 1.0, older, NOW, "UPDATED"),
            ("edited", 2.0, old, NOW, "UPDATED"),
            ("new", None, NOW, NOW, "INSERTED"),
            *[(key, 1.0, old, old, "UNMATCHED") for key in (None, "left alone")] * 3,
        ],
    )
    remerged_df = merge_rows(
        merged_df.drop("outcome"), incoming_df, KEY_COLUMNS, minutes_ago(-60)
    )
    assert_rows_equal(remerged_df.drop("outcome"), merged_df.drop("outcome"))
