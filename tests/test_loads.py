"""Test load validation: persisted key counts, quarantine and batch publishing."""

import pytest

from tallyward.jobs import readings
from tallyward.jobs.lake import Lake
from tallyward.operators.batches import BatchRules
from tallyward.plans.loads import BatchPublisher, check_new_load
from tallyward.sources.tables import Table
from tests.support import (
    NOW,
    assert_rows_equal,
    crash_after,
    create_df,
    large_table_routes,
    minutes_ago,
)

RULES = BatchRules("batch", "record", "id", "read_at", "loaded_at", sla_minutes=60)
DELIVERIES_SCHEMA = (
    "batch long, record long, id long, read_at timestamp, loaded_at timestamp"
)


def test_replayed_load_is_counted_once(spark, tmp_path):
    key_counts = Table(spark, str(tmp_path))

    def check_load(load_id: str, *ids):
        return check_new_load(
            create_df(spark, "id long", zip(ids)), ["id"], key_counts, load_id
        )

    assert_rows_equal(
        check_load("first", 1, 2, 2, 9, 9, None),
        [(n, 0, 2, "WITHIN_LOAD") for n in (2, 9)],
    )
    for _ in range(2):
        assert_rows_equal(
            check_load("second", 1, 2, 3, None),
            [
                (1, 1, 1, "AGAINST_EARLIER"),
                (2, 2, 1, "ALREADY_DUPLICATED"),
                (None, 1, 1, "AGAINST_EARLIER"),
            ],
        )
    assert_rows_equal(check_load("third", 3), [(3, 1, 1, "AGAINST_EARLIER")])


@pytest.mark.parametrize("lake", ["small_lake", "odd_lake"])
def test_union_of_clean_and_quarantined_rows_equals_input(
    spark, request, tmp_path, lake
):
    lake = request.getfixturevalue(lake)
    readings.quarantine_duplicates(spark, lake, store=str(tmp_path))
    staged_df = Lake(spark, lake).read("staged_readings")
    clean_df, quarantine_df = (
        Table(spark, f"{tmp_path}/{name}").read() for name in ("clean", "quarantine")
    )
    assert_rows_equal(
        clean_df.union(quarantine_df.select(*staged_df.columns)), staged_df
    )
    assert_rows_equal(
        clean_df.select("reading_id"),
        staged_df.select("reading_id").dropna().distinct(),
    )


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_batches_are_published_atomically_and_once_after_restart(
    spark, tmp_path, writes
):
    valid = [(1, 1, 10, minutes_ago(60), NOW), (1, 2, None, None, NOW)]
    stale = [(2, 3, 20, minutes_ago(61), NOW)]
    duplicate_keys = [(3, 4, None, NOW, NOW), (3, 5, None, NOW, NOW)]
    incomplete = [(4, 6, 40, NOW, NOW)]
    invalid = stale + duplicate_keys + incomplete
    load_df = create_df(spark, DELIVERIES_SCHEMA, valid + valid + invalid)
    manifests_df = create_df(
        spark, "batch long, declared_rows long", [(1, 2), (1, 2), (3, None), (4, 2)]
    )

    with crash_after(writes):
        BatchPublisher(spark, str(tmp_path), RULES).admit(
            load_df, manifests_df, "monday", NOW
        )
    publisher = BatchPublisher(spark, str(tmp_path), RULES)
    decisions_df = publisher.admit(load_df, manifests_df, "monday", NOW)

    assert_rows_equal(
        decisions_df.select("batch", "freshness", "uniqueness", "consistency"),
        [
            (1, "OK", "OK", "OK"),
            (2, "KO", "OK", "OK"),
            (3, "OK", "KO", "OK"),
            (4, "OK", "OK", "KO"),
        ],
    )
    assert_rows_equal(publisher.published.read(), valid)
    assert_rows_equal(
        publisher.quarantine.read(), [(*row, "FAILED_CHECKS") for row in invalid]
    )
    assert_rows_equal(
        publisher.results.read().groupBy("result").count(), [("OK", 9), ("KO", 3)]
    )


def test_skewed_batches_are_deduplicated_and_routed_in_full(spark, tmp_path):
    passing = [(1, n, n, NOW, NOW) for n in range(30)] + [(3, 99, 1, NOW, NOW)]
    failing = [(2, n, None, NOW, NOW) for n in range(30, 60)]
    load_df = create_df(spark, DELIVERIES_SCHEMA, (passing + failing) * 2)
    publisher = BatchPublisher(spark, str(tmp_path), RULES)
    with large_table_routes(spark, hot_key_rows=10):
        publisher.admit(
            load_df,
            create_df(spark, "batch long, declared_rows long", [(1, 30)]),
            "monday",
        )
    assert_rows_equal(publisher.published.read(), passing)
    assert_rows_equal(
        publisher.quarantine.read(), [(*row, "FAILED_CHECKS") for row in failing]
    )


def test_later_load_skips_published_and_retries_quarantined_batches(spark, tmp_path):
    complete = (1, 1, 1, NOW, NOW)
    first_half = (2, 2, 2, NOW, NOW)
    second_half = (2, 3, 3, NOW, NOW)
    manifests_df = create_df(spark, "batch long, declared_rows long", [(2, 2)])
    publisher = BatchPublisher(spark, str(tmp_path), RULES)
    publisher.admit(
        create_df(spark, DELIVERIES_SCHEMA, [complete, first_half]),
        manifests_df,
        "monday",
    )
    publisher.admit(
        create_df(spark, DELIVERIES_SCHEMA, [complete, first_half, second_half]),
        manifests_df,
        "tuesday",
    )
    assert_rows_equal(publisher.published.read(), [complete, first_half, second_half])
    assert publisher.quarantine.read().isEmpty()


def test_every_record_is_published_or_quarantined_across_loads(spark, tmp_path):
    on_time, late = (
        [(1, n, n, NOW, NOW) for n in ids] for ids in (range(5), range(5, 8))
    )
    first_half = (2, 8, 8, NOW, NOW)
    second_half = (2, 9, 9, NOW, NOW)
    stale = (3, 10, 10, None, NOW)
    manifests_df = create_df(spark, "batch long, declared_rows long", [(2, 2)])
    publisher = BatchPublisher(spark, str(tmp_path), RULES)
    loads = [*on_time, first_half, stale], [on_time[0], *late, second_half], late
    for day, load in enumerate(loads):
        publisher.admit(
            create_df(spark, DELIVERIES_SCHEMA, load), manifests_df, f"day-{day}"
        )
    assert_rows_equal(publisher.published.read(), [*on_time, first_half, second_half])
    assert_rows_equal(
        publisher.quarantine.read(),
        [(*stale, "FAILED_CHECKS"), *((*row, "LATE") for row in late)],
    )
