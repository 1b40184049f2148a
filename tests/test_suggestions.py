"""Tests for check suggestions on synthetic tables with known expected checks."""

from datetime import datetime, timedelta

import pytest

from tallyward import validate_definitions
from tallyward.plans.suggestions import suggest_checks
from tests.support import NOW, assert_rows_equal, create_df, minutes_ago

ORDERS_SCHEMA = "order_id long, shop_id long, placed_at timestamp, `loaded at` timestamp, note string"


@pytest.fixture(scope="module")
def proposals(spark):
    # Loads run every two hours, except for one five-hour gap. One shop's clock runs ahead.
    load_times = [minutes_ago(60 * hours) for hours in (1, 3, 5, 10, 12)]
    orders = [
        (n, n % 3, minutes_ago(60 * (n % 7) - 30), load_times[n % 5], None)
        for n in range(200)
    ]
    dirty_rows = [orders[0], orders[0], (None, None, None, None, "")]
    tables = {
        "staged": create_df(spark, ORDERS_SCHEMA, orders + dirty_rows),
        "published": create_df(spark, ORDERS_SCHEMA, orders),
        "empty": create_df(spark, ORDERS_SCHEMA, []),
        "rates": create_df(spark, "rate double", [(0.5,), (None,)]),
    }
    return suggest_checks(tables, "shop", NOW)


def test_detects_keys_timestamp_columns_and_table_pairs_in_dirty_data(proposals):
    assert_rows_equal(
        proposals.select(
            "check_type",
            "target_table",
            "columns_key",
            "reference_value",
            "source_table",
        ),
        [
            *(
                ("FRESHNESS", table, "`loaded at`", 360, None)
                for table in ("staged", "published")
            ),
            *(
                ("UNIQUENESS", table, "order_id", None, None)
                for table in ("staged", "published")
            ),
            ("CONSISTENCY", "published", None, None, "staged"),
        ],
    )


def test_all_suggested_checks_pass_validation(proposals):
    assert validate_definitions(proposals).filter("reason IS NOT NULL").isEmpty()


def test_suggests_freshness_checks_for_monthly_stale_and_outlier_timestamps(spark):
    hourly_timestamps = [minutes_ago(60 * hours) for hours in range(1, 200)]
    timestamps_by_table = {
        "monthly": [minutes_ago(1440 * 30 * months) for months in range(1, 13)],
        "stalled": [ts - timedelta(days=60) for ts in hourly_timestamps],
        "one_ahead": [*hourly_timestamps[:9], minutes_ago(-1 / 60)],
        "one_reset": [*hourly_timestamps, datetime(2000, 1, 1)],
    }
    tables = {
        name: create_df(spark, "at timestamp", zip(timestamps))
        for name, timestamps in timestamps_by_table.items()
    }
    freshness_df = suggest_checks(tables, "shop", NOW).filter(
        "check_type = 'FRESHNESS'"
    )
    assert_rows_equal(
        freshness_df.select("target_table", "reference_value"),
        [
            ("monthly", 721 * 60),
            ("stalled", 120),
            ("one_ahead", 120),
            ("one_reset", 120),
        ],
    )


def test_suggests_all_minimal_keys_regardless_of_column_names(spark):
    rows = [(n // 10, n % 10, (n + n // 10) % 10, 0) for n in range(300)]
    seats_df = create_df(spark, "coach int, seat int, ticket int, class int", rows)
    keys_df = suggest_checks({"seats": seats_df}, "rail", NOW).select(
        "columns_key", "rank"
    )
    assert_rows_equal(keys_df, [("coach, seat", 1), ("coach, ticket", 2)])
