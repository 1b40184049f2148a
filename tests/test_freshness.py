"""Tests for the boundary conditions of freshness checks."""

from datetime import date, datetime, timedelta

import pytest

from tallyward import check_freshness
from tallyward.operators.freshness import backfill_freshness, find_stale_intervals
from tests.support import NOW, assert_rows_equal, create_df, minutes_ago, settings

MICROSECOND = timedelta(microseconds=1)


@pytest.mark.parametrize(
    "times, result",
    [
        pytest.param([minutes_ago(30), minutes_ago(9000)], "OK", id="recent"),
        pytest.param([minutes_ago(60)], "OK", id="on the boundary"),
        pytest.param([minutes_ago(60) - MICROSECOND], "KO", id="a microsecond too old"),
        pytest.param([minutes_ago(-1440)], "OK", id="in the future"),
        pytest.param([None, minutes_ago(30)], "OK", id="some nulls"),
        pytest.param([None, None], "KO", id="only nulls"),
        pytest.param([], "KO", id="empty"),
    ],
)
def test_freshness_result(spark, times, result):
    loads_df = create_df(spark, "loaded_at timestamp", zip(times))
    latest_timestamp = max(filter(None, times), default=None)
    result_df = check_freshness(loads_df, "loaded_at", 60, as_of=NOW)
    assert_rows_equal(result_df, [(result, latest_timestamp, 60, len(times), NOW)])


@pytest.mark.parametrize(
    "where, result, rows", [("feed = 'old'", "KO", 1), ("\t\xa0", "OK", 2)]
)
def test_applies_where_clause_unless_blank(spark, where, result, rows):
    loads_df = create_df(
        spark, "feed string, at timestamp", [("old", minutes_ago(99)), ("new", NOW)]
    )
    result_row = check_freshness(loads_df, "at", 60, where, NOW).first()
    assert (result_row.result, result_row.total_rows) == (result, rows)


@pytest.mark.parametrize(
    "kind, value",
    [("date", date(2024, 1, 30)), ("timestamp_ntz", datetime(2024, 1, 30))],
)
def test_naive_values_are_utc_regardless_of_session_timezone(spark, kind, value):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result_df = check_freshness(
            create_df(spark, f"at {kind}", [(value,)]), "at", 1440, as_of=NOW
        )
        assert_rows_equal(result_df, [("OK", datetime(2024, 1, 30), 1440, 1, NOW)])


def test_max_long_sla_does_not_overflow(spark):
    loads_df = create_df(spark, "at timestamp", [(datetime(1970, 1, 1),)])
    assert check_freshness(loads_df, "at", 2**63 - 1, as_of=NOW).first().result == "OK"


def test_rejects_string_timestamp_column(spark):
    with pytest.raises(ValueError, match="Not a date or a time"):
        check_freshness(create_df(spark, "at string", [("2024-01-31",)]), "at", 60)


def test_stale_intervals_begin_strictly_after_deadline(spark):
    late_arrival = minutes_ago(180) + MICROSECOND
    times = [
        minutes_ago(300),
        minutes_ago(240),
        minutes_ago(240),
        late_arrival,
        minutes_ago(-5),
    ]
    loads_df = create_df(
        spark, "feed long, at timestamp", [(feed, t) for feed in (1, 2) for t in times]
    )
    slas_df = create_df(
        spark, "feed long, sla_minutes long", [(1, 60), (2, None), (3, 60)]
    )
    assert_rows_equal(
        find_stale_intervals(loads_df, slas_df, "feed", "at", NOW),
        [
            (1, minutes_ago(180), late_arrival, 0),
            (1, late_arrival + timedelta(hours=1), None, 7199),
        ],
    )


def test_backfill_includes_rows_at_or_before_each_run_time(spark):
    just_after = minutes_ago(120) + MICROSECOND
    times = [minutes_ago(9000), minutes_ago(120), just_after, NOW + MICROSECOND]
    loads_df = create_df(
        spark, "feed long, at timestamp", [(1, time) for time in times]
    )
    slas_df = create_df(spark, "feed long, sla_minutes long", [(1, 60), (2, None)])
    assert_rows_equal(
        backfill_freshness(
            loads_df, slas_df, "feed", "at", minutes_ago(180), NOW, timedelta(hours=1)
        ),
        [
            (1, minutes_ago(180), minutes_ago(9000), 1, "KO"),
            (1, minutes_ago(120), minutes_ago(120), 2, "OK"),
            (1, minutes_ago(60), just_after, 3, "OK"),
            (1, NOW, just_after, 3, "KO"),
        ],
    )
