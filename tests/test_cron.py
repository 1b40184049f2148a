"""Tests for cron schedules against manually calculated fire times."""

from datetime import datetime

import pytest

from tallyward.jobs import history
from tallyward.operators.cron import compute_cron_fire_times
from tests.support import (
    NOW,
    assert_rows_equal,
    definition,
    create_df,
    settings,
    make_result_row,
    write_lake,
)

# NOW is Wednesday, 2024-01-31 00:00 UTC.
FIRE_TIMES_AROUND_NOW = {
    "0 6 * * * UTC": ("2024-01-30 06:00", "2024-01-31 06:00"),
    "* * * * * UTC": ("2024-01-31 00:00", "2024-01-31 00:01"),
    "10-50/20 9,17 * * mon-Fri Europe/Madrid": ("2024-01-30 16:50", "2024-01-31 08:10"),
    "  0   0  1 */5 *  Asia/Kathmandu ": ("2023-12-31 18:15", "2024-05-31 18:15"),
    "0 0 29 FEB * UTC": ("2020-02-29 00:00", "2024-02-29 00:00"),
    "0 0 29 * SUN UTC": ("2024-01-29 00:00", "2024-02-04 00:00"),
    "0 0 */31 * 0 UTC": ("2024-01-28 00:00", "2024-02-01 00:00"),
    "*/99999999999 23 * * * Pacific/Kiritimati": (
        "2024-01-30 09:00",
        "2024-01-31 09:00",
    ),
    "0 0 30 2 * UTC": (None, None),
}
DST_START_CASES = {"30 2 * * * Europe/Madrid": ("2024-03-30 01:30", "2024-04-01 00:30")}
DST_END_CASES = {"30 2 * * * Europe/Madrid": ("2024-10-27 00:30", "2024-10-27 01:30")}
INVALID_SCHEDULES = [
    *(
        f"{minute} 6 * * * UTC"
        for minute in "60 9-5 5/2 */0 1, JAN -1 1-2-3 ? 1_0".split()
    ),
    *(f"0 6 * * * {zone}" for zone in ("utc", "Mars/Olympus", "+01:00", "UTC UTC", "")),
    "0 6 0 * * UTC",
    "0 6 * * 7 UTC",
]


def _compute_fire_times(spark, schedules, as_of):
    schedules_df = create_df(
        spark,
        "schedule string",
        [(f"USING CRON {cron_expr}",) for cron_expr in schedules],
    )
    return compute_cron_fire_times(schedules_df, as_of)


@pytest.mark.parametrize(
    "as_of, cases",
    [
        (NOW, FIRE_TIMES_AROUND_NOW),
        (datetime(2024, 3, 31, 12), DST_START_CASES),
        (datetime(2024, 10, 27, 1), DST_END_CASES),
    ],
)
def test_previous_and_next_fire_times(spark, as_of, cases):
    expected = [
        (
            f"USING CRON {cron_expr}",
            *(time and datetime.fromisoformat(time) for time in fire_times),
        )
        for cron_expr, fire_times in cases.items()
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_rows_equal(_compute_fire_times(spark, cases, as_of), expected)


def test_invalid_schedules_have_no_fire_times(spark):
    assert_rows_equal(_compute_fire_times(spark, INVALID_SCHEDULES, NOW), [])


def test_check_is_due_if_not_run_since_last_fire_time(spark, tmp_path):
    daily_schedule = " using  cron 0 23 * * * UTC"
    lake = write_lake(
        tmp_path,
        check_definitions=[
            *(
                definition(check_id, schedule=daily_schedule)
                for check_id in ("on time", "too early", "never")
            ),
            definition("unreadable", schedule="USING CRON daily"),
            definition("off", schedule=daily_schedule, is_active=False),
            definition("interval"),
        ],
        check_suite=[definition("never", schedule=daily_schedule)],
        check_results=[
            make_result_row("on time", None, 60),
            make_result_row("too early", "OK", 60.01),
            make_result_row("unreadable", "OK", 0),
        ],
    )
    assert_rows_equal(
        history.due_cron_checks(spark, lake).select("check_id", "due"),
        [
            ("on time", False),
            ("too early", True),
            ("unreadable", True),
            *[("never", True)] * 2,
        ],
    )
