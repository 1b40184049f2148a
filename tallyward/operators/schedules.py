"""Find due checks and missed runs by comparing schedules with the result history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import floor_div
from tallyward.functions.times import (
    SECOND,
    run_time_literal,
    micros_between,
    schedule_seconds,
    add_micros,
)
from tallyward.operators.cron import compute_cron_fire_times, is_cron
from tallyward.operators.definitions import filter_unique_definitions, is_active
from tallyward.operators.sequences import OrderedWindow, apply_ordered_window
from tallyward.operators.skew import HotKeys, lookup_join
from tallyward.schemas import DEFINITION_KEY
from tallyward.sources.workspace import materialize


def due_checks(
    definitions: DataFrame, history: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return active definitions whose interval has elapsed, with ``last_run`` and ``due_at``.

    A check that has never run, or whose schedule is not an interval, has a null ``due_at`` and is
    always due, so it is never silently skipped.
    """
    return (
        _with_last_run(definitions.filter(is_active()), history)
        .withColumn(
            "due_at", add_micros("last_run", schedule_seconds("schedule") * SECOND)
        )
        .filter(F.isnull("due_at") | (F.col("due_at") <= run_time_literal(as_of)))
    )


def cron_status(
    definitions: DataFrame, history: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return active cron definitions with ``last_run`` and the :func:`with_fire_times` columns."""
    cron_checks = definitions.filter(is_active() & is_cron("schedule"))
    return with_fire_times(_with_last_run(cron_checks, history), cron_checks, as_of)


def with_fire_times(
    checks: DataFrame, schedules: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Add ``previous_fire_at``, ``next_fire_at`` and a ``due`` flag to each check.

    ``schedules`` must contain every ``schedule`` in ``checks``. A check is due unless its
    ``last_run`` is at or after its previous fire time, so a check whose schedule has no fire times
    is never silently skipped.
    """
    fire_times = materialize(compute_cron_fire_times(schedules, as_of))
    is_due = F.expr("(last_run >= previous_fire_at) IS NOT TRUE")
    return (
        HotKeys(schedules, ["schedule"])
        .join(checks, fire_times, "left")
        .withColumn("due", is_due)
    )


def _with_last_run(checks: DataFrame, history: DataFrame) -> DataFrame:
    last_runs = history.groupBy("check_id").agg(F.max("executed_at").alias("last_run"))
    return lookup_join(checks, last_runs, DEFINITION_KEY, "left")


def find_missed_runs(definitions: DataFrame, history: DataFrame) -> DataFrame:
    """Return gaps of at least 1.5 intervals between consecutive runs, with a ``missed`` count.

    Check IDs with duplicate definitions are excluded because their schedule is ambiguous.
    """
    intervals = definitions.select(
        "check_id", schedule_seconds("schedule").alias("interval_seconds")
    )
    schedules = filter_unique_definitions(intervals).dropna()
    runs = history.select("check_id", F.col("executed_at").alias("gap_until")).dropna()

    def pair_consecutive_runs(df: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.join(
            window.with_previous(df.distinct(), gap_from="gap_until"), schedules
        )

    gaps = apply_ordered_window(
        runs, DEFINITION_KEY, F.unix_micros("gap_until"), pair_consecutive_runs
    )
    interval = F.col("interval_seconds") * SECOND
    num_intervals = floor_div(
        2 * micros_between("gap_from", "gap_until") + interval, 2 * interval
    )
    return gaps.select(
        "check_id",
        "gap_from",
        "gap_until",
        "interval_seconds",
        (num_intervals - 1).alias("missed"),
    ).filter("missed > 0")
