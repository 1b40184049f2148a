"""Aggregations over the verdicts in the result history.

A history may contain duplicate rows, nulls and multiple verdicts for one timestamp. A *run* is a
distinct pair of ``check_id`` and ``executed_at`` with a recognized verdict. Its result is the most
severe verdict recorded for that pair.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.functions.columns import all_not_null
from tallyward.functions.times import seconds_between, to_utc_date
from tallyward.functions.verdicts import (
    ERROR,
    KO,
    OK,
    VERDICTS,
    severity,
    severity_to_verdict,
)
from tallyward.operators.definitions import filter_unique_definitions, is_active
from tallyward.operators.sequences import OrderedWindow, apply_ordered_window
from tallyward.operators.skew import HotKeys, lookup_join
from tallyward.schemas import DEFINITION_KEY

RUN_KEY = ("check_id", "executed_at")


def select_verdicts(history: DataFrame) -> DataFrame:
    """Select ``check_id``, ``executed_at`` and ``result`` from the rows that belong to a run."""
    is_verdict = all_not_null(RUN_KEY) & F.col("result").isin(*VERDICTS)
    return history.filter(is_verdict).select(*RUN_KEY, "result")


def _count_verdict(verdict: str) -> Column:
    return F.count_if(F.col("result") == verdict)


def _worst_verdicts(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy(*RUN_KEY).agg(
        severity_to_verdict(F.max(severity("result"))).alias("result")
    )


def runs(history: DataFrame) -> DataFrame:
    """Return ``check_id``, ``executed_at`` and ``result`` for every run."""
    return _worst_verdicts(select_verdicts(history))


def apply_over_ordered_runs(
    history: DataFrame,
    transform: Callable[[DataFrame, OrderedWindow], DataFrame],
    backwards: bool = False,
) -> DataFrame:
    """Apply ``transform(runs, window)``, with the window partitioned by check and ordered by time."""
    executed_micros = F.unix_micros("executed_at")
    return apply_ordered_window(
        select_verdicts(history),
        DEFINITION_KEY,
        -executed_micros if backwards else executed_micros,
        lambda verdicts, window: transform(_worst_verdicts(verdicts), window),
    )


def latest_verdict(time_col: str = "executed_at") -> Column:
    """Return an aggregate expression for the most severe ``result`` at the latest ``time_col``.

    Uses only scalar ``max`` calls, which allow hash aggregation; ``max`` of a struct needs a sort.
    """

    def is_latest(verdict: str) -> Column:
        return F.max(F.when(F.col("result") == verdict, F.col(time_col))) == F.max(
            time_col
        )

    return F.when(is_latest(ERROR), ERROR).when(is_latest(KO), KO).otherwise(OK)


def get_latest_runs(history: DataFrame) -> DataFrame:
    """Return the latest run of each check."""
    by_check = select_verdicts(history).groupBy("check_id")
    return by_check.agg(
        F.max("executed_at").alias("executed_at"), latest_verdict().alias("result")
    )


def verdict_changes(history: DataFrame) -> DataFrame:
    """Return each check's first run and the runs whose verdict differs from ``previous_result``."""
    return (
        apply_over_ordered_runs(
            history,
            lambda df, window: window.with_previous(df, previous_result="result"),
        )
        .filter("previous_result IS DISTINCT FROM result")
        .select(*RUN_KEY, "previous_result", "result")
    )


def build_alerts(changes: DataFrame) -> DataFrame:
    """Label :func:`verdict_changes` as ``OPENED``, ``CHANGED`` or ``RECOVERED``.

    A check that passes its first run raises no alert.
    """
    is_failing = F.col("result") != OK
    was_failing = F.col("previous_result") != OK
    alert = (
        F.when(~is_failing, "RECOVERED")
        .when(was_failing, "CHANGED")
        .otherwise("OPENED")
    )
    return changes.filter(is_failing | was_failing).withColumn("alert", alert)


def table_health(definitions: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each monitored table's ``health`` from the latest verdicts of its active checks.

    A failing check takes precedence over one in error, followed by one that has never run.
    """
    table_cols = ["target_schema", "target_table"]
    active_checks = definitions.filter(is_active() & all_not_null(table_cols)).select(
        "check_id", *table_cols
    )
    health = (
        F.when(F.col("ko_checks") > 0, KO)
        .when(F.col("error_checks") > 0, ERROR)
        .when(F.col("never_run") > 0, "UNKNOWN")
        .otherwise(OK)
    )
    return (
        lookup_join(active_checks, get_latest_runs(history), DEFINITION_KEY, "left")
        .distinct()
        .groupBy(*table_cols)
        .agg(
            *(
                _count_verdict(verdict).alias(f"{verdict.lower()}_checks")
                for verdict in VERDICTS
            ),
            F.count_if(F.isnull("result")).alias("never_run"),
            F.max("executed_at").alias("last_run"),
        )
        .withColumn("health", health)
    )


def quality_scorecard(definitions: DataFrame, history: DataFrame) -> DataFrame:
    """Roll up pass rates from schema, check type and day (``depth`` 3) to a total (``depth`` 0).

    Runs whose id is not defined exactly once are grouped under a null schema and type. Each check
    has one schema and one type, so totals across days count it only on its first day, which avoids
    a distinct count.
    """
    dimensions = ["target_schema", "check_type"]
    count_exprs = {
        "runs": F.count("*"),
        "ko_runs": _count_verdict(KO),
        "error_runs": _count_verdict(ERROR),
    }

    def count_daily_runs(verdicts: DataFrame) -> DataFrame:
        day_window = Window.partitionBy("check_id").orderBy("run_day")
        return (
            _worst_verdicts(verdicts)
            .groupBy("check_id", to_utc_date("executed_at").alias("run_day"))
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
            .withColumn("is_first_day", F.row_number().over(day_window) == 1)
        )

    verdicts = select_verdicts(history)
    rollup_cols = [*dimensions, "run_day"]
    check_count = F.when(F.grouping("run_day") == 0, F.count("*")).otherwise(
        F.count_if("is_first_day")
    )
    return (
        HotKeys(verdicts, DEFINITION_KEY)
        .per_key(verdicts, count_daily_runs)
        .join(
            filter_unique_definitions(definitions.select("check_id", *dimensions)),
            "check_id",
            "left",
        )
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            check_count.alias("checks"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
        .select("depth", *rollup_cols, "runs", "checks", "ko_runs", "error_runs")
        .withColumn("pass_rate", F.expr("(runs - ko_runs - error_runs) / runs"))
    )


def find_failure_incidents(history: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive non-passing runs, with its time to recovery.

    Runs are grouped into incidents by their next ``OK`` run. ``resolved_at`` is that run's
    timestamp, or null while the incident is open.
    """

    def group_by_next_pass(
        df: DataFrame, descending_window: OrderedWindow
    ) -> DataFrame:
        passed = F.col("result") == OK
        negated_time = F.when(passed, -F.unix_micros("executed_at"))
        return (
            descending_window.with_running_max(df, "next_pass", negated_time)
            .filter(~passed)
            .groupBy("check_id", "next_pass")
            .agg(
                F.min("executed_at").alias("started_at"),
                F.max("executed_at").alias("last_failed_at"),
                F.count("*").alias("failed_runs"),
                _count_verdict(ERROR).alias("error_runs"),
            )
        )

    return (
        apply_over_ordered_runs(history, group_by_next_pass, backwards=True)
        .withColumn("resolved_at", F.timestamp_micros(-F.col("next_pass")))
        .withColumn("recovery_seconds", seconds_between("started_at", "resolved_at"))
        .drop("next_pass")
    )


def find_flapping_checks(
    history: DataFrame, window_runs: int = 10, min_flips: int = 4
) -> DataFrame:
    """Find checks with at least ``min_flips`` ``OK``/``KO`` transitions in ``window_runs`` runs.

    ``ERROR`` runs are excluded because they say nothing about data quality.
    """

    def add_flap_score(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        with_flips = df.withColumn(
            "flipped", F.lag("result").over(window_spec) != F.col("result")
        )
        trailing_window = window_spec.rowsBetween(2 - window_runs, 0)
        return with_flips.withColumn(
            "score", F.count_if("flipped").over(trailing_window)
        )

    def summarize(df: DataFrame, window: OrderedWindow) -> DataFrame:
        scored = window.look_back(
            df.filter(F.col("result") != ERROR), add_flap_score, window_runs - 1
        )
        flapping_at = F.when(F.col("score") >= min_flips, F.col("executed_at"))
        return scored.groupBy("check_id").agg(
            F.count("*").alias("runs"),
            F.count_if("flipped").alias("flips"),
            F.max("score").cast("int").alias("peak_score"),
            F.min(flapping_at).alias("first_flapping_at"),
            F.max(flapping_at).alias("last_flapping_at"),
        )

    return apply_over_ordered_runs(history, summarize).filter(
        F.col("peak_score") >= min_flips
    )


def summarize_by_day(history: DataFrame) -> DataFrame:
    """Return the row count and time range for each check, result and UTC day."""
    return history.groupBy(
        "check_id", "result", to_utc_date("executed_at").alias("run_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("executed_at").alias("first_at"),
        F.max("executed_at").alias("last_at"),
    )
