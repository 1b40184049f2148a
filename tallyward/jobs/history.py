"""Jobs that maintain and report on the check result history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.times import run_time_literal, to_utc_date
from tallyward.jobs.lake import (
    ONE_DAY,
    ONE_WEEK,
    PERIOD_END,
    PERIOD_START,
    Lake,
    resolve_output_folder,
)
from tallyward.operators import audits, history, measures, schedules
from tallyward.plans.results import ResultHistory, compact_history
from tallyward.sources.tables import Table


def append_results(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Append exported results to the history and return it with typed measures.

    The backlog is loaded first, then the last day. Rerunning with the same ``store`` appends only
    the rows added to the export since the previous run.
    """
    exported_df = Lake(spark, data_dir).read("check_results")
    is_backlog = (
        F.col("executed_at") < run_time_literal(as_of - ONE_DAY)
    ) & F.isnotnull("executed_at")
    result_history = ResultHistory(
        spark, f"{resolve_output_folder(spark, store)}/results"
    )
    existing_df = result_history.read()
    result_history.create()
    for load_filter in (is_backlog, ~is_backlog):
        result_history.append_missing(
            exported_df.filter(load_filter), existing_df.filter(load_filter)
        )
    return measures.extract_typed_measures(result_history.read())


def compact_result_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Keep the last week of results in full (``DETAIL``) and older ones as ``DAILY`` summaries."""
    output_folder = resolve_output_folder(spark, store)
    recent_df, summaries_df = compact_history(
        Lake(spark, data_dir).read("check_results"),
        keep_from=as_of - ONE_WEEK,
        recent=Table(spark, f"{output_folder}/recent_results"),
        archive=Table(spark, f"{output_folder}/archived_results"),
    )
    details_df = recent_df.select(
        F.lit("DETAIL").alias("tier"),
        "check_id",
        "result",
        to_utc_date("executed_at").alias("run_day"),
        F.lit(1).cast("long").alias("row_count"),
        F.col("executed_at").alias("first_at"),
        F.col("executed_at").alias("last_at"),
    )
    return details_df.unionByName(summaries_df.withColumn("tier", F.lit("DAILY")))


def due_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return active checks whose schedule interval has elapsed since their latest result."""
    due_df = schedules.due_checks(
        *Lake(spark, data_dir).definitions_and_results(), as_of
    )
    return due_df.select("check_id", "schedule", "last_run", "due_at")


def due_cron_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return each cron-scheduled check's previous and next fire times and whether it is due."""
    lake = Lake(spark, data_dir)
    definitions_df = lake.read("check_definitions").unionByName(
        lake.read("check_suite")
    )
    return schedules.cron_status(
        definitions_df, lake.read("check_results"), as_of
    ).select(
        "check_id", "schedule", "last_run", "previous_fire_at", "next_fire_at", "due"
    )


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the result history where a check missed scheduled runs."""
    return schedules.find_missed_runs(*Lake(spark, data_dir).definitions_and_results())


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored table's current health from the latest results of its checks."""
    return history.table_health(*Lake(spark, data_dir).definitions_and_results())


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates by schema, check type and day, with subtotals and a grand total."""
    return history.quality_scorecard(*Lake(spark, data_dir).definitions_and_results())


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each check's consecutive failed runs into incidents and compute time to recovery."""
    return history.find_failure_incidents(Lake(spark, data_dir).read("check_results"))


def flapping_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flapping checks, whose result changed at least four times within ten runs."""
    return history.find_flapping_checks(Lake(spark, data_dir).read("check_results"))


def metric_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric's relative difference by day to reveal drift before a check fails."""
    return measures.metric_drift_daily(Lake(spark, data_dir).read("check_results"))


def row_count_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a monitored table's row count rose or fell sharply."""
    return measures.detect_row_count_jumps(Lake(spark, data_dir).read("check_results"))


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each consistency check would have raised at thresholds from 1% to 20%."""
    results_df = Lake(spark, data_dir).read("check_results")
    return measures.simulate_thresholds(results_df, percents=[1, 2, 5, 10, 20])


def results_with_definition_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each historical result to the definition version in effect at execution time."""
    lake = Lake(spark, data_dir)
    definitions_df, results_df = lake.definitions_and_results()
    return audits.runs_with_definition_version(
        results_df, definitions_df, lake.read("definition_changes")
    )


def orphaned_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks that still write results for a deleted, inactive or undefined check."""
    lake = Lake(spark, data_dir)
    definitions_df, results_df = lake.definitions_and_results()
    return audits.find_orphaned_tasks(
        results_df,
        definitions_df,
        PERIOD_START,
        lake.read("definition_changes"),
        lake.read("check_suite"),
    )


def silenced_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that relaxed or disabled a failing check, along with their authors."""
    lake = Lake(spark, data_dir)
    return audits.find_silenced_failures(
        lake.read("check_results"), lake.read("definition_changes")
    )
