"""Jobs that read the lake's tables as streams.

Each job processes the files added since its last run with the same ``store``, stops, and
returns the current contents of its output table.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.jobs.lake import PERIOD_END, Lake, resolve_output_folder
from tallyward.plans.registry import DROPPED, CheckRegistry
from tallyward.schemas import DEFINITION_KEY, TASKS_SCHEMA
from tallyward.sources.tables import Table
from tallyward.sources.workspace import materialize
from tallyward.streaming.changes import Dispatcher, EditFollower, stream_changes
from tallyward.streaming.checks import (
    ConsistencyMonitor,
    DuplicateMonitor,
    FreshnessMonitor,
    PublicationMonitor,
)
from tallyward.streaming.verdicts import AlertMonitor, StatusMonitor


def stream_definition_changes(
    spark: SparkSession, data_dir: str, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply the change stream to the catalog and return it with each changed row's version."""
    lake = Lake(spark, data_dir)
    output_dir = resolve_output_folder(spark, store)
    changes = _read_table_stream(
        lake, "definition_changes", "change_id", output_dir, batches
    )
    snapshot = lake.read("check_definitions")
    return stream_changes(
        snapshot, changes, f"{output_dir}/definitions", DEFINITION_KEY
    )


def stream_edits_to_tasks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Apply user edit requests to the catalog while a dispatcher keeps its tasks in sync.

    Returns each check ID with its latest applied request, resulting state and current task.
    """
    lake = Lake(spark, data_dir)
    output_dir = resolve_output_folder(spark, store)
    registry = CheckRegistry(spark, output_dir, lake.read("check_definitions"))
    initial_states = registry.deploy("initial")
    requests = _read_table_stream(
        lake, "definition_requests", "request_id", output_dir, batches
    )
    with Dispatcher(registry).running("200 milliseconds") as dispatcher:
        latest_edits = (
            EditFollower(registry, requests, as_of).catch_up().deciding.read()
        )

    state_struct = F.struct("state", "reason")
    all_checks = (
        initial_states.select("check_id", state_struct.alias("initial"))
        .join(latest_edits, "check_id", "full")
        .join(
            dispatcher.states.read().select("check_id", state_struct.alias("latest")),
            "check_id",
            "left",
        )
        .join(registry.tasks.read().drop("state"), "check_id", "left")
    )
    # A no-op upsert never reaches the dispatcher, so fall back to the initial state.
    edited_state = F.when(F.col("operation") != "DROP", F.coalesce("latest", "initial"))
    state_struct = F.when(F.isnull("operation"), F.col("initial")).otherwise(
        edited_state
    )
    return registry.with_still_defined(all_checks).select(
        "check_id",
        "request_id",
        "still_defined",
        F.coalesce(state_struct["state"], F.lit(DROPPED)).alias("state"),
        state_struct["reason"].alias("reason"),
        *(name for name in TASKS_SCHEMA.names if name not in ("check_id", "state")),
    )


def _read_table_stream(
    lake: Lake, table: str, record_id: str, output_dir: str, batches: int
) -> DataFrame:
    """Read a table as a stream, splitting its current rows into about ``batches`` micro-batches.

    A directory of files is streamed in place. A single file is an export that is overwritten as it
    grows. A file stream would not detect that, so its new records are first appended to a log.
    """
    source_df = lake.read(table)
    if not lake.is_one_file(table):
        return lake.stream(
            table, max(1, math.ceil(len(source_df.inputFiles()) / batches))
        )
    log_table = Table(lake.spark, f"{output_dir}/{table}_log", source_df.schema)
    new_records = (
        materialize(source_df.join(log_table.read(), record_id, "anti"))
        if log_table.commits()
        else source_df
    )
    if not new_records.isEmpty():
        log_table.append(new_records.repartition(batches))
    return log_table.stream(files_per_batch=1)


def stream_meter_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Check every registered meter against a one-day freshness SLA, even if it has no readings."""
    lake = Lake(spark, data_dir)
    path = f"{resolve_output_folder(spark, store)}/meter_freshness"
    monitor = FreshnessMonitor(
        lake.stream("staged_readings"), path, "meter_id", "read_at"
    )
    slas = lake.read("meters").select("meter_id", F.lit(1440).alias("sla_minutes"))
    return monitor.catch_up().read(slas, as_of).drop("sla_minutes")


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return duplicate reading IDs and when each was first duplicated, ignoring redeliveries."""
    monitor = DuplicateMonitor(
        Lake(spark, data_dir).stream("staged_readings"),
        f"{resolve_output_folder(spark, store)}/duplicate_keys",
        key="reading_id",
        record_id="landing_id",
        time="loaded_at",
    )
    return monitor.catch_up().read().withColumnRenamed("first_at", "first_loaded_at")


def stream_consistency_windows(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare staging and warehouse row counts and total kWh in hourly windows."""
    lake = Lake(spark, data_dir)
    monitor = ConsistencyMonitor(
        lake.stream("staged_readings"),
        lake.stream("warehouse_readings"),
        f"{resolve_output_folder(spark, store)}/consistency_windows",
        time="read_at",
        amount="kwh",
    )
    return monitor.catch_up().read()


def stream_unpublished_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Return readings that were not published to the warehouse within six hours of being staged."""
    lake = Lake(spark, data_dir)
    monitor = PublicationMonitor(
        lake.stream("staged_readings"),
        lake.stream("warehouse_readings"),
        f"{resolve_output_folder(spark, store)}/unpublished_readings",
        key="reading_id",
        landed_at="loaded_at",
        published_at="created_at",
        grace=timedelta(hours=6),
    )
    return monitor.catch_up().read(as_of)


def stream_verdict_alerts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return one alert for each change in a check's verdict."""
    results = Lake(spark, data_dir).stream("check_results")
    return (
        AlertMonitor(results, f"{resolve_output_folder(spark, store)}/verdict_alerts")
        .catch_up()
        .read()
    )


def stream_status_board(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the latest verdict and running totals for each check."""
    results = Lake(spark, data_dir).stream("check_results")
    return (
        StatusMonitor(results, f"{resolve_output_folder(spark, store)}/status_board")
        .catch_up()
        .read()
    )
