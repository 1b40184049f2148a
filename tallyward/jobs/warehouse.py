"""Jobs that reconcile and sync the warehouse with the staged readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.times import run_time_literal, to_utc_date
from tallyward.functions.variants import variant_object
from tallyward.functions.verdicts import CONSISTENCY
from tallyward.jobs.lake import (
    LANDING_ORDER,
    MEASUREMENT_KEY,
    PERIOD_END,
    PLACEHOLDER_METER,
    READING,
    READING_KEY,
    SCHEMA,
    Lake,
    resolve_output_folder,
)
from tallyward.operators import candidate_keys, changes, consistency, reconciliation
from tallyward.operators.definitions import task_name
from tallyward.plans.releases import GuardedTable
from tallyward.plans.results import ResultHistory, timestamped_commit_name
from tallyward.sources.tables import Table, content_hash_commit_name
from tallyward.sources.workspace import materialize


def reconcile_keys(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Return measurement keys missing from staging or the warehouse and record a summary verdict."""
    output_dir = resolve_output_folder(spark, store)
    unmatched_keys = Table(spark, f"{output_dir}/unmatched_keys").replace(
        reconciliation.reconcile_keys(
            *Lake(spark, data_dir).source_and_target(), MEASUREMENT_KEY
        )
    )
    verdict_df = reconciliation.reconciliation_verdict(unmatched_keys).withColumns(
        {
            "check_id": F.lit("WAREHOUSE_KEYS"),
            "check_type": F.lit(CONSISTENCY),
            "details": variant_object(
                SOURCE_ONLY="source_only", TARGET_ONLY="target_only"
            ),
            "executed_at": run_time_literal(as_of),
        }
    )
    ResultHistory(spark, f"{output_dir}/results").append(
        verdict_df.withColumn("check_name", task_name())
    )
    return unmatched_keys


def reconcile_keys_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reading IDs per day to identify the days that need reloading."""
    staged, warehouse = Lake(spark, data_dir).source_and_target()
    read_day = to_utc_date("read_at").alias("read_day")
    return reconciliation.reconcile_keys_by_group(
        staged, warehouse, READING_KEY, read_day
    )


def consistency_by_feed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and total kWh per feed and day, using each feed's tolerance."""
    lake = Lake(spark, data_dir)
    return consistency.consistency_by_group(
        *lake.source_and_target(),
        keys=["feed_id", to_utc_date("read_at").alias("read_day")],
        amount="kwh",
        tolerances=lake.read("feeds"),
        owner="feed_id",
    )


def column_profile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the null and distinct counts of every column that staging and warehouse share."""
    return consistency.column_profile_diff(*Lake(spark, data_dir).source_and_target())


def reconcile_row_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the warehouse and the latest staged readings per feed and column."""
    lake = Lake(spark, data_dir)
    value_cols = [name for name in READING.names if name not in READING_KEY]
    return reconciliation.reconcile_row_values(
        lake.latest_readings(),
        lake.read("warehouse_readings"),
        READING_KEY,
        value_cols,
        "feed_id",
    )


def explain_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feeds, statuses and first load dates where missing readings are concentrated."""
    lake = Lake(spark, data_dir)
    readings = lake.identified_readings().select(
        *READING_KEY, "feed_id", "status", *LANDING_ORDER
    )
    earliest_readings = changes.first_rows(readings, READING_KEY, LANDING_ORDER)
    slices = reconciliation.explain_missing(
        earliest_readings.withColumn("load_day", to_utc_date("loaded_at")),
        lake.read("warehouse_readings"),
        READING_KEY,
        dimensions=["feed_id", "status", "load_day"],
    )
    return slices.withColumnRenamed("total", "readings")


def batches_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches containing the latest version of a reading missing from the warehouse."""
    staged, warehouse = Lake(spark, data_dir).source_and_target()
    readings = staged.dropna(subset=READING_KEY).select(
        *READING_KEY, "batch_id", *LANDING_ORDER
    )
    latest_readings = changes.last_rows(readings, READING_KEY, LANDING_ORDER)
    batch_counts = reconciliation.missing_by_group(
        latest_readings, warehouse, READING_KEY, ["batch_id"]
    )
    return batch_counts.filter("missing > 0").selectExpr(
        "batch_id", "total AS readings", "missing", "missing = total AS lost_whole"
    )


def discover_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate combinations of up to three ID and timestamp columns as warehouse candidate keys."""
    columns = ["reading_id", "feed_id", "meter_id", "read_at", "created_at"]
    warehouse = Lake(spark, data_dir).read("warehouse_readings")
    return candidate_keys.discover_candidate_keys(warehouse, columns)


def merge_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Merge the latest staged version of each reading into the warehouse and return the result.

    A later run with the same ``store`` continues from the merged table.
    """
    lake = Lake(spark, data_dir)
    base_df = lake.read("warehouse_readings").withColumn(
        "outcome", F.lit(None).cast("string")
    )
    warehouse = Table(
        spark, f"{resolve_output_folder(spark, store)}/warehouse_readings", base=base_df
    )
    merged_df = changes.merge_rows(
        warehouse.read().drop("outcome"), lake.latest_readings(), READING_KEY, as_of
    )
    return warehouse.replace(merged_df, _merge_name(lake, as_of))


def _merge_name(lake: Lake, as_of: datetime) -> str:
    landing_ids = lake.read("staged_readings").select("landing_id")
    return content_hash_commit_name(
        timestamped_commit_name("merge", as_of), landing_ids
    )


def audit_before_publish(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Merge the staged readings using write-audit-publish, publishing only if no check regresses.

    Returns each warehouse check's verdict and metric for the current and candidate versions.
    """
    lake = Lake(spark, data_dir)
    table = "warehouse_readings"
    warehouse = GuardedTable(
        f"{resolve_output_folder(spark, store)}/{table}", lake, SCHEMA, table
    )
    merged_df = changes.merge_rows(
        warehouse.read(), lake.latest_readings(), READING_KEY, as_of
    )
    suite = lake.read("check_suite")
    commit_name = _merge_name(lake, as_of)
    return warehouse.propose(merged_df.drop("outcome"), suite, as_of, commit_name)


def capture_reading_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the change log needed to sync the warehouse with the latest staged readings."""
    lake = Lake(spark, data_dir)
    published_df = (
        lake.read("warehouse_readings")
        .dropna(subset=READING_KEY)
        .select(*READING.names)
    )
    change_log = changes.capture_changes(
        published_df, lake.latest_readings(), READING_KEY, after_is_grouped=True
    )
    reading_changes = Table(
        spark, f"{resolve_output_folder(spark, store)}/reading_changes"
    )
    return reading_changes.replace(change_log.drop("version"))


def purge_unsourced_readings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the warehouse without readings that were never staged, keeping rows with a null ID."""
    staged, warehouse = Lake(spark, data_dir).source_and_target()
    unmatched_keys = reconciliation.reconcile_keys(staged, warehouse, READING_KEY)
    output_dir = resolve_output_folder(spark, store)
    purged_ids = Table(spark, f"{output_dir}/purged_ids").replace(
        unmatched_keys.filter(F.col("side") == reconciliation.TARGET_ONLY).dropna()
    )
    remaining_df = changes.drop_rows(warehouse, purged_ids, READING_KEY)
    return Table(spark, f"{output_dir}/purged_readings").replace(remaining_df)


def sync_meter_register(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Upsert each meter's most recently reported feed into the meter register and return it.

    Unregistered meters that have readings are inserted so those readings are not orphaned.
    """
    lake = Lake(spark, data_dir)
    key_cols = ["meter_id"]
    meters = lake.read("meters")
    readings = lake.read("staged_readings").filter(
        F.col("meter_id") != PLACEHOLDER_METER
    )
    readings = readings.select(
        *key_cols, F.col("feed_id").alias("reported"), *LANDING_ORDER
    ).dropna()
    updates = (
        changes.last_rows(readings, key_cols, LANDING_ORDER)
        .join(meters, key_cols, "left")
        .filter("reported IS DISTINCT FROM feed_id")
        .withColumn("feed_id", F.col("reported"))
    )
    synced_meters = changes.upsert_rows(
        meters, materialize(updates), key_cols, as_of=as_of
    )
    return Table(spark, f"{resolve_output_folder(spark, store)}/meters").replace(
        synced_meters
    )
