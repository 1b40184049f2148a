"""Jobs that check staged meter readings for freshness, duplicates and batch integrity."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.columns import union_all
from tallyward.functions.times import run_time_literal
from tallyward.jobs.lake import (
    LANDING_ORDER,
    MEASUREMENT_KEY,
    ONE_WEEK,
    PERIOD_END,
    READING_KEY,
    Lake,
    resolve_output_folder,
)
from tallyward.operators import (
    consistency,
    duplicates,
    freshness,
    reconciliation,
    uniqueness,
)
from tallyward.operators.batches import BatchRules
from tallyward.plans import loads
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.results import timestamped_commit_name
from tallyward.sources.tables import Table, content_hash_commit_name

DELIVERY_RULES = BatchRules(
    batch_id="batch_id",
    record_id="landing_id",
    key="reading_id",
    event_time="read_at",
    load_time="loaded_at",
    sla_minutes=1440,
)


def freshness_by_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Check each registered feed against its freshness SLA, including feeds with no data."""
    lake = Lake(spark, data_dir)
    latest_loads_df = freshness.measure_freshness_by_group(
        lake.read("staged_readings"), "feed_id", "loaded_at"
    )
    return freshness.freshness_by_group(
        latest_loads_df, lake.read("feeds"), "feed_id", as_of
    )


def freshness_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END, days: int = 30
) -> DataFrame:
    """Backfill hourly freshness check results for each feed over the last ``days`` days."""
    lake = Lake(spark, data_dir)
    one_hour = timedelta(hours=1)
    return freshness.backfill_freshness(
        lake.read("staged_readings"),
        lake.read("feeds"),
        key="feed_id",
        time="loaded_at",
        first_run=as_of - timedelta(days) + one_hour,
        last_run=as_of,
        every=one_hour,
    )


def stale_intervals(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Find each feed's exact SLA breach intervals, including those between scheduled runs."""
    lake = Lake(spark, data_dir)
    return freshness.find_stale_intervals(
        lake.read("staged_readings"), lake.read("feeds"), "feed_id", "loaded_at", as_of
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ``(meter_id, read_at)`` keys and count their distinct ``kwh`` values.

    Estimated readings are excluded, and a null ``kwh`` counts as a distinct value.
    """
    return uniqueness.duplicate_keys(
        Lake(spark, data_dir).read("staged_readings"),
        MEASUREMENT_KEY,
        where="status != 'ESTIMATED'",
        kwh_values=F.count_distinct("kwh") + F.max(F.isnull("kwh")).cast("long"),
    )


def _normalized_serial() -> Column:
    return F.upper(F.trim("serial_no"))


def duplicate_keys_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate serial numbers within a region, ignoring case and surrounding spaces."""
    return uniqueness.duplicate_keys(
        Lake(spark, data_dir).read("meters"),
        [
            _normalized_serial().alias("serial_key"),
            F.col("site.region").alias("region"),
        ],
        spellings=F.count_distinct("serial_no"),
        first_meter_id=F.min("meter_id"),
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate meter records linked by a shared serial number or radio address."""
    serial = _normalized_serial()
    address = F.col("radio_addr")
    match_keys = [
        F.when(~serial.isin("", "UNKNOWN"), serial),
        F.when(address != "", address),
    ]
    return duplicates.find_duplicate_clusters(
        Lake(spark, data_dir).read("meters"), "meter_id", match_keys
    )


def uniqueness_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill end-of-day ``reading_id`` uniqueness results to show when duplicates appeared."""
    staged_df = Lake(spark, data_dir).read("staged_readings")
    return uniqueness.backfill_uniqueness(staged_df, READING_KEY, "loaded_at")


def incremental_uniqueness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Check the last week's load for duplicate IDs, using stored key counts for earlier loads."""
    staged_df = Lake(spark, data_dir).read("staged_readings")
    cutoff = as_of - ONE_WEEK
    is_new = F.col("loaded_at") >= run_time_literal(cutoff)
    key_counts_table = Table(
        spark,
        f"{resolve_output_folder(spark, store)}/{timestamped_commit_name('key_counts', cutoff)}",
    )
    loads.record_load(
        staged_df.filter(~is_new), READING_KEY, key_counts_table, "earlier"
    )
    return loads.check_new_load(
        staged_df.filter(is_new), READING_KEY, key_counts_table, "last_week"
    )


def quarantine_duplicates(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Deduplicate readings, keeping the latest row and quarantining the rest with a reason."""
    clean_df, rejected_df = duplicates.split_duplicates(
        Lake(spark, data_dir).read("staged_readings"),
        READING_KEY,
        LANDING_ORDER,
        record_id="landing_id",
        payload=[*MEASUREMENT_KEY, "kwh"],
    )
    output_folder = resolve_output_folder(spark, store)
    _, quarantined_df = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_folder}/clean").replace(clean_df),
        lambda: Table(spark, f"{output_folder}/quarantine").replace(rejected_df),
    )
    return quarantined_df.select(
        "landing_id", "reading_id", "kept_landing_id", "reason"
    )


def batch_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's staged row count and kWh total against its manifest."""
    lake = Lake(spark, data_dir)
    return consistency.reconcile_control_totals(
        lake.read("batch_manifests"), lake.read("staged_readings"), "batch_id", "kwh"
    )


def publish_checked_batches(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Check each batch for freshness, uniqueness and consistency; publish only those that pass.

    Rerunning with the same ``store`` is a no-op unless records or manifests have changed.
    """
    lake = Lake(spark, data_dir)
    staged_df = lake.read("staged_readings")
    manifests_df = lake.read("batch_manifests")
    commit_name = content_hash_commit_name(
        "load", union_all([staged_df.select("landing_id"), manifests_df])
    )
    publisher = loads.BatchPublisher(
        spark, resolve_output_folder(spark, store), DELIVERY_RULES
    )
    decisions_df = publisher.admit(staged_df, manifests_df, commit_name, as_of)
    return decisions_df.withColumnRenamed("total_rows", "row_count").select(
        "batch_id", "row_count", "freshness", "uniqueness", "consistency", "published"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter, feed and batch foreign keys in staged readings that have no parent row."""
    lake = Lake(spark, data_dir)
    parents_by_key = {
        "meter_id": lake.read("meters"),
        "feed_id": lake.read("feeds"),
        "batch_id": lake.read("batch_manifests"),
    }
    return reconciliation.find_orphan_references(
        lake.read("staged_readings"), parents_by_key, "loaded_at"
    )
