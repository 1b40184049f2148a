"""Jobs that run approximate checks on the readings at a fraction of the cost of exact checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.times import seconds_between, to_utc_date
from tallyward.jobs.lake import (
    MEASUREMENT_KEY,
    READING_KEY,
    Lake,
    resolve_output_folder,
)
from tallyward.operators import membership, reconciliation, sketches
from tallyward.sources.tables import Table


def approx_uniqueness_by_feed(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct and duplicate measurements per feed within 2% from stored daily sketches."""
    staged_df = Lake(spark, data_dir).read("staged_readings")
    group_cols = ["feed_id", to_utc_date("loaded_at").alias("load_day")]
    sketches_df = Table(
        spark, f"{resolve_output_folder(spark, store)}/key_summaries"
    ).replace(sketches.build_key_sketches(staged_df, group_cols, MEASUREMENT_KEY))
    return sketches.approx_uniqueness(sketches_df, ["feed_id"])


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reading ID overlap between staging and warehouse per feed, without a key join."""
    staged_df, warehouse_df = Lake(spark, data_dir).source_and_target()
    return sketches.approx_key_overlap(
        staged_df, warehouse_df, ["feed_id"], READING_KEY
    )


def approx_missing_keys(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find staged readings missing from the warehouse using a persisted Bloom filter.

    Every reported reading is definitely missing; about 0.1% of missing readings go undetected.
    """
    staged_df, warehouse_df = Lake(spark, data_dir).source_and_target()
    bloom_filter_df = Table(
        spark, f"{resolve_output_folder(spark, store)}/key_filter"
    ).replace(membership.key_filter(warehouse_df, READING_KEY))
    first_loaded_at = F.min("loaded_at")
    return membership.find_absent_keys(
        staged_df, bloom_filter_df, READING_KEY, first_loaded_at=first_loaded_at
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter meter IDs (0.2% of staged rows or more), such as placeholder or test IDs."""
    staged_df = Lake(spark, data_dir).read("staged_readings")
    return sketches.approx_heavy_keys(staged_df, "meter_id", share=0.002)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion latency quantiles per feed, as a basis for freshness SLAs."""
    return sketches.approx_quantiles(
        Lake(spark, data_dir).read("staged_readings"),
        ["feed_id"],
        seconds_between("read_at", "loaded_at"),
        {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99},
    )


def sampled_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the warehouse on a deterministic 10% sample of reading IDs."""
    staged_df, warehouse_df = Lake(spark, data_dir).source_and_target()
    return reconciliation.reconcile_sample(
        staged_df, warehouse_df, READING_KEY, "kwh", share=0.1
    )
