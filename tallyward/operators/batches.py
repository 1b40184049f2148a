"""Freshness, uniqueness and consistency checks for each ingested batch of a table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.times import run_time_literal
from tallyward.functions.verdicts import (
    CHECK_TYPES,
    CONSISTENCY,
    DEFAULT_THRESHOLD,
    FRESHNESS,
    KO,
    UNIQUENESS,
)
from tallyward.operators.consistency import (
    METRICS_TYPE,
    consistency_result,
    with_comparison,
)
from tallyward.operators.definitions import task_name
from tallyward.operators.freshness import freshness_details, freshness_result
from tallyward.operators.skew import HotKeys
from tallyward.operators.uniqueness import (
    count_rows_by_key,
    uniqueness_details,
    uniqueness_result,
)


@dataclass(frozen=True)
class BatchRules:
    """Column names and thresholds used to validate a batch."""

    batch_id: str
    record_id: str
    key: str
    event_time: str
    load_time: str
    sla_minutes: int
    threshold: float = DEFAULT_THRESHOLD


def _measure_batches(df: DataFrame, rules: BatchRules, hot_keys: HotKeys) -> DataFrame:
    def compute_metrics(records: DataFrame) -> DataFrame:
        key_counts = count_rows_by_key(
            records.distinct(),
            [rules.batch_id, rules.key],
            max_date=F.max(rules.event_time),
            landed_at=F.max(rules.load_time),
        )
        return key_counts.groupBy(rules.batch_id).agg(
            F.sum("row_count").alias("total_rows"),
            F.count_if(F.col("row_count") > 1).alias("duplicated_keys"),
            F.max("max_date").alias("max_date"),
            F.max("landed_at").alias("landed_at"),
        )

    columns = (
        rules.batch_id,
        rules.record_id,
        rules.key,
        rules.event_time,
        rules.load_time,
    )
    return hot_keys.per_key(df.select(*columns), compute_metrics)


def validate_batches(
    df: DataFrame,
    manifests: DataFrame,
    rules: BatchRules,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one row per batch with its metrics, three verdicts and a ``published`` flag.

    Duplicate rows with the same record id count once. A batch is fresh if its latest event is
    within the SLA of its load time, unique if it has no duplicate keys, and consistent if its row
    count is within the threshold of the manifest's ``declared_rows`` or there is nothing to compare.
    """
    batch_metrics = _measure_batches(
        df, rules, hot_keys or HotKeys(df, [rules.batch_id])
    )
    declared_counts = manifests.select(rules.batch_id, "declared_rows").distinct()
    check_inputs = batch_metrics.join(
        declared_counts, rules.batch_id, "left"
    ).withColumns(
        {
            "sla_minutes": F.lit(rules.sla_minutes),
            "threshold": F.lit(rules.threshold),
            "source_metrics": F.create_map(F.lit("N_ROWS"), "declared_rows").cast(
                METRICS_TYPE
            ),
            "target_metrics": F.create_map(F.lit("N_ROWS"), "total_rows").cast(
                METRICS_TYPE
            ),
        }
    )
    verdicts = {
        "freshness": freshness_result("landed_at"),
        "uniqueness": uniqueness_result(),
        "consistency": consistency_result(),
    }
    metric_columns = [
        "total_rows",
        "max_date",
        "sla_minutes",
        "duplicated_keys",
        "compared",
    ]
    return (
        with_comparison(check_inputs)
        .withColumns(verdicts)
        .select(rules.batch_id, *metric_columns, *verdicts)
        .withColumn("published", ~F.array_contains(F.array(*verdicts), KO))
    )


def get_batch_records(
    df: DataFrame, batches: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return deduplicated rows of the distinct ``batches``; ``hot_keys`` identifies skewed ones."""
    records = hot_keys.per_key(
        df,
        work=lambda non_hot_rows: non_hot_rows.join(
            batches, hot_keys.keys, "left_semi"
        ).distinct(),
        hot_work=lambda hot_rows: hot_keys.join_in_place(
            hot_rows, batches, "left_semi"
        ).distinct(),
    )
    return records.select(*df.columns)


def to_batch_results(
    validated: DataFrame, rules: BatchRules, as_of: datetime | None = None
) -> DataFrame:
    """Unpivot the output of :func:`validate_batches` into three results-table rows per batch."""
    details = {
        FRESHNESS: freshness_details(),
        UNIQUENESS: uniqueness_details(F.lit(rules.key)),
        CONSISTENCY: F.to_variant_object("compared"),
    }
    verdicts = [
        F.struct(
            F.concat_ws("_", F.lit("BATCH"), rules.batch_id, F.lit(check_type)).alias(
                "check_id"
            ),
            F.lit(check_type).alias("check_type"),
            F.col(check_type.lower()).alias("result"),
            details[check_type].alias("details"),
        )
        for check_type in CHECK_TYPES
    ]
    return validated.select(F.inline(F.array(*verdicts))).withColumns(
        {"check_name": task_name(), "executed_at": run_time_literal(as_of)}
    )
