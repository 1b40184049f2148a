"""Trend analysis for the measurements in the result history's ``details`` column.

``details`` may be a variant, as stored by this library, or a JSON string, as found in exports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions import variants
from tallyward.functions.columns import all_not_null
from tallyward.functions.times import to_utc_date
from tallyward.functions.verdicts import (
    CONSISTENCY,
    DEFAULT_THRESHOLD,
    KO,
    OK,
    relative_difference,
)
from tallyward.operators.history import RUN_KEY
from tallyward.operators.sequences import OrderedWindow, apply_ordered_window
from tallyward.operators.skew import HotKeys
from tallyward.schemas import DEFINITION_KEY, VARIANT

_DETAILS_MAP_TYPE = "map<string, variant>"


def parse_details(history: DataFrame) -> Column:
    """Return ``details`` as a variant. Invalid JSON is kept as a variant string."""
    if history.schema["details"].dataType == VARIANT:
        return F.col("details")
    return F.coalesce(variants.parse_json("details"), F.col("details").cast("variant"))


def _extract_detail(history: DataFrame, path: str, as_type: str = "variant") -> Column:
    is_variant = history.schema["details"].dataType == VARIANT
    return (F.try_variant_get if is_variant else variants.parse_json)(
        "details", path, as_type
    )


def extract_typed_measures(history: DataFrame) -> DataFrame:
    """Replace ``details`` with measure columns for all check types, null where not applicable."""
    parsed = history.withColumn("details", parse_details(history))
    # Only fields that hold an object can be cast to a struct.
    metrics = F.array_compact(
        F.map_values(_extract_detail(parsed, "$", "map<string, struct<>>"))
    )
    measures = {
        "max_date": variants.variant_to_timestamp(
            _extract_detail(parsed, "$.MAX_DATE")
        ),
        "sla_minutes": variants.as_whole_number(
            _extract_detail(parsed, "$.SLA_MINUTES")
        ),
        "total_rows": variants.as_whole_number(_extract_detail(parsed, "$.TOTAL_ROWS")),
        "duplicated_keys": variants.as_whole_number(
            _extract_detail(parsed, "$.NUM_DUPLICADOS")
        ),
        "key_text": variants.as_text(_extract_detail(parsed, "$.CLAVES")),
        "metric_count": F.array_size(metrics),
    }
    return parsed.withColumns(measures).drop("details")


def _recorded_counts(history: DataFrame) -> DataFrame:
    total_rows = variants.as_whole_number(_extract_detail(history, "$.TOTAL_ROWS"))
    return history.filter(all_not_null(RUN_KEY)).select(
        *RUN_KEY, total_rows.alias("total_rows")
    )


def _max_per_key(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    # Filtering before the aggregation would parse ``details`` twice.
    return (
        df.groupBy(*keys)
        .agg(F.max(measure).alias(measure))
        .filter(F.isnotnull(measure))
    )


def get_row_counts(history: DataFrame) -> DataFrame:
    """Return the maximum ``total_rows`` recorded for each check and execution time."""
    return _max_per_key(_recorded_counts(history), RUN_KEY, "total_rows")


def detect_row_count_jumps(
    history: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return runs whose relative row count change from the previous run exceeds ``threshold``."""

    def add_previous_count(raw_counts: DataFrame, window: OrderedWindow) -> DataFrame:
        run_counts = _max_per_key(raw_counts, RUN_KEY, "total_rows")
        return window.with_previous(run_counts, previous_rows="total_rows")

    executed_micros = F.unix_micros("executed_at")
    counts = apply_ordered_window(
        _recorded_counts(history), DEFINITION_KEY, executed_micros, add_previous_count
    )
    return counts.select(
        *RUN_KEY,
        "previous_rows",
        "total_rows",
        relative_difference("previous_rows", "total_rows").alias("rel_diff"),
        F.expr("if(total_rows > previous_rows, 'UP', 'DOWN')").alias("direction"),
    ).filter(F.col("rel_diff") > threshold)


def _filter_consistency_runs(history: DataFrame) -> DataFrame:
    return history.filter(all_not_null(RUN_KEY) & (F.col("check_type") == CONSISTENCY))


def extract_metric_rows(history: DataFrame) -> DataFrame:
    """Explode consistency ``details`` to one row per field; ``rel_diff`` is null for non-metrics."""
    entries = F.explode(_extract_detail(history, "$", _DETAILS_MAP_TYPE)).alias(
        "metric", "entry"
    )
    return (
        _filter_consistency_runs(history)
        .select(*RUN_KEY, "result", entries)
        .withColumn(
            "rel_diff",
            variants.as_number(variants.get_variant_field("entry", "REL_DIFF")),
        )
        .drop("entry")
    )


def metric_samples(metric_rows: DataFrame) -> DataFrame:
    """Aggregate :func:`extract_metric_rows` to the maximum ``rel_diff`` per check, metric and time."""
    return _max_per_key(metric_rows, ["check_id", "metric", "executed_at"], "rel_diff")


def find_hot_consistency_checks(history: DataFrame) -> HotKeys:
    """Find the consistency checks that account for a large share of the history."""
    return HotKeys(_filter_consistency_runs(history), DEFINITION_KEY)


def metric_drift_daily(history: DataFrame) -> DataFrame:
    """Return each metric's daily mean and maximum ``rel_diff``, with its previous run day's mean."""

    def summarize_days(metric_rows: DataFrame) -> DataFrame:
        day_window = Window.partitionBy("check_id", "metric").orderBy("run_day")
        return (
            metric_samples(metric_rows)
            .groupBy("check_id", "metric", to_utc_date("executed_at").alias("run_day"))
            .agg(
                F.count("*").alias("samples"),
                F.avg("rel_diff").alias("mean_rel_diff"),
                F.max("rel_diff").alias("max_rel_diff"),
            )
            .withColumn("previous_mean", F.lag("mean_rel_diff").over(day_window))
        )

    return find_hot_consistency_checks(history).per_key(
        extract_metric_rows(history), summarize_days
    )


def simulate_thresholds(history: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Re-evaluate each check's past consistency runs against each threshold in ``percents``.

    ``newly_ko`` and ``newly_ok`` count the runs whose verdict would have changed.
    """
    evaluated_runs = (
        extract_metric_rows(history.filter(F.col("result").isin(OK, KO)))
        .groupBy(*RUN_KEY)
        .agg(
            F.max("rel_diff").alias("rel_diff"),
            F.max((F.col("result") == KO) & F.isnotnull("rel_diff")).alias("failed"),
        )
        .filter(F.isnotnull("rel_diff"))
    )
    would_fail = F.col("rel_diff") > F.col("threshold_percent") / 100
    failed = F.col("failed")
    return (
        evaluated_runs.withColumn("threshold_percent", F.explode(F.lit(list(percents))))
        .groupBy("check_id", "threshold_percent")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(would_fail).alias("ko_runs"),
            F.count_if(would_fail & ~failed).alias("newly_ko"),
            F.count_if(~would_fail & failed).alias("newly_ok"),
        )
    )
