"""Learn freshness SLAs and metric thresholds from historical data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.times import run_time_literal, ceil_minutes_between
from tallyward.functions.verdicts import FALLBACK_THRESHOLD
from tallyward.operators.freshness import find_time_gaps
from tallyward.operators.measures import (
    find_hot_consistency_checks,
    extract_metric_rows,
    metric_samples,
)
from tallyward.operators.sketches import limit_partitions
from tallyward.operators.skew import lookup_join
from tallyward.sources.workspace import materialize

_SERIES_KEY = ["check_id", "metric"]
_BRACKET_ACCURACY = 20_000


def learn_freshness_sla(
    df: DataFrame,
    key: str,
    time_col: str,
    train_until: datetime,
    percentile: int = 95,
    min_gaps: int = 3,
) -> DataFrame:
    """Return the smallest SLA per group that covers ``percentile`` percent of gaps between loads.

    Gaps ending before ``train_until`` form the training set. ``test_breaches`` counts later gaps
    that exceed the learned SLA. Gaps are counted by duration in minutes. Since they sum to the time
    covered, a year of data has at most about a thousand distinct durations per group.
    """
    is_training = F.col("pause_until") < run_time_literal(train_until)
    gap_histogram = (
        find_time_gaps(df, key, time_col)
        .filter(F.isnotnull("pause_until"))
        .groupBy(
            key, ceil_minutes_between("pause_from", "pause_until").alias("minutes")
        )
        .agg(
            F.count_if(is_training).alias("training"),
            F.count_if(~is_training).alias("test"),
        )
    )
    key_window = Window.partitionBy(key)
    cumulative_counts = gap_histogram.withColumns(
        {
            "met": F.sum("training").over(key_window.orderBy("minutes")),
            "needed": F.sum("training").over(key_window) * percentile,
        }
    )
    reaches_percentile = F.expr("met * 100 >= needed")
    exceeds_sla = F.expr("(met - training) * 100 >= needed")
    return (
        cumulative_counts.groupBy(key)
        .agg(
            F.sum("training").alias("training_gaps"),
            F.min(F.when(reaches_percentile, F.col("minutes"))).alias(
                "learned_sla_minutes"
            ),
            F.sum("test").alias("test_gaps"),
            F.sum(F.when(exceeds_sla, F.col("test")).otherwise(0)).alias(
                "test_breaches"
            ),
        )
        .filter(F.col("training_gaps") >= min_gaps)
    )


def learn_metric_thresholds(
    history: DataFrame, spread_factor: float = 4.5, min_samples: int = 5
) -> DataFrame:
    """Learn a threshold per check and metric, and flag a latest difference above it as ``unusual``.

    The threshold is the median of the earlier differences plus ``spread_factor`` times their median
    absolute deviation (MAD). Using medians prevents past incidents from inflating it.
    """
    series_stats = find_hot_consistency_checks(history).per_key(
        extract_metric_rows(history),
        work=_describe_short_series,
        hot_work=_describe_long_series,
    )
    threshold = F.col("median") + spread_factor * F.col("spread")
    return (
        series_stats.filter(F.col("samples") >= min_samples)
        .select(
            *_SERIES_KEY,
            "samples",
            F.col("median").alias("median_rel_diff"),
            F.greatest(threshold, F.lit(FALLBACK_THRESHOLD)).alias("learned_threshold"),
            "latest_rel_diff",
        )
        .withColumn("unusual", F.col("latest_rel_diff") > F.col("learned_threshold"))
    )


def _describe_short_series(recorded: DataFrame) -> DataFrame:
    """Return ``latest_rel_diff`` and the count, median and MAD of earlier samples, per series."""
    series_window = Window.partitionBy(*_SERIES_KEY)
    latest_first = series_window.orderBy(F.desc("executed_at"))
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median_row = F.expr("2 * rank BETWEEN samples AND samples + 2")
    training_df = (
        metric_samples(recorded)
        .withColumns(
            {
                "age": F.row_number().over(latest_first),
                "latest_rel_diff": F.first("rel_diff").over(latest_first),
                "samples": F.count("*").over(full_window) - 1,
            }
        )
        .filter("age > 1")
    )
    return (
        training_df.withColumn(
            "rank", F.row_number().over(series_window.orderBy("rel_diff"))
        )
        .withColumn(
            "median",
            F.avg(F.when(is_median_row, F.col("rel_diff"))).over(series_window),
        )
        .withColumn("distance", F.expr("abs(rel_diff - median)"))
        .withColumn("rank", F.row_number().over(series_window.orderBy("distance")))
        .filter(is_median_row)
        .groupBy(*_SERIES_KEY, "samples", "latest_rel_diff", "median")
        .agg(F.avg("distance").alias("spread"))
    )


def _describe_long_series(recorded: DataFrame) -> DataFrame:
    """Compute :func:`_describe_short_series` results for series too large to sort in one task."""
    samples = materialize(metric_samples(recorded))
    stats = materialize(
        samples.groupBy(*_SERIES_KEY).agg(
            (F.count("*") - 1).alias("samples"),
            F.max("executed_at").alias("latest_at"),
            F.max_by("rel_diff", "executed_at").alias("latest_rel_diff"),
        )
    )
    training_df = lookup_join(samples, stats, _SERIES_KEY).filter(
        "executed_at < latest_at"
    )
    medians = materialize(exact_median(training_df, _SERIES_KEY, "rel_diff"))
    deviations = lookup_join(training_df, medians, _SERIES_KEY).select(
        *_SERIES_KEY, F.expr("abs(rel_diff - median)").alias("distance")
    )
    mad_df = exact_median(deviations, _SERIES_KEY, "distance").withColumnRenamed(
        "median", "spread"
    )
    return stats.drop("latest_at").join(medians, _SERIES_KEY).join(mad_df, _SERIES_KEY)


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per group without shuffling a whole group into one task.

    A quantile sketch gives lower and upper bounds for the median. Clamping to those bounds preserves
    the median and maps all but a few in ten thousand values to one of the two bounds. Rows are then
    counted per clamped value. Keys and values must not be null.
    """
    margin = 4 / _BRACKET_ACCURACY
    bounds = F.percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], _BRACKET_ACCURACY
    )
    grouped = limit_partitions(df).groupBy(*keys)
    bounds_df = grouped.agg(F.count("*").alias("_size"), bounds.alias("_bracket"))
    clamped = F.least(F.greatest(value_col, F.col("_bracket")[0]), F.col("_bracket")[1])
    return (
        lookup_join(df, materialize(bounds_df), keys)
        .groupBy(*keys, "_size", clamped.alias("_value"))
        .agg(F.count("*").alias("_equal"))
        .withColumn(
            "_up_to", F.sum("_equal").over(Window.partitionBy(*keys).orderBy("_value"))
        )
        .filter("2 * _up_to >= _size AND 2 * (_up_to - _equal) <= _size")
        .groupBy(*keys)
        .agg(F.avg("_value").alias("median"))
    )
