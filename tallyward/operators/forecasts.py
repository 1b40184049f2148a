"""Lightweight forecasting models for row counts, run failures and daily volumes.

Each model is fitted using only aggregations, so training scales like a grouped count and is
deterministic.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.functions.times import run_time_literal, duration_to_micros, to_utc_date
from tallyward.functions.verdicts import OK
from tallyward.operators.history import RUN_KEY, apply_over_ordered_runs
from tallyward.operators.measures import get_row_counts
from tallyward.operators.sequences import OrderedWindow

# Number of previous runs used for features. The failure model has at most twice this many rows.
_LOOKBACK_RUNS = 6
# Weight of the baseline failure rate, as a pseudo-count, when smoothing each feature combination.
_PRIOR_WEIGHT = 100

_FEATURE_COLUMNS = ["failed_last", "failed_earlier"]


def forecast_row_counts(
    history_df: DataFrame,
    horizon: timedelta = timedelta(days=1),
    min_points: int = 5,
    min_span: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Predict each check's row count at its last run and ``horizon`` later by linear regression."""
    time_micros = F.unix_micros("executed_at")
    row_count = F.col("total_rows")
    # Epoch microseconds are too large to average exactly as doubles.
    offset_from_mean = (
        F.max(time_micros) - F.avg(time_micros.cast("decimal(19)"))
    ).cast("double")
    slope = F.regr_slope(row_count, time_micros)
    fitted = F.avg(row_count) + slope * offset_from_mean
    return (
        get_row_counts(history_df)
        .groupBy("check_id")
        .agg(
            F.count("*").alias("points"),
            F.max("executed_at").alias("last_at"),
            (F.max(time_micros) - F.min(time_micros)).alias("span"),
            fitted.alias("fitted_rows"),
            (fitted + slope * duration_to_micros(horizon)).alias("forecast_rows"),
        )
        .filter(
            (F.col("points") >= min_points)
            & (F.col("span") >= duration_to_micros(min_span))
        )
        .drop("span")
    )


def build_failure_examples(history_df: DataFrame) -> DataFrame:
    """Build an example with a ``failed`` label for every run except each check's first.

    The features are whether the previous run failed and how many earlier runs in the lookback
    window failed.
    """

    def add_lag_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        lookback_window = window.rowsBetween(-_LOOKBACK_RUNS, -2)
        return df.withColumns(
            {
                "failed_last": F.lag("failed").over(window),
                "failed_earlier": F.count_if("failed").over(lookback_window),
            }
        )

    def build_examples(runs_df: DataFrame, window: OrderedWindow) -> DataFrame:
        labeled_df = runs_df.select(*RUN_KEY, (F.col("result") != OK).alias("failed"))
        return window.look_back(labeled_df, add_lag_features, _LOOKBACK_RUNS)

    return apply_over_ordered_runs(history_df, build_examples).filter(
        F.isnotnull("failed_last")
    )


def fit_failure_model(examples_df: DataFrame) -> DataFrame:
    """Estimate failure ``probability`` per feature combination from :func:`build_failure_examples`.

    ``baseline`` is the failure rate conditioned on the previous run only. Each combination's rate
    is smoothed towards it, more strongly when there are fewer examples.
    """
    feature_grid_df = (
        examples_df.sparkSession.range(_LOOKBACK_RUNS, numPartitions=1)
        .toDF("failed_earlier")
        .withColumn("failed_last", F.explode(F.lit([False, True])))
    )
    counts_df = (
        examples_df.unionByName(feature_grid_df, allowMissingColumns=True)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            F.count("failed").alias("examples"), F.count_if("failed").alias("failures")
        )
    )
    window = Window.partitionBy("failed_last")
    baseline_rate = F.try_divide(
        F.sum("failures").over(window), F.sum("examples").over(window)
    )
    smoothed_rate = (F.col("failures") + _PRIOR_WEIGHT * F.col("baseline")) / (
        F.col("examples") + _PRIOR_WEIGHT
    )
    baseline_df = counts_df.withColumn(
        "baseline", F.coalesce(baseline_rate, F.lit(0.5))
    )
    return baseline_df.withColumn("probability", smoothed_rate)


def score_failures(examples_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``baseline`` using a model from :func:`fit_failure_model`."""
    rates_df = F.broadcast(
        model_df.select(*_FEATURE_COLUMNS, "probability", "baseline")
    )
    return examples_df.join(rates_df, _FEATURE_COLUMNS).drop(*_FEATURE_COLUMNS)


def compute_prediction_errors(scored_df: DataFrame) -> DataFrame:
    """Return one row with the mean squared errors of the model and its baseline."""
    label = F.col("failed").cast("double")
    return scored_df.agg(
        F.count("*").alias("examples"),
        F.avg((F.col("probability") - label) ** 2).alias("model_error"),
        F.avg((F.col("baseline") - label) ** 2).alias("baseline_error"),
    )


def compute_daily_volumes(
    df: DataFrame,
    groups_df: DataFrame,
    key: str,
    record_id: str,
    time: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count distinct records per group and UTC ``load_day`` as ``actual_rows`` (zero if none)."""
    start, end = (
        datetime(*day.timetuple()[:3]) for day in (first_day, last_day + timedelta(1))
    )
    daily_counts_df = (
        df.filter(
            (F.col(time) >= run_time_literal(start))
            & (F.col(time) < run_time_literal(end))
        )
        .groupBy(key, to_utc_date(time).alias("load_day"))
        .agg(F.count_distinct(record_id).alias("actual_rows"))
    )
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("load_day")
    date_spine_df = groups_df.select(key, days)
    return date_spine_df.join(daily_counts_df, [key, "load_day"], "left").fillna(
        {"actual_rows": 0}
    )


def detect_volume_anomalies(
    volumes_df: DataFrame,
    key: str,
    first_test_day: date,
    factor: float = 2,
    min_difference: int = 10,
) -> DataFrame:
    """Flag anomalies in the output of :func:`compute_daily_volumes` from ``first_test_day`` on.

    ``expected_rows`` is the group's mean volume on the same weekday before that date. A volume is
    ``LOW`` or ``HIGH`` if it deviates by more than ``factor`` and at least ``min_difference`` rows.
    """
    is_training = F.col("load_day") < F.lit(first_test_day)
    weekday_window = Window.partitionBy(key, F.weekday("load_day"))
    actual = F.col("actual_rows")
    expected = F.col("expected_rows")
    direction = F.when(actual * factor < expected, "LOW").when(
        actual > expected * factor, "HIGH"
    )
    return (
        volumes_df.withColumn(
            "expected_rows",
            F.zeroifnull(F.avg(F.when(is_training, actual)).over(weekday_window)),
        )
        .filter(~is_training)
        .withColumn(
            "anomaly", F.when(F.abs(actual - expected) >= min_difference, direction)
        )
    )
