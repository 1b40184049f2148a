"""Jobs that fit SLAs, thresholds and forecasts on history and evaluate them on later data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.times import run_time_literal, resolve_run_time
from tallyward.jobs.lake import (
    ONE_DAY,
    ONE_WEEK,
    PERIOD_END,
    Lake,
    resolve_output_folder,
)
from tallyward.operators import forecasts, thresholds
from tallyward.sources.tables import Table
from tallyward.sources.workspace import materialize


def learn_freshness_sla(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Learn each feed's SLA from the gaps between its loads and evaluate it on the last week."""
    staged_df = Lake(spark, data_dir).read("staged_readings")
    return thresholds.learn_freshness_sla(
        staged_df, "feed_id", "loaded_at", as_of - ONE_WEEK
    )


def learn_metric_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a threshold for each consistency metric from its historical relative differences."""
    return thresholds.learn_metric_thresholds(
        Lake(spark, data_dir).read("check_results")
    )


def forecast_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each monitored table's row count a day after its last run from its growth trend."""
    return forecasts.forecast_row_counts(Lake(spark, data_dir).read("check_results"))


def predict_check_failure(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Predict failure probabilities for the last day's runs using a model trained on earlier runs.

    Persists the model, along with the mean squared errors of the model and its baseline.
    """
    output_folder = resolve_output_folder(spark, store)
    examples_df = materialize(
        forecasts.build_failure_examples(Lake(spark, data_dir).read("check_results"))
    )
    is_training = F.col("executed_at") < run_time_literal(as_of - ONE_DAY)
    model_df = Table(spark, f"{output_folder}/failure_model").replace(
        forecasts.fit_failure_model(examples_df.filter(is_training))
    )
    predictions_df = forecasts.score_failures(
        examples_df.filter(~is_training), model_df
    )
    Table(spark, f"{output_folder}/failure_model_errors").replace(
        forecasts.compute_prediction_errors(predictions_df)
    )
    return predictions_df.drop("baseline")


def feed_volume_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END, days: int = 30
) -> DataFrame:
    """Flag days in the last week when a feed's row volume was abnormally low or high."""
    lake = Lake(spark, data_dir)
    run_date = resolve_run_time(as_of).date()
    volumes_df = forecasts.compute_daily_volumes(
        lake.read("staged_readings"),
        lake.read("feeds"),
        key="feed_id",
        record_id="landing_id",
        time="loaded_at",
        first_day=run_date - timedelta(days),
        last_day=run_date - ONE_DAY,
    )
    return forecasts.detect_volume_anomalies(
        volumes_df, "feed_id", first_test_day=run_date - ONE_WEEK
    )
