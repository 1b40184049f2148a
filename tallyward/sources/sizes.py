"""Size estimates for choosing between equivalent execution strategies without running a job."""

from pyspark.sql import DataFrame, SparkSession

# A single task can easily process this much data, regardless of key skew.
SMALL_BYTES = 512 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes and ignoring filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_known_empty(rows: DataFrame) -> bool:
    """Return whether the plan is statically empty, which the optimizer estimates as one byte."""
    return estimated_bytes(rows) <= 1


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is too small to benefit from being distributed across tasks."""
    return estimated_bytes(rows) <= SMALL_BYTES


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes, negative if it is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits within the session's :func:`broadcast_limit`."""
    return estimated_bytes(rows) <= broadcast_limit(rows.sparkSession)
