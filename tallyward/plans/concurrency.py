"""Run independent Spark jobs concurrently to improve cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark config key for the maximum number of concurrent jobs; increase it on large clusters.
CONCURRENT_JOBS_SETTING = "spark.tallyward.concurrentJobs"


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item concurrently, in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(int(spark.conf.get(CONCURRENT_JOBS_SETTING, "8"))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently[R](spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run ``actions`` concurrently and return their results. The actions must be independent."""
    return map_concurrently(spark, lambda action: action(), actions)
