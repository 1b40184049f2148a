"""Jobs that analyse the table lineage graph built from the checks' source and target tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.jobs.lake import Lake
from tallyward.operators import lineage


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tables directly or transitively downstream of a currently failing table."""
    return lineage.find_downstream_impact(
        *Lake(spark, data_dir).definitions_and_results()
    )


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each failing table upstream to the failing tables that are its root causes."""
    return lineage.find_failure_root_causes(
        *Lake(spark, data_dir).definitions_and_results()
    )


def check_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into topological levels, sources first, and report dependency cycles."""
    return lineage.compute_check_run_order(
        Lake(spark, data_dir).read("check_definitions")
    )


def failure_spread_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the target of each lineage edge fails on the same day as its source."""
    return lineage.failure_propagation_by_edge(
        *Lake(spark, data_dir).definitions_and_results()
    )
