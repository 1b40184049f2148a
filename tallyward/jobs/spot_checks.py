"""Ad hoc freshness, uniqueness and consistency checks. No definitions or results are stored."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.columns import union_all
from tallyward.jobs.lake import PERIOD_END, Lake
from tallyward.operators import consistency, freshness, uniqueness

# (table, timestamp column advanced by each load, SLA in minutes)
FRESHNESS_SLAS = [
    ("batch_manifests", "sent_at", 180),
    ("staged_readings", "loaded_at", 60),
    ("warehouse_readings", "updated_at", 15),
    ("meters", "installed_on", 720),
]

# (table, comma-separated key columns)
EXPECTED_UNIQUE_KEYS = [
    ("batch_manifests", "batch_id"),
    ("staged_readings", "reading_id"),
    ("warehouse_readings", "meter_id, read_at"),
    ("meters", "meter_id"),
]

# (source table, target table, maximum relative difference between their totals)
LOAD_STEPS = [
    ("batch_manifests", "staged_readings", 0.1),
    ("staged_readings", "warehouse_readings", 0.01),
]


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Check that each lake table was loaded within its SLA."""
    lake = Lake(spark, data_dir)
    return union_all(
        _with_table_name(
            freshness.check_freshness(lake.read(table), time_col, sla, as_of=as_of),
            table,
        )
        for table, time_col, sla in FRESHNESS_SLAS
    )


def check_uniqueness(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Check that each table's expected key is unique."""
    lake = Lake(spark, data_dir)
    return union_all(
        _with_table_name(
            uniqueness.check_uniqueness(lake.read(table), key, as_of=as_of), table
        )
        for table, key in EXPECTED_UNIQUE_KEYS
    )


def check_consistency(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Check that each load step preserves the reading count and total kWh within tolerance."""
    lake = Lake(spark, data_dir)

    def compute_totals(table: str) -> DataFrame:
        is_manifest = table == "batch_manifests"
        agg_exprs = (
            ("sum(declared_rows)", "sum(declared_kwh)")
            if is_manifest
            else ("count(*)", "sum(kwh)")
        )
        return lake.read(table).selectExpr(*agg_exprs).toDF("readings", "kwh")

    return union_all(
        _with_table_name(
            consistency.check_consistency(
                compute_totals(source), compute_totals(target), threshold, as_of=as_of
            ),
            target,
        )
        for source, target, threshold in LOAD_STEPS
    )


def _with_table_name(verdict_df: DataFrame, table: str) -> DataFrame:
    return verdict_df.select(F.lit(table).alias("table_name"), "*")
