"""Jobs that maintain and audit the catalog of check definitions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.jobs.lake import PERIOD_END, Lake, resolve_output_folder
from tallyward.operators import audits, changes, definitions
from tallyward.plans.registry import CheckRegistry, publish_changes
from tallyward.schemas import (
    DEFINITION_CHANGES_SCHEMA,
    DEFINITION_KEY,
    DEFINITIONS_SCHEMA,
)
from tallyward.sources.tables import Table

_VALUE_COLUMNS = [
    name for name in DEFINITIONS_SCHEMA.names if name not in DEFINITION_KEY
]


def _registry(
    lake: Lake, store: str | None, table_name: str = "check_definitions"
) -> CheckRegistry:
    return CheckRegistry(
        lake.spark, resolve_output_folder(lake.spark, store), lake.read(table_name)
    )


def load_definitions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Initialize the control tables from submitted JSON definitions and report on each request.

    For rejected requests, only the ID and status columns are populated.
    """
    requests_df = Lake(spark, data_dir).read("definition_requests")
    parsed_df = CheckRegistry(spark, resolve_output_folder(spark, store)).load(
        requests_df, as_of
    )
    loaded_values = F.when(
        F.col("status") == definitions.LOADED, F.struct(*_VALUE_COLUMNS)
    )
    report_df = parsed_df.withColumn("loaded", loaded_values)
    return report_df.select("request_id", "status", "check_id", "loaded.*")


def validate_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each definition row's validation error, if any, and its effective threshold."""
    validated_df = definitions.validate_definitions(
        Lake(spark, data_dir).read("check_definitions")
    )
    return validated_df.select(
        "check_id", "check_type", "reason", "effective_threshold"
    )


def deploy_checks(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Deploy definitions as tasks with frozen parameters and report the state of each check ID."""
    return _registry(Lake(spark, data_dir), store).deploy()


def upsert_definitions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Apply upsert requests and return the updated catalog."""
    lake = Lake(spark, data_dir)
    return _registry(lake, store).upsert(lake.read("definition_requests"), as_of)


def drop_checks(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Drop the requested checks and their tasks, and return the updated catalog."""
    lake = Lake(spark, data_dir)
    registry = _registry(lake, store)
    registry.drop(lake.read("definition_requests").filter(F.col("operation") == "DROP"))
    return registry.definitions.read()


def capture_definition_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Diff the previous and current catalog snapshots and return the change log."""
    lake = Lake(spark, data_dir)
    output_dir = resolve_output_folder(spark, store)
    snapshots = Table(
        spark, f"{output_dir}/definitions", base=lake.read("previous_definitions")
    )
    current_df = lake.read("check_definitions")
    snapshots.replace(current_df, snapshots.snapshot_name(current_df))
    change_log = Table(spark, f"{output_dir}/changes", DEFINITION_CHANGES_SCHEMA)
    publish_changes(snapshots, change_log, DEFINITION_KEY)
    return change_log.read()


def apply_definition_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply the full change feed and return the updated catalog."""
    lake = Lake(spark, data_dir)
    return _registry(lake, store).apply(lake.read("definition_changes"))


def dispatch_definition_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Create, replace or drop the task for each check with undispatched changes."""
    lake = Lake(spark, data_dir)
    return _registry(lake, store).dispatch_feed(lake.read("definition_changes"))


def net_definition_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compact the change feed into the net changes for each check."""
    changes_df = Lake(spark, data_dir).read("definition_changes")
    net_changes_df = changes.compute_net_changes(
        changes_df, DEFINITION_KEY, _VALUE_COLUMNS
    )
    return Table(spark, f"{resolve_output_folder(spark, store)}/net_changes").replace(
        net_changes_df
    )


def definition_versions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build each check's version history with validity intervals (SCD Type 2)."""
    lake = Lake(spark, data_dir)
    versions_df = changes.build_version_history(
        lake.read("check_definitions"), lake.read("definition_changes"), DEFINITION_KEY
    )
    return Table(spark, f"{resolve_output_folder(spark, store)}/versions").replace(
        versions_df
    )


def definition_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which settings each update changed, who made it and whether it loosened the check."""
    return audits.extract_field_changes(
        Lake(spark, data_dir).read("definition_changes")
    )


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid, active checks by type for each known table, including uncovered tables."""
    return audits.check_coverage(Lake(spark, data_dir).read("check_definitions"))


def redundant_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate checks and identify the one to keep in each group."""
    return audits.find_redundant_checks(Lake(spark, data_dir).read("check_definitions"))
