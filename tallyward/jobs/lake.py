"""Table schemas, date range and output location for the built-in jobs' metering data lake."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType

from tallyward.operators.changes import last_rows
from tallyward.schemas import (
    DEFINITION_CHANGES_SCHEMA,
    DEFINITIONS_SCHEMA,
    DOUBLE,
    LONG,
    RESULTS_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tallyward.sources.catalogs import FolderCatalog
from tallyward.sources.folder import ParquetFolder
from tallyward.sources.workspace import new_folder

# Schema name that check definitions use to reference the lake's tables.
SCHEMA = "lake"

# Date range covered by the lake. The check catalog is a snapshot taken at the start, and jobs
# evaluate the data as of the end by default.
PERIOD_START = datetime(2024, 1, 1, tzinfo=UTC)
PERIOD_END = datetime(2024, 1, 31, tzinfo=UTC)

ONE_DAY = timedelta(days=1)
ONE_WEEK = timedelta(weeks=1)

READING = build_schema(
    reading_id=LONG,
    feed_id=LONG,
    meter_id=LONG,
    read_at=TIMESTAMP,
    kwh=DecimalType(12, 3),
    voltage=DOUBLE,
    status=STRING,
)
READING_KEY = ("reading_id",)
MEASUREMENT_KEY = ("meter_id", "read_at")
LANDING_ORDER = ("loaded_at", "landing_id")

# Sentinel value that senders use when the meter ID is unknown.
PLACEHOLDER_METER = 0

TABLES = {
    "check_definitions": DEFINITIONS_SCHEMA,
    "previous_definitions": DEFINITIONS_SCHEMA,
    "check_suite": DEFINITIONS_SCHEMA,
    "definition_changes": build_schema(
        build_schema(change_id=LONG), DEFINITION_CHANGES_SCHEMA, committed_at=TIMESTAMP
    ),
    "definition_requests": build_schema(
        request_id=LONG,
        requested_at=TIMESTAMP,
        requested_by=STRING,
        operation=STRING,
        check_id=STRING,
        body=STRING,
    ),
    "check_results": build_schema(RESULTS_SCHEMA, details=STRING),
    "reconciliation_specs": build_schema(
        spec_id=STRING,
        source_query=STRING,
        target_query=STRING,
        key_fields=STRING,
        params=STRING,
    ),
    "staged_readings": build_schema(
        build_schema(landing_id=LONG),
        READING,
        remark=STRING,
        batch_id=LONG,
        loaded_at=TIMESTAMP,
    ),
    "warehouse_readings": build_schema(
        READING, created_at=TIMESTAMP, updated_at=TIMESTAMP
    ),
    "batch_manifests": build_schema(
        batch_id=LONG,
        feed_id=LONG,
        sent_at=TIMESTAMP,
        declared_rows=LONG,
        declared_kwh=DecimalType(18, 3),
    ),
    "meters": build_schema(
        meter_id=LONG,
        serial_no=STRING,
        radio_addr=STRING,
        feed_id=LONG,
        site=build_schema(region=STRING, postcode=STRING),
        installed_on=DateType(),
        updated_at=TIMESTAMP,
    ),
    "feeds": build_schema(
        feed_id=LONG,
        feed_name=STRING,
        team=STRING,
        sla_minutes=LONG,
        threshold_diff=DOUBLE,
    ),
}


class Lake(ParquetFolder):
    """Reader for the lake's Parquet tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir, TABLES)

    def catalog(self, **overrides: Callable[[DataFrame], DataFrame]) -> FolderCatalog:
        """Return the catalog that checks use to resolve the lake's tables."""
        return FolderCatalog(self, SCHEMA, **overrides)

    def definitions_and_results(self) -> tuple[DataFrame, DataFrame]:
        """Return the check definitions and their result history."""
        return self.read("check_definitions"), self.read("check_results")

    def source_and_target(self) -> tuple[DataFrame, DataFrame]:
        """Return the staged readings and the warehouse table loaded from them."""
        return self.read("staged_readings"), self.read("warehouse_readings")

    def identified_readings(self) -> DataFrame:
        """Return staged rows with a non-null ``reading_id``, including load time and landing ID."""
        staged_df = self.read("staged_readings").dropna(subset=READING_KEY)
        return staged_df.select(*READING.names, *LANDING_ORDER)

    def latest_readings(self) -> DataFrame:
        """Return the latest staged record per reading, which is the expected warehouse state."""
        latest_df = last_rows(self.identified_readings(), READING_KEY, LANDING_ORDER)
        return latest_df.drop(*LANDING_ORDER)


def resolve_output_folder(spark: SparkSession, store: str | None) -> str:
    """Return a job's output folder: ``store`` if set, else a new folder under the shared folder."""
    return store or new_folder(spark)
