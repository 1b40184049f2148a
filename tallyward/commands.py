"""Registry commands to declare, drop, run and inspect checks on your own tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.columns import union_all
from tallyward.operators.definitions import LOADED, parse_requests, validate_definitions
from tallyward.plans.declared import create_small_df
from tallyward.plans.registry import CheckRegistry
from tallyward.schemas import STRING, build_schema
from tallyward.sources.catalogs import Catalog, FolderCatalog
from tallyward.sources.declarations import read_requests
from tallyward.sources.folder import ParquetFolder
from tallyward.streaming.changes import Dispatcher

_MAX_ERRORS_SHOWN = 20


class InvalidDefinitions(ValueError):
    """Raised when definitions fail validation. No checks are changed."""


def declare(
    spark: SparkSession,
    registry: str,
    definitions: str,
    user: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Create or replace checks from files with one JSON definition per line.

    If any line is malformed or cannot be deployed, the whole batch is rejected. The exception
    includes a sample of the errors, the total count and the path to the full list.
    """
    requests_df = read_requests(spark, definitions, user, as_of)
    parsed_df = parse_requests(requests_df, as_of)
    is_loaded = F.col("status") == LOADED
    validation_dfs = [
        parsed_df.filter(~is_loaded).withColumn("reason", F.col("status")),
        validate_definitions(parsed_df.filter(is_loaded)),
    ]
    check_registry = CheckRegistry(spark, registry)
    invalid_df = union_all(validation_dfs).filter("reason IS NOT NULL")
    if not invalid_df.isEmpty():
        rejected_df = check_registry.refusals.replace(
            invalid_df.select(*requests_df.columns, F.expr("reason status"))
        )
        sample_errors = [
            f"{row.status}: {row.body}" for row in rejected_df.take(_MAX_ERRORS_SHOWN)
        ]
        summary = f"{rejected_df.count()} faulty, all listed in {check_registry.refusals.commits()[-1].path}"
        raise InvalidDefinitions("\n".join([summary, *sample_errors]))
    check_registry.upsert(requests_df, as_of)
    return check_registry.status().join(requests_df, "check_id", "left_semi")


def drop(spark: SparkSession, registry: str, check_ids: Sequence[str]) -> DataFrame:
    """Remove checks and their tasks, retaining their result history."""
    id_rows = [{"check_id": check_id} for check_id in check_ids]
    return CheckRegistry(spark, registry).drop(
        create_small_df(spark, id_rows, build_schema(check_id=STRING))
    )


def cycle(
    spark: SparkSession,
    registry: str,
    tables: str | None = None,
    schema: str = "lake",
    as_of: datetime | None = None,
) -> DataFrame:
    """Deploy pending changes, run the checks that are due and record their verdicts.

    Schedule this command to run as often as the most frequent check.
    """
    return _load_dispatched_registry(spark, registry).run_due(
        _build_catalog(spark, tables, schema), as_of
    )


def rerun(
    spark: SparkSession,
    registry: str,
    check_ids: Sequence[str],
    tables: str | None = None,
    schema: str = "lake",
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the given checks immediately regardless of schedule, for example after a data fix."""
    catalog = _build_catalog(spark, tables, schema)
    return _load_dispatched_registry(spark, registry).run(
        catalog, as_of, check_ids=check_ids
    )


def status(spark: SparkSession, registry: str) -> DataFrame:
    """List every check with its state and latest verdict."""
    return CheckRegistry(spark, registry).status()


def _load_dispatched_registry(spark: SparkSession, registry: str) -> CheckRegistry:
    check_registry = CheckRegistry(spark, registry)
    Dispatcher(check_registry).dispatch_pending()
    return check_registry


def _build_catalog(spark: SparkSession, tables: str | None, schema: str) -> Catalog:
    return (
        FolderCatalog(ParquetFolder(spark, tables), schema)
        if tables
        else Catalog(spark)
    )


COMMANDS = {
    "declare": declare,
    "drop": drop,
    "cycle": cycle,
    "rerun": rerun,
    "status": status,
}
