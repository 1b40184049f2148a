"""Drill down into failed uniqueness checks to report which keys are duplicated."""

import uuid
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyward.functions.text import row_filter
from tallyward.functions.verdicts import ERROR, KO, UNIQUENESS
from tallyward.operators.definitions import DEPLOYED, plan_deployment
from tallyward.operators.uniqueness import select_key_parts, duplicate_keys
from tallyward.plans.concurrency import map_concurrently
from tallyward.plans.declared import PAGE_SIZE, try_evaluate, create_small_df
from tallyward.schemas import LONG, STRING, build_schema
from tallyward.sources.catalogs import Catalog
from tallyward.sources.folder import list_paths
from tallyward.sources.tables import COMMIT_FOLDER_GLOB, Table, create_empty_df
from tallyward.sources.workspace import new_folder

_DUPLICATE_KEYS_SCHEMA = build_schema(
    check_id=STRING, result=STRING, key_values=STRING, row_count=LONG, message=STRING
)


def report_duplicate_keys(definitions: DataFrame, catalog: Catalog) -> DataFrame:
    """Return a ``KO`` row with a ``row_count`` per duplicate key of each deployable uniqueness check.

    ``key_values`` is a JSON array of the key parts cast to strings. A check that cannot be
    evaluated produces one ``ERROR`` row with a ``message`` and does not stop the other checks.
    """
    spark = definitions.sparkSession
    output_path = new_folder(definitions.sparkSession)
    is_deployed_uniqueness = (F.col("state") == DEPLOYED) & (
        F.col("check_type") == UNIQUENESS
    )
    tasks = plan_deployment(definitions).filter(is_deployed_uniqueness)

    def write_output(df: DataFrame) -> None:
        Table(spark, f"{output_path}/{uuid.uuid4().hex}").append(df)

    def write_task_duplicates(task: Row) -> None:
        if failure := try_evaluate(
            lambda: write_output(_find_task_duplicate_keys(catalog, task))
        ):
            error_row = {
                "check_id": task.check_id,
                "result": ERROR,
                "message": failure.message,
            }
            write_output(create_small_df(spark, [error_row], _DUPLICATE_KEYS_SCHEMA))

    for page in batched(tasks.toLocalIterator(), PAGE_SIZE):
        map_concurrently(spark, write_task_duplicates, page)
    if not list_paths(spark, output_path):
        return create_empty_df(spark, _DUPLICATE_KEYS_SCHEMA)
    return spark.read.schema(_DUPLICATE_KEYS_SCHEMA).parquet(
        f"{output_path}/*/{COMMIT_FOLDER_GLOB}"
    )


def _find_task_duplicate_keys(catalog: Catalog, task: Row) -> DataFrame:
    target_df = catalog.table(task.target, task.columns_key, task.row_filter)
    keys_df = select_key_parts(
        target_df.filter(row_filter(task.row_filter)), task.columns_key
    )
    key_values = F.array(*(F.col(column).cast("string") for column in keys_df.columns))
    return duplicate_keys(keys_df, keys_df.columns).select(
        F.lit(task.check_id).alias("check_id"),
        F.lit(KO).alias("result"),
        F.to_json(key_values).alias("key_values"),
        "row_count",
    )
