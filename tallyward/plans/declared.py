"""Evaluate rows that contain declared SQL queries.

Spark needs the query text on the driver to plan it, so these rows are fetched one page at a time.
The queried data stays on the executors; each query returns a single row of measurements.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

import pyarrow
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.sources.tables import Table
from tallyward.sources.workspace import new_folder

PAGE_SIZE = 1_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationFailure:
    """Returned instead of a measurement when a query cannot be evaluated."""

    message: str


def try_evaluate[T](
    measure: Callable[[], T], retries: int = 1
) -> T | EvaluationFailure:
    """Return ``measure()``, or an ``EvaluationFailure`` if its SQL is invalid or its job fails.

    Spark raises typed exceptions for errors in the SQL or the data. Any other job failure, such as
    too many lost executors, is unrelated to the check and is retried before being reported.
    """
    try:
        return measure()
    except Py4JJavaError as error:
        if retries:
            return try_evaluate(measure, retries - 1)
        error_text = error.java_exception.toString()
    except (PySparkException, ValueError) as error:
        error_text = str(error)
    message = error_text.strip().partition("\n")[0]
    _log.warning("A declared query could not be evaluated: %s", message)
    return EvaluationFailure(message)


def create_small_df(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def evaluate_in_pages(
    declarations: DataFrame,
    order_by: Sequence[str],
    evaluate_page: Callable[[Sequence[Row]], list[dict[str, Any]]],
    schema: StructType,
    progress: str | None = None,
) -> DataFrame:
    """Apply ``evaluate_page`` to each page of ``declarations`` and return the combined rows.

    With multiple pages, the input is sorted by ``order_by`` and each page's results are committed
    before the next is fetched. A restart with the same ``progress`` folder skips committed pages.
    """
    spark = declarations.sparkSession
    first_rows = declarations.take(PAGE_SIZE + 1)
    if len(first_rows) <= PAGE_SIZE:
        return create_small_df(spark, evaluate_page(first_rows), schema).coalesce(1)
    checkpoint = Table(spark, progress or new_folder(spark), schema)
    commit_names = []
    for page in batched(declarations.orderBy(*order_by).toLocalIterator(), PAGE_SIZE):
        commit_names.append(
            f"{len(commit_names)}-{hashlib.sha256(repr(page).encode()).hexdigest()[:16]}"
        )
        if not checkpoint.has(commit_names[-1]):
            checkpoint.append(
                create_small_df(spark, evaluate_page(page), schema).coalesce(1),
                commit_names[-1],
            )
    return checkpoint.read_commit(*commit_names)
