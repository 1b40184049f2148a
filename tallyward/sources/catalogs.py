"""Catalogs that resolve the table names and SQL queries in check definitions."""

import re
import threading
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.text import WHITE_SPACE, has_content
from tallyward.sources.folder import ParquetFolder

# Check SQL must behave the same on every cluster: timestamps use UTC and invalid casts fail.
_SQL_DIALECT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


class Catalog:
    """A catalog backed by the tables and views of a Spark session."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(self, name: str, *expressions: str | None) -> DataFrame:
        """Return ``schema.table`` for use with ``expressions``, which may contain subqueries."""
        return self.spark.table(name)

    def query(
        self, sql: str | None, params: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a query, binding ``params`` as values to its ``:name`` markers.

        The SQL is wrapped in a subquery, so a statement such as ``DROP TABLE`` fails to parse.
        This only guards against mistakes; definitions are still treated as trusted code.
        """
        if not has_content(sql):
            raise ValueError("The query is missing.")
        subquery = f"SELECT * FROM (\n{sql.rstrip(WHITE_SPACE + ';')}\n)"
        return self.spark.sql(subquery, args=dict(params) if params else None)


class FolderCatalog(Catalog):
    """A catalog that exposes a Parquet folder as one schema. Queries may omit the schema name.

    Tables are lazily registered as temp views in an isolated session, so the caller's views and
    config are unaffected. ``substitutes`` maps table names to transforms that override what checks
    read under that name, such as an earlier snapshot or an unpublished version.
    """

    def __init__(
        self,
        folder: ParquetFolder,
        schema: str,
        **substitutes: Callable[[DataFrame], DataFrame],
    ):
        parent_session = folder.spark
        super().__init__(parent_session.newSession())
        for key, value in (parent_session.conf.getAll | _SQL_DIALECT_SETTINGS).items():
            if parent_session.conf.isModifiable(key) or key.startswith(
                "spark.tallyward."
            ):
                self.spark.conf.set(key, value)
        self._folder = ParquetFolder(self.spark, folder.path, folder.schemas)
        self._schema = schema
        self._substitutes = substitutes
        self._unregistered = {name.lower(): name for name in folder.names()}
        self._lock = threading.Lock()

    def table(self, name: str, *expressions: str | None) -> DataFrame:
        schema, _, table = name.rpartition(".")
        if schema != self._schema:
            raise ValueError(f"Unknown schema: {schema}")
        self._register_mentioned(table, *expressions)
        return super().table(table)

    def query(
        self, sql: str | None, params: Mapping[str, Any] | None = None
    ) -> DataFrame:
        self._register_mentioned(sql)
        return super().query(sql, params)

    def _register_mentioned(self, *sql_fragments: str | None) -> None:
        tokens = re.findall(r"\w+", " ".join(filter(None, sql_fragments)).lower())
        with self._lock:
            for view_name in self._unregistered.keys() & tokens:
                df = self._folder.read(table_name := self._unregistered[view_name])
                transform = self._substitutes.get(table_name)
                (transform(df) if transform else df).createOrReplaceTempView(view_name)
                del self._unregistered[view_name]
