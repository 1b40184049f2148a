"""Parse simple single-table SELECT queries so that several can share one table scan."""

import re
from collections.abc import Mapping, Sequence
from itertools import starmap
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallyward.sources.catalogs import Catalog

_SELECT_PATTERN = re.compile(
    r"\s*select\s(?!.*\bselect\b)(.+?)\sfrom\s+([\w.]+)(?:\s+where\b(.+?))?[\s;]*",
    re.IGNORECASE | re.DOTALL,
)
_PARAM_MARKER_PATTERN = re.compile(r":(\w+)")
_AGGREGATE_PATTERN = re.compile(
    r"\b(?:count|sum|min|max|avg)\(\s*(\*|\w+)\s*\)", re.IGNORECASE
)
# Matches quotes, comments and unknown functions, which could hide or be mistaken for an aggregate.
_NON_ARITHMETIC_PATTERN = re.compile(
    r"[^\w\s,.()+*/-]|--|/\*|\b(?!(?:abs|cast|coalesce|nullif|round)\b)\w+\s*\(",
    re.IGNORECASE,
)


class SelectQuery(NamedTuple):
    """A parsed ``SELECT columns FROM table WHERE condition`` and the condition's parameter values."""

    columns: str
    table: str
    condition: str
    params: Mapping[str, Any]


def parse_select_query(
    catalog: Catalog,
    sql: str | None,
    params: Mapping[str, Any] | None = None,
    prefix: str = "",
) -> SelectQuery | None:
    """Parse a query, or return None if it is invalid, nondeterministic or has unsupported clauses.

    Parameter markers are prefixed with ``prefix`` to avoid collisions with other queries. The regex
    match is accepted only if Spark confirms that the rebuilt query is semantically equivalent.
    """
    if not (clauses := _SELECT_PATTERN.fullmatch(sql or "")):
        return None
    (columns, table, where), params = clauses.groups(), params or {}
    condition = _PARAM_MARKER_PATTERN.sub(
        lambda m: f":{prefix}{m[1]}" if m[1] in params else m[0], where or "true"
    )
    prefixed_params = {prefix + name: value for name, value in params.items()}
    query = SelectQuery(columns.strip(), table, f"({condition}\n)", prefixed_params)
    rebuilt_sql = f"SELECT {query.columns}\nFROM {table}"
    if where:
        rebuilt_sql += f" WHERE {query.condition}"
    try:
        original_df = catalog.query(sql, params)
        is_equivalent = original_df.sameSemantics(
            catalog.query(rebuilt_sql, prefixed_params)
        )
    except (PySparkException, Py4JJavaError, ValueError):
        return None
    is_deterministic = original_df._jdf.queryExecution().analyzed().deterministic()
    return query if is_equivalent and is_deterministic else None


def select_with_shared_scan(
    catalog: Catalog, columns: str, queries: Sequence[SelectQuery]
) -> DataFrame:
    """Select ``columns`` from the rows that match any of several queries on the same table."""
    combined_condition = " OR ".join(query.condition for query in queries)
    params = {name: value for query in queries for name, value in query.params.items()}
    return catalog.query(
        f"SELECT {columns} FROM {queries[0].table} WHERE {combined_condition}", params
    )


def get_aggregated_columns(query: SelectQuery) -> frozenset[str] | None:
    """Return the columns a query aggregates, or None unless it is arithmetic on simple aggregates.

    A simple aggregate is COUNT, SUM, MIN, MAX or AVG of a single column, or ``COUNT(*)``.
    """
    aggregate_args = _AGGREGATE_PATTERN.findall(query.columns.lower())
    if not aggregate_args or _NON_ARITHMETIC_PATTERN.search(
        _AGGREGATE_PATTERN.sub("0", query.columns)
    ):
        return None
    return frozenset(aggregate_args) - {"*"}


def aggregate_with_shared_scan(
    catalog: Catalog, queries: Sequence[SelectQuery]
) -> DataFrame:
    """Combine simple aggregate queries into one scan that returns one row with a struct per query."""

    def build_aggregate_struct(index: int, query: SelectQuery) -> str:
        filter_clause = f" FILTER (WHERE {query.condition})"
        return f"struct({_AGGREGATE_PATTERN.sub(lambda m: m[0] + filter_clause, query.columns)}) AS _row_{index}"

    return select_with_shared_scan(
        catalog, ", ".join(starmap(build_aggregate_struct, enumerate(queries))), queries
    )
