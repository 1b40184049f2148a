"""Suggest checks for tables that have none.

Spark profiles each full table into summary statistics per column and column pair. Suggestions are
derived from those statistics and returned as complete definitions with supporting ``evidence``.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched, combinations
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyward.functions.columns import floor_div, quote_identifier
from tallyward.functions.times import (
    HOUR,
    run_time_literal,
    micros_between,
    resolve_run_time,
)
from tallyward.functions.verdicts import (
    CONSISTENCY,
    DEFAULT_THRESHOLD,
    FRESHNESS,
    UNIQUENESS,
)
from tallyward.operators.sketches import profile_keys
from tallyward.plans.concurrency import map_concurrently
from tallyward.plans.declared import create_small_df
from tallyward.schemas import DEFINITIONS_SCHEMA, LONG, STRING, build_schema

_MIN_ACTIVE_HOURS = 3
_SKETCHES_PER_SCAN = 64
_DAILY_SCHEDULE = "1440 MINUTE"

type Key = tuple[str, ...]


@dataclass(frozen=True)
class _TableProfile:
    name: str
    schema: StructType
    rows: int
    # Approximate distinct count for each candidate key.
    distinct: dict[Key, int]
    # Near-unique candidate keys that contain no smaller such key.
    minimal_keys: list[Key]
    # (column, max gap in hours) for each time column usable for freshness, best first.
    clocks: list[tuple[str, int]]


def suggest_checks(
    tables: Mapping[str, DataFrame],
    schema: str,
    as_of: datetime | None = None,
    min_distinct_ratio: float = 0.9,
    max_outlier_ratio: float = 0.01,
) -> DataFrame:
    """Return loadable definitions for ``tables`` in ``schema``, with ``evidence`` and ``rank``.

    * Freshness, on the time column with the fewest future values, breaking ties by the smallest
      maximum gap over its full history. The SLA covers that gap. To tolerate clock skew, up to
      ``max_outlier_ratio`` of the rows may be future-dated, and a gap preceded by no more than
      that fraction of the rows is ignored.
    * Uniqueness, on every column, and every pair of remaining columns, whose ratio of distinct
      values to rows exceeds ``min_distinct_ratio``. Rank 1 is the most likely primary key.
    * Consistency, between two tables that share a key and most of their columns. The larger table
      is treated as the source.
    """
    as_of = resolve_run_time(as_of)
    spark = next(iter(tables.values())).sparkSession
    profiles = map_concurrently(
        spark,
        lambda item: _profile_table(
            *item, as_of, min_distinct_ratio, max_outlier_ratio
        ),
        tables.items(),
    )
    profiles.sort(key=lambda profile: -profile.rows)

    suggestions, tables_by_key = [], defaultdict(list)
    for target in profiles:
        larger_tables = {
            t.name: t for key in target.minimal_keys for t in tables_by_key[key]
        }
        for source in larger_tables.values():
            suggestions += _suggest_consistency_checks(source, target, schema)
        for key in target.minimal_keys:
            tables_by_key[key].append(target)
    for profile in profiles:
        suggestions += _suggest_freshness_checks(profile) + _suggest_uniqueness_checks(
            profile, tables_by_key
        )
    defaults = {
        "target_schema": schema,
        "threshold_diff": DEFAULT_THRESHOLD,
        "is_active": True,
        "created_at": as_of,
        "updated_at": as_of,
        "created_by": "suggestion",
        "updated_by": "suggestion",
        "rank": 1,
    }
    rows = [defaults | suggestion for suggestion in suggestions]
    return create_small_df(
        spark, rows, build_schema(DEFINITIONS_SCHEMA, evidence=STRING, rank=LONG)
    )


def _columns_of_type(schema: StructType, *types: type) -> list[str]:
    return [
        quote_identifier(field.name)
        for field in schema
        if isinstance(field.dataType, types)
    ]


def _profile_table(
    name: str,
    df: DataFrame,
    as_of: datetime,
    min_distinct_ratio: float,
    max_outlier_ratio: float,
) -> _TableProfile:
    id_cols = _columns_of_type(df.schema, IntegralType, StringType)
    time_cols = _columns_of_type(df.schema, TimestampType, TimestampNTZType, DateType)
    row_count = df.count()
    distinct = _estimate_distinct_counts(
        df, [(column,) for column in id_cols + time_cols]
    )
    # A time column is only unique by coincidence, so it qualifies only as part of a composite key.
    composite_cols = [
        column
        for column in id_cols
        if distinct[column,] <= min_distinct_ratio * row_count
    ] + time_cols
    # A pair's cardinality is at most the product of its columns' cardinalities.
    pairs = [
        (first, second)
        for first, second in combinations(composite_cols, 2)
        if distinct[first,] * distinct[second,] > min_distinct_ratio * row_count
    ]
    distinct |= _estimate_distinct_counts(df, pairs)
    keys = [
        key
        for key in [*zip(id_cols), *pairs]
        if distinct[key] > min_distinct_ratio * row_count
    ]
    freshness_candidates = (
        _profile_time_columns(df, time_cols, as_of, max_outlier_ratio)
        if time_cols
        else []
    )
    return _TableProfile(
        name, df.schema, row_count, distinct, keys, freshness_candidates
    )


def _estimate_distinct_counts(df: DataFrame, keys: Sequence[Key]) -> dict[Key, int]:
    batches = batched(keys, _SKETCHES_PER_SCAN)
    return dict(
        zip(
            keys,
            (n for batch in batches for n in profile_keys(df, batch).first().distinct),
        )
    )


def _profile_time_columns(
    df: DataFrame, time_cols: Sequence[str], as_of: datetime, max_outlier_ratio: float
) -> list[tuple[str, int]]:
    """Return the time columns usable for freshness, best first, with their maximum gap in hours.

    Rows are pre-aggregated by hour, so window partition size is bounded by the time range.
    """
    now = run_time_literal(as_of)
    ages = (
        floor_div(micros_between(F.col(column).cast("timestamp"), now), HOUR)
        for column in time_cols
    )
    ages_df = df.select(F.posexplode(F.array(*ages)).alias("time", "age")).dropna()
    hourly_counts = ages_df.groupBy("time", "age").count()
    column_window = Window.partitionBy("time")
    oldest_first = column_window.orderBy(F.desc("age"))
    gaps_df = hourly_counts.withColumns(
        {
            "pause": F.lag("age").over(oldest_first) - F.col("age"),
            "older": F.sum("count").over(oldest_first) - F.col("count"),
            "strays": max_outlier_ratio * F.sum("count").over(column_window),
        }
    )
    column_stats = gaps_df.groupBy("time").agg(
        F.expr("max(pause) FILTER (WHERE age >= 0 AND older > strays) AS longest"),
        F.expr("count_if(age >= 0) AS active_hours"),
        F.expr("sum(if(age < 0, count, 0)) AS future_rows"),
        F.expr("greatest(1, max(strays)) AS strays"),
    )
    candidates = column_stats.filter(
        f"future_rows <= strays AND active_hours >= {_MIN_ACTIVE_HOURS}"
    ).dropna()
    ranked = sorted(candidates.select("future_rows", "longest", "time").collect())
    return [(time_cols[row.time], row.longest) for row in ranked]


def _build_suggestion(
    check_type: str, table: str, subject: str, **settings: Any
) -> dict[str, Any]:
    return {
        "check_id": f"{table}.{check_type}.{subject.replace(', ', '+')}".upper(),
        "check_name": f"{check_type.capitalize()} of {table} ({subject})",
        "check_type": check_type,
        "target_table": table,
        **settings,
    }


def _suggest_freshness_checks(table: _TableProfile) -> list[dict[str, Any]]:
    if not table.clocks:
        return []
    time_col, max_gap_hours = table.clocks[0]
    # Ages are floored to whole hours, so the actual gap may be up to an hour longer.
    sla_hours = max_gap_hours + 1
    return [
        _build_suggestion(
            FRESHNESS,
            table.name,
            time_col,
            columns_key=time_col,
            reference_value=sla_hours * 60,
            schedule=f"{min(sla_hours * 15, 1440)} MINUTE",
            evidence=f"No pause between its values reached {sla_hours} hours.",
        )
    ]


def _suggest_uniqueness_checks(
    table: _TableProfile, tables_by_key: Mapping[Key, list[_TableProfile]]
) -> list[dict[str, Any]]:
    # A high-precision timestamp makes almost any pair unique. The intended key is likely to
    # appear in other tables too, and to have the highest-cardinality leading column.
    def score_key(key: Key) -> tuple[int, ...]:
        return (
            -len(key),
            len(tables_by_key[key]),
            table.distinct[key[:1]],
            table.distinct[key],
        )

    return [
        _build_suggestion(
            UNIQUENESS,
            table.name,
            ", ".join(key),
            columns_key=", ".join(key),
            schedule=_DAILY_SCHEDULE,
            evidence=f"About {min(table.distinct[key], table.rows)} values in {table.rows} rows.",
            rank=rank,
        )
        for rank, key in enumerate(
            sorted(table.minimal_keys, key=score_key, reverse=True), 1
        )
    ]


def _suggest_consistency_checks(
    source: _TableProfile, target: _TableProfile, schema: str
) -> list[dict[str, Any]]:
    source_types = {field.name: field.dataType for field in source.schema}
    shared_schema = StructType(
        [f for f in target.schema if source_types.get(f.name) == f.dataType]
    )
    keys = [key for key in source.minimal_keys if key in target.minimal_keys]
    if not keys or 2 * len(shared_schema) <= len(target.schema):
        return []
    sum_exprs = [
        f"sum({name}) AS {name}"
        for name in _columns_of_type(shared_schema, DecimalType)
    ]
    metrics = ", ".join([f"count(DISTINCT {', '.join(keys[0])}) AS n_keys", *sum_exprs])
    return [
        _build_suggestion(
            CONSISTENCY,
            target.name,
            source.name,
            source_schema=schema,
            source_table=source.name,
            consistency_source_query=f"SELECT {metrics} FROM {quote_identifier(source.name)}",
            consistency_target_query=f"SELECT {metrics} FROM {quote_identifier(target.name)}",
            schedule=_DAILY_SCHEDULE,
            evidence=f"Shares a key and {len(shared_schema)} of {len(target.schema)} columns.",
        )
    ]
