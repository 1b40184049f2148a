"""Parameterized key reconciliation: run each spec once per parameter set."""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from functools import partial
from itertools import batched, chain
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyward.functions.columns import quote_identifier, union_all
from tallyward.functions.text import has_content
from tallyward.functions.times import run_time_literal
from tallyward.functions.variants import variant_object
from tallyward.functions.verdicts import CONSISTENCY, ERROR
from tallyward.operators.definitions import task_name
from tallyward.operators.reconciliation import reconcile_keys, reconciliation_verdict
from tallyward.plans.concurrency import map_concurrently
from tallyward.plans.declared import EvaluationFailure, try_evaluate, evaluate_in_pages
from tallyward.plans.results import ResultHistory
from tallyward.plans.selections import (
    SelectQuery,
    parse_select_query,
    select_with_shared_scan,
)
from tallyward.schemas import LONG, STRING, build_schema
from tallyward.sources.catalogs import Catalog

_ITERATIONS_SCHEMA = build_schema(
    spec_id=STRING,
    iteration=LONG,
    params=STRING,
    result=STRING,
    source_only=LONG,
    target_only=LONG,
    error=STRING,
)

# Limits how many iterations' keys a single task aggregates at once.
_ITERATIONS_PER_SCAN = 16
_COLUMN_LIST_PATTERN = re.compile(r"\w+(\s*,\s*\w+)*")


class _Iteration(NamedTuple):
    spec: Row
    number: int
    params: dict[str, Any] | EvaluationFailure
    sides: tuple[SelectQuery, ...] = ()

    @property
    def fields(self) -> list[str]:
        return [
            quote_identifier(name.strip())
            for name in (self.spec.key_fields or "").split(",")
        ]


def reconcile_parameterized(specs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one verdict per spec and parameter set, with details in a ``reason`` object.

    A spec has ``spec_id``, ``source_query``, ``target_query``, comma-separated ``key_fields`` and
    optional ``params`` (a JSON object or an array of objects). Parameters are bound as values to
    the ``:name`` markers in both queries. Iterations that fail to evaluate and specs with malformed
    ``params`` get ``ERROR``. Iterations that only filter the same two tables and compare the same
    key share their scans.
    """

    def evaluate_page(page: Sequence[Row]) -> list[dict[str, Any]]:
        iterations = [
            iteration for spec in page for iteration in _expand_iterations(spec)
        ]
        scans = _group_into_scans(catalog, iterations)
        return list(
            chain(*map_concurrently(catalog.spark, partial(_isolate, catalog), scans))
        )

    reason = variant_object(
        PARAMS=F.try_parse_json("params"),
        SOURCE_ONLY="source_only",
        TARGET_ONLY="target_only",
        ERROR="error",
    )
    return evaluate_in_pages(
        specs, ["spec_id"], evaluate_page, _ITERATIONS_SCHEMA
    ).select(
        "spec_id",
        F.col("iteration").cast("int"),
        "result",
        "source_only",
        "target_only",
        reason.alias("reason"),
    )


def record_reconciliations(
    verdicts: DataFrame,
    history: ResultHistory,
    as_of: datetime,
    name: str | None = None,
) -> DataFrame:
    """Append :func:`reconcile_parameterized` output to the history, idempotently per ``name``.

    Each iteration is recorded as the consistency check ``<spec_id>#<iteration>``, so it is included
    in health reports, incidents and alerts. Returns the stored verdicts.
    """
    results = verdicts.select(
        F.concat_ws("#", "spec_id", "iteration").alias("check_id"),
        F.lit(CONSISTENCY).alias("check_type"),
        "result",
        F.col("reason").alias("details"),
        run_time_literal(as_of).alias("executed_at"),
    )
    return history.append(results.withColumn("check_name", task_name()), name)


def _expand_iterations(spec: Row) -> list[_Iteration]:
    parameter_sets = try_evaluate(lambda: _parse_parameter_sets(spec.params))
    if isinstance(parameter_sets, EvaluationFailure):
        return [_Iteration(spec, 1, parameter_sets)]
    return [
        _Iteration(spec, number, params)
        for number, params in enumerate(parameter_sets, 1)
    ]


def _parse_parameter_sets(text: str | None) -> list[dict[str, Any]]:
    if not has_content(text):
        return [{}]
    parsed = json.loads(text, parse_constant=_reject_json_constant)
    parameter_sets = parsed if isinstance(parsed, list) else [parsed]
    if not all(isinstance(params, dict) for params in parameter_sets):
        raise ValueError("params must be a JSON object or an array of objects.")
    return parameter_sets


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not valid JSON.")


def _group_into_scans(
    catalog: Catalog, iterations: Sequence[_Iteration]
) -> list[Sequence[_Iteration]]:
    """Batch iterations by tables and key. An iteration without ``sides`` gets its own batch."""
    query_pairs = map_concurrently(
        catalog.spark,
        lambda item: _parse_source_and_target(catalog, *item),
        enumerate(iterations),
    )
    groups = defaultdict(list)
    for index, (iteration, sides) in enumerate(zip(iterations, query_pairs)):
        group_key = (*(side.table for side in sides), *map(str.lower, iteration.fields))
        groups[group_key if sides else index].append(iteration._replace(sides=sides))
    return [
        scan
        for group in groups.values()
        for scan in batched(group, _ITERATIONS_PER_SCAN)
    ]


def _parse_source_and_target(
    catalog: Catalog, index: int, iteration: _Iteration
) -> tuple[SelectQuery, ...]:
    """Parse the source and target queries.

    Returns an empty tuple unless both select the key fields unchanged from a filtered table.
    """
    if isinstance(iteration.params, EvaluationFailure):
        return ()
    sides = []
    for sql in (iteration.spec.source_query, iteration.spec.target_query):
        side = parse_select_query(
            catalog, sql, _get_sql_params(sql or "", iteration.params), f"i{index}_"
        )
        if not side or not _selects_fields_unchanged(side.columns, iteration.fields):
            return ()
        sides.append(side)
    return tuple(sides)


def _selects_fields_unchanged(select_list: str, fields: Sequence[str]) -> bool:
    columns = (
        re.findall(r"\w+", select_list.lower())
        if _COLUMN_LIST_PATTERN.fullmatch(select_list)
        else []
    )
    return all(field.lower() in columns for field in fields)


def _isolate(catalog: Catalog, scan: Sequence[_Iteration]) -> list[dict[str, Any]]:
    """Evaluate a batch of iterations, bisecting on error to isolate the ones that fail."""
    if len(scan) == 1:
        return [_evaluate(catalog, scan[0])]
    verdicts = try_evaluate(lambda: _reconcile_with_shared_scan(catalog, scan))
    if isinstance(verdicts, EvaluationFailure):
        middle = len(scan) // 2
        return _isolate(catalog, scan[:middle]) + _isolate(catalog, scan[middle:])
    return list(map(_build_result_row, scan, verdicts))


def _evaluate(catalog: Catalog, iteration: _Iteration) -> dict[str, Any]:
    if isinstance(iteration.params, EvaluationFailure):
        return _build_result_row(iteration, iteration.params)
    return _build_result_row(
        iteration, try_evaluate(lambda: _reconcile(catalog, iteration))
    )


def _build_result_row(
    iteration: _Iteration, verdict: Row | EvaluationFailure
) -> dict[str, Any]:
    row = {"spec_id": iteration.spec.spec_id, "iteration": iteration.number}
    if not isinstance(iteration.params, EvaluationFailure):
        row["params"] = json.dumps(iteration.params)
    if isinstance(verdict, EvaluationFailure):
        return row | {"result": ERROR, "error": verdict.message}
    return row | {
        name: verdict[name] for name in ("result", "source_only", "target_only")
    }


def _reconcile(catalog: Catalog, iteration: _Iteration) -> Row:
    spec = iteration.spec
    params = iteration.params
    fields = iteration.fields
    keys = [f"key_{index}" for index in range(len(fields))]
    source, target = (
        catalog.query(sql, _get_sql_params(sql or "", params))
        .select(*fields)
        .toDF(*keys)
        for sql in (spec.source_query, spec.target_query)
    )
    return reconciliation_verdict(reconcile_keys(source, target, keys)).first()


def _reconcile_with_shared_scan(
    catalog: Catalog, scan: Sequence[_Iteration]
) -> list[Row]:
    """Return the verdicts in iteration order, scanning the source and target once each.

    A row is counted once for each iteration whose filter it matches. Rows that match no filter are
    dropped first.
    """
    fields = scan[0].fields
    keys = ["_index", *(f"key_{index}" for index in range(len(fields)))]

    def select_keys(queries: Sequence[SelectQuery]) -> DataFrame:
        index_exprs = ", ".join(
            f"if({q.condition}, {i}, null)" for i, q in enumerate(queries)
        )
        df = select_with_shared_scan(
            catalog, f"*, explode(array({index_exprs})) AS _index", queries
        )
        return df.filter(F.isnotnull("_index")).select("_index", *fields).toDF(*keys)

    source, target = map(select_keys, zip(*(iteration.sides for iteration in scan)))
    unmatched = reconcile_keys(source, target, keys)
    # Placeholder rows belong to neither side and ensure fully matched iterations get a verdict.
    placeholders = catalog.spark.range(0, len(scan), numPartitions=1).toDF("_index")
    verdicts = reconciliation_verdict(union_all([unmatched, placeholders]), "_index")
    return sorted(verdicts.collect(), key=lambda verdict: verdict["_index"])


def _get_sql_params(sql: str, params: dict[str, Any]) -> dict[str, Any]:
    """Return the parameters ``sql`` may reference. Unused ones need not be bindable by Spark."""
    return {
        name: (
            Decimal(value) if isinstance(value, int) and abs(value) >= 2**63 else value
        )
        for name, value in params.items()
        if f":{name}" in sql and not isinstance(value, dict)
    }
