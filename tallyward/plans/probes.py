"""Deduplicate the measurements (probes) needed by a page of tasks and run them in shared scans."""

import re
import threading
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched, chain
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyward.functions.verdicts import FRESHNESS, UNIQUENESS
from tallyward.operators.consistency import measure_metrics, to_metrics_map
from tallyward.operators.shared_scans import measure_table
from tallyward.plans.concurrency import map_concurrently
from tallyward.plans.declared import EvaluationFailure, try_evaluate
from tallyward.plans.selections import (
    parse_select_query,
    aggregate_with_shared_scan,
    get_aggregated_columns,
)
from tallyward.sources.catalogs import Catalog

# Small enough to keep a scan's aggregates within whole-stage code generation limits.
_PROBES_PER_SCAN = 32


@dataclass(frozen=True)
class FreshnessProbe:
    """Measures the maximum of a time expression over the filtered rows of a table."""

    target: str
    expression: str
    row_filter: str | None


@dataclass(frozen=True)
class UniquenessProbe:
    """Measures the number of duplicate keys in the filtered rows of a table."""

    target: str
    key_text: str
    row_filter: str | None


@dataclass(frozen=True)
class MetricsProbe:
    """Measures the named numeric metrics returned by a query."""

    query: str


type Probe = FreshnessProbe | UniquenessProbe | MetricsProbe
type Scan = Sequence[Probe]
type Plan = DataFrame | EvaluationFailure
type Reading = dict[str, Any] | EvaluationFailure


class SharedScanCache:
    """Caches scans that do not read ``table_name`` across runs on different versions of that table.

    The first run that needs such a scan executes it; the others block until its readings are ready.
    """

    def __init__(self, table_name: str):
        # An IDENTIFIER clause can reference the table without containing its literal name.
        self._names_table = re.compile(
            rf"\b({re.escape(table_name)}|identifier)\b", re.IGNORECASE
        )
        self._turns: dict[tuple[Probe, ...], threading.Lock] = {}
        self._readings: dict[tuple[Probe, ...], dict[Probe, Reading]] = {}

    def measure(self, catalog: Catalog, scan: Scan, plan: Plan) -> dict[Probe, Reading]:
        """Return a scan's readings, using the cache if they cannot depend on the table version."""
        if any(
            self._names_table.search(text or "")
            for probe in scan
            for text in astuple(probe)
        ):
            return _isolate(catalog, scan, plan)
        cache_key = tuple(scan)
        with self._turns.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._readings:
                self._readings[cache_key] = _isolate(catalog, scan, plan)
            return self._readings[cache_key]


def get_task_probes(task: Row) -> dict[str, Probe]:
    """Return the probes a task requires, keyed by output column prefix."""
    if task.check_type == FRESHNESS:
        return {"": FreshnessProbe(task.target, task.columns_key, task.row_filter)}
    if task.check_type == UNIQUENESS:
        return {"": UniquenessProbe(task.target, task.columns_key, task.row_filter)}
    return {
        "source_": MetricsProbe(task.source_query),
        "target_": MetricsProbe(task.target_query),
    }


def measure_all(
    catalog: Catalog,
    task_probes: Sequence[Collection[Probe]],
    shared: SharedScanCache | None = None,
) -> dict[Probe, Reading]:
    """Measure each distinct probe of several tasks once, in as few scans as possible.

    All SQL is analysed before any of it runs, so an invalid probe is removed from its scan without
    splitting the rest. A scan is skipped if every task that needs it also has an invalid probe.
    """
    scans = _group_into_scans(catalog, chain(*task_probes))
    analysed_scans = map_concurrently(
        catalog.spark, partial(_analyse_scan, catalog), scans
    )
    planned_scans = list(chain(*analysed_scans))
    readings = {
        scan[0]: plan
        for scan, plan in planned_scans
        if len(scan) == 1 and isinstance(plan, EvaluationFailure)
    }
    required_probes = {
        probe
        for probes in task_probes
        if readings.keys().isdisjoint(probes)
        for probe in probes
    }
    required_scans = [
        (scan, plan)
        for scan, plan in planned_scans
        if required_probes.intersection(scan)
    ]
    measure_scan = shared.measure if shared else _isolate
    for scan_readings in map_concurrently(
        catalog.spark, lambda item: measure_scan(catalog, *item), required_scans
    ):
        readings |= scan_readings
    return readings


def _group_into_scans(catalog: Catalog, probes: Iterable[Probe]) -> list[Scan]:
    """Group freshness and uniqueness probes by table, and metrics probes by compatible aggregates."""
    distinct_probes = list(dict.fromkeys(probes))
    probes_by_key = defaultdict(list)
    scan_keys = map_concurrently(
        catalog.spark, partial(_scan_key, catalog), distinct_probes
    )
    for probe, key in zip(distinct_probes, scan_keys):
        probes_by_key[key].append(probe)
    return [
        scan
        for group in probes_by_key.values()
        for scan in batched(group, _PROBES_PER_SCAN)
    ]


def _scan_key(catalog: Catalog, probe: Probe) -> Hashable:
    """Return the grouping key that determines which probes can share a scan.

    Metrics probes must aggregate the same columns. Otherwise, the columns of a query with a
    selective filter would be read for every row that matches a broader one.
    """
    if not isinstance(probe, MetricsProbe):
        return probe.target
    parsed_query = parse_select_query(catalog, probe.query)
    columns = get_aggregated_columns(parsed_query) if parsed_query else None
    return probe if columns is None else (parsed_query.table, columns)


def _analyse_scan(catalog: Catalog, scan: Scan) -> list[tuple[Scan, Plan]]:
    """Plan a scan. On failure, split it into one scan per invalid probe and one for the rest."""
    plan = _try_plan_scan(catalog, scan)
    if len(scan) == 1 or not isinstance(plan, EvaluationFailure):
        return [(scan, plan)]
    plans_by_probe = {probe: _try_plan_scan(catalog, [probe]) for probe in scan}
    valid_probes = [
        probe
        for probe in scan
        if not isinstance(plans_by_probe[probe], EvaluationFailure)
    ]
    invalid_scans = [
        ([probe], plans_by_probe[probe]) for probe in scan if probe not in valid_probes
    ]
    return (
        [*invalid_scans, (valid_probes, _try_plan_scan(catalog, valid_probes))]
        if valid_probes
        else invalid_scans
    )


def _try_plan_scan(catalog: Catalog, scan: Scan) -> Plan:
    return try_evaluate(lambda: _plan_scan(catalog, scan))


def _plan_scan(catalog: Catalog, scan: Scan) -> DataFrame:
    """Build a query that returns one row of measurements per probe, in probe order."""
    if isinstance(scan[0], MetricsProbe):
        return _plan_metrics(catalog, [probe.query for probe in scan])
    expressions = (expr for probe in scan for expr in astuple(probe)[1:])
    return measure_table(
        catalog.table(scan[0].target, *expressions),
        wheres=[probe.row_filter for probe in scan],
        times={
            i: p.expression for i, p in enumerate(scan) if isinstance(p, FreshnessProbe)
        },
        keys={
            i: p.key_text for i, p in enumerate(scan) if isinstance(p, UniquenessProbe)
        },
    )


def _plan_metrics(catalog: Catalog, queries: Sequence[str]) -> DataFrame:
    query_dfs = [catalog.query(sql) for sql in queries]
    if len(query_dfs) == 1:
        return measure_metrics(query_dfs[0])
    aggregated_df = aggregate_with_shared_scan(
        catalog, [parse_select_query(catalog, sql) for sql in queries]
    )
    metrics = (
        to_metrics_map(aggregated_df[index], df.schema)
        for index, df in enumerate(query_dfs)
    )
    return aggregated_df.select(F.explode(F.array(*metrics)).alias("metrics"))


def _isolate(catalog: Catalog, scan: Scan, plan: Plan) -> dict[Probe, Reading]:
    """Execute a scan. If it fails on the data, bisect it recursively to isolate the failing probes."""
    readings = (
        plan
        if isinstance(plan, EvaluationFailure)
        else try_evaluate(lambda: _measure(plan))
    )
    if not isinstance(readings, EvaluationFailure):
        return dict(zip(scan, readings))
    if len(scan) == 1:
        return {scan[0]: readings}
    halves = scan[: len(scan) // 2], scan[len(scan) // 2 :]
    left, right = (
        _isolate(catalog, half, _try_plan_scan(catalog, half)) for half in halves
    )
    return left | right


def _measure(plan: DataFrame) -> list[dict[str, Any]]:
    # A DataFrame caches a failed execution, so create a new one for each attempt.
    return [row.asDict() for row in plan.select("*").collect()]
