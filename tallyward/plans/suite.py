"""Run configured checks and record their verdicts.

An *outcome* is a results table row plus ``reason``, the task's parameters and its metrics as typed
columns. A check that is invalid or fails to evaluate gets ``ERROR`` without stopping the others.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyward.functions.times import run_time_literal, resolve_run_time
from tallyward.functions.variants import variant_object
from tallyward.functions.verdicts import ERROR, FRESHNESS, UNIQUENESS
from tallyward.operators.consistency import (
    METRICS_TYPE,
    consistency_result,
    with_comparison,
)
from tallyward.operators.definitions import (
    is_active,
    task_parameters,
    validate_definitions,
)
from tallyward.operators.freshness import freshness_details, freshness_result
from tallyward.operators.schedules import due_checks
from tallyward.operators.uniqueness import uniqueness_details, uniqueness_result
from tallyward.plans.declared import EvaluationFailure, evaluate_in_pages
from tallyward.plans.probes import (
    Probe,
    Reading,
    SharedScanCache,
    measure_all,
    get_task_probes,
)
from tallyward.plans.results import ResultHistory, timestamped_commit_name
from tallyward.schemas import LONG, STRING, TASKS_SCHEMA, build_schema
from tallyward.sources.catalogs import Catalog

EVALUATION_FAILED = "EVALUATION_FAILED"

_MEASUREMENTS_SCHEMA = build_schema(
    TASKS_SCHEMA,
    reason=STRING,
    message=STRING,
    max_micros=LONG,
    total_rows=LONG,
    duplicated_keys=LONG,
    source_metrics=METRICS_TYPE,
    target_metrics=METRICS_TYPE,
)


def run_checks(
    definitions: DataFrame,
    catalog: Catalog,
    history: ResultHistory | None = None,
    as_of: datetime | None = None,
    check_type: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one outcome per active definition row, appending them to ``history`` if provided.

    If ``check_type`` is set, only valid checks of that type run. If ``strict`` is set, a
    consistency check also fails when a metric is missing on one side.
    """
    selected = validate_definitions(definitions).filter(is_active())
    if check_type:
        selected = selected.filter(
            (F.col("check_type") == check_type) & F.isnull("reason")
        )
    as_of = resolve_run_time(as_of)
    checkpoint_dir = None if history is None else history.progress_folder(as_of)
    outcomes = evaluate_tasks(
        as_tasks(selected), catalog, as_of, strict, checkpoint_dir
    )
    if history is not None:
        history.append(outcomes)
    return outcomes


def run_due_checks(
    definitions: DataFrame,
    catalog: Catalog,
    history: ResultHistory,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the checks that are due according to ``history``, then store and return their verdicts.

    Verdicts are committed atomically under a name derived from ``as_of``. Rerunning a cycle for
    the same time is idempotent: it evaluates nothing if the commit exists, or else runs in full.
    """
    as_of = resolve_run_time(as_of)
    commit_name = cycle_commit_name(as_of)
    if history.has(commit_name):
        return history.read_commit(commit_name)
    due = due_checks(validate_definitions(definitions), history.last_runs(), as_of)
    return run_tasks(as_tasks(due), catalog, history, as_of, commit_name)


def run_tasks(
    tasks: DataFrame,
    catalog: Catalog,
    history: ResultHistory,
    as_of: datetime,
    name: str | None,
) -> DataFrame:
    """Evaluate tasks, then store and return their verdicts. Idempotent per commit ``name``."""
    if name and history.has(name):
        return history.read_commit(name)
    outcomes = evaluate_tasks(
        tasks, catalog, as_of, progress=history.progress_folder(as_of, name)
    )
    return history.append(outcomes, name)


def cycle_commit_name(as_of: datetime) -> str:
    """Return the commit name that :func:`run_due_checks` uses for ``as_of``."""
    return timestamped_commit_name("cycle", as_of)


def as_tasks(validated_df: DataFrame) -> DataFrame:
    """Convert validated definition rows to tasks, keeping the ``reason`` for invalid ones."""
    nested_df = validated_df.select(
        "check_id", "reason", task_parameters().alias("task")
    )
    return nested_df.select("check_id", "reason", "task.*")


def evaluate_tasks(
    tasks: DataFrame,
    catalog: Catalog,
    as_of: datetime | None = None,
    strict: bool = False,
    progress: str | None = None,
    shared: SharedScanCache | None = None,
) -> DataFrame:
    """Return one outcome per task. Tasks that have a ``reason`` are skipped and get ``ERROR``.

    Long runs checkpoint completed pages to the ``progress`` folder so a restart can resume.
    Runs against different versions of a table can pass the same ``shared`` cache to reuse
    measurements that do not depend on that table.
    """
    as_of = resolve_run_time(as_of)
    if "reason" not in tasks.columns:
        tasks = tasks.withColumn("reason", F.lit(None).cast("string"))
    # Sort so that tasks that can share a scan or query tend to land on the same page.
    sort_cols = ["target", "source_query", "check_id"]
    measure_page = partial(_measure_page, catalog, shared)
    measurements = evaluate_in_pages(
        tasks, sort_cols, measure_page, _MEASUREMENTS_SCHEMA, progress
    )
    return _judge(measurements, as_of, strict)


def _measure_page(
    catalog: Catalog, shared: SharedScanCache | None, tasks: Sequence[Row]
) -> list[dict[str, Any]]:
    task_probes = [{} if task.reason else get_task_probes(task) for task in tasks]
    readings = measure_all(catalog, [probes.values() for probes in task_probes], shared)
    return [
        task.asDict() | _flatten_readings(probes, readings)
        for task, probes in zip(tasks, task_probes)
    ]


def _flatten_readings(
    probes: dict[str, Probe], readings: dict[Probe, Reading]
) -> dict[str, Any]:
    for probe in probes.values():
        if isinstance(failure := readings.get(probe), EvaluationFailure):
            return {"reason": EVALUATION_FAILED, "message": failure.message}
    return {
        prefix + name: value
        for prefix, probe in probes.items()
        for name, value in readings[probe].items()
    }


def _judge(measurements: DataFrame, as_of: datetime, strict: bool) -> DataFrame:
    has_error = F.isnotnull("reason")
    is_freshness, is_uniqueness = (
        F.col("check_type") == t for t in (FRESHNESS, UNIQUENESS)
    )
    result = (
        F.when(has_error, ERROR)
        .when(is_freshness, freshness_result("executed_at"))
        .when(is_uniqueness, uniqueness_result())
        .otherwise(consistency_result(strict))
    )
    details = (
        F.when(has_error, variant_object(REASON="reason", MESSAGE="message"))
        .when(is_freshness, freshness_details())
        .when(is_uniqueness, uniqueness_details("columns_key"))
        .otherwise(F.to_variant_object("compared"))
    )
    return (
        with_comparison(measurements)
        .withColumnRenamed("task_name", "check_name")
        .withColumns(
            {
                "max_date": F.timestamp_micros("max_micros"),
                "executed_at": run_time_literal(as_of),
            }
        )
        .withColumns({"result": result, "details": details})
        .drop("state", "max_micros")
    )
