"""Jobs that run declared checks and record their verdicts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.columns import union_all
from tallyward.functions.times import run_time_literal
from tallyward.functions.variants import as_text, as_whole_number, get_variant_field
from tallyward.functions.verdicts import CONSISTENCY, ERROR, FRESHNESS, UNIQUENESS
from tallyward.jobs.lake import ONE_DAY, PERIOD_END, SCHEMA, Lake, resolve_output_folder
from tallyward.operators.consistency import difference_at_scale, explode_metrics
from tallyward.operators.history import RUN_KEY
from tallyward.plans import evidence, specs, suggestions, suite
from tallyward.plans.declared import create_small_df
from tallyward.plans.registry import CheckRegistry
from tallyward.plans.results import ResultHistory, timestamped_commit_name
from tallyward.schemas import DEFINITIONS_SCHEMA
from tallyward.streaming.changes import Dispatcher
from tallyward.streaming.verdicts import AlertMonitor


def _run_suite(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    history: ResultHistory | None = None,
    check_type: str | None = None,
    strict: bool = False,
) -> DataFrame:
    lake = Lake(spark, data_dir)
    definitions = lake.read("check_suite")
    return suite.run_checks(
        definitions, lake.catalog(), history, as_of, check_type, strict
    )


def _open_result_history(
    spark: SparkSession, store: str | None, base: DataFrame | None = None
) -> ResultHistory:
    return ResultHistory(spark, f"{resolve_output_folder(spark, store)}/results", base)


def run_checks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Run the suite's active checks and return the verdicts written to the result history."""
    stored_results = _open_result_history(spark, store).append(
        _run_suite(spark, data_dir, as_of)
    )
    error_reason = F.when(
        F.col("result") == ERROR, as_text(get_variant_field("details", "REASON"))
    )
    return stored_results.select(
        "check_id",
        "check_name",
        "check_type",
        "result",
        error_reason.alias("reason"),
        F.to_json("details").alias("details"),
        "executed_at",
    )


def run_freshness_checks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Run the suite's freshness checks, testing each table's latest timestamp against its SLA."""
    results = _run_suite(
        spark, data_dir, as_of, _open_result_history(spark, store), FRESHNESS
    )
    return results.select(
        "check_id", "result", "max_date", "sla_minutes", "total_rows", "executed_at"
    )


def run_uniqueness_checks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Run the suite's uniqueness checks, testing each declared key for duplicates."""
    results = _run_suite(
        spark, data_dir, as_of, _open_result_history(spark, store), UNIQUENESS
    )
    return results.withColumnRenamed("columns_key", "key_text").select(
        "check_id", "result", "duplicated_keys", "key_text", "total_rows", "executed_at"
    )


def declared_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys found by each of the suite's uniqueness checks, for remediation."""
    lake = Lake(spark, data_dir)
    return evidence.report_duplicate_keys(lake.read("check_suite"), lake.catalog())


def run_consistency_checks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Run the suite's consistency checks, comparing source and target metrics within tolerance."""
    results = _run_suite(
        spark, data_dir, as_of, _open_result_history(spark, store), CONSISTENCY
    )
    return results.select(
        "check_id",
        "result",
        "threshold",
        "metrics_compared",
        "metrics_failed",
        "max_rel_diff",
    )


def metric_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each compared metric's relative difference, with and without integer rounding."""
    results = _run_suite(spark, data_dir, PERIOD_END, check_type=CONSISTENCY)
    return explode_metrics(results, "check_id").withColumn(
        "rounded_rel_diff", difference_at_scale(0)
    )


def check_consistency_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the suite's consistency checks, failing on and listing any missing or null metrics."""
    results = _run_suite(
        spark, data_dir, PERIOD_END, check_type=CONSISTENCY, strict=True
    )
    unmatched_metrics = [
        F.array_join(side, ",").alias(side) for side in ("source_only", "target_only")
    ]
    return results.select("check_id", "result", "metrics_compared", *unmatched_metrics)


def run_due_checks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Run the suite's due checks for one scheduler cycle and return their new verdicts.

    The history is seeded with the lake's results. The job is idempotent for the same ``as_of`` and
    ``store``: a rerun returns the same rows. ``last_run`` is the latest run before this cycle.
    """
    lake = Lake(spark, data_dir)
    history = _open_result_history(spark, store, base=lake.read("check_results"))
    run_cycle = partial(
        suite.run_due_checks, lake.read("check_suite"), lake.catalog(), history, as_of
    )
    run_cycle()
    # A rerun (e.g. after a crash) finds the cycle already committed and only reads its results.
    new_results = run_cycle()
    previous_version = history.version_before(suite.cycle_commit_name(as_of))
    last_runs = history.last_runs(previous_version).withColumnRenamed(
        "executed_at", "last_run"
    )
    return new_results.join(last_runs, "check_id", "left").select(
        "check_id", "check_type", "result", "executed_at", "last_run"
    )


def deploy_and_run_checks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Sync the suite to the registry, dispatch the changes and run the resulting tasks.

    Later runs with the same ``store`` apply changes to the suite incrementally.
    """
    lake = Lake(spark, data_dir)
    registry = CheckRegistry(spark, resolve_output_folder(spark, store))
    registry.create()
    registry.mirror(lake.read("check_suite"), as_of)
    states = registry.with_still_defined(Dispatcher(registry).dispatch_pending())
    verdicts = registry.run_once(lake.catalog(), as_of)
    return states.join(verdicts.select("check_id", "result"), "check_id", "left")


def reconcile_parameterized(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Reconcile the keys of each declared query pair, once per parameter set.

    Verdicts are appended to the history, with the parameters and the counts or error as details.
    """
    lake = Lake(spark, data_dir)
    verdicts = specs.reconcile_parameterized(
        lake.read("reconciliation_specs"), lake.catalog()
    )
    specs.record_reconciliations(verdicts, _open_result_history(spark, store), as_of)
    return verdicts.drop("reason")


def reconcile_and_alert(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Record yesterday's and today's reconciliations and return them with any alerts raised.

    Yesterday's run only includes readings loaded by that time. With the same ``store``, run times
    that are already recorded are skipped.
    """
    lake = Lake(spark, data_dir)
    output_dir = resolve_output_folder(spark, store)
    history = _open_result_history(spark, output_dir, base=lake.read("check_results"))
    streams = lake.stream("check_results"), history.stream()
    monitor = AlertMonitor(
        union_all(s.drop("details") for s in streams), f"{output_dir}/alerts"
    )

    yesterday = as_of - ONE_DAY
    yesterday_catalog = lake.catalog(
        staged_readings=lambda df: df.filter(
            F.col("loaded_at") <= run_time_literal(yesterday)
        ),
        warehouse_readings=lambda df: df.filter(
            F.col("created_at") <= run_time_literal(yesterday)
        ),
    )
    commit_names = []
    for run_time, catalog in ((yesterday, yesterday_catalog), (as_of, lake.catalog())):
        commit_names.append(timestamped_commit_name("reconciliation", run_time))
        if not history.has(commit_names[-1]):
            verdicts = specs.reconcile_parameterized(
                lake.read("reconciliation_specs"), catalog
            )
            specs.record_reconciliations(verdicts, history, run_time, commit_names[-1])
        monitor.catch_up()

    sides = ("source_only", "target_only")
    count_cols = [
        as_whole_number(get_variant_field("details", side.upper())).alias(side)
        for side in sides
    ]
    alerts = monitor.read().filter(
        F.col("executed_at").isin(run_time_literal(yesterday), run_time_literal(as_of))
    )
    return (
        history.read_commit(*commit_names)
        .select(*RUN_KEY, "check_name", "check_type", "result", *count_cols)
        .join(alerts.select(*RUN_KEY, "alert"), list(RUN_KEY), "left")
    )


def suggest_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Profile the metering tables and suggest check definitions with supporting evidence."""
    lake = Lake(spark, data_dir)
    table_names = [
        "staged_readings",
        "warehouse_readings",
        "meters",
        "batch_manifests",
        "feeds",
    ]
    return suggestions.suggest_checks(
        {name: lake.read(name) for name in table_names}, SCHEMA, as_of
    )


def _freshness_definition(
    table: str, time: str, sla_minutes: int, where: str | None = None
) -> dict:
    return {
        "check_type": FRESHNESS,
        "target_table": table,
        "columns_key": time,
        "reference_value": sla_minutes,
        "where_clause": where,
    }


def _uniqueness_definition(table: str, key_text: str) -> dict:
    return {"check_type": UNIQUENESS, "target_table": table, "columns_key": key_text}


def _order_consistency_definition(
    orders_expr: str, lineitem_expr: str, threshold: float | None
) -> dict:
    return {
        "check_type": CONSISTENCY,
        "target_table": "lineitem",
        "source_schema": SCHEMA,
        "source_table": "orders",
        "consistency_source_query": f"SELECT {orders_expr} AS total FROM orders",
        "consistency_target_query": f"SELECT {lineitem_expr} AS total FROM lineitem",
        "threshold_diff": threshold,
    }


SHARED_TABLE_CHECKS = {
    "F1": _freshness_definition("events", "ts", 60),
    "F2": _freshness_definition("events", "ts", 30, where="event_type = 'purchase'"),
    "F3": _freshness_definition("orders", "o_orderdate", 1440),
    "U1": _uniqueness_definition("orders", "o_orderkey"),
    "U2": _uniqueness_definition("lineitem", "l_orderkey, l_linenumber"),
    "U3": _uniqueness_definition("events", "event_id"),
    "U4": _uniqueness_definition("documents", "text"),
    "C1": _order_consistency_definition("count(*)", "count(DISTINCT l_orderkey)", 0.05),
    "C2": _order_consistency_definition("count(*)", "count(DISTINCT l_orderkey)", None),
    "C3": _order_consistency_definition(
        "sum(o_totalprice)", "sum(l_extendedprice)", 0.05
    ),
}


def run_shared_table_suite(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Define and run ten checks, covering all check types, on the order, event and document data."""
    rows = [
        {
            "check_id": check_id,
            "check_name": f"{check['check_type'].capitalize()} of {check['target_table']}",
            "target_schema": SCHEMA,
            "schedule": "60 MINUTE",
            **check,
        }
        for check_id, check in SHARED_TABLE_CHECKS.items()
    ]
    definitions = create_small_df(spark, rows, DEFINITIONS_SCHEMA)
    catalog = Lake(spark, data_dir).catalog()
    results = suite.run_checks(
        definitions, catalog, _open_result_history(spark, store), as_of
    )
    return results.withColumnRenamed("max_rel_diff", "rel_diff").select(
        "check_id", "result", "max_date", "duplicated_keys", "total_rows", "rel_diff"
    )
