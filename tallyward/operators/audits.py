"""Audits of the check catalog: coverage gaps, redundant or loosened checks, and orphaned tasks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import all_not_null, union_all
from tallyward.functions.text import stripped
from tallyward.functions.times import run_time_literal
from tallyward.functions.verdicts import (
    CHECK_TYPES,
    CONSISTENCY,
    FRESHNESS,
    KO,
    effective_threshold,
    severity,
    severity_to_verdict,
)
from tallyward.operators.changes import (
    change_order,
    get_latest_changes,
    is_insert,
    filter_valid_changes,
    extract_updates,
)
from tallyward.operators.definitions import is_active, get_valid_active_checks
from tallyward.operators.history import select_verdicts
from tallyward.operators.sequences import as_of_join
from tallyward.operators.skew import lookup_join
from tallyward.operators.uniqueness import duplicate_keys
from tallyward.schemas import DEFINITION_KEY, SETTING_COLUMNS
from tallyward.sources.workspace import materialize

# Sentinel in epoch microseconds that sorts before any real timestamp.
_BASELINE_POSITION = -(2**62)


def check_coverage(definitions: DataFrame) -> DataFrame:
    """For each target or source table, count the valid, active checks of each type that target it.

    ``idle_definitions`` counts its invalid and inactive definitions. ``coverage`` is ``FULL`` with
    all three types, ``NONE`` without any and ``PARTIAL`` otherwise.
    """
    table_key = ["table_schema", "table_name"]
    active_checks = get_valid_active_checks(
        definitions, "target_schema", "target_table", "check_type"
    )
    table_refs = union_all(
        [
            active_checks.drop("check_id").toDF(*table_key, "working_type"),
            definitions.select("target_schema", "target_table", F.lit(True)).toDF(
                *table_key, "aimed"
            ),
            definitions.select("source_schema", "source_table").toDF(*table_key),
        ]
    )
    counts = {
        f"{t.lower()}_checks": F.count_if(F.col("working_type") == t)
        for t in CHECK_TYPES
    }
    coverage = F.when(F.least(*counts) > 0, "FULL").when(
        F.greatest(*counts) > 0, "PARTIAL"
    )
    return (
        table_refs.filter(all_not_null(table_key))
        .groupBy(*table_key)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            (F.count("aimed") - F.count("working_type")).alias("idle_definitions"),
        )
        .withColumn("coverage", coverage.otherwise("NONE"))
    )


def find_redundant_checks(definitions: DataFrame) -> DataFrame:
    """Return valid, active checks that duplicate another, with the lowest id in their group.

    Duplicates share a type and its type-specific parameters, ignoring surrounding whitespace.
    """
    check_type = F.col("check_type")
    query_columns = ["consistency_source_query", "consistency_target_query"]
    scope_columns = ["target_schema", "target_table", "columns_key", "where_clause"]
    signature = F.struct(
        check_type,
        F.when(check_type == CONSISTENCY, F.array(*map(stripped, query_columns)))
        .otherwise(F.array(*map(stripped, scope_columns)))
        .alias("texts"),
        F.when(check_type == CONSISTENCY, effective_threshold("threshold_diff")).alias(
            "threshold"
        ),
        F.when(check_type == FRESHNESS, F.col("reference_value")).alias("sla_minutes"),
    )
    checks = materialize(get_valid_active_checks(definitions, signature.alias("work")))
    duplicate_groups = duplicate_keys(checks, ["work"], keep_check_id=F.min("check_id"))
    return (
        lookup_join(checks, duplicate_groups, ["work"])
        .filter("check_id != keep_check_id")
        .selectExpr(
            "check_id", "work.check_type", "keep_check_id", "row_count AS group_size"
        )
    )


def extract_field_changes(changes: DataFrame) -> DataFrame:
    """Return one row per setting changed by an update; ``loosened`` if it relaxed the check."""
    loosened_conditions = {
        "threshold_diff": effective_threshold("new.threshold_diff")
        > effective_threshold("old.threshold_diff"),
        "reference_value": F.expr(
            "(new.reference_value > old.reference_value) IS TRUE"
        ),
        "is_active": F.expr("new.is_active IS FALSE"),
    }

    def diff_field(name: str) -> Column:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        is_loosened = F.lit(loosened_conditions.get(name, False))
        values = F.lit(name), old.cast("string"), new.cast("string"), is_loosened
        return F.when(~old.eqNullSafe(new), F.struct(*values))

    diff_columns = ["column_name", "old_value", "new_value"]
    field_diffs = F.inline(F.array_compact(F.array(*map(diff_field, SETTING_COLUMNS))))
    return (
        extract_updates(changes, DEFINITION_KEY, [*SETTING_COLUMNS, "updated_by"])
        .select(
            "check_id",
            "version",
            "new.updated_by",
            field_diffs.alias(*diff_columns, "loosened"),
        )
        .select("check_id", "version", *diff_columns, "updated_by", "loosened")
    )


def find_silenced_failures(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the edits that loosened or disabled a check while its latest run was a ``KO``.

    Such an edit may hide a problem instead of solving it. ``failed_at`` is the time of that run.
    """
    commits = changes.filter(is_insert()).groupBy("check_id", "version")
    commit_times = commits.agg(
        F.max_by("committed_at", "change_id").alias("committed_at")
    )
    edits = materialize(
        extract_field_changes(changes)
        .filter("loosened")
        .join(commit_times, ["check_id", "version"])
    )
    edit_times = edits.select(
        "check_id",
        F.unix_micros("committed_at").alias("at"),
        F.col("committed_at").alias("point"),
    )
    verdicts = select_verdicts(history).select(
        "check_id",
        F.unix_micros("executed_at").alias("at"),
        F.struct("executed_at", severity("result").alias("severity")).alias("event"),
    )
    failures_at_commit = (
        as_of_join(edit_times, verdicts, DEFINITION_KEY)
        .filter(severity_to_verdict("event.severity") == KO)
        .selectExpr(
            "check_id", "point AS committed_at", "event.executed_at AS failed_at"
        )
    )
    silenced = lookup_join(edits, failures_at_commit, ["check_id", "committed_at"])
    return silenced.select(*edits.drop("loosened").columns, "failed_at")


def runs_with_definition_version(
    history: DataFrame, baseline: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each run to the definition version in effect at its execution time.

    ``definition_state`` is ``CHANGED`` or ``DELETED`` after a change. Before the first change it is
    ``BASELINE``, or ``UNKNOWN`` if the id is missing from the baseline.
    """
    verdicts = select_verdicts(history).select(
        "check_id",
        F.unix_micros("executed_at").alias("at"),
        severity("result").alias("point"),
    )
    # Treat the baseline as a change with a null version that sorts before all others.
    change_events = union_all(
        [
            filter_valid_changes(changes).withColumn(
                "at", F.unix_micros("committed_at")
            ),
            baseline.select("check_id", F.lit(_BASELINE_POSITION).alias("at")),
        ]
    ).select("check_id", "at", F.struct(*change_order(changes)).alias("event"))
    state = (
        F.when(F.isnull("event"), "UNKNOWN")
        .when(F.isnull("event.version"), "BASELINE")
        .when(F.col("event.is_insert"), "CHANGED")
        .otherwise("DELETED")
    )
    return as_of_join(verdicts, change_events, DEFINITION_KEY).select(
        "check_id",
        F.timestamp_micros("at").alias("executed_at"),
        severity_to_verdict("point").alias("result"),
        state.alias("definition_state"),
        "event.version",
        "event.change_id",
    )


def find_orphaned_tasks(
    history: DataFrame,
    baseline: DataFrame,
    baseline_at: datetime,
    changes: DataFrame,
    external_checks: DataFrame,
) -> DataFrame:
    """Return the check ids that wrote results while ``DELETED``, ``INACTIVE`` or ``UNDEFINED``.

    ``baseline`` is the catalog snapshot at ``baseline_at`` and ``changes`` is the change log since
    then. Ids in ``external_checks`` belong to another catalog and are not reported as undefined.
    """
    status_changes = changes.select(
        "check_id", "version", "action", "change_id", "is_active", "committed_at"
    )
    # Collect each id's status from every source. The lowest rank takes precedence.
    candidate_statuses = union_all(
        [
            get_latest_changes(status_changes, DEFINITION_KEY).select(
                "check_id",
                F.lit(0).alias("rank"),
                F.when(~is_insert(), "DELETED")
                .when(~is_active(), "INACTIVE")
                .alias("problem"),
                F.col("committed_at").alias("since"),
            ),
            baseline.select(
                "check_id",
                F.when(is_active(), 1).otherwise(2).alias("rank"),
                F.when(~is_active(), "INACTIVE").alias("problem"),
            ),
            external_checks.select("check_id", F.lit(3).alias("rank")),
        ]
    )
    resolved_statuses = candidate_statuses.groupBy("check_id").agg(
        F.min(F.struct("rank", "problem", "since")).alias("standing")
    )
    run_times = history.select("check_id", "executed_at").dropna()
    problem = F.when(F.isnull("standing"), "UNDEFINED").otherwise(
        F.col("standing.problem")
    )
    return (
        lookup_join(run_times, resolved_statuses, DEFINITION_KEY, "left")
        .withColumn("problem", problem)
        .withColumn(
            "since", F.coalesce("standing.since", run_time_literal(baseline_at))
        )
        .filter("problem IS NOT NULL AND executed_at > since")
        .groupBy("check_id", "problem", "since")
        .agg(
            F.count_distinct("executed_at").alias("stray_runs"),
            F.max("executed_at").alias("last_run"),
        )
    )
