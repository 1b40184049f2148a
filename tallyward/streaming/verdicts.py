"""Streaming views of the check result history: a status board and alerts."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyward.functions.columns import all_not_null, union_all
from tallyward.functions.verdicts import OK, severity
from tallyward.operators.history import (
    RUN_KEY,
    build_alerts,
    get_latest_runs,
    latest_verdict,
    runs,
    verdict_changes,
)
from tallyward.operators.increments import filter_to_incoming_ranges
from tallyward.operators.skew import lookup_join
from tallyward.schemas import DEFINITION_KEY, LONG, STRING, TIMESTAMP, build_schema
from tallyward.sources.tables import Table
from tallyward.sources.workspace import materialize
from tallyward.streaming.consumer import UpsertTable, StreamConsumer

_RUNS_SCHEMA = build_schema(check_id=STRING, executed_at=TIMESTAMP, result=STRING)
_STATUS_SCHEMA = build_schema(
    check_id=STRING,
    result=STRING,
    last_run=TIMESTAMP,
    last_ok_at=TIMESTAMP,
    runs=LONG,
    failed_runs=LONG,
)

# Largest IN list pushed down to Parquet; Spark turns longer lists into a min/max range filter.
_MAX_LOOKBACK_OUTLIERS = 10


class StatusMonitor(StreamConsumer):
    """Tracks the latest verdict and running totals for each check.

    Each batch is reduced to a delta of new runs and more severe verdicts for existing runs, with
    the superseded verdict in ``replaces``. Only this delta is added to the stored totals.
    """

    def __init__(self, results: DataFrame, path: str):
        super().__init__(results.select(*_RUNS_SCHEMA.names), path)
        self.runs = Table(
            self.spark, f"{path}/runs", build_schema(_RUNS_SCHEMA, replaces=STRING)
        )
        self.board = UpsertTable(
            self.spark, f"{path}/board", _STATUS_SCHEMA, DEFINITION_KEY
        )

    def apply_batch(self, batch_df: DataFrame, commit_name: str) -> None:
        existing_df = runs(
            filter_to_incoming_ranges(
                self.runs.read_before(commit_name), batch_df, "executed_at"
            )
        )
        joined_df = runs(batch_df).join(
            existing_df.toDF(*RUN_KEY, "replaces"), list(RUN_KEY), "left"
        )
        is_new = F.isnull("replaces")
        delta_df = joined_df.filter(
            is_new | (severity("result") > severity("replaces"))
        )
        delta_df = self.runs.append(
            delta_df.sortWithinPartitions("executed_at"), commit_name
        )

        is_ok = F.col("result") == OK
        increments_df = delta_df.select(
            "check_id",
            "result",
            F.col("executed_at").alias("last_run"),
            F.when(is_ok, F.col("executed_at")).alias("last_ok_at"),
            is_new.cast("long").alias("runs"),
            (~is_ok & (is_new | (F.col("replaces") == OK)))
            .cast("long")
            .alias("failed_runs"),
        )
        totals_df = (
            increments_df.unionByName(self._standing(delta_df, commit_name))
            .groupBy("check_id")
            .agg(
                latest_verdict("last_run").alias("result"),
                F.max("last_run").alias("last_run"),
                F.max("last_ok_at").alias("last_ok_at"),
                F.sum("runs").alias("runs"),
                F.sum("failed_runs").alias("failed_runs"),
            )
        )
        self.board.upsert(totals_df, commit_name)

    def _standing(self, delta_df: DataFrame, commit_name: str) -> DataFrame:
        """Return the stored status of checks in ``delta_df``, correcting any stale ``last_ok_at``."""
        stored_df = self.board.read(
            before=commit_name, among=delta_df.select("check_id").distinct()
        )
        newly_failed_df = delta_df.filter(F.col("replaces") == OK)
        invalidated_df = newly_failed_df.selectExpr(
            "check_id", "executed_at AS last_ok_at"
        )
        stale_df = stored_df.join(invalidated_df, invalidated_df.columns, "left_semi")
        if stale_df.isEmpty():
            return stored_df

        # Only read a check's run history when its last successful run is revised to a failure.
        history_df = runs(
            lookup_join(self.runs.read(), stale_df, DEFINITION_KEY, "left_semi")
        )
        ok_runs_by_check = history_df.filter(F.col("result") == OK).groupBy("check_id")
        corrected_df = stale_df.drop("last_ok_at").join(
            ok_runs_by_check.agg(F.max("executed_at").alias("last_ok_at")),
            "check_id",
            "left",
        )
        return stored_df.join(
            invalidated_df, invalidated_df.columns, "left_anti"
        ).unionByName(corrected_df)

    def read(self) -> DataFrame:
        """Return one status row for each check that has run."""
        return self.board.read()


class AlertMonitor(StreamConsumer):
    """Emits an alert for each change in a check's verdict, in event-time order, not arrival order.

    Each check in a batch is reprocessed from its earliest new run, using its last stored change
    before that run as the initial state. A late row can therefore add, update or retract alerts
    without causing other checks to be reprocessed.
    """

    def __init__(self, results: DataFrame, path: str):
        super().__init__(
            results.select(*_RUNS_SCHEMA.names).filter(all_not_null(RUN_KEY)), path
        )
        changes_schema = build_schema(
            check_id=STRING,
            executed_at=TIMESTAMP,
            previous_result=STRING,
            result=STRING,
        )
        self.runs = Table(self.spark, f"{path}/runs", _RUNS_SCHEMA)
        self.changes = UpsertTable(
            self.spark, f"{path}/alerts", changes_schema, RUN_KEY
        )

    def apply_batch(self, batch_df: DataFrame, commit_name: str) -> None:
        incoming_df = self.runs.append(
            runs(batch_df).sortWithinPartitions(*RUN_KEY), commit_name
        )
        if self.runs.version_before(commit_name) == 0:
            self.changes.upsert(verdict_changes(incoming_df), commit_name)
        elif not incoming_df.isEmpty():
            self.changes.upsert(
                self._revisions(incoming_df, commit_name),
                commit_name,
                removed=F.isnull("result"),
            )

    def _revisions(self, incoming_df: DataFrame, commit_name: str) -> DataFrame:
        """Return changes that differ from the stored ones. Retractions have a null ``result``."""
        start_times_df = incoming_df.groupBy("check_id").agg(
            F.min("executed_at").alias("since")
        )
        needs_replay = F.col("executed_at") >= F.col("since")
        stored_df = materialize(
            self.changes.read(before=commit_name, among=start_times_df)
        )
        initial_state_df = get_latest_runs(stored_df.filter(~needs_replay))

        recent_df = self.runs.read().filter(_reprocessing_filter(start_times_df))
        replayed_df = (
            lookup_join(recent_df, start_times_df, DEFINITION_KEY)
            .filter(needs_replay)
            .drop("since")
        )
        # Ordering reads its input more than once, so materialize to avoid rescanning all runs.
        timeline_df = materialize(initial_state_df.unionByName(replayed_df))

        transition = F.struct("previous_result", "result")
        previous_df = union_all([initial_state_df, stored_df.filter(needs_replay)])
        return (
            verdict_changes(timeline_df)
            .join(
                previous_df.select(*RUN_KEY, transition.alias("formerly")),
                list(RUN_KEY),
                "full",
            )
            .filter(~transition.eqNullSafe(F.col("formerly")))
        )

    def read(self) -> DataFrame:
        """Return all alerts as of the latest batch."""
        return build_alerts(self.changes.read())


def _reprocessing_filter(start_times_df: DataFrame) -> Column:
    """Build literal bounds for predicate pushdown, so a batch of recent rows skips older files.

    Checks with the longest lookback are filtered by ID so they do not widen the scan for the rest.
    """
    earliest_df = start_times_df.select(
        "check_id", F.unix_micros("since").alias("since")
    ).orderBy("since")
    *outliers, cutoff = earliest_df.take(_MAX_LOOKBACK_OUTLIERS + 1)

    def executed_since(start: Row) -> Column:
        return F.col("executed_at") >= F.timestamp_micros(F.lit(start.since))

    if not outliers:
        return executed_since(cutoff)
    is_outlier = F.col("check_id").isin([start.check_id for start in outliers])
    return executed_since(cutoff) | (is_outlier & executed_since(outliers[0]))
