"""Control tables and the check lifecycle, from definition through deployment to results."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.times import run_time_literal, resolve_run_time
from tallyward.operators.changes import (
    apply_changes,
    apply_latest_changes,
    capture_changes,
    get_latest_changes,
    drop_rows,
    is_insert,
    filter_valid_changes,
    last_rows,
    upsert_rows,
)
from tallyward.operators.definitions import (
    DEPLOYED,
    LOADED,
    REMOVED,
    load_definitions,
    parse_requests,
    plan_deployment,
    get_deployed_tasks,
)
from tallyward.operators.history import get_latest_runs
from tallyward.operators.schedules import due_checks, with_fire_times
from tallyward.operators.skew import lookup_join
from tallyward.plans.concurrency import map_concurrently, run_concurrently
from tallyward.plans.results import ResultHistory
from tallyward.plans.suite import cycle_commit_name, run_tasks
from tallyward.schemas import (
    DEFINITION_CHANGES_SCHEMA,
    DEFINITION_KEY,
    DEFINITIONS_SCHEMA,
    TASKS_SCHEMA,
)
from tallyward.sources.catalogs import Catalog
from tallyward.sources.tables import Table, content_hash_commit_name
from tallyward.sources.workspace import materialize

DROPPED = "DROPPED"
NOT_FOUND = "NOT_FOUND"
CREATED = "CREATED"
REPLACED = "REPLACED"


def publish_changes(table: Table, change_log: Table, keys: Sequence[str]) -> None:
    """Append the changes made to ``table`` since the last logged version to ``change_log``.

    Version 0 is the baseline and produces no changes. Consecutive appends are logged together, but
    each overwrite is logged separately so that reverted edits are still captured. Each log commit
    is named after its resulting table version, so a restart never loses or duplicates a change.
    """
    logged_version = max(
        (int(commit.name) for commit in change_log.commits()), default=0
    )
    overwrites = [
        c.version for c in table.commits() if c.replaces and c.version > logged_version
    ]
    versions = {
        logged_version,
        *(version - 1 for version in overwrites),
        *overwrites,
        table.version(),
    }
    for old, new in pairwise(sorted(versions)):
        change_log.append(
            capture_changes(table.read(old), table.read(new), keys, new), str(new)
        )


@cache
def _turns(path: str) -> threading.RLock:
    return threading.RLock()


class CheckRegistry:
    """Manages check definitions and their change log, tasks and results, stored under ``path``.

    Pass ``existing_df`` to bootstrap from checks already in use: its rows serve as the definitions
    until the first edit, and its valid checks are treated as deployed. Every edit is automatically
    written to the change log, where a running dispatcher picks it up.
    """

    def __init__(
        self, spark: SparkSession, path: str, existing_df: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path
        deployed_tasks = (
            None
            if existing_df is None
            else get_deployed_tasks(plan_deployment(existing_df))
        )
        self.definitions = Table(
            spark, f"{path}/definitions", DEFINITIONS_SCHEMA, existing_df
        )
        self.tasks = Table(spark, f"{path}/tasks", TASKS_SCHEMA, deployed_tasks)
        self.changes = Table(spark, f"{path}/changes", DEFINITION_CHANGES_SCHEMA)
        self.results = ResultHistory(spark, f"{path}/results")
        self.refusals = Table(spark, f"{path}/refusals")
        self.drops = Table(spark, f"{path}/drops")
        self.dispatches = Table(spark, f"{path}/dispatches")

    @contextmanager
    def editing(self) -> Iterator[None]:
        """Lock the definitions and tasks for writing, and log definition changes on exit.

        The lock serializes edits within a process, so users can edit while a dispatcher runs.
        Changes left unlogged by an interruption are logged when the next block exits.
        """
        with _turns(self.definitions.path):
            yield
            self.log_edits()

    def log_edits(self) -> None:
        """Append any unlogged definition changes to the change log."""
        with _turns(self.definitions.path):
            publish_changes(self.definitions, self.changes, DEFINITION_KEY)

    def create(self) -> None:
        """Create the definitions, tasks and results tables if they do not exist."""
        map_concurrently(
            self.spark, Table.create, [self.definitions, self.tasks, self.results]
        )

    def load(self, requests: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Overwrite the definitions with the accepted ``requests`` and clear the results.

        Rejected requests are stored separately with their body. Returns all requests with their
        ``status``.
        """
        parsed_df = materialize(parse_requests(requests, as_of))
        is_accepted = F.col("status") == LOADED
        rejected_df = parsed_df.filter(~is_accepted).select(*requests.columns, "status")
        with self.editing():
            run_concurrently(
                self.spark,
                lambda: self.refusals.replace(rejected_df),
                lambda: self.definitions.replace(parsed_df.filter(is_accepted)),
                self.results.clear,
            )
        return parsed_df

    def declare(
        self,
        definitions: DataFrame,
        as_of: datetime | None = None,
        name: str | None = None,
    ) -> None:
        """Insert definitions, using defaults for missing columns. Idempotent per commit ``name``."""
        with self.editing():
            self.definitions.append(load_definitions(definitions, as_of), name)

    def mirror(self, definitions: DataFrame, as_of: datetime | None = None) -> None:
        """Overwrite the definitions with this snapshot, unless it is unchanged since the last call."""
        with self.editing():
            commit_name = self.definitions.snapshot_name(definitions)
            self.definitions.replace(load_definitions(definitions, as_of), commit_name)

    def upsert(self, requests: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Upsert the latest accepted request for each check ID and return the updated definitions."""
        accepted_df = (
            parse_requests(requests, as_of)
            .filter(F.col("status") == LOADED)
            .drop("body")
        )
        latest_df = materialize(
            last_rows(accepted_df, DEFINITION_KEY, ["requested_at", "request_id"])
        )
        with self.editing():
            existing_df = self.definitions.read()
            merged_df = upsert_rows(
                existing_df, latest_df, DEFINITION_KEY, "requested_by", as_of
            )
            return self.definitions.replace(merged_df)

    def apply(self, changes: DataFrame) -> DataFrame:
        """Apply changes without validating them and return the updated definitions."""
        with self.editing():
            updated_df = apply_changes(self.definitions.read(), changes, DEFINITION_KEY)
            return self.definitions.replace(updated_df)

    def drop(self, ids_df: DataFrame) -> DataFrame:
        """Delete checks and their tasks, keeping their results. Returns an ``outcome`` per check ID."""
        ids_df = ids_df.select("check_id").dropna().distinct()
        with self.editing():
            definitions = self.definitions.read()
            # Delete tasks first, so an interruption cannot leave a task without its definition.
            self.tasks.replace(self.tasks.read().join(ids_df, "check_id", "left_anti"))
            self.definitions.replace(drop_rows(definitions, ids_df, DEFINITION_KEY))
        outcome = F.when(F.col("known"), DROPPED).otherwise(NOT_FOUND).alias("outcome")
        return self.drops.append(
            _join_existing_definitions(ids_df, definitions).select("check_id", outcome)
        )

    def deploy(self, name: str | None = None) -> DataFrame:
        """Rebuild all tasks and delete definitions without a key. Idempotent per commit ``name``.

        Returns the resulting deployment state of each check ID.
        """
        with self.editing():
            definitions = self.definitions.read_before(name)
            deployment = materialize(plan_deployment(definitions))
            self.tasks.replace(get_deployed_tasks(deployment), name)
            self.definitions.replace(
                _drop_removed_definitions(definitions, deployment), name
            )
        return deployment

    def replace_tasks(
        self, ids_df: DataFrame, deployment: DataFrame, name: str
    ) -> None:
        """Replace the tasks of the distinct IDs in ``ids_df`` with those in ``deployment``, if any.

        Idempotent per commit ``name``.
        """
        unchanged_tasks = self.tasks.read().join(ids_df, "check_id", "left_anti")
        self.tasks.replace(
            unchanged_tasks.unionByName(get_deployed_tasks(deployment)), name
        )

    def remove_keyless(self, deployment: DataFrame, name: str) -> None:
        """Delete definitions marked ``REMOVED`` in ``deployment``. Skip the write if there are none."""
        if not deployment.filter(F.col("state") == REMOVED).isEmpty():
            self.definitions.replace(
                _drop_removed_definitions(self.definitions.read(), deployment), name
            )

    def dispatch(self, changes: DataFrame, name: str) -> DataFrame:
        """Apply a batch of changes, each with a ``change_id``, to the definitions and tasks.

        Returns a report with an ``outcome`` per check ID. Committing the report marks the batch
        ``name`` as consumed, so repeated calls just return the stored report.
        """
        if self.dispatches.has(name):
            return self.dispatches.read_commit(name)
        latest_changes = materialize(get_latest_changes(changes, DEFINITION_KEY))
        deployment = materialize(plan_deployment(latest_changes.filter(is_insert())))
        with self.editing():
            existing_df = self.definitions.read_before(name)
            updated_df = apply_latest_changes(
                existing_df, latest_changes, DEFINITION_KEY
            )
            run_concurrently(
                self.spark,
                lambda: self.replace_tasks(
                    latest_changes.select("check_id"), deployment, name
                ),
                lambda: self.definitions.replace(
                    _drop_removed_definitions(updated_df, deployment), name
                ),
            )

        change_counts = (
            filter_valid_changes(changes)
            .groupBy("check_id")
            .agg(
                F.count_distinct("change_id").alias("changes"),
                F.max("version").alias("version"),
            )
        )
        state = F.col("state")
        was_defined = F.col("known")
        outcome = (
            F.when(state.isNull(), F.when(was_defined, DROPPED).otherwise(NOT_FOUND))
            .when(state == DEPLOYED, F.when(was_defined, REPLACED).otherwise(CREATED))
            .otherwise(state)
        )
        report = (
            _join_existing_definitions(change_counts, existing_df)
            .join(deployment, "check_id", "left")
            .withColumn("outcome", outcome)
            .select("check_id", "changes", "version", "outcome", "reason", "task_name")
        )
        return self.dispatches.append(report, name)

    def dispatch_feed(self, feed: DataFrame) -> DataFrame:
        """:meth:`dispatch` the changes appended to ``feed`` since the last call as one batch.

        A check ID with a new change is resolved from its full change history, so a late-arriving
        older change cannot overwrite a newer one. If nothing is new, returns the last report.
        """
        consumed_table = Table(self.spark, f"{self.path}/consumed")
        commit_name = content_hash_commit_name("feed", feed.select("change_id"))
        pending_df = batch_df = feed
        if consumed_table.commits():
            pending_df = feed.join(consumed_table.read(), "change_id", "left_anti")
            changed_ids = filter_valid_changes(pending_df).select("check_id").distinct()
            batch_df = lookup_join(feed, changed_ids, DEFINITION_KEY, "left_semi")
        report = self.dispatch(batch_df, commit_name)
        consumed_table.append(pending_df.select("change_id"), commit_name)
        return report

    def run(
        self,
        catalog: Catalog,
        as_of: datetime | None = None,
        name: str | None = None,
        check_ids: Sequence[str] = (),
    ) -> DataFrame:
        """Run the deployed tasks, optionally filtered by ``check_ids``, once per commit ``name``.

        Each task uses the parameters from its last deployment. Returns the stored results.
        """
        deployed_tasks = self.tasks.read().filter(F.col("state") == DEPLOYED)
        if check_ids:
            deployed_tasks = deployed_tasks.filter(F.col("check_id").isin(*check_ids))
        return run_tasks(
            deployed_tasks, catalog, self.results, resolve_run_time(as_of), name
        )

    def run_once(self, catalog: Catalog, as_of: datetime) -> DataFrame:
        """Run the deployed tasks that have no result for ``as_of`` yet.

        Returns the results of all deployed tasks for that run time.
        """
        deployed_tasks = self.tasks.read().filter(F.col("state") == DEPLOYED)
        at_run_time = F.col("executed_at") == run_time_literal(as_of)
        pending_tasks = deployed_tasks.join(
            self.results.read().filter(at_run_time), "check_id", "left_anti"
        )
        if not pending_tasks.isEmpty():
            run_tasks(pending_tasks, catalog, self.results, as_of, None)
        return (
            self.results.read()
            .filter(at_run_time)
            .join(deployed_tasks, "check_id", "left_semi")
        )

    def run_due(self, catalog: Catalog, as_of: datetime | None = None) -> DataFrame:
        """Run the deployed tasks that are due by interval or cron schedule, once per ``as_of``."""
        as_of = resolve_run_time(as_of)
        commit_name = cycle_commit_name(as_of)
        if self.results.has(commit_name):
            return self.results.read_commit(commit_name)
        tasks = self.tasks.read().withColumn("is_active", F.col("state") == DEPLOYED)
        scheduled_tasks = with_fire_times(
            due_checks(tasks, self.results.last_runs(), as_of), tasks, as_of
        )
        return run_tasks(
            scheduled_tasks.filter("due"), catalog, self.results, as_of, commit_name
        )

    def with_still_defined(self, ids_df: DataFrame) -> DataFrame:
        """Add a ``still_defined`` flag that is true if the ``check_id`` currently has a definition."""
        joined_df = _join_existing_definitions(ids_df, self.definitions.read())
        return joined_df.withColumn("still_defined", F.isnotnull("known")).drop("known")

    def status(self) -> DataFrame:
        """Return every defined check with its deployment ``state`` and latest result."""
        states = plan_deployment(self.definitions.read()).select(
            "check_id", "state", "reason"
        )
        latest_runs = get_latest_runs(self.results.read()).withColumnRenamed(
            "executed_at", "last_run"
        )
        return states.join(latest_runs, "check_id", "left")


def _join_existing_definitions(ids_df: DataFrame, definitions: DataFrame) -> DataFrame:
    defined_ids = definitions.select("check_id", F.lit(True).alias("known")).distinct()
    return ids_df.join(defined_ids, "check_id", "left")


def _drop_removed_definitions(
    definitions: DataFrame, deployment: DataFrame
) -> DataFrame:
    return drop_rows(
        definitions, deployment.filter(F.col("state") == REMOVED), DEFINITION_KEY
    )
