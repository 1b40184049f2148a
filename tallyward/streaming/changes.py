"""Change data capture (CDC) consumers that replicate tables and sync tasks with definitions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import union_all
from tallyward.operators.changes import (
    apply_latest_changes,
    get_latest_changes,
    drop_rows,
    last_rows,
    upsert_rows,
)
from tallyward.operators.definitions import (
    LOADED,
    REMOVED,
    parse_requests,
    plan_deployment,
)
from tallyward.operators.skew import lookup_join
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.registry import DROPPED, CheckRegistry
from tallyward.schemas import DEFINITION_KEY, STRING, build_schema
from tallyward.sources.folder import FILES_PER_BATCH
from tallyward.sources.workspace import materialize
from tallyward.streaming.consumer import UpsertTable, StoredAggregate, StreamConsumer

_EDIT_ORDER = ("requested_at", "request_id")


class Replica(StoredAggregate):
    """Replicates a keyed table from a ``snapshot`` and the latest change for each key.

    Deletes are kept as tombstones. A stale, late-arriving change cannot overwrite or restore a row.
    """

    def __init__(
        self, snapshot: DataFrame, changes: DataFrame, path: str, keys: Sequence[str]
    ):
        super().__init__(get_latest_changes(changes, keys), path, keys)
        self._snapshot = snapshot
        self._keys = keys

    def read(self) -> DataFrame:
        """Return the current rows with their ``version``, which is null for snapshot rows."""
        snapshot_df = self._snapshot.withColumn("version", F.lit(None).cast("long"))
        return apply_latest_changes(snapshot_df, self.table.read(), self._keys)


def stream_changes(
    snapshot: DataFrame, changes: DataFrame, path: str, keys: Sequence[str]
) -> DataFrame:
    """Apply pending ``changes`` from the stream to the replica at ``path`` and return its rows."""
    return Replica(snapshot, changes, path, keys).catch_up().read()


class Dispatcher(StreamConsumer):
    """Creates, replaces and drops the tasks of a registry as its definitions change.

    Change events only identify the affected IDs. The action for each ID comes from the definitions
    table, so duplicate IDs are detected even when their rows arrive in different batches.
    """

    def __init__(self, registry: CheckRegistry, files_per_batch: int = FILES_PER_BATCH):
        path = f"{registry.path}/dispatcher"
        super().__init__(registry.changes.stream(files_per_batch), path)
        self._registry = registry
        state_schema = build_schema(check_id=STRING, state=STRING, reason=STRING)
        self.states = UpsertTable(
            self.spark, f"{path}/states", state_schema, DEFINITION_KEY
        )

    def dispatch_pending(self) -> DataFrame:
        """Dispatch all pending edits and return the latest state of each check ID."""
        self._registry.log_edits()
        # Deleting a keyless definition logs another edit, which may require an extra batch.
        dispatched_version = None
        while dispatched_version != (log_version := self._registry.changes.version()):
            self.catch_up()
            dispatched_version = log_version
        return self.states.read()

    def apply_batch(self, batch_df: DataFrame, commit_name: str) -> None:
        registry = self._registry
        ids_df = batch_df.select("check_id").distinct()
        with registry.editing():
            definitions_df = registry.definitions.read_before(commit_name)
            changed_df = lookup_join(
                definitions_df, ids_df, DEFINITION_KEY, "left_semi"
            )
            deployment_df = materialize(plan_deployment(changed_df))
            # Removing a keyless definition emits a change that must not overwrite the removal reason.
            removed_df = self.states.read(before=commit_name).filter(
                F.col("state") == REMOVED
            )
            dropped_df = ids_df.join(
                union_all([deployment_df, removed_df]), "check_id", "left_anti"
            )
            states_df = union_all(
                [deployment_df, dropped_df.withColumn("state", F.lit(DROPPED))]
            )
            run_concurrently(
                self.spark,
                lambda: self.states.upsert(states_df, commit_name),
                lambda: registry.replace_tasks(ids_df, deployment_df, commit_name),
            )
            registry.remove_keyless(deployment_df, commit_name)


class EditFollower(StreamConsumer):
    """Applies a stream of user requests to the definitions of a registry.

    The latest valid upsert or drop wins for each ID, with ties broken by the highest
    ``request_id``. The winning edit is persisted, so stale, late-arriving edits are ignored.
    """

    def __init__(
        self,
        registry: CheckRegistry,
        requests: DataFrame,
        as_of: datetime | None = None,
    ):
        path = f"{registry.path}/edits"
        super().__init__(requests, path)
        self._registry = registry
        self._as_of = as_of
        schema = requests.select("check_id", "operation", *_EDIT_ORDER).schema
        self.deciding = UpsertTable(
            self.spark, f"{path}/deciding", schema, DEFINITION_KEY
        )

    def apply_batch(self, batch_df: DataFrame, commit_name: str) -> None:
        is_drop = F.col("operation") == "DROP"
        upserts_df = parse_requests(batch_df, self._as_of).filter(
            F.col("status") == LOADED
        )
        edits_df = union_all(
            [upserts_df, batch_df.filter(is_drop & F.isnotnull("check_id"))]
        ).drop("body")
        edit_order = F.struct(*_EDIT_ORDER)
        applied_df = self.deciding.read(before=commit_name).select(
            "check_id", edit_order.alias("standing")
        )
        latest_df = materialize(
            last_rows(edits_df, DEFINITION_KEY, _EDIT_ORDER)
            .join(applied_df, "check_id", "left")
            .filter(F.isnull("standing") | (edit_order > F.col("standing")))
        )
        self.deciding.upsert(latest_df, commit_name)
        with self._registry.editing():
            definitions = self._registry.definitions
            remaining_df = drop_rows(
                definitions.read(), latest_df.filter(is_drop), DEFINITION_KEY
            )
            incoming_df = latest_df.filter(~is_drop)
            merged_df = upsert_rows(
                remaining_df, incoming_df, DEFINITION_KEY, "requested_by", self._as_of
            )
            definitions.replace(merged_df, f"edits-{commit_name}")
