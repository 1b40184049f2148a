"""Checks that validate incoming loads. Each is safe to restart after an interruption."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.columns import union_all
from tallyward.operators.batches import (
    BatchRules,
    to_batch_results,
    validate_batches,
    get_batch_records,
)
from tallyward.operators.increments import (
    prefilter_by_incoming_keys,
    filter_to_incoming_ranges,
)
from tallyward.operators.skew import HotKeys
from tallyward.operators.uniqueness import count_rows_by_key, find_new_duplicates
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.results import ResultHistory
from tallyward.sources.tables import Table
from tallyward.sources.workspace import materialize

# Reasons for quarantining a record.
FAILED_CHECKS, LATE = "FAILED_CHECKS", "LATE"


def check_new_load(
    load_df: DataFrame, keys: Sequence[str], key_counts: Table, name: str
) -> DataFrame:
    """Return the keys duplicated within a load or against any previously recorded load.

    The load's key counts are appended to ``key_counts``, once per commit ``name``. Earlier loads
    are never rescanned: only their stored counts are read, prefiltered by the incoming keys.
    """
    new_counts = record_load(load_df, keys, key_counts, name)
    return find_new_duplicates(
        prefilter_by_incoming_keys(key_counts.read_before(name), new_counts, keys),
        new_counts,
        keys,
    )


def record_load(
    load_df: DataFrame, keys: Sequence[str], key_counts: Table, name: str
) -> DataFrame:
    """Append a load's row counts per key, once per commit ``name``, and return the stored counts."""
    return key_counts.append(count_rows_by_key(load_df, keys), name)


class BatchPublisher:
    """Publishes batches that pass all three check types and quarantines failing batches in full."""

    def __init__(self, spark: SparkSession, path: str, rules: BatchRules):
        self.rules = rules
        self.decisions = Table(spark, f"{path}/decisions")
        self.published = Table(spark, f"{path}/published")
        self.quarantine = Table(spark, f"{path}/held_back")
        self.results = ResultHistory(spark, f"{path}/results")

    def admit(
        self,
        load_df: DataFrame,
        manifests: DataFrame,
        name: str,
        as_of: datetime | None = None,
    ) -> DataFrame:
        """Validate the batches of load ``name``, publish or quarantine them, and return the decisions.

        The decisions are committed first and all later writes derive from them under the same
        commit name, so a restart completes any missing writes. A quarantined batch that receives
        new records is revalidated together with its quarantined records. Records that arrive after
        their batch was published are quarantined as ``LATE``. Every record therefore ends up in
        exactly one of the two tables.
        """
        hot_keys = HotKeys(load_df, [self.rules.batch_id])
        if self.decisions.version_before(name) == 0 or not self.decisions.commits():
            pending_df, quarantined_dfs = load_df, []
        else:
            pending_df, quarantined_dfs = self._after_earlier_loads(
                load_df, name, hot_keys
            )
        validated_batches = validate_batches(
            pending_df, manifests, self.rules, hot_keys
        )
        decisions = self.decisions.append(validated_batches, name)

        passed_df = get_batch_records(
            pending_df, decisions.filter("published"), hot_keys
        )
        failed_df = get_batch_records(
            pending_df, decisions.filter("NOT published"), hot_keys
        )
        new_quarantine_df = union_all(
            [failed_df.withColumn("reason", F.lit(FAILED_CHECKS)), *quarantined_dfs]
        )
        # Overwrite the quarantine last, so records are not removed from it before they are published.
        run_concurrently(
            load_df.sparkSession,
            lambda: self.published.append(passed_df, name),
            lambda: self.results.append(
                to_batch_results(decisions, self.rules, as_of), name
            ),
        )
        self.quarantine.replace(new_quarantine_df, name)
        return decisions

    def _after_earlier_loads(
        self, load_df: DataFrame, name: str, hot_keys: HotKeys
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the records to validate and the records to quarantine without validation."""
        batch_id = self.rules.batch_id
        record_id = self.rules.record_id
        published_batches = (
            self.decisions.read_before(name).filter("published").select(batch_id)
        )
        pending_batches = materialize(
            load_df.select(batch_id)
            .distinct()
            .join(published_batches, batch_id, "left_anti")
        )
        old_quarantine_df = self.quarantine.read_before(name)
        combined_df = load_df.unionByName(old_quarantine_df.drop("reason"))

        existing_ids = union_all(
            df.select(record_id)
            for df in (self.published.read_before(name), old_quarantine_df)
        )
        late_df = (
            get_batch_records(load_df, published_batches, hot_keys)
            .join(
                filter_to_incoming_ranges(existing_ids, load_df, record_id),
                record_id,
                "left_anti",
            )
            .withColumn("reason", F.lit(LATE))
        )
        quarantined_dfs = [
            hot_keys.join(old_quarantine_df, pending_batches, "left_anti"),
            late_df,
        ]
        return (
            hot_keys.join(combined_df, pending_batches, "left_semi").select(
                *load_df.columns
            ),
            quarantined_dfs,
        )
