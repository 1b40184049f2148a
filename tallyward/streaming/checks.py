"""Freshness, uniqueness and consistency checks for streaming tables."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import union_all
from tallyward.functions.times import (
    run_time_literal,
    duration_to_micros,
    add_micros,
    window_start,
)
from tallyward.functions.verdicts import DEFAULT_THRESHOLD, fails_if
from tallyward.operators.consistency import (
    aggregate_source_and_target,
    total_differences,
)
from tallyward.operators.freshness import freshness_by_group, measure_freshness_by_group
from tallyward.operators.increments import (
    prefilter_by_incoming_keys,
    filter_to_incoming_ranges,
)
from tallyward.operators.uniqueness import duplicate_keys, get_first_two_occurrences
from tallyward.schemas import LONG, TIMESTAMP, build_schema
from tallyward.sources.tables import Table
from tallyward.sources.workspace import materialize
from tallyward.streaming.consumer import UpsertTable, StoredAggregate, StreamConsumer


class FreshnessMonitor(StoredAggregate):
    """Tracks the latest ``time`` and the row count for each value of ``key``."""

    def __init__(self, rows: DataFrame, path: str, key: str, time: str):
        super().__init__(
            measure_freshness_by_group(rows.filter(F.isnotnull(key)), key, time),
            path,
            [key],
        )
        self._key = key

    def read(self, slas: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Return a verdict per SLA, evaluated at read time because idle sources send no rows."""
        return freshness_by_group(self.table.read(), slas, self._key, as_of)


class ConsistencyMonitor(StoredAggregate):
    """Reconciles the row counts and totals of two streams for each event-time window."""

    def __init__(
        self,
        source: DataFrame,
        target: DataFrame,
        path: str,
        time: str,
        amount: str,
        window: timedelta = timedelta(hours=1),
        threshold: float = DEFAULT_THRESHOLD,
    ):
        self._amount = amount
        self._threshold = threshold
        timestamped_dfs = (df.filter(F.isnotnull(time)) for df in (source, target))
        totals_df = aggregate_source_and_target(
            *timestamped_dfs, [window_start(time, window).alias("window_start")], amount
        )
        super().__init__(totals_df, path, ["window_start"])

    def stored(self, aggregate_df: DataFrame) -> DataFrame:
        max_rel_diff = F.greatest(*total_differences(self._amount).values())
        result = fails_if(max_rel_diff > self._threshold)
        return aggregate_df.withColumns(
            {"max_rel_diff": max_rel_diff, "result": result}
        )

    def read(self) -> DataFrame:
        """Return the current verdicts. A late row updates the verdict for its window."""
        return self.table.read()


class PublicationMonitor(StoredAggregate):
    """Tracks source keys that do not reach the target stream within the ``grace`` period.

    Each key is aggregated to its earliest timestamp on each side, which needs far less state than
    a stream-stream join.
    """

    def __init__(
        self,
        source: DataFrame,
        target: DataFrame,
        path: str,
        key: str,
        landed_at: str,
        published_at: str,
        grace: timedelta,
    ):
        events_df = union_all(
            [
                source.select(key, F.col(landed_at).alias("landed_at")),
                target.select(key, F.col(published_at).alias("published_at")),
            ]
        )
        min_times = [
            F.min(column).alias(column) for column in ("landed_at", "published_at")
        ]
        super().__init__(
            events_df.filter(F.isnotnull(key)).groupBy(key).agg(*min_times), path, [key]
        )
        self._key = key
        self._grace = grace

    def _deadline(self) -> Column:
        return add_micros("landed_at", F.lit(duration_to_micros(self._grace)))

    def write(self, aggregate_df: DataFrame, commit_name: str) -> None:
        """Upsert late or pending keys, and delete stored keys that are no longer either."""
        is_on_time = (F.col("published_at") <= self._deadline()).eqNullSafe(True)
        is_late_or_pending = F.isnotnull("landed_at") & ~is_on_time
        stored_keys_df = self.table.read().select(
            self._key, F.lit(True).alias("listed")
        )
        changed_df = aggregate_df.join(stored_keys_df, self._key, "left").filter(
            is_late_or_pending | F.col("listed")
        )
        self.table.upsert(changed_df, commit_name, removed=~is_late_or_pending)

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return keys that were published ``LATE`` or are still ``MISSING`` past their deadline."""
        state = F.when(F.isnotnull("published_at"), "LATE").when(
            self._deadline() < run_time_literal(as_of), "MISSING"
        )
        return self.table.read().withColumn("state", state).filter(F.isnotnull("state"))


class DuplicateMonitor(StreamConsumer):
    """Tracks duplicate keys and when each was first duplicated. Null keys compare as equal.

    Rows with the same ``record_id`` are redeliveries of one record and count once.
    """

    def __init__(self, rows: DataFrame, path: str, key: str, record_id: str, time: str):
        super().__init__(rows.select(key, record_id, time), path)
        self._key = key
        self._record_id = record_id
        self._time = time
        summary_schema = build_schema(
            rows.select(key).schema,
            row_count=LONG,
            first_at=TIMESTAMP,
            duplicated_at=TIMESTAMP,
        )
        self.records = Table(self.spark, f"{path}/records", self._stream.schema)
        self.duplicates = UpsertTable(
            self.spark, f"{path}/duplicates", summary_schema, [key]
        )

    def apply_batch(self, batch_df: DataFrame, commit_name: str) -> None:
        key, time = self._key, self._time
        history_df = self.records.read_before(commit_name)
        # Redeliveries keep their original timestamp, so only scan the batch's time range.
        in_range_df = filter_to_incoming_ranges(history_df, batch_df, time)
        unseen_df = batch_df.distinct().join(in_range_df, self._record_id, "left_anti")
        appended_df = self.records.append(
            unseen_df.sortWithinPartitions(time), commit_name
        )

        occurrences_df = union_all(
            [
                appended_df.withColumn("_fresh", F.lit(True)),
                prefilter_by_incoming_keys(history_df, appended_df, [key]),
            ]
        )
        duplicates_df = duplicate_keys(
            occurrences_df, [key], first_at=F.min(time), _fresh=F.max("_fresh")
        )
        updated_keys_df = materialize(duplicates_df.filter("_fresh"))
        candidates_df = prefilter_by_incoming_keys(
            occurrences_df, updated_keys_df, [key]
        )
        second_occurrences_df = get_first_two_occurrences(
            candidates_df, [key], time
        ).filter("occurrence = 2")
        summary_df = updated_keys_df.join(
            second_occurrences_df.select(key, time).toDF("_key", "duplicated_at"),
            F.col(key).eqNullSafe(F.col("_key")),
        )
        self.duplicates.upsert(summary_df, commit_name)

    def read(self) -> DataFrame:
        """Return each duplicate key with its ``row_count`` and its first two record timestamps."""
        return self.duplicates.read()
