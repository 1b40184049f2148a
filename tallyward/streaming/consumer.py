"""Shared building blocks for streaming jobs: checkpointing, triggers and an upsert table."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyward.operators.changes import last_rows
from tallyward.operators.skew import lookup_join
from tallyward.schemas import BOOLEAN, LONG, build_schema
from tallyward.session import ROCKSDB_STATE_SETTINGS, default_settings
from tallyward.sources.tables import Table


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch writes only its changed rows.

    Reads return the latest row for each key. After ``compact_after`` writes, the next write
    compacts the log, which bounds the cost of reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self.log = Table(
            spark, path, build_schema(schema, _write=LONG, _removed=BOOLEAN)
        )
        self._keys = keys
        self._compact_after = compact_after

    def upsert(
        self, df: DataFrame, commit_name: str, removed: Column | bool = False
    ) -> None:
        """Upsert ``df`` (one row per key) once per ``commit_name``; delete keys where ``removed``."""
        delta_df = df.withColumns(
            {
                "_write": F.lit(self.log.version() + 1).cast("long"),
                "_removed": F.lit(removed),
            }
        ).select(*self.log.schema.names)
        if len(self.log.live_commits()) < self._compact_after:
            self.log.append(delta_df, commit_name)
        else:
            merged_df = last_rows(
                self.log.read().unionByName(delta_df), self._keys, ["_write"]
            )
            self.log.replace(merged_df.filter("NOT _removed"), commit_name)

    def read(
        self, before: str | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the snapshot preceding the commit named ``before``.

        ``among`` must hold distinct values for a subset of the key columns. If given, only matching
        rows are merged, and its other columns are joined onto the result.
        """
        version = self.log.version_before(before) if before else None
        if version is None:
            version = self.log.version()
        df = self.log.read(version)
        if among is not None:
            df = lookup_join(
                df, among, [key for key in self._keys if key in among.columns]
            )
        if len(self.log.live_commits(version)) > 1:
            df = last_rows(df, self._keys, ["_write"])
        return df.filter("NOT _removed").drop("_write", "_removed")


class StreamConsumer(ABC):
    """Applies micro-batches of ``stream`` to tables stored with its checkpoint under ``path``.

    Spark replays a batch if the query stops before committing it. Writes are named after their
    batch, which makes them idempotent. Starting without new input writes nothing.
    """

    def __init__(self, stream: DataFrame, path: str):
        self.spark = stream.sparkSession
        self._stream = stream
        self._checkpoint = f"{path}/checkpoint"

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, commit_name: str) -> None:
        """Process one micro-batch, using ``commit_name`` for every write."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger at an ``interval`` such as ``"1 minute"``, or process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._stream.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.apply_batch(
                    batch_df, f"batch-{batch_id}"
                )
            )
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
        )
        # A query captures the session settings when it starts.
        with default_settings(self.spark, ROCKSDB_STATE_SETTINGS):
            return writer.start()

    @contextmanager
    def running(self, interval: str = "1 second") -> Iterator[Self]:
        """Run the query while the context is open, then process remaining input and stop."""
        query = self.start(interval)
        try:
            yield self
            query.processAllAvailable()
        finally:
            query.stop()

    def catch_up(self) -> Self:
        """Process all input that has arrived since the last run, then stop."""
        self.start().awaitTermination()
        return self


class StoredAggregate(StreamConsumer):
    """Persists a streaming aggregation grouped by ``keys`` to an :class:`UpsertTable`.

    Spark's state store holds the running aggregates, so a batch's cost is proportional to its size.
    """

    def __init__(self, aggregate_df: DataFrame, path: str, keys: Sequence[str]):
        super().__init__(aggregate_df, path)
        self.table = UpsertTable(
            self.spark, f"{path}/table", self.stored(aggregate_df).schema, keys
        )

    def stored(self, aggregate_df: DataFrame) -> DataFrame:
        """Transform the aggregates before they are written. By default, return them unchanged."""
        return aggregate_df

    def write(self, aggregate_df: DataFrame, commit_name: str) -> None:
        """Upsert the aggregates updated by a batch."""
        self.table.upsert(self.stored(aggregate_df), commit_name)

    def apply_batch(self, batch_df: DataFrame, commit_name: str) -> None:
        if self.table.log.has(commit_name):
            # The state store only commits a batch once it has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write(batch_df, commit_name)
