"""Tests for table storage with repeated, interrupted and replayed writes."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyward.sources.folder import list_paths
from tallyward.sources.tables import Table
from tallyward.sources.workspace import materialize, scratch_tables, shared_folder
from tallyward.streaming.consumer import UpsertTable, StreamConsumer
from tests.support import assert_rows_equal, create_df


def _collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_previous_versions_remain_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path), base=spark.range(1))
    table.append(spark.range(1, 2))
    table.replace(table.read().selectExpr("id + 10 AS id"), "shift")
    table.append(spark.range(2, 3))
    assert [_collect_ids(table.read(version)) for version in range(4)] == [
        [0],
        [0, 1],
        [10, 11],
        [2, 10, 11],
    ]
    assert _collect_ids(table.read_before("shift")) == [0, 1]
    assert _collect_ids(Table(spark, str(tmp_path)).read()) == [2, 10, 11]


def test_named_write_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2), "load-1")
    assert _collect_ids(table.append(spark.range(9), "load-1")) == [0, 1]
    assert _collect_ids(table.read()) == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    failing_df = spark.range(8, numPartitions=4).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df, "second")
    assert _collect_ids(table.read()) == [0, 1]
    table.replace(spark.range(3), "second")
    assert _collect_ids(table.read()) == [0, 1, 2]


def test_ignores_files_without_success_marker(spark, tmp_path):
    table = Table(spark, str(tmp_path), spark.range(0).schema)
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    writer_without_marker = spark.range(5).write.option(success_marker_option, False)
    writer_without_marker.parquet(f"{tmp_path}/0000000001-append-load-0123abcd")
    assert not table.has("load") and _collect_ids(table.read()) == []


def test_stream_reads_only_committed_writes(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", spark.range(0).schema)
    consumed_ids = []
    table.append(spark.range(3))
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    writer_without_marker = spark.range(10, 20).write.option(
        success_marker_option, False
    )
    writer_without_marker.parquet(f"{table.path}/0000000002-append-load-0123abcd")

    class Collector(StreamConsumer):
        def apply_batch(self, batch, name):
            consumed_ids.extend(_collect_ids(batch))

    with Collector(table.stream(), str(tmp_path)).running("100 milliseconds"):
        spark.range(20, 30).write.parquet(
            f"{table.path}/pending-0000000002-append-load-4567abcd"
        )
        table.append(spark.range(3, 4))
    assert sorted(consumed_ids) == _collect_ids(table.read()) == [0, 1, 2, 3]


def test_snapshot_creates_version_unless_identical_to_latest(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for row_count, version in ((1, 1), (1, 1), (2, 2), (1, 3)):
        table.replace(
            spark.range(row_count), table.snapshot_name(spark.range(row_count))
        )
        assert (table.read().count(), table.version()) == (row_count, version)


def test_scratch_table_cleanup_preserves_materialized_data(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        materialized_df = materialize(scratch_df)
        scratch_files = scratch_df.inputFiles()
    assert _collect_ids(materialized_df) == [0, 1, 2] and not list_paths(
        spark, scratch_files[0]
    )


def test_rejects_path_traversal_in_commit_name(spark, tmp_path):
    with pytest.raises(ValueError):
        Table(spark, str(tmp_path)).append(spark.range(1), "../elsewhere")


def test_upserts_and_deletes_across_compaction(spark, tmp_path):
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), ("b", None)],
        [("c", 3), (None, 3)],
        [("b", 4), ("c", None)],
    ]
    schema = create_df(spark, "id string, value int", []).schema
    table, expected = (
        UpsertTable(spark, str(tmp_path), schema, ["id"], compact_after=2),
        {},
    )
    for batch_id, batch in enumerate(batches):
        expected_before = expected.items()
        expected = {
            key: value for key, value in (expected | dict(batch)).items() if value
        }
        table.upsert(
            create_df(spark, schema, batch), str(batch_id), removed=F.isnull("value")
        )
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.read(before=str(batch_id)), expected_before)
        assert len(table.log.live_commits()) <= 2


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_gets_next_version_after_concurrent_commit(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path))
    original_parquet = DataFrameWriter.parquet

    def write_with_concurrent_commit(writer: DataFrameWriter, path: str) -> None:
        monkeypatch.undo()
        original_parquet(writer, path)
        table.append(spark.range(1), "quick")
        assert table.has("quick")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_commit)
    table.append(spark.range(2), "slow")
    assert [(c.version, c.name) for c in table.commits()] == [(1, "quick"), (2, "slow")]
    assert table.read_commit("slow").count() == 2
