"""Working storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyward.session import default_settings
from tallyward.sources.folder import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are unused once a step is materialized, so clean them up without waiting for GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

type Store = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyward-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tallyward-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back to truncate their lineage.

    Unlike ``checkpoint()``, Parquet gives the optimizer accurate size statistics and supports
    column pruning and predicate pushdown.
    """
    return _stored(rows, new_folder(rows.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``materialize`` function whose tables are deleted when the context exits.

    The tables use a dedicated directory, so cleanup affects no other data. DataFrames used after
    the context exits must not depend on them.
    """
    scratch_dir = new_folder(spark)
    try:
        with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield lambda rows: _stored(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        _delete_folder(spark, scratch_dir)


class IterationCheckpointer:
    """Checkpoints each iteration to a new directory and deletes the previous checkpoint."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``. The previous iteration's result is no longer readable afterwards."""
        previous_dir, self._latest = self._latest, new_folder(self._spark)
        materialized_df = _stored(rows, self._latest)
        if previous_dir:
            _delete_folder(self._spark, previous_dir)
        return materialized_df


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    file_system, path = hadoop_path(spark, own_folder)
    file_system.delete(path, True)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
