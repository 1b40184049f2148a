"""Parquet tables with atomic, idempotent writes.

Each write goes to a new staging subfolder, which is renamed once Spark has written its
``_SUCCESS`` marker. Nothing is overwritten or deleted, so an interrupted job leaves the table
unchanged for both batch and streaming readers. A write may specify a commit name; repeating a
write with the same name is a no-op.
"""

import re
import threading
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.sources.folder import (
    FILES_PER_BATCH,
    hadoop_path,
    list_paths,
    stream_files,
)

# Matches a table's commit folders and excludes staging folders.
COMMIT_FOLDER_GLOB = "[0-9]*"

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_COMMIT_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_COMMIT_FOLDER_PATTERN = re.compile(
    rf"(\d+)-(append|replace)-({_COMMIT_NAME_PATTERN.pattern})-[0-9a-f]{{8}}"
)


class Commit(NamedTuple):
    """Metadata for a completed write."""

    version: int
    replaces: bool
    name: str
    path: str


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def content_hash_commit_name(prefix: str, df: DataFrame) -> str:
    """Build a commit name from a content hash of ``df`` that is independent of row order."""
    row_hash = F.xxhash64(
        F.struct("*"), *(df[i].isNull() for i in range(len(df.columns)))
    )
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38)"))
    ).first()
    return f"{prefix}-{row_count}-{int(hash_sum or 0) % 2**64:016x}"


class Table:
    """A versioned Parquet table. Only one instance may write at a time, but threads can share it.

    ``base`` uses existing data as version 0 without copying it. If neither ``schema`` nor ``base``
    is given, the schema is taken from the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        base: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = base.schema if schema is None and base is not None else schema
        self._base = base
        self._seen: list[Commit] = []
        self._numbering = threading.Lock()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Known commits are cached and not listed again."""
        commits = self._seen or self._marked(COMMIT_FOLDER_GLOB)
        while self._seen and (
            new_commits := self._marked(f"{commits[-1].version + 1:010d}-*")
        ):
            commits = commits + new_commits
        self._seen = commits
        return sorted({commit.name: commit for commit in reversed(commits)}.values())

    def _marked(self, folder_glob: str) -> list[Commit]:
        commits = []
        for marker in list_paths(self.spark, f"{self.path}/{folder_glob}/_SUCCESS"):
            folder = marker.split("/")[-2]
            if match := _COMMIT_FOLDER_PATTERN.fullmatch(folder):
                version, mode, name = match.groups()
                path = f"{self.path}/{folder}"
                commits.append(Commit(int(version), mode == "replace", name, path))
        return commits

    def has(self, name: str) -> bool:
        """Return whether a commit named ``name`` exists."""
        return any(commit.name == name for commit in self.commits())

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        return max((commit.version for commit in self.commits()), default=0)

    def live_commits(self, version: int | None = None) -> list[Commit]:
        """Return the commits that make up a version: its latest replace and subsequent appends."""
        commits = [c for c in self.commits() if version is None or c.version <= version]
        start = max((index for index, c in enumerate(commits) if c.replaces), default=0)
        return commits[start:]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at ``version`` (default: latest). Later writes do not affect it."""
        commits = self.live_commits(version)
        if self._base is None or (commits and commits[0].replaces):
            return self._scan(commits)
        base = self._base.select(*self.schema.names)
        return base.unionByName(self._scan(commits)) if commits else base

    def version_before(self, name: str | None) -> int | None:
        """Return the version preceding commit ``name``, or None if that commit does not exist."""
        return next((c.version - 1 for c in self.commits() if c.name == name), None)

    def read_before(self, name: str | None) -> DataFrame:
        """Read the snapshot preceding commit ``name``, on both the first attempt and retries."""
        return self.read(self.version_before(name))

    def read_commit(self, *names: str) -> DataFrame:
        """Read only the rows written by the named commits."""
        return self._scan([commit for commit in self.commits() if commit.name in names])

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream rows from existing and future commits."""
        pattern = f"{self.path}/{COMMIT_FOLDER_GLOB}"
        df = stream_files(self.spark, pattern, self.schema, files_per_batch)
        # Without atomic renames, a crash can leave a visible folder with no _SUCCESS marker.
        visible = {path.rpartition("/")[2] for path in list_paths(self.spark, pattern)}
        uncommitted = visible - {
            commit.path.rpartition("/")[2] for commit in self.commits()
        }
        folder = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        return df.filter(~folder.isin(*uncommitted)) if uncommitted else df

    def append(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Append ``df`` and return the stored rows."""
        return self._write(df, "append", name)

    def replace(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Replace the table's contents and return the stored rows. ``df`` may read this table."""
        return self._write(df, "replace", name)

    def snapshot_name(self, df: DataFrame) -> str:
        """Return a commit name for ``df``, reusing the latest snapshot's if the content matches."""
        hash_suffix = content_hash_commit_name("", df)
        names = [
            commit.name
            for commit in self.commits()
            if commit.name.startswith("snapshot-")
        ]
        is_unchanged = names and names[-1].endswith(hash_suffix)
        return names[-1] if is_unchanged else f"snapshot-{len(names)}{hash_suffix}"

    def create(self) -> None:
        """Persist the schema with an empty commit if the table has no commits yet."""
        if not self.commits():
            self.append(create_empty_df(self.spark, self.schema))

    def clear(self) -> None:
        """Truncate the table. Earlier versions remain readable."""
        self.replace(create_empty_df(self.spark, self.schema))

    def _write(self, df: DataFrame, mode: str, name: str | None) -> DataFrame:
        name = name or uuid.uuid4().hex
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A write is named with letters, digits, '_', '.' and '-': {name!r}"
            )
        if self.schema is None:
            self.schema = df.schema
        commit = next(
            (commit for commit in self.commits() if commit.name == name), None
        )
        if commit is None:
            staging_path = f"{self.path}/pending-{name}-{uuid.uuid4().hex[:8]}"
            df.select(*self.schema.names).write.option(
                _SUCCESS_MARKER_SETTING, "true"
            ).parquet(staging_path)
            commit = self._commit(staging_path, mode, name)
        return self._scan([commit])

    def _commit(self, staging_path: str, mode: str, name: str) -> Commit:
        """Commit a staging folder as the next version.

        Concurrent writes are assigned versions in completion order.
        """
        file_system, source_path = hadoop_path(self.spark, staging_path)
        with self._numbering:
            version = self.version() + 1
            path = f"{self.path}/{version:010d}-{mode}-{name}-{uuid.uuid4().hex[:8]}"
            if not file_system.rename(source_path, hadoop_path(self.spark, path)[1]):
                raise OSError(f"Could not commit {path}")
        return Commit(version, mode == "replace", name, path)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if commits:
            reader = (
                self.spark.read
                if self.schema is None
                else self.spark.read.schema(self.schema)
            )
            return reader.parquet(*(commit.path for commit in commits))
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return create_empty_df(self.spark, self.schema)
