"""Read a folder of Parquet tables, each a file or subfolder named ``<table>.parquet``."""

from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SUFFIX = ".parquet"

# Limits micro-batch size when a stream starts with a large backlog.
FILES_PER_BATCH = 10_000


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob on any file system Spark supports."""
    file_system, glob = hadoop_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(glob)
    )
    if not paths:
        return []
    # Concatenate in the JVM to fetch all paths in one Py4J call instead of several per path.
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def stream_files(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files that match a glob."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


class ParquetFolder:
    """Reads tables by name, inferring the schema of any table not listed in ``schemas``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, StructType] | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schemas = schemas or {}

    def names(self) -> list[str]:
        """Return the names of all tables in the folder."""
        paths = list_paths(self.spark, f"{self.path}/*{_SUFFIX}")
        return [path.rpartition("/")[2].removesuffix(_SUFFIX) for path in paths]

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return reader.parquet(f"{self.path}/{name}{_SUFFIX}")

    def is_one_file(self, name: str) -> bool:
        """Return whether the table is a single file rather than a folder of files."""
        file_system, path = hadoop_path(self.spark, f"{self.path}/{name}{_SUFFIX}")
        return file_system.getFileStatus(path).isFile()

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream a table's existing and new files, reading them in place."""
        schema = self.schemas.get(name) or self.read(name).schema
        # Spark's file stream source requires a plain path to be a folder; a glob can match a file.
        pattern = f"{self.path}/{{{name}{_SUFFIX}}}"
        return stream_files(self.spark, pattern, schema, files_per_batch)
