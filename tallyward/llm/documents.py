"""Document DataFrame helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.sources.sizes import estimated_bytes

# Below this size per core, a table is likely to have fewer row groups than there are cores.
_BYTES_PER_CORE = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a join key from the id and text hash, so joins work with null and duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``document_key`` against the ``key`` column of ``excluded_keys``."""
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_df.join(excluded_keys.select("key"), "key", "left_anti").select(
        "row.*"
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame to parallelise expensive work. Large ones are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(df)
    n_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and n_bytes < n_cores * _BYTES_PER_CORE
        else df
    )
