"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key row kept size start end spans rest place digest bucket component host words lines "
    "n_words score shard slot part file index group path template hash token_ids n_tokens"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words determined by ``seed``."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from texts (auto-numbered) or (id, text[, source]) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [
        (*(*row, "web")[:3], None if row[1] is None else len(row[1])) for row in rows
    ]
    return spark.createDataFrame(
        records, "doc_id long, text string, source string, n_chars long"
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMNS})


LONG_TEXT = random_text(900, 60_000)

# Null, empty, blank and very long texts, a null ID, a null source, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\n ", "web"),
    (4, LONG_TEXT, "web"),
    (None, random_text(901, 100), "web"),
    (6, random_text(902, 100), None),
    (7, random_text(903, 100), "web"),
    (7, random_text(903, 100), "web"),
    (8, random_text(904, 100), "web"),
    (8, random_text(905, 120), "web"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_colliding_columns(make_documents(spark, EDGE_CASE_ROWS))


def to_sorted_tuples(rows) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
