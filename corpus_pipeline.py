"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. See each stage's underlying operator for how null,
empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyward.cli import main
from tallyward.llm.decontamination import drop_contaminated
from tallyward.llm.near_duplicates import drop_near_duplicates
from tallyward.llm.piece_models import load_piece_model
from tallyward.llm.quality_rules import drop_low_quality
from tallyward.llm.repeats import cut_repeats
from tallyward.llm.sentence_pieces import encode_documents
from tallyward.sources.folder import ParquetFolder
from tallyward.sources.workspace import materialize

# Roughly 50 tokens, the minimum duplicate substring length used by Lee et al. (2022). In natural
# text, a passage of more than 50 words almost always exceeds this threshold.
REPEAT_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once and drop any documents left empty."""
    return cut_repeats(docs, REPEAT_BYTES)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, ParquetFolder(spark, sf_dir).read("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with SentencePiece ``token_ids`` and a token count."""
    return encode_documents(docs, load_piece_model()).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared folder."""
    docs = ParquetFolder(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(functions={"run": run})
