"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

Each job takes a Spark session and a folder containing ``documents`` (``doc_id``, ``text``,
``source``), ``labels`` (``doc_id``, ``quality``), ``pages`` (``page_id``, ``url``, ``html``) and
``benchmark`` (``item_id``, ``text``). Each returns one row per document or page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.decontamination import detect_contamination
from tallyward.llm.html_text import extract_main_text
from tallyward.llm.licenses import scan_licenses
from tallyward.llm.near_duplicates import near_duplicate_groups
from tallyward.llm.piece_models import load_piece_model
from tallyward.llm.quality_classifier import score_quality, train_quality_model
from tallyward.llm.quality_rules import evaluate_documents
from tallyward.llm.repeats import remove_repeats
from tallyward.llm.resharding import files_as_shards, read_shards, reshard, row_size
from tallyward.llm.sentence_pieces import encode_documents
from tallyward.llm.token_counts import WordPieces, count_tokens
from tallyward.sources.folder import ParquetFolder
from tallyward.sources.workspace import new_folder

N_SHARDS = 8
GOOD_SCORE = 0.7
# Passages of over fifty words exceed this length, unless the words average under three bytes.
PASSAGE_BYTES = 200


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and mark one per group to keep."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a quarter of the labels held out, then score every document."""
    docs = _read_documents(spark, data_dir)
    train_labels = ParquetFolder(spark, data_dir).read("labels").filter(~_is_held_out())
    return score_quality(docs, train_quality_model(docs, train_labels)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
        "n_passages",
        "key_passage",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Reshard the document files into eight shards of equal byte size and return the assignments.

    Identical texts are assigned to the same shard. New files are written to ``store``, which must
    be a new folder, or under the shared folder by default.
    """
    docs = _read_documents(spark, data_dir)
    store = store or new_folder(spark)
    layout = reshard(
        spark, files_as_shards(docs), [1] * N_SHARDS, store, together="text"
    )
    placeholder_cols = {"shard": F.lit(0), "slot": F.lit(0).cast("long")}
    return (
        read_shards(spark, layout) if layout else docs.withColumns(placeholder_cols)
    ).select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and filter result, using ``source`` as the host."""
    return evaluate_documents(_read_documents(spark, data_dir))


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and report whether they round-trip."""
    encoded_df = encode_documents(
        _read_documents(spark, data_dir), load_piece_model(model_path)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = ParquetFolder(spark, data_dir).read("pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return scan_licenses(_read_documents(spark, data_dir)).drop("spans")


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count tokens per document by greedy WordPiece matching on a SentencePiece vocabulary."""
    vocabulary = WordPieces.from_piece_model(load_piece_model(model_path))
    counts_df = count_tokens(_read_documents(spark, data_dir), vocabulary)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining text.

    Many duplicate passages are too short to be removed. ``n_repeated`` also covers these: it counts
    the bytes in duplicate 200-byte substrings, including the removed bytes.
    """

    def build_digest(retained: Column) -> Column:
        return F.struct(
            F.length(retained).alias("size"), F.sha2(retained, 256).alias("sha256")
        )

    docs = _read_documents(spark, data_dir)
    zero = F.lit(0).cast("long")
    return remove_repeats(
        docs, summarize=build_digest, report_bytes=PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.col("kept.size")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.col("kept.sha256").alias("kept_sha256"),
        F.aggregate(
            "repeats", zero, lambda acc, span: acc + span.end - span.start
        ).alias("n_repeated"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the benchmark items contained in each document."""
    return detect_contamination(
        _read_documents(spark, data_dir),
        ParquetFolder(spark, data_dir).read("benchmark"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read("documents")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
