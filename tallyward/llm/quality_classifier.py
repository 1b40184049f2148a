"""Document quality classifier that learns passage importance from document-level labels.

Each passage is encoded, then gated attention pools the passages into one document representation,
so a low-quality section can determine the score of a long document. The model is trained on a
bounded sample encoded on the executors; scoring is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import lengths_to_offsets, text_chunk_slices
from tallyward.llm.attention import GatedAttention, fit_attention
from tallyward.llm.documents import repartition_if_small, sanitize_text
from tallyward.llm.passages import N_FEATURES, encode_passages, passage_counts
from tallyward.sources.workspace import Store, scratch_tables

_TEXT_BYTES_PER_CHUNK = 1 << 19


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    steps: int = 800,
) -> GatedAttention:
    """Train a classifier on ``docs`` joined to binary (0 or 1) ``labels`` on ``doc_id``.

    Documents are sampled by ID hash. The sample holds at most ``max_documents`` complete documents
    and ``max_passages`` passages in total. Each passage uses 460 bytes of driver memory.

    Null IDs and null labels are ignored, duplicate rows count once, and labels that share an ID
    are averaged. If no document has a label, the model scores every text 0.5.
    """
    with scratch_tables(docs.sparkSession) as store:
        targets = labels.select(
            "doc_id", F.col(label).cast("double").alias("target")
        ).dropna()
        sample = _sample_training_documents(
            docs, targets, max_documents, max_passages, store
        )
        encode_udf = F.arrow_udf(_encode_flat_features, "array<float>")
        encoded = (
            repartition_if_small(sample)
            .select("draw", "target", encode_udf("text").alias("bag"))
            .toArrow()
        )
    encoded = encoded.sort_by("draw")
    bags = encoded["bag"].combine_chunks()
    features = bags.flatten().to_numpy().reshape(-1, N_FEATURES)
    offsets = lengths_to_offsets(bags.value_lengths().to_numpy() // N_FEATURES)
    return fit_attention(features, offsets, encoded["target"].to_numpy(), steps)


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add or overwrite three prediction columns in ``docs``, computed from the text alone.

    ``score`` is the probability of label 1. The text is split into ``n_passages`` equal passages,
    and ``key_passage`` is the zero-based index of the one with the highest attention weight. Null
    or empty text is scored as a single empty passage. Returns one row per input row.
    """

    @F.arrow_udf("score double, n_passages long, key_passage long")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features, offsets in _encode_bags(batches):
            scores, weights = model.score(features, offsets)
            key_passages = [bag.argmax() for bag in np.split(weights, offsets[1:-1])]
            yield pa.StructArray.from_arrays(
                [scores, np.diff(offsets), key_passages], output_columns
            )

    output_columns = ["score", "n_passages", "key_passage"]
    prediction = score_batches(sanitize_text())
    return repartition_if_small(docs).withColumns(
        {name: prediction[name] for name in output_columns}
    )


def _sample_training_documents(
    docs: DataFrame,
    targets: DataFrame,
    max_documents: int,
    max_passages: int,
    store: Store,
) -> DataFrame:
    """Return the training sample, with ``draw`` (the sampling hash), ``target`` and ``text``."""
    avg_targets = targets.groupBy("doc_id").agg(F.avg("target").alias("target"))
    sampled_targets = avg_targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labeled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_targets), "doc_id"
    )
    sample = store(
        labeled_docs.withColumn("draw", F.xxhash64("doc_id", "text")).distinct()
    )

    passage_budget, selected_hashes = max_passages, []
    doc_sizes = (
        sample.select("draw", F.octet_length("text"))
        .orderBy("draw")
        .take(max_documents)
    )
    for doc_hash, size in doc_sizes:
        if (n_passages := passage_counts(size)) <= passage_budget:
            passage_budget -= n_passages
            selected_hashes.append(doc_hash)
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    return sample.join(F.broadcast(selected_df), "draw", "left_semi")


def _encode_bags(
    batches: Iterator[pa.Array],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for texts in batches:
        for row_slice in text_chunk_slices(texts, _TEXT_BYTES_PER_CHUNK):
            yield encode_passages(texts[row_slice])


def _encode_flat_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for features, offsets in _encode_bags(batches):
        yield pa.ListArray.from_arrays(offsets * N_FEATURES, features.ravel())
