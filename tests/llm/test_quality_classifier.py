import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyward.llm import quality_classifier
from tallyward.llm.attention import fit_attention
from tallyward.llm.passages import PASSAGE_BYTES, encode_passages
from tallyward.llm.quality_classifier import score_quality, train_quality_model
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
)


def make_corrupted_text(seed: int, words_before: int, words_after: int) -> str:
    """Generate synthetic text containing one deliberately corrupted passage."""
    corrupted = random_text(seed, 50).replace(" ", "$$$ ")
    return f"{random_text(seed + 1000, words_before)} {corrupted} {random_text(seed + 2000, words_after)}"


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = enumerate(random.Random(0).choices(range(50, 400), k=200))
    texts = [
        (
            random_text(doc_id, 2 * size)
            if doc_id % 2
            else make_corrupted_text(doc_id, size, size)
        )
        for doc_id, size in sizes
    ]
    docs_df = make_documents(spark, texts)
    return docs_df, docs_df.select("doc_id", (F.col("doc_id") % 2).alias("quality"))


@pytest.fixture(scope="module")
def model(labelled):
    return train_quality_model(*labelled, steps=300)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = (rng.random((9, 4)), np.array([0, 1, 4, 9]))
    labels = np.array([1.0, 0.0, 1.0])
    network = fit_attention(*bags, labels, steps=5)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.score(*bags)[0])).mean()

    for weights, gradient in zip(network, network.gradient(*bags, labels)):
        base_loss = compute_loss()
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        )
        weights -= perturbation


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "one two one two one two one",
        "",
        "two one two " * 90,
        "é",
        random_text(1, 300),
    ]
    batch_features, _ = encode_passages(pa.array(texts))
    individual_features = np.vstack(
        [encode_passages(pa.array([text]))[0] for text in texts]
    )
    assert np.array_equal(batch_features, individual_features)


def test_attention_locates_corrupted_passage(spark, model):
    unseen_texts = [
        make_corrupted_text(500, 3000, 0),
        make_corrupted_text(501, 0, 3000),
        random_text(502, 3000),
    ]
    rows = collect_by_id(score_quality(make_documents(spark, unseen_texts), model))
    assert max(rows[0].score, rows[1].score) < 0.3 and rows[2].score > 0.7
    assert rows[0].key_passage >= rows[0].n_passages - 2 and rows[1].key_passage <= 1
    assert rows[2].n_passages == -(-len(unseen_texts[2].encode()) // PASSAGE_BYTES)


def test_training_sample_respects_document_and_passage_limits(labelled, monkeypatch):
    monkeypatch.setattr(quality_classifier, "fit_attention", lambda *sample: sample)
    assert len(train_quality_model(*labelled, max_documents=30)[2]) == 30
    assert 90 < len(train_quality_model(*labelled, max_passages=100)[0]) <= 100


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    label_rows = [
        (1, 0),
        (2, 0),
        (4, 1),
        (None, 0),
        (6, None),
        (7, 1),
        (7, 1),
        (8, 1),
        (99, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, labels_df, steps=20)
    )
    rows = collect_by_id(scored_df)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == 10
    assert (
        rows[1].score == pytest.approx(rows[2].score) and rows[1].score < rows[6].score
    )


def test_scores_default_to_one_half_without_labels(labelled):
    docs_df, labels_df = labelled
    untrained_model = train_quality_model(docs_df, labels_df.filter("false"))
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }
