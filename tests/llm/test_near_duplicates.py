import random
from itertools import combinations

import numpy as np
import pytest

from tallyward.llm import minhash, near_duplicates
from tallyward.llm.minhash import SimilarityConfig, compute_signatures
from tallyward.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    random_text,
    to_sorted_tuples,
)


def brute_force(texts: list[str]) -> list[tuple]:
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["this", "that"])
    return " ".join(words)


def test_signature_agreement_estimates_jaccard_similarity():
    hashes = (
        np.random.default_rng(0).integers(1 << 63, size=(200, 400)).astype(np.uint64)
    )
    pairs = np.hstack([hashes[:, :350], hashes[:, 50:]]).ravel()
    signatures = compute_signatures(pairs, np.arange(0, len(pairs) + 1, 350), 320)
    agreement = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() < 1.2 * (0.75 * 0.25 / 320) ** 0.5


def test_signature_uses_successive_shifts_of_second_permutation():
    hashes = np.arange(1000, 1050, dtype=np.uint64)
    permuted = minhash._permute(hashes.astype(np.uint32), minhash._SIGMA)
    shifted = [
        minhash._permute(permuted - np.uint32(k), minhash._PI) for k in range(1, 9)
    ]
    assert all(len(set(values)) == len(hashes) for values in shifted)
    assert compute_signatures(hashes, np.array([0, 50]), 8)[0].tolist() == [
        min(values) for values in shifted
    ]


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_FREE_PAIRS", 0)
    rng = random.Random(1)
    chain_words = random_text(2, 400).split()
    passage = random_text(3, 60)
    boundary_words = random_text(4, 45).split()
    texts = [
        *(
            apply_random_edits(random_text(1, 120), rng, rng.randint(1, 5))
            for _ in range(150)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 150, 10)),
        *(f"{passage} {random_text(100 + n, rng.randint(8, 30))}" for n in range(60)),
        *[random_text(5, 50)] * 30,
        # A Jaccard similarity of 30/40 is exactly at the 75% threshold; 29/39 is just below it.
        *(" ".join(boundary_words[:n]) for n in (34, 44)),
        *(" ".join(boundary_words[::-1][:n]) for n in (33, 43)),
        *(
            "Two Words",
            "two\t\nwords ",
            "two words more",
            "Élan vital",
            "élan vital",
            "a b",
        ),
        *("a b", "", "", " ", "la la la la la la la la", "la la la la la"),
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(make_documents(spark, texts))
    assert to_sorted_tuples(groups_df) == to_sorted_tuples(brute_force(texts))


def test_handles_edge_case_rows(spark):
    assert to_sorted_tuples(
        near_duplicate_groups(make_edge_case_documents(spark))
    ) == to_sorted_tuples(
        [
            *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
            *((doc_id, 96, doc_id, True) for doc_id in (None, 6, 7, 7, 8)),
            (4, 59_996, 4, True),
            (8, 116, 8, True),
        ]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = make_edge_case_documents(spark)
    duplicates_df = docs_df.filter("doc_id = 6").replace(6, 60, "doc_id")
    deduplicated_df = drop_near_duplicates(docs_df.union(duplicates_df))
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        (doc_id,) for doc_id in (1, 2, 3, 4, None, 6, 7, 8)
    )


def test_rejects_invalid_similarity_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
