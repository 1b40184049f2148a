import random
import re

import numpy as np
import pytest
from pyspark import TaskContext

from tallyward.llm import decontamination
from tallyward.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    detect_contamination,
)
from tallyward.sources.workspace import materialize
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    to_sorted_tuples,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def normal(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the edit distance to the closest substring of ``text``, using the full DP table."""
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (chars != char))
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return int(costs.min())


def min_passage_edit_distance(item: str, text: str) -> int | None:
    """Return the lowest within-budget passage edit distance, using a full DP table per offset."""
    item_chars = np.array(list(item))
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    min_size = min(66, len(item))
    costs = np.zeros((len(item) - min_size + 1, len(text) + 1), int)
    distances = []
    for size in range(1, min(100, len(item)) + 1):
        costs = costs[: len(item) - size + 1]
        mismatches = text_chars != item_chars[size - 1 :][: len(costs), None]
        next_costs = costs + 1
        next_costs[:, 1:] = np.minimum(next_costs[:, 1:], costs[:, :-1] + mismatches)
        costs = np.minimum.accumulate(next_costs - offsets, axis=1) + offsets
        if size >= min_size and costs.min() <= min(size * 8 // 100, size // 10 - 1):
            distances.append(int(costs.min()))
    return min(distances, default=None)


def brute_force(texts: list[str], items: list[str]) -> list[tuple]:
    rows = []
    for doc_id, text in enumerate(texts):
        distances = [min_passage_edit_distance(item, normal(text)) for item in items]
        matched_ids = [n for n in range(len(items)) if distances[n] is not None]
        min_distance = min((distances[n] for n in matched_ids), default=None)
        rows.append(
            (doc_id, bool(matched_ids), matched_ids, min_distance, not matched_ids)
        )
    return rows


def with_typos(text: str, rng: random.Random, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` random character edits to simulate typos."""
    edit_ops = rng.choice([[(0, "x")], [(1, "")], [(0, "x"), (1, ""), (1, "x")]])
    for _ in range(n_edits):
        position, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


@pytest.mark.parametrize("block_passages", [20_000, 2])
def test_prefilter_has_no_false_negatives(spark, block_passages):
    rng = random.Random(0)
    items = [
        random_text(n, 30)[:size].strip() for n, size in enumerate((100, 100, 77, 35))
    ]
    edit_budgets = [min(len(item) * 8 // 100, len(item) // 10 - 1) for item in items]
    texts = [
        random_text(100 + n, rng.randint(0, 9))
        + with_typos(rng.choice(items), rng, rng.randint(0, 11))
        + random_text(500 + n, rng.randint(0, 9))
        for n in range(200)
    ]
    expected = brute_force(texts, items)
    for text, (_, _, matched_ids, _, _) in zip(texts, expected):
        distances = [min_substring_edit_distance(item, normal(text)) for item in items]
        assert {n for n in range(len(items)) if distances[n] <= edit_budgets[n]} <= set(
            matched_ids
        )
    config = ContaminationConfig(block_passages=block_passages)
    result_df = detect_contamination(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items)), config
    )
    assert 50 < sum(row[1] for row in expected) < 180
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


@pytest.mark.parametrize("size", [66, 80, 100, 120])
def test_detects_excerpt_at_every_offset(spark, size):
    item = random_text(1, 60)
    excerpts = [item[start : start + size] for start in range(len(item) - size + 1)]
    texts = [
        f"{random_text(2, 20)} {excerpt} {random_text(3, 20)}" for excerpt in excerpts
    ]
    result_df = detect_contamination(
        make_documents(spark, texts), make_benchmark(spark, [(5, item)])
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (n, True, [5], 0, False) for n in range(len(texts))
    )


def test_edited_excerpts_match_brute_force_results(spark):
    rng = random.Random(1)
    items = [random_text(1, 35), random_text(2, 25)]
    excerpts = [
        rng.choice(items)[rng.randrange(90) :][: rng.randint(55, 120)]
        for _ in range(150)
    ]
    texts = [
        random_text(100 + n, rng.randint(0, 5))
        + with_typos(excerpt, rng, rng.randint(0, 12))
        + random_text(500 + n, rng.randint(0, 5))
        for n, excerpt in enumerate(excerpts)
    ]
    expected = brute_force(texts, items)
    result_df = detect_contamination(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items))
    )
    assert 40 < sum(row[1] for row in expected) < 120
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_detects_passages_across_chunk_boundaries_of_long_item(spark):
    item = random_text(1, 900).replace(" ", "")
    # Corrupt the middle so that only the full-length passage is within its edit budget.
    texts = [
        f"{item[n : n + 46]}00000000{item[n + 54 : n + 100]}"
        for n in range(len(item) - 99)
    ]
    result_df = detect_contamination(
        make_documents(spark, texts), make_benchmark(spark, [(5, item)])
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (n, True, [5], 8, False) for n in range(len(texts))
    )
    assert len(list(ContaminationConfig().pieces([(5, item)]))) > 1


def test_detects_partial_and_reformatted_copies_but_not_across_documents(spark):
    item = random_text(1, 80)
    texts = [
        f"{random_text(2, 40)} {item[130:290]} {random_text(3, 40)}",
        item.upper().replace(" ", ",\n  "),
        item[:60],
        item[60:120],
        f"Yes, {random_text(4, 40)}",
    ]
    docs_df = make_documents(spark, texts).coalesce(1)
    results_by_id = collect_by_id(
        detect_contamination(docs_df, make_benchmark(spark, [(5, item), (6, "yes")]))
    )
    assert [results_by_id[n].item_ids for n in range(5)] == [[5], [5], [], [], []]


def test_detects_repetitive_item_in_long_repetitive_text(spark):
    docs_df = make_documents(spark, ["ab" * 30_000, "ac" * 30_000])
    result_df = detect_contamination(docs_df, make_benchmark(spark, [(0, "ab" * 50)]))
    assert to_sorted_tuples(result_df.select("doc_id", "contaminated")) == [
        (0, True),
        (1, False),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    docs_df = make_edge_case_documents(spark)
    items = [(1, None), (2, ""), (3, LONG_TEXT[-150:]), (None, random_text(901, 30))]
    items += [(4, random_text(905, 30))] * 2
    result_df = detect_contamination(docs_df, make_benchmark(spark, items))
    assert to_sorted_tuples(result_df.select("doc_id", "item_ids")) == to_sorted_tuples(
        [(4, [3]), (None, [None]), (8, [4]), *((n, []) for n in (1, 2, 3, 6, 7, 7, 8))]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, items))
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 6, 7, 7, 8]


def test_items_are_normalized_on_executors(spark, monkeypatch):
    original_normalize = decontamination._folded

    def normalize_on_executor(texts, gap):
        if TaskContext.get() is None:
            raise AssertionError("A text was normalised outside a task.")
        return original_normalize(texts, gap)

    monkeypatch.setattr(decontamination, "_folded", normalize_on_executor)
    docs_df = make_documents(spark, [random_text(1, 30), random_text(2, 30)])
    result_df = detect_contamination(
        docs_df, make_benchmark(spark, [(5, random_text(1, 30).upper())])
    )
    assert to_sorted_tuples(result_df.select("doc_id", "item_ids")) == [
        (0, [5]),
        (1, []),
    ]


def test_benchmark_blocks_are_bounded_and_cover_all_items(spark):
    items_df = spark.range(0, 24_000, 1, 2).selectExpr(
        "id AS item_id", "lpad(id, 50, 'x') AS text"
    )
    blocks = list(
        decontamination._iter_benchmark_blocks(
            items_df, ContaminationConfig(block_passages=5_000), materialize
        )
    )
    assert [len(block) for block in blocks] == [10_000, 10_000, 4_000]
    rows = sorted(tuple(row.values()) for block in blocks for row in block.to_pylist())
    assert rows == [(n, str(n).rjust(50, "x")) for n in range(24_000)]


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        detect_contamination(make_edge_case_documents(spark), make_benchmark(spark, []))
        .filter("kept")
        .count()
        == 10
    )


def test_rejects_edit_percent_too_high_for_lossless_prefilter():
    with pytest.raises(ValueError):
        ContaminationConfig(edit_percent=10)
