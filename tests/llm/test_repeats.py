import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.arrays import flatten_to_bytes
from tallyward.llm.repeats import cut_repeats, remove_repeats
from tallyward.llm.run_length_index import RunLengthIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    to_sorted_tuples,
)


def brute_force(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        t[i : i + min_bytes] for t in texts for i in range(len(t) - min_bytes + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if counts[text[start : start + min_bytes]] > 1:
                repeat_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [run.span() for run in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                row[0],
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(text, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def normalize_results(result_df) -> list[tuple]:
    rows = result_df.collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.text("ab\0", min_size=1, max_size=40), st.integers(1, 2)),
        min_size=1,
    )
)
def test_matching_statistics_equal_longest_repeat_lengths(entries):
    texts, copy_counts = zip(*entries)
    suffixes = [
        text[i:]
        for text, n_copies in entries
        for _ in range(n_copies)
        for i in range(len(text))
    ]
    occurrences = Counter(
        suffix[:n] for suffix in suffixes for n in range(1, len(suffix) + 1)
    )
    expected = [
        sum(occurrences[text[start:end]] > 1 for end in range(start + 1, len(text) + 1))
        for text in texts
        for start in range(len(text))
    ]
    index = RunLengthIndex(*flatten_to_bytes(pa.array(texts)), np.array(copy_counts))
    assert index.matching_statistics().tolist() == expected


def test_index_compresses_repetitive_texts():
    texts = pa.array([random_text(1, 200) + str(n) for n in range(100)])
    data, offsets = flatten_to_bytes(texts)
    assert len(RunLengthIndex(data, offsets, np.ones(100)).moves) < len(data) / 50


def test_handles_edge_case_rows_and_exact_length_threshold(spark):
    ascii_text = random_text(1, 400).encode("ascii", "ignore").decode()
    extra_rows = [
        *((10 + n, f"{n}{ascii_text[:400]}{n}") for n in range(2)),
        *((20 + n, f"{n}{ascii_text[500:899]}{n}") for n in range(2)),
        (30, f"{random_text(2, 80)} <between> {random_text(2, 80)}"),
        *((40, "x" * 400), (41, "y" * 401), (42, "zw" * 40_000)),
        # Document 52 is 50 and 51 concatenated, but matches never cross document boundaries.
        *(
            (50, ascii_text[1000:1300]),
            (51, ascii_text[1300:1600]),
            (52, ascii_text[1000:1600]),
        ),
    ]
    docs_df = make_edge_case_documents(spark).unionByName(
        make_documents(spark, extra_rows), allowMissingColumns=True
    )
    assert normalize_results(remove_repeats(docs_df)) == to_sorted_tuples(
        brute_force(EDGE_CASE_ROWS + extra_rows, 400)
    )


def test_skewed_anchors_are_split_without_losing_matches(spark):
    rng = random.Random(0)
    passage = random_text(1, 25)

    def make_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 60)))

    excerpts = (passage[rng.randint(0, 3) : rng.randint(70, 160)] for _ in range(300))
    rows = [
        (doc_id, make_noise() + excerpt + make_noise())
        for doc_id, excerpt in enumerate(excerpts)
    ]
    result_df = remove_repeats(
        make_documents(spark, rows), min_bytes=100, max_anchor_bytes=500
    )
    assert normalize_results(result_df) == to_sorted_tuples(brute_force(rows, 100))


@pytest.mark.parametrize("max_anchor_bytes", [500, 1 << 20])
def test_short_repeats_are_reported_but_not_removed(spark, max_anchor_bytes):
    passage = random_text(1, 400).encode("ascii", "ignore").decode()
    excerpts = [passage[:199], passage[200:400], passage[400:799], passage[800:1200]]
    texts = [f"{n}{excerpt}{n}" for n, excerpt in enumerate(excerpts * 2)]
    # Add a substring from the middle of a removed span, and texts with self-overlapping repeats.
    texts += [passage[900:1150], "x" * 200, "y" * 201, "zw" * 1000]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 10))
    result_df = remove_repeats(
        make_documents(spark, rows), 400, max_anchor_bytes, report_bytes=200
    )
    assert normalize_results(result_df) == to_sorted_tuples(brute_force(rows, 400))
    reported = (
        (row.doc_id, row.n_bytes, list(map(tuple, row.repeats)))
        for row in result_df.collect()
    )
    assert to_sorted_tuples(reported) == to_sorted_tuples(
        row[:3] for row in brute_force(rows, 200)
    )


@pytest.mark.parametrize("report_bytes", [0, 401])
def test_report_bytes_must_be_positive_and_at_most_min_bytes(spark, report_bytes):
    with pytest.raises(ValueError):
        remove_repeats(make_documents(spark, []), report_bytes=report_bytes)


def test_cut_repeats_preserves_valid_utf8_and_other_columns(spark):
    passage = random_text(1, 80)
    # "é" and "©" share their last UTF-8 byte, so the repeat starts mid-character.
    extra_df = make_documents(
        spark, [(10, f"first é{passage}, then"), (11, f"second ©{passage}; so")]
    )
    docs_df = make_edge_case_documents(spark).unionByName(
        extra_df, allowMissingColumns=True
    )
    result_df = cut_repeats(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    rows = collect_by_id(result_df)
    assert [(rows[doc_id].text, rows[doc_id].n_chars) for doc_id in (10, 11)] == [
        ("first , then", 12),
        ("second ; so", 11),
    ]
    edge_case_filter = "doc_id IS NULL OR doc_id < 10"
    assert to_sorted_tuples(result_df.filter(edge_case_filter)) == to_sorted_tuples(
        docs_df.filter(edge_case_filter).filter("!(doc_id <=> 7)")
    )


def test_min_bytes_must_be_positive(spark):
    with pytest.raises(ValueError):
        remove_repeats(make_documents(spark, []), min_bytes=0)
