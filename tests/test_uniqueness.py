"""Tests for uniqueness checks on null, composite and computed keys."""

import random
from collections import Counter
from hashlib import sha256
from itertools import combinations

import pytest

from tallyward import check_uniqueness, duplicate_keys
from tallyward.operators.candidate_keys import discover_candidate_keys
from tests.support import NOW, assert_rows_equal, create_df


@pytest.fixture(scope="module")
def keyed(spark):
    rows = [(1, "x")] * 3 + [(2, "x"), (2, "X"), (3, "y"), (None, "z"), (None, "z")]
    return create_df(spark, "a int, b string", rows)


@pytest.mark.parametrize(
    "key, where, result, duplicated, rows",
    [
        ("a", None, "KO", 3, 8),
        ("a, b", None, "KO", 2, 8),
        (" a,a ", "", "KO", 3, 8),
        ("coalesce(a, 0), lower(b)", None, "KO", 3, 8),
        ("a, b -- with a comment", None, "KO", 2, 8),
        ("a, b", "a >= 2", "OK", 0, 3),
        ("a", "a is null", "KO", 1, 2),
        ("a", "a > 9", "OK", 0, 0),
    ],
)
def test_uniqueness_result_and_counts(keyed, key, where, result, duplicated, rows):
    assert_rows_equal(
        check_uniqueness(keyed, key, where, NOW), [(result, duplicated, key, rows, NOW)]
    )


def test_long_strings_are_compared_exactly(spark):
    long_text = "word " * 5_000
    distinct_values = [
        long_text + ".",
        long_text + " ",
        long_text.upper(),
        sha256(long_text.encode()).hexdigest(),
        "",
        None,
    ]
    df = create_df(spark, "text string", zip([long_text, long_text, *distinct_values]))
    assert_rows_equal(
        check_uniqueness(df, "text", as_of=NOW), [("KO", 1, "text", 8, NOW)]
    )


def test_duplicate_keys_include_row_counts(keyed):
    assert_rows_equal(duplicate_keys(keyed, ["a", "b"]), [(1, "x", 3), (None, "z", 2)])


@pytest.mark.parametrize("size", [0, 200])
def test_candidate_keys_match_brute_force_counts(spark, size, either_route):
    rng, columns = random.Random(1), "abcd"
    rows = [
        tuple(
            None if rng.random() < 0.02 else rng.randrange(n)
            for n in (9000, 3, 500, 60)
        )
        for _ in range(size)
    ]
    counts_by_key = {
        key: Counter(tuple(row[columns.index(name)] for name in key) for row in rows)
        for key_size in (1, 2, 3)
        for key in combinations(columns, key_size)
    }
    candidate_keys = {
        key
        for key, counts in counts_by_key.items()
        if (size - len(counts)) * 20 <= size
    }
    expected = [
        (
            ",".join(key),
            len(counts),
            sum(n > 1 for n in counts.values()),
            size - len(counts),
            key in candidate_keys,
            key in candidate_keys
            and not any(set(other) < set(key) for other in candidate_keys),
        )
        for key, counts in counts_by_key.items()
    ]
    df = create_df(spark, "a int, b int, c int, d int", rows)
    assert_rows_equal(discover_candidate_keys(df, list(columns)), expected)
