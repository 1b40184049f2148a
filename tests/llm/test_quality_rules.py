import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyward.llm.quality_rules import (
    drop_low_quality,
    evaluate_documents,
    add_smoothed_failure_rates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    to_sorted_tuples,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    word_stats = len(words), sum(map(len, words))
    return (
        doc_id,
        *word_stats,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    tokens = ["a", "b", "a", "b", "a", "𝄞#", "A\N{NO-BREAK SPACE}<"]
    separators = [" ", " ", "\n", "\r\n", "\v", "\n \n"]
    texts = [
        "".join(
            rng.choice(tokens) + rng.choice(separators)
            for _ in range(rng.randint(0, 150))
        )
        for _ in range(150)
    ]
    texts += ["x " * n for n in (7, 8, 9, 50_000)]
    result_df = evaluate_documents(make_documents(spark, texts)).select(*BASE_COLUMNS)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force(*row) for row in enumerate(texts)
    )


def test_rule_violations_and_thresholds(spark):
    # The abusive text is synthetic test data.
    cases = {
        random_text(1, 20): "",
        random_text(1, 19): "too_short",
        f"{random_text(2, 15)} {random_text(3, 70)} {random_text(2, 15)}": "",
        f"{random_text(2, 15)} {random_text(3, 69)} {random_text(2, 15)}": "repetitive",
        random_text(4, 40).replace(" ", " | "): "symbols",
        random_text(5, 40).replace(" ", "!! "): "shouting",
        random_text(6, 60) + "\nread more" * 3: "repeated_lines",
        random_text(7, 60) + " you Stupid idiot.": "abusive",
        random_text(8, 60) + " take out the trash, closer to the scumble": "",
    }
    rows = collect_by_id(
        evaluate_documents(
            make_documents(
                spark, [(doc_id, text, None) for doc_id, text in enumerate(cases)]
            )
        )
    )
    assert [rows[doc_id].failed_rules for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert [rows[doc_id].kept for doc_id in range(len(cases))] == [
        not rule for rule in cases.values()
    ]


def test_host_rejection_requires_sufficient_sample_size(spark):
    host_counts = {f"site{n}": (2 + n % 3, 30) for n in range(20)} | {
        "spam": (95, 100),
        "new": (2, 3),
    }
    rows = [
        (
            None,
            "junk" if n < n_failed else random_text(n, 30),
            f"https://{host}.example.org/{n}",
        )
        for host, (n_failed, n_docs) in host_counts.items()
        for n in range(n_docs)
    ]
    result_df = evaluate_documents(
        make_documents(spark, rows), F.try_parse_url("source", F.lit("HOST"))
    )
    retained_by_host = dict(result_df.groupBy("host").agg(F.count_if("kept")).collect())
    assert [
        retained_by_host[f"{host}.example.org"] for host in ("spam", "new", "site0")
    ] == [0, 1, 28]


def test_prior_is_fitted_by_method_of_moments(spark):
    hosts_df = spark.createDataFrame(
        [(100, 10), (100, 30)], "n_docs long, n_failed long"
    )
    prior_weight = 0.99 / (0.01 / 0.16 - 0.01) - 1
    expected = [
        (n_failed + 0.2 * prior_weight) / (100 + prior_weight) for n_failed in (10, 30)
    ]
    rates = sorted(
        row.host_failure_rate for row in add_smoothed_failure_rates(hosts_df).collect()
    )
    assert rates == pytest.approx(expected, abs=1e-6)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    result_df = evaluate_documents(docs_df)
    assert to_sorted_tuples(result_df.select(*BASE_COLUMNS)) == to_sorted_tuples(
        brute_force(*row[:2]) for row in EDGE_CASE_ROWS
    )
    assert (
        collect_by_id(result_df)[6].host_failure_rate,
        collect_by_id(result_df)[6].kept,
    ) == (None, True)
    assert to_sorted_tuples(drop_low_quality(docs_df)) == to_sorted_tuples(
        docs_df.filter("length(text) > 9")
    )
