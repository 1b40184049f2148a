import random
import re

import pytest

from tallyward.llm.license_templates import NOTICES, Template
from tallyward.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    to_sorted_tuples,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BASE_COLUMNS = "doc_id n_words n_base first_word last_word base_labels".split()
MIT_WORDS = next(notice.text for notice in NOTICES if notice.label == "mit").split()


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = {label for _, label in matches}
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(sorted(labels))


def test_mentions_match_brute_force(spark):
    rng = random.Random(0)
    tokens = [
        "GNU General",
        "public license",
        "Public",
        "LICENSE",
        "cc",
        "BY",
        "MIT",
        "Apache",
    ]
    tokens += ["MİT", "byé", "2"]
    texts = [
        "".join(
            rng.choice(tokens) + rng.choice(" -_\n") for _ in range(rng.randint(0, 60))
        )
        for _ in range(200)
    ]
    texts += [
        "cc by " * 5000,
        "cc by",
        "cc",
        "gnu general public x general public license",
    ]
    result_df = scan_licenses(make_documents(spark, texts)).select(*BASE_COLUMNS)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force(*row) for row in enumerate(texts)
    )


def test_edited_notice_matches_as_one_span_across_alignment_diagonals(spark):
    edited_words = [*MIT_WORDS[:12], "or", "two", *MIT_WORDS[12:30], *MIT_WORDS[31:]]
    texts = [
        f"{random_text(1, 10)} {' '.join(MIT_WORDS)} {random_text(2, 10)}",
        f"{random_text(1, 10)} {' '.join(edited_words)} {random_text(2, 10)}",
        " ".join(MIT_WORDS[:20]),
        " ".join([*MIT_WORDS[:25], random_text(3, 40), *MIT_WORDS[25:]]),
        " ".join(MIT_WORDS).replace("free of charge", "for a fee"),
        "Licensed under CC BY-NC 4.0.",
    ]
    rows = collect_by_id(scan_licenses(make_documents(spark, texts)))
    assert [tuple(span) for span in rows[0].spans] == [(10, 59, "mit", 1.0)]
    assert [tuple(span) for span in rows[1].spans] == [(10, 60, "mit", 48 / 49)]
    assert (rows[1].base_labels, rows[1].labels, rows[1].score) == ("", "mit", 48 / 49)
    assert [(rows[doc_id].labels, rows[doc_id].score) for doc_id in (2, 3, 4)] == [
        ("", 0)
    ] * 3
    assert (rows[5].base_labels, rows[5].labels) == ("cc-by", "cc-by,cc-by-nc")


def test_handles_edge_case_rows(spark):
    extra_rows = [(9, "MIT License"), (9, "MIT License"), (None, "the Apache License")]
    docs_df = make_edge_case_documents(spark).unionByName(
        make_documents(spark, extra_rows), allowMissingColumns=True
    )
    expected = [
        brute_force(*row) for row in {row[:2] for row in EDGE_CASE_ROWS + extra_rows}
    ]
    assert to_sorted_tuples(
        scan_licenses(docs_df).select(*BASE_COLUMNS)
    ) == to_sorted_tuples(expected)


def test_plan_has_one_scan_one_shuffle_and_no_python_udfs(spark, tmp_path):
    make_documents(spark, ["cc by"]).write.parquet(path := str(tmp_path / "docs"))
    plan = (
        scan_licenses(spark.read.parquet(path))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)
    assert not re.search("Python|Arrow|Pandas", plan)


def test_rejects_keyword_missing_from_template(spark):
    with pytest.raises(ValueError):
        scan_licenses(
            make_documents(spark, []), notices=[Template("x", "a b c", "d e f")]
        )
