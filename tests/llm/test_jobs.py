"""Test the jobs against independent reference results on the sample corpus, and on empty input."""

import hashlib
import html
import os
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tallyward.llm import jobs, jobs_sql
from tallyward.llm.piece_models import DEFAULT_MODEL
from tests.llm import test_licenses, test_repeats
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    random_text,
    to_sorted_tuples,
)

JOBS = [
    jobs.near_duplicates,
    jobs.quality_scores,
    jobs.balanced_shards,
    jobs.quality_verdicts,
    jobs.sentence_pieces,
    jobs.page_texts,
    jobs.license_mentions,
    jobs.token_counts,
    jobs.repeated_spans,
    jobs.benchmark_leaks,
]


def read_column_by_id(lake_dir, table_name: str, column: str) -> dict:
    """Return a mapping from the table's ID (its first column) to the values of ``column``."""
    table = pq.read_table(f"{lake_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(small_lake) -> dict[int, str]:
    return read_column_by_id(small_lake, "documents", "text")


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.quality_verdicts, jobs_sql.QUALITY_VERDICTS),
    ],
    ids=["near_duplicates", "quality_verdicts"],
)
def test_job_matches_reference_sql(spark, small_lake, job, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_lake}/documents.parquet").create_view("documents")
    expected = connection.sql(statement)
    result = job(spark, small_lake)
    assert result.columns == expected.columns
    assert to_sorted_tuples(result) == to_sorted_tuples(expected.fetchall())


def test_quality_scores_predict_held_out_labels(spark, data_root):
    labels = read_column_by_id(data_root / "sf0.01", "labels", "quality")
    rows = jobs.quality_scores(spark, str(data_root / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[0, 0] > 5 * confusion[0, 1] and confusion[1, 1] > 20 * confusion[1, 0]
    )


def test_shards_are_balanced_and_contain_every_document(spark, small_lake, texts):
    rows = jobs.balanced_shards(spark, small_lake).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert to_sorted_tuples(row[:3] for row in rows) == to_sorted_tuples(expected)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) < 1.02 * min(shard_sizes)
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, small_lake, texts):
    reference = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    result_df = jobs.sentence_pieces(spark, small_lake).select(
        "doc_id", "token_ids", "round_trip"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (doc_id, reference.encode(text), True) for doc_id, text in texts.items()
    )


def test_page_texts_extracts_article_text(spark, small_lake):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_column_by_id(small_lake, "pages", "html").items()
    }
    assert (
        dict(jobs.page_texts(spark, small_lake).select("page_id", "text").collect())
        == expected
    )


def test_license_mentions_match_brute_force(spark, small_lake, texts):
    result_df = jobs.license_mentions(spark, small_lake).select(
        *test_licenses.BASE_COLUMNS
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        test_licenses.brute_force(*row) for row in texts.items()
    )


def test_repeated_spans_match_brute_force(spark, small_lake, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in test_repeats.brute_force(
            list(texts.items()), 400
        )
    ]
    reported = test_repeats.brute_force(list(texts.items()), 200)
    expected = [
        (*row, n_bytes - len(retained))
        for row, (_, n_bytes, _, retained) in zip(expected, reported)
    ]
    assert to_sorted_tuples(jobs.repeated_spans(spark, small_lake)) == to_sorted_tuples(
        expected
    )


def test_repeat_below_removal_threshold_is_counted(spark, tmp_path):
    passage = random_text(1, 51)
    n_bytes = len(passage.encode())
    assert n_bytes < 400
    rows = [
        f"{random_text(2, 40)}<{passage}>",
        f"[{passage}]{random_text(3, 40)}",
        random_text(4, 200),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    counts_df = jobs.repeated_spans(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated"
    )
    assert to_sorted_tuples(counts_df) == [(0, 0, n_bytes), (1, 0, n_bytes), (2, 0, 0)]


def test_benchmark_leaks_match_ngram_overlap(spark, small_lake, texts):
    def extract_ngrams(text: str) -> set:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(12))))

    item_ngrams = {
        item_id: extract_ngrams(text)
        for item_id, text in read_column_by_id(small_lake, "benchmark", "text").items()
    }
    rows = collect_by_id(jobs.benchmark_leaks(spark, small_lake))
    assert any(row.contaminated for row in rows.values())
    for doc_id, doc_ngrams in zip(texts, map(extract_ngrams, texts.values())):
        assert rows[doc_id].item_ids == [
            item_id for item_id in item_ngrams if item_ngrams[item_id] & doc_ngrams
        ]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
