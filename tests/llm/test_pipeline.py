import pytest

import corpus_pipeline
from tallyward.llm.piece_models import load_piece_model
from tallyward.llm.sentence_pieces import decode_pieces
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    random_text,
    to_sorted_tuples,
)

ITEM = random_text(1, 25)
PASSAGE = random_text(2, 51)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    dirty_rows = [
        (10, "buy now " * 50),
        (20, random_text(3, 200)),
        (21, random_text(3, 200)),
        (22, random_text(3, 195)),
        (30, f"{random_text(4, 80)}1{PASSAGE}"),
        (31, f"{PASSAGE}2{random_text(5, 80)}"),
        (40, f"{random_text(6, 80)} {ITEM.title()}"),
    ]
    docs_df = make_edge_case_documents(spark).unionByName(
        make_documents(spark, dirty_rows), allowMissingColumns=True
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    benchmark_df = spark.createDataFrame([(0, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_applies_every_stage_and_preserves_clean_documents(spark, folder):
    encoded_df = corpus_pipeline.run(spark, folder)
    decoded_df = encoded_df.select(
        "doc_id", decode_pieces("token_ids", load_piece_model())
    )
    assert to_sorted_tuples(decoded_df) == to_sorted_tuples(
        [
            (4, LONG_TEXT),
            (None, random_text(901, 100)),
            (6, random_text(902, 100)),
            (7, random_text(903, 100)),
            (8, min(random_text(904, 100), random_text(905, 120))),
            (20, random_text(3, 200)),
            (30, f"{random_text(4, 80)}1"),
            (31, f"2{random_text(5, 80)}"),
        ]
    )


def test_stages_handle_empty_corpus_and_preserve_schema(spark, empty_corpus):
    docs_df = spark.read.parquet(f"{empty_corpus}/documents.parquet")
    results = [
        stage(spark, docs_df, empty_corpus) for _, stage in corpus_pipeline.STAGES
    ]
    assert [result.collect() for result in results] == [[]] * 5
    assert [result.dtypes for result in results[:-1]] == [docs_df.dtypes] * 4
