import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyward.llm.piece_models import DEFAULT_MODEL, load_piece_model
from tallyward.llm.piece_transducer import PieceTransducer
from tallyward.llm.sentence_pieces import decode_pieces, encode_documents
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_documents, to_sorted_tuples

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\0",
    "\N{NO-BREAK SPACE}",
    "e\N{COMBINING ACUTE ACCENT}",
]
FRAGMENTS += "▁ the ing a == - é 梦 𝄞 1 <s> inter nation al ﬁ Ａ Привет".split()
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1)


@pytest.fixture(scope="module")
def model_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


def load_encoders(path: str) -> tuple[PieceTransducer, SentencePieceProcessor]:
    return PieceTransducer(load_piece_model(path)), SentencePieceProcessor(
        model_file=path
    )


@pytest.fixture(scope="module")
def bpe(model_path):
    return load_encoders(model_path)


@pytest.fixture(scope="module")
def unigram(model_path, tmp_path_factory):
    """Return unigram encoders using the BPE vocabulary, synthetic scores and NFKC normalization."""
    proto = ModelProto.FromString(Path(model_path).read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -5 - (piece_id * 7919 % 32003) / 4096
    serialized_normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    charsmap = ModelProto.FromString(
        serialized_normalizer
    ).normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.precompiled_charsmap = charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return load_encoders(str(path))


@settings(deadline=None, max_examples=300)
@given(TEXT_LIST_STRATEGY)
def test_bpe_ids_match_sentencepiece(bpe, texts):
    transducer, reference = bpe
    assert transducer.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_encoding_matches_sentencepiece_for_all_pieces_and_long_runs(bpe):
    transducer, reference = bpe
    pieces = [piece.decode() for piece in transducer.model.piece_ids]
    texts = pieces + [a + b for a, b in zip(pieces, pieces[7:])]
    texts += [char * n for char in " a=" for n in (*range(40), 3000)]
    assert transducer.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@settings(deadline=None, max_examples=200)
@given(TEXT_LIST_STRATEGY)
def test_unigram_segmentation_scores_match_sentencepiece(unigram, texts):
    transducer, reference = unigram
    for actual_ids, expected_ids in zip(
        transducer.encode(pa.array(texts)).to_pylist(), reference.encode(texts)
    ):
        assert "".join(reference.id_to_piece(actual_ids)) == "".join(
            reference.id_to_piece(expected_ids)
        )
        assert sum(map(reference.get_score, actual_ids)) == pytest.approx(
            sum(map(reference.get_score, expected_ids))
        )


def test_edge_case_rows_round_trip(spark, bpe):
    model, reference = bpe[0].model, bpe[1]
    encoded_df = encode_documents(make_edge_case_documents(spark), model)
    result_df = encoded_df.select(
        "doc_id", "token_ids", "n_tokens", decode_pieces("token_ids", model)
    )
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = [
        (doc_id, reference.encode(text), len(reference.encode(text)), text)
        for doc_id, text in texts
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_decoding_handles_nulls_control_ids_and_invalid_utf8(spark, bpe):
    model, reference = bpe[0].model, bpe[1]
    token_id_lists = [
        None,
        [],
        [1, *reference.encode("Hi there"), None, 2],
        [model.byte_ids[0xC3]],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(token_id_lists), "n long, ids array<int>"
    )
    decoded_df = encoded_df.select("n", decode_pieces(F.col("ids"), model))
    assert to_sorted_tuples(decoded_df) == [(0, ""), (1, ""), (2, "Hi there"), (3, "�")]
