"""SentencePiece encoding and decoding, with token ids that match the SentencePiece library."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName
from tallyward.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    chunk_slices,
    text_chunk_slices,
)
from tallyward.llm.documents import repartition_if_small, sanitize_text
from tallyward.llm.piece_models import PieceModel
from tallyward.llm.piece_transducer import PieceTransducer

# Larger batches skip more repeated words, but the lattices use 30 to 200 bytes per input byte.
_TEXT_BYTES_PER_BATCH = 1 << 20
_IDS_PER_BATCH = 1 << 20


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``docs``, adding or replacing ``token_ids``, ``n_tokens`` and ``round_trip``.

    The ids cover the whole text, without BOS or EOS tokens. ``round_trip`` is true if they decode
    to the original text, which holds unless the normaliser changed it. Null or empty text has no
    tokens. Returns one row per input row. The model must have byte fallback.
    """
    if len(model.byte_ids) < 256:
        raise ValueError("The model has no byte fallback.")
    if any(b" " in piece.lstrip(b" ") for piece in model.piece_ids):
        raise ValueError("Models whose pieces span several words are not supported.")
    output_columns = ["token_ids", "n_tokens", "round_trip"]

    @F.arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer, decode = None, _Decoder(model)
        for texts in batches:
            transducer = transducer or PieceTransducer(model)
            for rows in text_chunk_slices(texts, _TEXT_BYTES_PER_BATCH):
                ids = transducer.encode(texts[rows])
                columns = (
                    ids,
                    ids.value_lengths().cast("int64"),
                    pc.equal(decode(ids), texts[rows]),
                )
                yield pa.StructArray.from_arrays(columns, output_columns)

    encoded = encode_batches(sanitize_text())
    return repartition_if_small(docs).withColumns(
        {name: encoded[name] for name in output_columns}
    )


def decode_pieces(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode piece ids to text. Decoding an encoded text returns its normalised form.

    A null array decodes to an empty string, and null and control ids are skipped. Invalid UTF-8
    bytes become U+FFFD. An id outside the model's vocabulary raises an error.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _Decoder(model)
        for id_lists in batches:
            for rows in chunk_slices(_list_offsets(id_lists), _IDS_PER_BATCH):
                yield decode(id_lists[rows])

    return decode_batches(ids)


class _Decoder:
    """Decodes ids to text by inverting the transducer, which has one path per id sequence."""

    def __init__(self, model: PieceModel):
        self._spellings = pa.array(model.spellings, pa.large_binary())
        self._prefix = b" " * model.normaliser.adds_prefix

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(
            self._spellings.take(id_lists.flatten()).fill_null(b"")
        )
        text_bytes = np.split(data, offsets[_list_offsets(id_lists)[1:-1]])
        texts = (text.tobytes().removeprefix(self._prefix) for text in text_bytes)
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
