"""Loads the pieces, scores and normaliser from a SentencePiece model file."""

import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker. It is replaced with a plain space in both pieces and texts.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()


@dataclass(frozen=True)
class Normaliser:
    """A deterministic transducer that normalises text into the bytes to be tokenized.

    ``units`` is the double-array trie of the model's normalisation rules, whose leaves point into
    the null-terminated ``replacements``; both are empty for a model without such rules.
    """

    units: tuple[int, ...]
    replacements: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    def __call__(self, text: bytes) -> bytes:
        if not text:
            return text
        if self.units:
            text = self._replace(text)
        if self.squeezes_spaces:
            text = re.sub(b"  +", b" ", text).lstrip(b" ")
        text = b" " * self.adds_prefix + text.replace(_SPACE_MARK, b" ")
        return text.rstrip(b" ") if self.squeezes_spaces else text

    def _replace(self, text: bytes) -> bytes:
        """Apply the longest matching normalisation rule at each position."""
        units, output, start = self.units, bytearray(), 0
        while start < len(text):
            state = _child_offset(units[0])
            end = start + 1
            leaf = None
            for position in range(start, len(text)):
                state ^= text[position]
                if not text[position] or units[state] & 0x800000FF != text[position]:
                    break
                has_leaf = units[state] & 0x100
                state ^= _child_offset(units[state])
                if has_leaf:
                    end = position + 1
                    leaf = units[state] & 0x7FFFFFFF
            if leaf is None:
                output.append(text[start])
            else:
                output += self.replacements[leaf : self.replacements.index(0, leaf)]
            start = end
        return bytes(output)


def _child_offset(unit: int) -> int:
    return (unit >> 10) << ((unit & 0x200) >> 6)


@dataclass(frozen=True)
class PieceModel:
    """The bytes and score of each piece, indexed by id; control pieces map to empty bytes."""

    spellings: tuple[bytes, ...]
    scores: tuple[float, ...]
    piece_ids: dict[bytes, int]
    byte_ids: dict[int, int]
    is_bpe: bool
    normaliser: Normaliser


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a BPE or unigram model, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The file is read on the driver, which sends tasks the data they need.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a model file, or set TOKENIZER_DIR to where {DEFAULT_MODEL} is."
        )
    proto = ModelProto.FromString(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )
    piece_types = ModelProto.SentencePiece
    if proto.trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError("Only BPE and unigram models are supported.")
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in proto.pieces
    ):
        raise ValueError("Models with user-defined or unused pieces are not supported.")

    piece_bytes, piece_ids, byte_ids = [], {}, {}
    for piece_id, piece in enumerate(proto.pieces):
        if piece.type == piece_types.NORMAL:
            piece_bytes.append(piece.piece.encode().replace(_SPACE_MARK, b" "))
            piece_ids[piece_bytes[-1]] = piece_id
        elif piece.type == piece_types.BYTE:
            piece_bytes.append(bytes.fromhex(piece.piece[3:-1]))
            byte_ids[piece_bytes[-1][0]] = piece_id
        else:
            is_unknown = piece.type == piece_types.UNKNOWN
            piece_bytes.append(
                proto.trainer_spec.unk_surface.encode() if is_unknown else b""
            )

    spec = proto.normalizer_spec
    charsmap = spec.precompiled_charsmap
    trie_end = 4 + int.from_bytes(charsmap[:4], "little")
    units = tuple(np.frombuffer(charsmap[4:trie_end], "<u4").tolist())
    return PieceModel(
        tuple(piece_bytes),
        tuple(piece.score for piece in proto.pieces),
        piece_ids,
        byte_ids,
        proto.trainer_spec.model_type == TrainerSpec.BPE,
        Normaliser(
            units,
            charsmap[trie_end:],
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ),
    )
