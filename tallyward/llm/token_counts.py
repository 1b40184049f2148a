"""Count WordPiece tokens in linear time without building them (LinMaxMatch; Song et al., 2021).

WordPiece tokenization uses greedy longest-match-first matching. Here each word makes a single pass
through the vocabulary trie. On a mismatch, a failure link leads to the state that greedy matching
would reach after popping the completed pieces. Only the precomputed number of popped pieces is
accumulated.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import lengths_to_offsets, text_chunk_slices
from tallyward.llm.documents import repartition_if_small, sanitize_text
from tallyward.llm.piece_models import PieceModel

# A word is a sequence of letters and digits, or any other single non-whitespace character.
WORD_PATTERN = re.compile(r"[^\W_]+|\S")

_TEXT_BYTES_PER_BATCH = 8 << 20
_WORD_START, _WORD_INSIDE, _DEAD = 0, 1, -1


class WordPieces(NamedTuple):
    """A vocabulary split into word-initial pieces and continuation pieces."""

    initial: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def from_tokens(cls, tokens: Iterable[str], prefix: str = "##") -> "WordPieces":
        """Build a vocabulary from WordPiece tokens, where ``prefix`` marks a continuation piece."""
        tokens = set(tokens) - {""}
        prefixed = {
            token for token in tokens if token.startswith(prefix) and token != prefix
        }
        return cls(
            frozenset(tokens - prefixed),
            frozenset(t.removeprefix(prefix) for t in prefixed),
        )

    @classmethod
    def from_piece_model(cls, model: PieceModel) -> "WordPieces":
        """Convert a SentencePiece model. Space-prefixed and one-character pieces can start words."""
        pieces = {piece.decode() for piece in model.piece_ids if piece.strip()}
        continuing = {piece for piece in pieces if not piece.startswith(" ")}
        initial = {
            piece.lstrip(" ") for piece in pieces if len(piece) == 1 or piece[0] == " "
        }
        return cls(frozenset(initial), frozenset(continuing))


class LongestMatchAutomaton:
    """A vocabulary trie with a failure link and a count of popped pieces for each state."""

    def __init__(self, vocabulary: WordPieces):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_states = set()
        for root, pieces in zip((_WORD_START, _WORD_INSIDE), vocabulary):
            for piece in pieces:
                state = root
                for char in piece:
                    state = self.children[state].setdefault(char, len(self.children))
                    if state == len(self.children):
                        self.children.append({})
                terminal_states.add(state)

        self.links, self.pops = [_DEAD] * len(self.children), [0] * len(self.children)
        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            for char, state in self.children[parent].items():
                queue.append(state)
                if state in terminal_states:
                    self.links[state], self.pops[state] = _WORD_INSIDE, 1
                    continue
                fallback = self.links[parent]
                pops = self.pops[parent]
                while fallback != _DEAD and char not in self.children[fallback]:
                    fallback, pops = self.links[fallback], pops + self.pops[fallback]
                if fallback != _DEAD:
                    self.links[state], self.pops[state] = (
                        self.children[fallback][char],
                        pops,
                    )

    def count(self, word: str) -> int:
        """Count the pieces in a non-empty word; return 0 if greedy matching cannot tokenize it."""
        children = self.children
        links = self.links
        pops = self.pops
        state, total = _WORD_START, 0
        for char in word:
            while char not in children[state]:
                state, total = links[state], total + pops[state]
                if state == _DEAD:
                    return 0
            state = children[state][char]
        while state not in (_WORD_INSIDE, _DEAD):
            state, total = links[state], total + pops[state]
        return 0 if state == _DEAD else total


def count_tokens(docs: DataFrame, vocabulary: WordPieces) -> DataFrame:
    """Add or replace the ``n_words``, ``n_tokens`` and ``n_unknown`` columns of ``docs``.

    A word that cannot be tokenized counts as one unknown token; word length is unlimited. All
    counts are 0 for null or empty text. Returns one row per input row.
    """
    output_columns = ["n_words", "n_tokens", "n_unknown"]

    @F.arrow_udf("n_words long, n_tokens long, n_unknown long")
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = None
        for texts in batches:
            automaton = automaton or LongestMatchAutomaton(vocabulary)
            for rows in text_chunk_slices(texts, _TEXT_BYTES_PER_BATCH):
                yield pa.StructArray.from_arrays(
                    _count_tokens_per_text(texts[rows], automaton), output_columns
                )

    counts = count_batch_tokens(sanitize_text())
    return repartition_if_small(docs).withColumns(
        {name: counts[name] for name in output_columns}
    )


def _count_tokens_per_text(
    texts: pa.Array, automaton: LongestMatchAutomaton
) -> list[np.ndarray]:
    """Count words, tokens and unknown words per text.

    Each distinct whitespace-delimited chunk is processed only once.
    """
    chunks = pc.ascii_split_whitespace(texts)
    encoded = chunks.flatten().dictionary_encode()
    words = [
        WORD_PATTERN.findall(chunk)
        for chunk in encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    piece_counts = np.fromiter(
        (automaton.count(word) for chunk in words for word in chunk), np.int64
    )
    chunk_offsets = lengths_to_offsets([len(chunk) for chunk in words])

    def sum_per_text(per_word: np.ndarray) -> np.ndarray:
        per_chunk = np.diff(lengths_to_offsets(per_word)[chunk_offsets])
        return np.diff(lengths_to_offsets(per_chunk[encoded.indices])[chunks.offsets])

    return [
        sum_per_text(n)
        for n in (
            np.ones_like(piece_counts),
            np.maximum(piece_counts, 1),
            piece_counts == 0,
        )
    ]
