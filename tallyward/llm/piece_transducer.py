"""SentencePiece encoding as the shortest path through a weighted finite-state transducer.

The normaliser feeds a trie that consumes bytes and emits pieces, with byte-fallback arcs for
out-of-vocabulary characters. Composing it with a text gives a lattice of all segmentations, and
the encoding is the shortest path in the tropical (min, +) semiring.

In a unigram model, an arc's weight is its piece's negative log probability. BPE scores are merge
priorities and cannot be meaningfully summed. The BPE encoding is the unique segmentation in which
every adjacent pair would also stay unmerged if encoded alone (Berglund and van der Merwe, 2023), so
the lattice is further composed with a lazily built acceptor of such pairs.
"""

import math

import numpy as np
import pyarrow as pa

from tallyward.llm.arrays import (
    run_start_mask,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
)
from tallyward.llm.piece_models import PieceModel

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# Size of the acceptor's direct-mapped cache of piece pairs (a prime).
_PAIR_SLOTS = 2_097_143

# Sentinels preceding the first piece. The byte never occurs in UTF-8, so nothing merges with it.
_NO_PIECE, _NO_TEXT = -1, b"\xff"


class PieceTransducer:
    """A SentencePiece model compiled for one task; uses about 1.5 kB of memory per piece."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.weights = (
            np.ones(len(model.scores)) if model.is_bpe else -np.array(model.scores)
        )
        self.byte_ids = np.array(
            [model.byte_ids[byte] for byte in range(256)], np.int32
        )
        if not model.is_bpe:
            unknown_weight = (
                self.weights[list(model.piece_ids.values())].max() + _UNKNOWN_PENALTY
            )
            self.weights[self.byte_ids] = unknown_weight * _is_char_start(
                np.arange(256)
            )

        # 0 is the dead state and 1 the start state. Leaves come last and have no transition row.
        states = {None: 0}
        for piece in model.piece_ids:
            for prefix_length in range(len(piece)):
                states.setdefault(piece[:prefix_length], len(states))
        self.transitions = np.zeros((len(states), 256), np.int32)
        for piece in model.piece_ids:
            states.setdefault(piece, len(states))
        for prefix, state in states.items():
            if prefix:
                self.transitions[states[prefix[:-1]], prefix[-1]] = state
        self.outputs = np.array(
            [model.piece_ids.get(prefix, -1) for prefix in states], np.int32
        )

        self._histories = {_NO_PIECE: [(_NO_TEXT, _NO_TEXT, -math.inf)]}
        self._pairs = np.zeros(_PAIR_SLOTS, np.int64)
        self._is_accepted = np.zeros(_PAIR_SLOTS, bool)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts as piece ids. No piece spans words, so each distinct word is encoded once."""
        normalised = pa.array(
            map(self.model.normaliser, texts.cast(pa.binary()).to_pylist())
        )
        data, offsets = flatten_to_bytes(normalised)
        is_word_boundary = np.append(run_start_mask(data) & (data == ord(" ")), True)
        is_word_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_word_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._shortest_paths(*flatten_to_bytes(words.dictionary)).take(
            words.indices
        )
        text_offsets = encoded.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(text_offsets, encoded.values)

    def _compose(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return each lattice arc's start, end and piece id for the words delimited by ``offsets``."""
        word_continues = np.ones(len(data) + 1, bool)
        word_continues[offsets] = False
        is_char_start = np.append(_is_char_start(data), True)
        is_in_vocab = np.zeros(len(data), bool)
        starts = ends = np.flatnonzero(is_char_start[:-1]).astype(np.int32)
        char_positions = np.cumsum(is_char_start, dtype=np.int32)
        states = np.ones_like(starts)
        arcs = []
        while len(starts):
            states = self.transitions.take(states << 8 | data[ends])
            ends = ends + 1
            pieces = self.outputs[states]
            matched = np.flatnonzero(pieces >= 0)
            arcs.append((starts[matched], ends[matched], pieces[matched]))
            arc_starts, arc_ends, _ = arcs[-1]
            is_in_vocab[
                arc_starts[char_positions[arc_ends] == char_positions[arc_starts] + 1]
            ] = True
            active = np.flatnonzero(
                (states > 0) & (states < len(self.transitions)) & word_continues[ends]
            )
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        fallback_starts = np.flatnonzero(
            ~is_in_vocab[is_char_start[:-1]][char_positions[:-1] - 1]
        ).astype(np.int32)
        arcs.append(
            (fallback_starts, fallback_starts + 1, self.byte_ids[data[fallback_starts]])
        )
        return [np.concatenate(column) for column in zip(*arcs)]

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the piece ids on the shortest path through each word's lattice.

        Every path passes through the cut points (positions that no arc spans), so the segments
        between them are solved together, advancing one byte per vectorized step.
        """
        starts, ends, pieces = self._compose(data, offsets)
        positions = np.arange(len(data) + 1, dtype=np.int32)
        max_ends = positions.copy()
        np.maximum.at(max_ends, starts + 1, ends)
        is_cut_point = np.maximum.accumulate(max_ends) == positions
        depths = ends - np.maximum.accumulate(positions * is_cut_point)[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )

        costs = np.full(len(positions), math.inf)
        backpointers = np.zeros_like(positions)
        last_pieces = np.zeros_like(positions)
        for arcs in np.split(order, lengths_to_offsets(np.bincount(depths))[2:-1]):
            start = starts[arcs]
            end = ends[arcs]
            piece = pieces[arcs]
            is_first = is_cut_point[start]
            path_costs = self.weights[piece] + np.where(is_first, 0, costs[start])
            if self.model.is_bpe:
                path_costs += self._junctions(
                    np.where(is_first, _NO_PIECE, last_pieces[start]), piece
                )
            np.minimum.at(costs, end, path_costs)
            best = np.flatnonzero(path_costs == costs[end])
            backpointers[end[best]], last_pieces[end[best]] = start[best], piece[best]

        on_path = np.zeros(len(positions), bool)
        frontier = np.flatnonzero(is_cut_point)[1:]
        while len(frontier):
            on_path[frontier] = True
            frontier = backpointers[frontier][~is_cut_point[backpointers[frontier]]]
        return pa.ListArray.from_arrays(
            np.cumsum(on_path)[offsets], last_pieces[on_path]
        )

    def _junctions(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the acceptor's weights: 0 for pairs that BPE leaves unmerged, otherwise infinity.

        Only one path to each position is accepted, so its last piece serves as the acceptor state.
        """
        pair_keys = (
            (left_ids.astype(np.int64) - _NO_PIECE) * len(self.weights) + right_ids + 1
        )
        slots = pair_keys % _PAIR_SLOTS
        is_accepted = self._is_accepted[slots]
        cache_misses = np.flatnonzero(self._pairs[slots] != pair_keys)
        new_keys, first_indices, inverse = np.unique(
            pair_keys[cache_misses], return_index=True, return_inverse=True
        )
        first_indices = cache_misses[first_indices]
        results = map(
            self._stay_apart,
            left_ids[first_indices].tolist(),
            right_ids[first_indices].tolist(),
        )
        is_accepted[cache_misses] = np.fromiter(results, bool)[inverse]
        self._pairs[slots[first_indices]], self._is_accepted[slots[first_indices]] = (
            new_keys,
            is_accepted[first_indices],
        )
        return np.where(is_accepted, 0, math.inf)

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges by priority and check that no cross-boundary merge comes first.

        The pair is also rejected if BPE merges never produce the right-hand piece.
        """
        left_merges = iter(self._merges(left_id))
        right_merges = iter(self._merges(right_id))
        (_, tail, left_priority), (head, _, right_priority) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_priority = self._priority(tail + head)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return head == self.model.spellings[right_id]
            if left_priority >= right_priority:
                _, tail, left_priority = next(left_merges)
            else:
                head, _, right_priority = next(right_merges)

    def _merges(self, piece_id: int) -> list[tuple[bytes, bytes, float]]:
        """Return (first symbol, last symbol, next merge priority) at each BPE step for a piece."""
        if piece_id in self._histories:
            return self._histories[piece_id]
        chars = self.model.spellings[piece_id].decode(errors="surrogateescape")
        symbols = [char.encode(errors="surrogateescape") for char in chars]
        history = []
        while True:
            priorities = [self._priority(a + b) for a, b in zip(symbols, symbols[1:])]
            history.append(
                (symbols[0], symbols[-1], max(priorities, default=-math.inf))
            )
            if history[-1][2] == -math.inf:
                return self._histories.setdefault(piece_id, history)
            merge_index = priorities.index(history[-1][2])
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]

    def _priority(self, piece_bytes: bytes) -> float:
        piece_id = self.model.piece_ids.get(piece_bytes)
        return -math.inf if piece_id is None else self.model.scores[piece_id]


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
