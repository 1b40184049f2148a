"""Run-length Burrows-Wheeler index over a set of texts (r-index; Gagie, Navarro and Prezza, 2020).

The suffix array is only needed during construction. The index stores a few integers per run of
equal symbols in the transform (BWT), so more repetitive texts produce a smaller index.
"""

import numpy as np

from tallyward.llm.arrays import run_start_mask, lengths_to_offsets


class RunLengthIndex:
    """Index of the texts delimited by ``offsets``; ``copies`` holds each text's occurrence count.

    Each text gets a unique terminator, so matches never cross text boundaries.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        self.offsets, self.copies = offsets, copies
        n_texts = len(offsets) - 1
        symbol_type = np.min_scalar_type(n_texts + 256)
        symbols = np.insert(
            data.astype(symbol_type) + n_texts, offsets[1:], np.arange(n_texts)
        )
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]

        self.first_rows = np.flatnonzero(run_start_mask(bwt))
        self.last_rows = np.append(self.first_rows[1:], len(symbols)) - 1
        runs_by_symbol = np.argsort(bwt[self.first_rows], kind="stable")

        # The LF mapping (one step back in the text) shifts all rows of a run by the same offset.
        run_lengths = self.last_rows - self.first_rows + 1
        self.moves = -self.first_rows
        self.moves[runs_by_symbol] += lengths_to_offsets(run_lengths[runs_by_symbol])[
            :-1
        ]

        # After the LF mapping, the boundary samples of consecutive runs are adjacent.
        upper = runs_by_symbol[:-1]
        lower = runs_by_symbol[1:]
        last_samples = suffixes[self.last_rows]
        first_samples = suffixes[self.first_rows]
        lcp = _common_prefix_lengths(
            symbols, last_samples[upper] - 1, first_samples[lower] - 1
        )
        self.match_above, self.match_below = np.zeros((2, len(run_lengths)), np.int32)
        self.match_above[lower] = self.match_below[upper] = lcp

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte.

        All texts are traversed backwards through the BWT in lockstep. A suffix's longest match is
        with the row above or below it. Within a run both matches grow by one symbol, and at a run
        boundary they reset to the sampled values. A duplicated text matches through to its end.
        """
        lengths = np.diff(self.offsets)
        rows = np.argsort(-lengths, kind="stable")
        ends = self.offsets[1:][rows]
        has_duplicate = self.copies[rows] > 1
        above = below = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(self.offsets[-1], np.int32)
        active_counts = len(rows) - np.cumsum(np.bincount(lengths))[:-1]
        for step, n in enumerate(active_counts, 1):
            rows = rows[:n]
            runs = np.searchsorted(self.last_rows, rows)
            above = np.where(
                rows == self.first_rows[runs], self.match_above[runs], above[:n] + 1
            )
            below = np.where(
                rows == self.last_rows[runs], self.match_below[runs], below[:n] + 1
            )
            match_lengths[ends[:n] - step] = np.where(
                has_duplicate[:n], step, np.maximum(above, below)
            )
            rows = rows + self.moves[runs]
        return match_lengths

    def long_matches(self, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of every maximal match of at least ``min_bytes``."""
        match_lengths = self.matching_statistics()
        starts = np.flatnonzero(match_lengths >= min_bytes)
        starts = starts[run_start_mask(starts + match_lengths[starts])]
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        relative_starts = starts - self.offsets[text_indices]
        return text_indices, relative_starts, relative_starts + match_lengths[starts]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    Each pass sorts only the suffixes that are still tied, using as many ranks as fit in an int64.
    """
    size = len(symbols)
    suffixes, tied = np.arange(size), np.arange(size)
    ranks, depth = symbols.astype(np.int32), 1
    bits = max(1, int(symbols.max()).bit_length())
    while len(tied):
        unsorted = suffixes[tied]
        keys = np.zeros(len(tied), np.int64)
        for part in range(63 // bits):
            keys <<= bits
            keys |= ranks[min(part * depth, size - 1) :].take(unsorted, mode="clip")
        order = np.argsort(keys, kind="stable")
        suffixes[tied] = ordered = unsorted[order]
        is_first = run_start_mask(keys[order])
        ranks[ordered] = np.maximum.accumulate(tied * is_first)
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        depth = depth * (63 // bits)
        bits = size.bit_length()
    return suffixes


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct positions."""
    lengths = np.zeros(len(left), np.int32)
    pairs = np.arange(len(left))
    depth = 0
    while len(pairs):
        matching = np.flatnonzero(symbols[depth:][left] == symbols[depth:][right])
        pairs = pairs[matching]
        left = left[matching]
        right = right[matching]
        depth += 1
        lengths[pairs] = depth
    return lengths
