"""Column expressions for word shingles and circulant MinHash (C-MinHash; Li and Li, 2022).

Classic MinHash needs one permutation per signature coordinate. The circulant form needs only two:
sigma permutes the universe once, and coordinate k is the minimum of pi, circularly shifted by k
positions, over the permuted set. The universe is the 32-bit integers, and both permutations are
computed with invertible arithmetic, so neither needs a lookup table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    splitmix64,
    text_chunk_slices,
)

# Odd multipliers, two for each permutation.
_SIGMA = (np.uint32(0x7FEB352D), np.uint32(0x846CA68B))
_PI = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))

_TEXT_BYTES_PER_CHUNK = 4 << 20
_SHINGLES_IN_CACHE = 32_768


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and LSH banding parameters for candidate generation.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. Such a pair shares no band with probability at most
    ``(1 - (percent / 100) ** band_rows) ** bands``, which is 3e-8 for the defaults.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 64
    band_rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                f"Sizes must be positive and the percentage at most 100: {self}"
            )

    def reached(self, overlap, size, other_size):
        """Check the Jaccard threshold given intersection and set sizes, as numbers or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def sketch(self, text: Column) -> Column:
        """Compute ``n_shingles`` and ``buckets`` (one LSH key per band; empty if no shingles)."""

        @F.arrow_udf("n_shingles long, buckets array<long>")
        def circulant_sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for shingles, offsets in self._shingle_sets(batches):
                sizes = np.diff(offsets)
                signature_length = self.bands * self.band_rows
                keys = _band_keys(
                    compute_signatures(shingles, np.unique(offsets), signature_length),
                    self.bands,
                )
                buckets = pa.ListArray.from_arrays(
                    lengths_to_offsets((sizes > 0) * self.bands), keys
                )
                yield pa.StructArray.from_arrays(
                    [sizes, buckets], ["n_shingles", "buckets"]
                )

        return circulant_sketch(text)

    def shingle_hashes(self, text: Column) -> Column:
        """Return the 64-bit hash of each distinct shingle."""

        @F.arrow_udf("array<long>")
        def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for shingles, offsets in self._shingle_sets(batches):
                yield pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

        return hash_shingles(text)

    def confirmed(self, text: Column, other_text: Column) -> Column:
        """Check whether two texts are near-duplicates by exact Jaccard on their unhashed shingles."""

        @F.arrow_udf("boolean")
        def confirm_jaccard(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            get_shingles = lru_cache(maxsize=4)(
                lambda text: _extract_shingles(text, self.shingle_words)
            )
            set_pairs = (
                (get_shingles(a.as_py()), get_shingles(b.as_py()))
                for a, b in zip(texts, other_texts)
            )
            is_similar = [
                bool(a) and self.reached(len(a & b), len(a), len(b))
                for a, b in set_pairs
            ]
            return pa.array(is_similar, pa.bool_())

        return confirm_jaccard(text.cast("binary"), other_text.cast("binary"))

    def _shingle_sets(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for texts in batches:
            for chunk in text_chunk_slices(texts, _TEXT_BYTES_PER_CHUNK):
                yield _hash_shingles(texts[chunk], self.shingle_words)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, signature_length: int
) -> np.ndarray:
    """Compute one signature row per shingle set delimited by ``offsets``. Sets must be non-empty."""
    signatures = np.empty((signature_length, len(offsets) - 1), np.uint32)
    for chunk in chunk_slices(offsets, _SHINGLES_IN_CACHE):
        chunk_shingles = shingles[offsets[chunk.start] : offsets[chunk.stop]].astype(
            np.uint32
        )
        sigma_values = _permute(chunk_shingles, _SIGMA)
        starts = offsets[chunk] - offsets[chunk.start]
        for shift in range(signature_length):
            pi_values = _permute(sigma_values - np.uint32(shift + 1), _PI)
            signatures[shift, chunk] = np.minimum.reduceat(pi_values, starts)
    return signatures.T


def _permute(
    values: np.ndarray, multipliers: tuple[np.uint32, np.uint32]
) -> np.ndarray:
    """Apply a permutation of the 32-bit integers in place."""
    values *= multipliers[0]
    values ^= values >> 15
    values *= multipliers[1]
    return values


def _band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band's index and coordinates into a bucket key, flattened in signature order."""
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for coordinates in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64(keys + coordinates)
    return keys.ravel().view(np.int64)


def _extract_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, with per-text offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
    n_words = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[words.indices.to_numpy()]
    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[position : position + len(hashes)]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts, n_shingles)
    )
    shingle_sets = [
        text_hashes[run_start_mask(text_hashes)] for text_hashes in sorted_hashes
    ]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingle_set) for shingle_set in shingle_sets]
    )
