"""Splits texts into passages and encodes each as a small, language-agnostic feature vector."""

import string

import numpy as np
import pyarrow as pa

from tallyward.llm.arrays import (
    run_start_mask,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

PASSAGE_BYTES = 384

# Character classes. Any other byte (part of a non-ASCII character, or a control code) falls into
# an extra, final class.
_CHAR_CLASSES = (
    " \t\r\v\f",
    "\n",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]{}-/\\_`",
    "#$%&*+<=>@^|~",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_N_WHITESPACE_CLASSES = 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (k for k, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars),
            len(_CHAR_CLASSES),
        )
        for b in range(256)
    ],
    np.uint8,
)
_WORD_LENGTHS = 12

N_FEATURES = _N_CHAR_CLASSES**2 + _WORD_LENGTHS + 3


def passage_counts(text_sizes: np.ndarray) -> np.ndarray:
    """Return the passage count for each text size in bytes; an empty text has one empty passage."""
    return np.maximum(1, -(-text_sizes // PASSAGE_BYTES))


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split evenly into passages. The features are character-class bigram frequencies,
    word-length frequencies, the fraction of n-grams seen earlier in the text, and passage length.
    """
    data, offsets = flatten_to_bytes(texts)
    text_sizes = np.diff(offsets)
    n_passages = passage_counts(text_sizes)
    text_indices = np.repeat(np.arange(len(text_sizes)), n_passages)
    passage_indices = concat_ranges(np.zeros_like(n_passages), n_passages)
    starts = (
        offsets[text_indices]
        + passage_indices * text_sizes[text_indices] // n_passages[text_indices]
    )
    lengths = np.diff(starts, append=len(data))
    byte_to_passage = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)

    def compute_frequencies(
        rows: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            rows * n_bins + values, minlength=len(starts) * n_bins
        ).reshape(-1, n_bins)
        return histogram / np.maximum(1, histogram.sum(axis=1, keepdims=True))

    char_classes = _BYTE_TO_CHAR_CLASS.take(data)
    prev_classes = np.roll(char_classes, 1)
    prev_classes[offsets[:-1][text_sizes > 0]] = 0
    word_starts = np.flatnonzero(
        (char_classes >= _N_WHITESPACE_CLASSES) & (prev_classes < _N_WHITESPACE_CLASSES)
    )
    word_to_passage = byte_to_passage[word_starts]
    remaining_bytes = offsets[text_indices[word_to_passage] + 1] - word_starts
    word_lengths = np.minimum(np.diff(word_starts, append=len(data)), remaining_bytes)
    repeat_masks = _flag_repeated_ngrams(
        data, word_starts, remaining_bytes, text_indices[word_to_passage]
    )
    features = [
        compute_frequencies(
            byte_to_passage,
            prev_classes * _N_CHAR_CLASSES + char_classes,
            _N_CHAR_CLASSES**2,
        ),
        compute_frequencies(
            word_to_passage, np.minimum(word_lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        *(
            compute_frequencies(word_to_passage, is_repeat, 2)[:, 1:]
            for is_repeat in repeat_masks
        ),
        lengths[:, None] / PASSAGE_BYTES,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32), lengths_to_offsets(
        n_passages
    )


def _flag_repeated_ngrams(
    data: np.ndarray,
    word_starts: np.ndarray,
    remaining_bytes: np.ndarray,
    text_indices: np.ndarray,
) -> list[np.ndarray]:
    """Flag 8- and 24-byte n-grams at word starts that also start at an earlier word of the text."""
    padded = np.concatenate([data, np.zeros(24, np.uint8)])
    uint64_windows = np.ndarray(len(padded) - 7, np.uint64, padded, strides=1)
    hashes = splitmix64(text_indices.astype(np.uint64))
    repeat_masks = []
    for width in (8, 16, 24):
        hashes = splitmix64(hashes + uint64_windows[word_starts + width - 8])
        if width != 16:
            valid_indices = np.flatnonzero(remaining_bytes >= width)
            codes = (
                pa.array(hashes[valid_indices]).dictionary_encode().indices.to_numpy()
            )
            repeat_masks.append(np.zeros(len(word_starts), bool))
            repeat_masks[-1][valid_indices] = ~run_start_mask(
                np.maximum.accumulate(codes)
            )
    return repeat_masks
