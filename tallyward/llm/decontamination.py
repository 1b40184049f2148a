"""Detect benchmark contamination in a corpus using approximate matching with a q-gram filter.

A passage of m characters that matches with at most k edits shares at least ``m + 1 - q * (k + 1)``
of its q-grams with the text, on at most k + 1 adjacent diagonals (the q-gram lemma; the filter
follows Rasmussen, Stoye and Myers, 2006). Shared q-grams are counted in a sliding window along
each diagonal band. Hits that reach the threshold seed an alignment, which is extended in both
directions. The filter has no false negatives, regardless of where a match starts in the item.

The search never shuffles the corpus. Instead, the benchmark is broadcast in blocks of bounded size.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.functions.columns import union_all
from tallyward.llm.arrays import lengths_to_offsets, concat_ranges, text_chunk_slices
from tallyward.llm.documents import (
    document_key,
    repartition_if_small,
    sanitize_text,
    exclude_documents,
)
from tallyward.sources.tables import create_empty_df
from tallyward.sources.workspace import Store, materialize, scratch_tables

_TEXT_BYTES_PER_CHUNK = 1 << 18
_CHARS_PER_CHUNK = 1 << 19
_HITS_PER_CHUNK = 1 << 21
_SEEDS_PER_CHUNK = 1 << 12
_SEGMENT_STRIDE = 1 << 12
_SPACE = ord(" ")

Segment = tuple[int | None, str]


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching thresholds and block size for contamination detection.

    Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space.
    A passage is any substring of an item that is ``quote_chars`` to ``passage_chars`` long. An item
    matches if a passage occurs with at most ``edit_percent`` edits per hundred characters, capped
    so that at least one q-gram stays intact. A shorter item is treated as a single passage. Items
    under ``min_chars`` are ignored because they could match by chance.

    Items are broadcast in blocks of about ``block_passages * passage_chars`` characters. Each
    block requires one scan of the corpus.
    """

    passage_chars: int = 100
    edit_percent: int = 8
    gram_chars: int = 10
    min_chars: int = 30
    block_passages: int = 20_000
    quote_chars: int = 66

    def __post_init__(self):
        if not 0 < self.gram_chars <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "Sizes must rise from gram_chars to min_chars to passage_chars."
            )
        if self.quote_chars < self.min_chars:
            raise ValueError("quote_chars must not be under min_chars.")
        max_edits = self.passage_chars * self.edit_percent // 100
        if not 0 <= max_edits < self.passage_chars // self.gram_chars:
            raise ValueError(
                "So many edits could spoil every q-gram; lower gram_chars."
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(
            lengths * self.edit_percent // 100, lengths // self.gram_chars - 1
        )

    def shortest_passage(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum passage length for each item length."""
        return np.minimum(lengths, min(self.quote_chars, self.passage_chars))

    def least_shared(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of intact q-grams in a match, for each item length."""
        sizes = np.arange(self.passage_chars + 1)
        min_shared = sizes + 1 - self.gram_chars * (self.edit_budget(sizes) + 1)
        min_shared[self.quote_chars :] = np.minimum.accumulate(
            min_shared[self.quote_chars :]
        )
        return min_shared[np.minimum(lengths, self.passage_chars)]

    def pieces(self, items: Iterable[tuple[int | None, str]]) -> Iterator[Segment]:
        """Yield normalised segments with their item ids, overlapped so that no passage is lost."""
        overlap = self.passage_chars - 1
        for item_id, text in items:
            text = _folded([text], 0)[0].tobytes().decode("utf-32-le").rstrip()
            if len(text) >= self.min_chars:
                for start in range(0, max(1, len(text) - overlap), _SEGMENT_STRIDE):
                    yield item_id, text[start : start + _SEGMENT_STRIDE + overlap]


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Flag documents that contain benchmark passages.

    Returns ``doc_id``, ``contaminated``, ``item_ids``, ``edit_distance`` and ``kept`` for each row.
    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. ``item_ids`` is the sorted
    list of matched items. ``edit_distance`` is that of the best match, or null if there is none.

    Null and empty texts never match, on either side. Null and duplicate ids are preserved, and a
    duplicate item is listed once. An empty benchmark leaves every document uncontaminated, and an
    empty corpus produces an empty result.
    """
    matches_df = (
        _find_benchmark_matches(docs, benchmark, search)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("item_id")))["item_id"].alias(
                "item_ids"
            ),
            F.min("edits").alias("edit_distance"),
        )
    )
    return (
        docs.select(document_key().alias("key"))
        .join(matches_df, "key", "left")
        .selectExpr(
            "key.doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "edit_distance",
            "item_ids IS NULL AS kept",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows flagged by ``detect_contamination``, preserving all others including duplicates."""
    return exclude_documents(docs, _find_benchmark_matches(docs, benchmark, search))


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """Return ``key``, ``item_id`` and ``edits`` for each benchmark match."""
    spark = docs.sparkSession
    texts_df = repartition_if_small(docs).select(
        document_key().alias("key"), sanitize_text().alias("text")
    )
    schema = (
        StructType([texts_df.schema["key"]]).add("item_id", "long").add("edits", "long")
    )
    match_dfs = []
    with scratch_tables(spark) as store:
        for segments in _iter_benchmark_blocks(benchmark, search, store):
            block = spark.sparkContext.broadcast(segments)
            scan = partial(_scan, block=block, search=search)
            match_dfs.append(materialize(texts_df.mapInArrow(scan, schema)))
            block.destroy()
    return union_all(match_dfs) if match_dfs else create_empty_df(spark, schema)


def _iter_benchmark_blocks(
    benchmark: DataFrame, search: ContaminationConfig, store: Store
) -> Iterator[pa.Table]:
    """Segment items on the executors and collect ``item_id`` and ``text`` one block at a time.

    Segments are assigned to blocks by their global start offset, so a block exceeds its target
    size by less than one segment.
    """
    items_df = repartition_if_small(benchmark).select(
        F.col("item_id").cast("long"), sanitize_text()
    )
    split_df = items_df.mapInArrow(
        partial(_split_into_segments, search=search),
        "item_id long, text string, start long",
    )
    segments_df = store(split_df.withColumn("part", F.spark_partition_id()))
    partition_stats = (
        segments_df.groupBy("part").agg(F.sum(F.length("text")).alias("size")).toArrow()
    )
    if not len(partition_stats):
        return
    offsets = lengths_to_offsets(partition_stats["size"].to_numpy())
    partition_stats = benchmark.sparkSession.createDataFrame(
        partition_stats.append_column("base", [offsets[:-1]])
    )
    block_chars = search.block_passages * search.passage_chars
    blocks_df = store(
        segments_df.join(F.broadcast(partition_stats), "part").selectExpr(
            "item_id", "text", f"(base + start) DIV {block_chars} AS block"
        )
    )
    for block_id in range(int(offsets[-1] - 1) // block_chars + 1):
        if len(
            block := blocks_df.filter(F.col("block") == block_id)
            .drop("block")
            .toArrow()
        ):
            yield block


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], search: ContaminationConfig
) -> Iterator[pa.RecordBatch]:
    """Split items into segments, each with its character offset within the partition."""
    total_chars = 0
    for batch in batches:
        if segments := list(
            search.pieces(zip(batch[0].to_pylist(), batch[1].to_pylist()))
        ):
            item_ids, texts = zip(*segments)
            starts = total_chars + lengths_to_offsets([len(text) for text in texts])
            total_chars = starts[-1]
            columns = [
                pa.array(item_ids, pa.int64()),
                pa.array(texts),
                pa.array(starts[:-1]),
            ]
            yield pa.record_batch(columns, ["item_id", "text", "start"])


def _scan(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast[pa.Table],
    search: ContaminationConfig,
) -> Iterator[pa.RecordBatch]:
    index = _QGramIndex(block.value["text"].to_pylist(), search)
    item_ids = block.value["item_id"].combine_chunks()
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], _TEXT_BYTES_PER_CHUNK):
            chars, ends = _folded(batch["text"][chunk].to_pylist(), index.reach)
            for segment_ids, positions, edits in index.matches(chars):
                row_indices = chunk.start + np.searchsorted(ends, positions, "right")
                matches = pa.table(
                    {
                        "row": row_indices,
                        "item": item_ids.take(segment_ids),
                        "edits": edits,
                    }
                )
                best = matches.group_by(["row", "item"]).aggregate([("edits", "min")])
                columns = [
                    batch["key"].take(best["row"]),
                    best["item"],
                    best["edits_min"],
                ]
                yield from pa.table(columns, ["key", "item_id", "edits"]).to_batches()


def _folded(texts: Sequence[str], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Normalise and concatenate texts, with ``gap`` zeros of padding around each.

    Returns the code points and the end offset of each text.
    """
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    char_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(char_map):
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalnum() else _SPACE
        )
    code_points = char_map.take(code_points)
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()

    padding = np.zeros(gap, np.uint32)
    bounds = lengths_to_offsets([len(text) + 1 for text in texts]).tolist()
    normalised = [
        code_points[a : b - 1][keep_mask[a : b - 1]] for a, b in zip(bounds, bounds[1:])
    ]
    joined = np.concatenate(
        [padding, *(part for text in normalised for part in (text, padding))]
    )
    return joined, np.cumsum([gap + len(text) for text in normalised])


class _QGramIndex:
    """Inverted q-gram index over a block of segments. Hash collisions can only add candidates."""

    def __init__(self, segments: Sequence[str], search: ContaminationConfig):
        self.search = search
        self.q = search.gram_chars
        lengths = np.array([len(text) for text in segments])
        self.shortest = search.shortest_passage(lengths)
        self.least_shared = search.least_shared(lengths)
        self.most_edits = int(search.edit_budget(search.passage_chars))
        # An alignment within the edit budget spans at most two diagonal bands, so hits are counted
        # over pairs of adjacent bands.
        self.strip_bits = self.most_edits.bit_length()
        self.reach = search.passage_chars + self.most_edits

        self.chars = np.frombuffer(
            "\0".join(["", *segments, ""]).encode("utf-32-le"), np.uint32
        )
        n_grams = lengths - self.q + 1
        segment_ids = np.repeat(np.arange(len(segments)), n_grams)
        offsets = concat_ranges(lengths_to_offsets(lengths + 1)[:-1] + 1, n_grams)
        self.slot_bits = min(24, len(segment_ids).bit_length() + 4)
        slots = self._slots(self.chars)[offsets]
        order = np.argsort(slots)
        self.owners = segment_ids[order]
        self.offsets = offsets[order]
        self.bounds = np.zeros((1 << self.slot_bits) + 1, np.int32)
        np.add.at(self.bounds, slots + 1, 1)
        self.is_used = self.bounds[1:] > 0
        np.cumsum(self.bounds, out=self.bounds)

    def matches(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield segment ids, positions and edit distances of matches. ``chars`` must be padded."""
        for all_gram_ids, all_positions in self._seeds(chars, 0, len(chars)):
            for start in range(0, len(all_positions), _SEEDS_PER_CHUNK):
                gram_ids = all_gram_ids[start : start + _SEEDS_PER_CHUNK]
                positions = all_positions[start : start + _SEEDS_PER_CHUNK]
                edits = self._align(chars, gram_ids, positions)
                if (is_match := edits <= self.most_edits).any():
                    yield self.owners[gram_ids[is_match]], positions[is_match], edits[
                        is_match
                    ]

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(chars) - self.q + 1, np.uint32)
        for offset in range(self.q):
            hashes += chars[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self.slot_bits)

    def _seeds(
        self, chars: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the q-gram ids and text positions of candidate alignment seeds.

        A range that is too long or has too many hits is split recursively into overlapping halves.
        """
        is_short = stop - start <= 4 * self.reach
        if is_short or stop - start <= _CHARS_PER_CHUNK:
            slots = self._slots(chars[start:stop])
            positions = np.flatnonzero(self.is_used.take(slots))
            positions = positions[chars[start:][positions] > 0]
            slot_starts = self.bounds[slots[positions]]
            counts = self.bounds[slots[positions] + 1] - slot_starts
            if is_short or counts.sum() <= _HITS_PER_CHUNK:
                yield self._vote(
                    chars,
                    concat_ranges(slot_starts, counts),
                    np.repeat(start + positions, counts),
                )
                return
        middle = (start + stop) // 2
        yield from self._seeds(chars, start, middle + self.reach)
        yield from self._seeds(chars, middle, stop)

    def _vote(
        self, chars: np.ndarray, gram_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select hits that start both an exact-match run and a window meeting the q-gram threshold.

        All hits in a run produce the same alignment, and sliding a window back along the run gains
        a q-gram for each one it may lose, so only the first hit needs to be checked.
        """
        offsets = self.offsets[gram_ids]
        keys = ((positions - offsets) >> self.strip_bits << 32) + offsets
        prev_chars = self.chars[offsets - 1]
        order = np.argsort(keys)
        seeds = order[((prev_chars == 0) | (prev_chars != chars[positions - 1]))[order]]
        starts = keys[seeds] + (np.array([[-1], [0], [1]]) << 32)
        keys = keys[order]
        ends = starts + self.search.passage_chars - self.q + 1
        hits_below, hits_in_band, hits_above = np.searchsorted(
            keys, ends
        ) - np.searchsorted(keys, starts)
        n_shared = hits_in_band + np.maximum(hits_below, hits_above)
        seeds = seeds[n_shared >= self.least_shared[self.owners[gram_ids[seeds]]]]
        return gram_ids[seeds], positions[seeds]

    def _align(
        self, chars: np.ndarray, gram_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the edit distance of each seed's best match, or ``most_edits + 1`` if none."""
        offsets = self.offsets[gram_ids]
        min_lengths = self.shortest[self.owners[gram_ids]]
        backward = self._extend(chars, offsets - 1, positions - 1, -1)
        forward = self._extend(chars, offsets, positions, 1)
        min_edits = np.full(len(gram_ids), self.most_edits + 1)
        for edits in range(self.most_edits, -1, -1):
            lengths = (backward[:, : edits + 1] + forward[:, edits::-1]).max(axis=1)
            min_edits[
                (lengths >= min_lengths) & (self.search.edit_budget(lengths) >= edits)
            ] = edits
        return min_edits

    def _extend(
        self, chars: np.ndarray, offsets: np.ndarray, positions: np.ndarray, step: int
    ) -> np.ndarray:
        """Extend seeds in one direction and return the aligned segment length per edit budget."""
        max_edits = self.most_edits
        shifts = np.arange(-max_edits, max_edits + 1, dtype=np.int32)[:, None]
        costs = np.where(shifts < 0, max_edits + 1, shifts).repeat(
            len(positions), axis=1
        )
        aligned_counts = np.zeros((len(positions), max_edits + 1), np.int64)
        active = np.arange(len(positions))
        for row in range(self.search.passage_chars):
            segment_chars = self.chars[offsets[active] + step * row]
            next_costs = costs + (
                chars[positions[active] + step * (row + shifts)] != segment_chars
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - shifts) + shifts
            edits = costs.min(axis=0)
            can_extend = (edits <= max_edits) & (segment_chars > 0)
            active = active[can_extend]
            costs = costs[:, can_extend]
            if not len(active):
                break
            aligned_counts[active, edits[can_extend]] += 1
        return aligned_counts.cumsum(axis=1)
