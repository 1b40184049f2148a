"""Exact substring deduplication using run-length indexes.

A corpus is too large to index in one task, so it is split into excerpts and partitioned so that
identical substrings land in the same small index. The *anchor* (minimizer) of a sliding window of
``min_bytes`` is the minimum hash of its shorter substrings; an *excerpt* is a range of text whose
windows all share an anchor. Identical windows have identical anchors, so indexing each anchor's
excerpts together finds every repeat. A non-periodic excerpt with a unique anchor cannot contain a
repeat and is never fetched.

Identical excerpts are counted and indexed only once. A skewed anchor with too many distinct
excerpts for one index, such as at the boundary of a passage quoted by a third of the corpus, is
split recursively using longer anchors. The maximum anchor length is the full window.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.functions.columns import evaluate_once, union_all
from tallyward.llm.arrays import (
    run_start_mask,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from tallyward.llm.documents import document_key, repartition_if_small
from tallyward.llm.run_length_index import RunLengthIndex
from tallyward.sources.workspace import Store, materialize, scratch_tables

MIN_BYTES = 400

# Maximum text indexed per anchor. Building an index takes about 80 bytes of memory per input byte.
MAX_ANCHOR_BYTES = 1 << 20

# Long enough that unrelated texts do not share an anchor, short enough to limit the excerpt count.
_ANCHOR_BYTES = 100
# Factor by which each split reduces the number of candidate anchor substrings per window.
_SPLIT = 18

_BYTES_PER_INDEX = 1 << 18
_HASH_CHUNK_BYTES = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
    summarize: Callable[[Column], Column] = lambda data: data,
    report_bytes: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes`` substring that also occurs
    at another position in any document. All occurrences are removed, including the first. Spans are
    maximal and sorted, with a zero-based ``start`` and an exclusive ``end``. Use ``summarize`` to
    reduce the kept bytes, for example to a digest, before the unmodified texts are shuffled.

    Setting ``report_bytes`` (at most ``min_bytes``) adds a ``repeats`` column with all spans
    covered by repeated substrings of that length. It does not affect what is removed.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Each row is a
    separate document even if its ID is null or duplicated, so duplicate rows count as repeats of
    each other. Empty input produces an empty result.
    """
    remaining_bytes = F.array_join("pieces", "").cast("binary")
    columns = [
        "key.doc_id",
        "n_bytes",
        "ifnull(spans, array()) spans",
        "ifnull(rest, whole) kept",
    ]
    if report_bytes is None:
        edits = _compute_edits(_prepare_texts(docs), min_bytes, max_anchor_bytes)
    else:
        edits = _compute_repeats_and_edits(
            _prepare_texts(docs), report_bytes, min_bytes, max_anchor_bytes
        )
        columns.append("ifnull(repeats, array()) repeats")
    edits = edits.withColumn(
        "rest", F.when(F.isnotnull("pieces"), summarize(remaining_bytes))
    )
    original_docs = docs.select(
        document_key().alias("key"),
        F.length(_text_as_bytes()).cast("long").alias("n_bytes"),
        summarize(_text_as_bytes()).alias("whole"),
    )
    return original_docs.join(edits, "key", "left").selectExpr(*columns)


def cut_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Deduplicate the text of ``docs`` as in ``remove_repeats``, updating ``n_chars`` if present.

    Characters split by a span boundary are removed, and documents reduced to whitespace are
    dropped. Documents without repeats, including those with null or empty text, are unchanged.
    """
    segments = F.transform(
        "pieces",
        lambda segment: F.btrim(
            F.make_valid_utf8(segment), F.lit("\N{REPLACEMENT CHARACTER}")
        ),
    )
    edits = _compute_edits(_prepare_texts(docs), min_bytes, MAX_ANCHOR_BYTES)
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    joined = keyed_docs.join(
        edits.withColumn("rest", F.array_join(segments, "")), "key", "left"
    )
    row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("rest").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(n_chars, "row.n_chars"))
    should_keep = F.col("rest").isNull() | F.col("rest").rlike(r"\S")
    return joined.filter(should_keep).select(row.alias("row")).select("row.*")


def _text_as_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs).select(
        document_key().alias("key"), _text_as_bytes().alias("data")
    )


def _segments_outside_spans(data: Column, spans: Column) -> Column:
    """Return the segments of ``data`` outside ``spans``, as strings that may be invalid UTF-8."""

    def extract_segments(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.length(text_bytes))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )

    return evaluate_once(data, extract_segments)


def _compute_edits(
    texts: DataFrame, min_bytes: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the ``spans`` to remove and the remaining ``pieces`` for each ``key`` with repeats."""
    with scratch_tables(texts.sparkSession) as store:
        matched_texts = _find_texts_with_repeats(
            texts, min_bytes, max_anchor_bytes, store
        ).dropDuplicates(["key"])
        segments = _segments_outside_spans(F.col("data"), F.col("spans")).alias(
            "pieces"
        )
        return materialize(matched_texts.select("key", "spans", segments))


def _compute_repeats_and_edits(
    texts: DataFrame, report_bytes: int, min_bytes: int, max_anchor_bytes: int
) -> DataFrame:
    """Return ``repeats`` of at least ``report_bytes`` by ``key``, left-joined to the edits."""
    if not 0 < report_bytes <= min_bytes:
        raise ValueError(f"report_bytes must be from 1 to {min_bytes}: {report_bytes}")
    with scratch_tables(texts.sparkSession) as outer_store:
        with scratch_tables(texts.sparkSession) as store:
            matched_texts = outer_store(
                _find_texts_with_repeats(
                    texts, report_bytes, max_anchor_bytes, store, index_all=False
                )
            )
        # Every occurrence of a min_bytes repeat is contained in a single report_bytes span.
        has_long_span = F.exists(
            "spans", lambda span: span.end - span.start >= min_bytes
        )
        edits = _compute_edits(
            repartition_if_small(matched_texts).filter(has_long_span).drop("spans"),
            min_bytes,
            max_anchor_bytes,
        )
        repeats = matched_texts.selectExpr("key", "spans AS repeats").distinct()
        return materialize(repeats).join(edits, "key", "left")


def _find_texts_with_repeats(
    texts: DataFrame,
    min_bytes: int,
    max_anchor_bytes: int,
    store: Store,
    index_all: bool = True,
) -> DataFrame:
    """Return the rows of ``texts`` that contain repeats, with the ``spans`` those repeats cover."""
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive: {min_bytes}")
    anchor_bytes = min(_ANCHOR_BYTES, (min_bytes + 1) // 2)
    matches, candidates = _find_repeat_matches(
        texts, min_bytes, anchor_bytes, max_anchor_bytes, store, index_all
    )
    return candidates.join(_merged(matches), "key")


def _find_repeat_matches(
    texts: DataFrame,
    min_bytes: int,
    anchor_bytes: int,
    max_anchor_bytes: int,
    store: Store,
    index_all: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return matches (``key``, ``start``, ``end``) covering all repeats, and the candidate texts.

    A duplicated excerpt matches in full, so when ``index_all`` is false, only anchors with at least
    one non-duplicated excerpt are indexed. The matches cover the same bytes either way.
    """
    schema = StructType([texts.schema["key"]])
    schema.add("start", "integer").add("size", "integer")
    schema.add("anchor", "long").add("digest", "binary").add("is_periodic", "boolean")
    locate_excerpts = partial(
        _locate_excerpts, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    occurrences = store(texts.mapInArrow(locate_excerpts, schema))
    anchors = occurrences.groupBy("anchor").agg(
        F.expr("count(*) > 1 OR any(is_periodic) AS recurs")
    )
    recurring_anchors = store(anchors.filter("recurs").select("anchor"))
    occurrences = store(occurrences.join(recurring_anchors, "anchor", "left_semi"))

    excerpt_counts = occurrences.groupBy("anchor", "digest", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("first")
    )
    excerpts = store(
        excerpt_counts.select("anchor", "digest", "size", "copies", "first.*")
    )
    duplicate_matches = []
    if not index_all:
        duplicate_matches = [
            excerpts.filter("copies > 1").selectExpr(
                "digest", "0 AS start", "size AS end"
            )
        ]
        anchors_to_index = store(
            excerpts.filter("copies = 1").select("anchor").distinct()
        )
        excerpts = store(excerpts.join(anchors_to_index, "anchor", "left_semi"))
    skew_flags = excerpts.groupBy("anchor").agg(
        (F.sum("size") > max_anchor_bytes).alias("is_crowded")
    )
    skewed_anchors = store(
        skew_flags.filter(F.col("is_crowded") & F.lit(anchor_bytes < min_bytes))
    )
    candidates = store(
        texts.join(
            _group_excerpts_by_key(
                excerpts.join(skewed_anchors, "anchor", "left"), occurrences
            ),
            "key",
        )
    )

    sorted_excerpts = (
        _extract_excerpts(candidates, "cuts")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    find_matches = partial(_find_indexed_matches, min_bytes=min_bytes)
    excerpt_matches = union_all(
        [
            sorted_excerpts.mapInArrow(
                find_matches, "digest binary, start int, end int"
            ),
            *duplicate_matches,
        ]
    )
    if not skewed_anchors.isEmpty():
        next_anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // _SPLIT
        # Two copies are enough to detect that an excerpt is duplicated.
        skewed_excerpts = _extract_excerpts(candidates, "crowded_cuts").selectExpr(
            "digest AS key",
            "explode(array_repeat(data, int(least(copies, 2)))) AS data",
        )
        skewed_matches, _ = _find_repeat_matches(
            skewed_excerpts,
            min_bytes,
            next_anchor_bytes,
            max_anchor_bytes,
            store,
            index_all,
        )
        excerpt_matches = excerpt_matches.union(skewed_matches)

    matched_occurrences = occurrences.withColumnRenamed("start", "origin").join(
        store(excerpt_matches), "digest"
    )
    matches = matched_occurrences.selectExpr(
        "key", "origin + start AS start", "origin + end AS end"
    )
    return matches, candidates.select("key", "data")


def _group_excerpts_by_key(excerpts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Collect the distinct excerpts to extract from the text of each ``key`` in ``occurrences``."""
    excerpt = F.when(
        F.isnotnull("copies"), F.struct("anchor", "digest", "copies", "start", "size")
    )
    return (
        union_all([excerpts, occurrences.select("key")])
        .groupBy("key")
        .agg(
            F.collect_list(F.when(F.isnull("is_crowded"), excerpt)).alias("cuts"),
            F.collect_list(F.when(F.col("is_crowded"), excerpt)).alias("crowded_cuts"),
        )
    )


def _extract_excerpts(candidates: DataFrame, ranges_col: str) -> DataFrame:
    texts_to_slice = candidates.select("data", F.col(ranges_col).alias("cuts")).filter(
        "size(cuts) > 0"
    )
    return texts_to_slice.mapInArrow(
        _slice_excerpt_batches, "anchor long, digest binary, copies long, data binary"
    )


def _merged(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into sorted ``spans`` for each ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_matches = matches.withColumn("after_gap", F.col("start") > prev_max_end)
    spans = (
        flagged_matches.withColumn("span", F.count_if("after_gap").over(window))
        .groupBy("key", "span")
        .agg(F.expr("struct(min(start) AS start, max(end) AS end) AS bounds"))
    )
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_list("bounds")).alias("spans")
    )


def _locate_excerpts(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the position, anchor, digest and periodicity flag of each excerpt."""
    exponents = np.arange(_HASH_CHUNK_BYTES + 2 * min_bytes, dtype=np.uint64)
    powers = (
        np.uint64(_HASH_BASE) ** exponents,
        np.uint64(pow(_HASH_BASE, -1, 2**64)) ** exponents,
    )
    for batch in batches:
        data, offsets = flatten_to_bytes(batch["data"])
        bounds = list(
            _iter_excerpt_bounds(data, offsets, min_bytes, anchor_bytes, powers)
        )
        if not bounds:
            continue
        starts, ends, anchors = map(np.concatenate, zip(*bounds))
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        view = memoryview(data)
        digests = []
        is_periodic = []
        for start, end in zip(starts.tolist(), ends.tolist()):
            excerpt = view[start:end].tobytes()
            last_window_start = end - start - min_bytes
            digests.append(xxhash.xxh3_128_digest(excerpt))
            # If two windows are identical, the overlap of all windows also occurs earlier.
            is_periodic.append(
                excerpt.find(excerpt[last_window_start:min_bytes]) < last_window_start
            )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "digest": pa.array(digests, pa.binary()),
                "is_periodic": pa.array(is_periodic, pa.bool_()),
            }
        )


def _iter_excerpt_bounds(
    data: np.ndarray,
    offsets: np.ndarray,
    min_bytes: int,
    anchor_bytes: int,
    powers: tuple[np.ndarray, np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield excerpt starts, ends and anchors, covering each window of each text exactly once.

    An excerpt contains at most ``min_bytes`` windows, even if a longer run shares one anchor.
    """
    for chunk_start in range(0, len(data) - min_bytes + 1, _HASH_CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + _HASH_CHUNK_BYTES + min_bytes - 1]
        anchors = _compute_anchors(chunk, min_bytes, anchor_bytes, *powers)
        is_start = run_start_mask(anchors)
        start_row, end_row = np.searchsorted(
            offsets, [chunk_start, chunk_start + len(anchors)]
        )
        is_start[offsets[start_row:end_row] - chunk_start] = True
        starts = np.flatnonzero(is_start)
        text_ends = (
            offsets[np.searchsorted(offsets, starts + chunk_start, "right")]
            - chunk_start
        )
        stops = np.minimum(
            np.append(starts[1:], len(anchors)), text_ends - min_bytes + 1
        )

        n_excerpts = np.maximum(0, -((starts - stops) // min_bytes))
        starts = (
            np.repeat(starts, n_excerpts)
            + concat_ranges(np.zeros_like(n_excerpts), n_excerpts) * min_bytes
        )
        stops = np.minimum(np.repeat(stops, n_excerpts), starts + min_bytes)
        yield chunk_start + starts, chunk_start + stops + min_bytes - 1, anchors[starts]


def _compute_anchors(
    data: np.ndarray,
    min_bytes: int,
    anchor_bytes: int,
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> np.ndarray:
    """Return the minimum Karp-Rabin substring hash in each window of ``min_bytes``."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * inverse_powers[: len(data)], out=prefix_sums[1:])
    min_hashes = (prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]) * powers[
        anchor_bytes : len(prefix_sums)
    ]
    width = 1
    target_width = min_bytes - anchor_bytes + 1
    while width < target_width:
        step = min(width, target_width - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def _slice_excerpt_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Explode ``cuts`` into one row per excerpt, with its bytes sliced from the text."""
    for batch in batches:
        data, offsets = flatten_to_bytes(batch["data"])
        for row_slice in chunk_slices(offsets, _BYTES_PER_INDEX):
            ranges = pa.RecordBatch.from_struct_array(
                batch["cuts"][row_slice].flatten()
            )
            text_offsets = np.repeat(
                offsets[row_slice], batch["cuts"][row_slice].value_lengths()
            )
            sizes = ranges["size"].to_numpy()
            excerpt_data = data[
                concat_ranges(text_offsets + ranges["start"].to_numpy(), sizes)
            ]
            excerpts = to_binary_array(excerpt_data, lengths_to_offsets(sizes)).cast(
                pa.binary()
            )
            yield ranges.drop_columns(["start", "size"]).append_column("data", excerpts)


def _find_indexed_matches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield matches of at least ``min_bytes``. Input excerpts must be sorted by anchor."""
    for excerpts in _rebatch_by_anchor(batches):
        index = RunLengthIndex(
            *flatten_to_bytes(excerpts["data"]), excerpts["copies"].to_numpy()
        )
        row_indices, starts, ends = index.long_matches(min_bytes)
        yield pa.record_batch(
            {
                "digest": excerpts["digest"].take(row_indices),
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of roughly ``_BYTES_PER_INDEX``, split only at anchor boundaries."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(run_start_mask(batch["anchor"].to_numpy())), len(batch)
        )
        byte_offsets = flatten_to_bytes(batch["data"])[1][bounds]
        chunks = [
            batch[bounds[s.start] : bounds[s.stop]]
            for s in chunk_slices(byte_offsets, _BYTES_PER_INDEX)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending
