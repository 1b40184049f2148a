"""A Bloom filter stored as a table, so that it can grow beyond the memory of a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): a key's hash selects one row, the
block, and sets one bit in each of its eight words. At two bytes per key, the false positive rate is
about 0.1%. There are no false negatives.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.columns import all_not_null, any_of, union_all
from tallyward.operators.skew import HotKeys
from tallyward.operators.uniqueness import count_rows_by_key
from tallyward.sources.sizes import broadcast_limit
from tallyward.sources.workspace import materialize

_WORDS = [f"word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 32

_BLOCK_BYTES = 128

# The filter is broadcast in slices that fit the session's broadcast limit. Each slice requires a
# scan of the probed columns, so a shuffle join is used beyond this many slices.
MAX_SLICES = 16


def _slices(spark: SparkSession, blocks: int) -> float:
    limit = broadcast_limit(spark)
    return math.ceil(blocks * _BLOCK_BYTES / limit) if limit > 0 else math.inf


def _block_index(keys: Sequence[str], blocks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(blocks))


def _bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    key_hash = F.xxhash64(F.lit("bits"), *keys)
    positions = (
        F.shiftright(key_hash, 6 * index).bitwiseAND(63) for index in range(len(_WORDS))
    )
    return {
        word: F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for word, position in zip(_WORDS, positions)
    }


def key_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter from the non-null keys of ``rows``. Empty blocks are omitted."""
    key_rows = rows.filter(all_not_null(keys)).select(*keys)
    estimated_key_count = key_rows.agg(
        F.approx_count_distinct(F.xxhash64(*keys))
    ).first()[0]
    blocks = estimated_key_count // _KEYS_PER_BLOCK + 1
    block_index = _block_index(keys, blocks)
    if _slices(rows.sparkSession, blocks) > 1:
        # Shuffle raw keys: a task sees most blocks of a large filter only once, so partial
        # aggregation saves little, and a key is smaller than its bit masks.
        hot_keys = HotKeys(key_rows, keys)
        key_rows = (
            hot_keys.ordinary(key_rows)
            .union(hot_keys.hot(key_rows).distinct())
            .repartition(block_index)
        )
    return key_rows.groupBy(block_index.alias("block")).agg(
        F.lit(blocks).cast("long").alias("blocks"),
        *(F.bit_or(mask).alias(word) for word, mask in _bit_masks(keys).items()),
    )


def find_absent_keys(
    rows: DataFrame, bloom_filter: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Return ``row_count`` and ``measures`` for non-null keys definitely not in a :func:`key_filter`.

    The key columns must have the types that the filter was built with. The filter is broadcast one
    slice at a time, so rows are probed without a shuffle. If it needs more than ``MAX_SLICES``
    slices, the rows are shuffled once instead, with each hot key pre-aggregated to a single row.
    """
    non_null_rows = rows.filter(all_not_null(keys))
    metadata = bloom_filter.select("blocks").first()
    blocks = metadata.blocks if metadata else 1

    def keep_absent_rows(candidates: DataFrame, filter_blocks: DataFrame) -> DataFrame:
        any_bit_unset = any_of(
            F.col(word).bitwiseAND(mask) == 0 for word, mask in _bit_masks(keys).items()
        )
        return candidates.join(
            filter_blocks,
            (_block_index(keys, blocks) == F.col("block")) & ~any_bit_unset,
            "left_anti",
        )

    def find_absent_in_slice(first_block: int, last_block: int) -> DataFrame:
        filter_slice = F.broadcast(
            bloom_filter.filter(F.col("block").between(first_block, last_block))
        )
        candidates = non_null_rows.filter(
            _block_index(keys, blocks).between(first_block, last_block)
        )
        return count_rows_by_key(
            keep_absent_rows(candidates, filter_slice), keys, **measures
        )

    num_slices = _slices(rows.sparkSession, blocks)
    if num_slices == 1:
        return find_absent_in_slice(0, blocks - 1)
    if num_slices <= MAX_SLICES:
        slice_size = math.ceil(blocks / num_slices)
        return union_all(
            materialize(find_absent_in_slice(n, n + slice_size - 1))
            for n in range(0, blocks, slice_size)
        )
    hot_keys = HotKeys(non_null_rows, keys)
    absent = count_rows_by_key(
        keep_absent_rows(hot_keys.ordinary(non_null_rows), bloom_filter),
        keys,
        **measures,
    )
    return absent.unionByName(
        keep_absent_rows(
            count_rows_by_key(hot_keys.hot(non_null_rows), keys, **measures),
            bloom_filter,
        )
    )
