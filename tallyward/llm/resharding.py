"""Change the number or capacities of a corpus's shards with minimal data movement.

A *layout* is a manifest of each shard's Parquet files. Spark hash-partitions each file's rows into
blocks and sums their sizes. A minimum-cost flow from the old sizes to the new capacities determines
how many bytes each shard keeps, sends and receives, and whole blocks are assigned to match. Only
files split across shards are rewritten. Existing files are never modified or deleted, so the old
layout stays readable.

Planning uses only per-file and per-block sizes; rows never leave the executors.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.flows import min_cost_flow
from tallyward.sources.workspace import Store, scratch_tables

# Maximum bytes of text in a rewritten multi-block file, and in a group of co-located rows.
FILE_BYTES = 64 << 20

# Shards end up within about one block of their target size. The total block count is capped at
# MAX_BLOCKS plus one per file.
BLOCKS_PER_SHARD = 512
MAX_BLOCKS = 1 << 18


class ShardFile(NamedTuple):
    """A layout entry: one Parquet file with its shard and row count."""

    shard: int
    path: str
    n_rows: int


class _Block(NamedTuple):
    size: int
    file: int
    number: int


def row_size(text_col: str = "text") -> Column:
    """Return the row size: the text's UTF-8 byte length (0 if null) plus one for a separator."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1


def files_as_shards(df: DataFrame) -> list[ShardFile]:
    """Build a layout with one shard per non-empty Parquet file, by descending row count."""
    files = sorted(_row_counts(df), key=lambda file: (-file[1], file[0]))
    return [ShardFile(shard, *file) for shard, file in enumerate(files)]


def read_shards(spark: SparkSession, layout: Sequence[ShardFile]) -> DataFrame:
    """Read a non-empty layout, adding or overwriting the ``shard`` and ``slot`` columns.

    ``slot`` is the zero-based row number within a shard, in file order, computed without a sort.
    """
    shard_row_counts, file_offsets = Counter(), []
    for file in layout:
        file_offsets.append(
            {
                "file": len(file_offsets),
                "shard": file.shard,
                "first": shard_row_counts[file.shard],
            }
        )
        shard_row_counts[file.shard] += file.n_rows
    joined = _rows(spark, dict(enumerate(layout)), None).join(
        _create_plan_df(spark, file_offsets), "file"
    )
    row = F.col("row").withField("shard", F.col("shard").cast("int"))
    return joined.select(
        row.withField("slot", F.expr("first + index")).alias("r")
    ).select("r.*")


def reshard(
    spark: SparkSession,
    layout: Sequence[ShardFile],
    capacities: Sequence[float],
    output_dir: str,
    together: str | None = None,
    file_bytes: int = FILE_BYTES,
) -> list[ShardFile]:
    """Return a new layout with one shard per capacity, filled proportionally by ``row_size``.

    Each shard keeps its ID and as many of its rows as fit. Rewritten files are saved to
    ``output_dir``, which must be new, and the layout is written last. Rows with the same value in
    the ``together`` column, including null, are co-located in one shard. Groups larger than
    ``file_bytes`` or half the smallest shard are split to keep the shards balanced.

    Every row is preserved exactly once with all its columns, including nulls and duplicates. An
    empty layout produces an empty layout.
    """
    if min(capacities, default=0) < 0 or sum(capacities) <= 0:
        raise ValueError("Capacities must not be negative, and one must be positive.")
    if not layout:
        return []
    with scratch_tables(spark) as store:
        row_sizes = store(_rows(spark, dict(enumerate(layout)), together).drop("row"))
        file_sizes = dict(row_sizes.groupBy("file").sum("size").collect())
        target_sizes = _allocate_proportionally(sum(file_sizes.values()), capacities)
        partitioner = _BlockPartitioner(
            row_sizes, file_sizes, target_sizes, file_bytes, store
        )
        file_blocks = store(
            partitioner.apply(row_sizes)
            .groupBy("file", "home", "block")
            .agg(_sum_size())
        )
        blocks = file_blocks.groupBy("home", "block").agg(_sum_size()).collect()
        blocks = [
            _Block(size, file_id, block_id)
            for file_id, block_id, size in sorted(blocks)
        ]
        assignments = _assign_blocks(
            blocks, [file.shard for file in layout], target_sizes
        )

        plan = [
            {"home": file_id, "block": block_id, "shard": shard}
            for (file_id, block_id), shard in assignments.items()
        ]
        file_blocks = file_blocks.join(_create_plan_df(spark, plan), ["home", "block"])
        file_destinations = file_blocks.groupBy("file").agg(
            F.min("shard").alias("to"), F.max("shard").alias("last")
        )
        reused_files = store(file_destinations.filter("to = last").drop("last"))
        pending_files = dict(enumerate(layout))
        new_layout = [
            pending_files.pop(file_id)._replace(shard=dest)
            for file_id, dest in sorted(reused_files.collect())
        ]
        if pending_files:
            blocks_to_rewrite = file_blocks.join(
                reused_files, "file", "left_anti"
            ).groupBy("shard", "home", "block")
            rows_to_rewrite = partitioner.apply(_rows(spark, pending_files, together))
            new_layout += _rewrite_blocks(
                rows_to_rewrite,
                sorted(blocks_to_rewrite.agg(_sum_size()).collect()),
                output_dir,
                file_bytes,
            )
    new_layout.sort(key=lambda file: file.shard)
    manifest = [
        {"place": position, **file._asdict()}
        for position, file in enumerate(new_layout)
    ]
    spark.createDataFrame(pa.Table.from_pylist(manifest)).write.parquet(
        f"{output_dir}/layout"
    )
    return new_layout


def load_layout(spark: SparkSession, output_dir: str) -> list[ShardFile]:
    """Load the layout that ``reshard`` wrote to ``output_dir``."""
    manifest = spark.read.parquet(f"{output_dir}/layout").select(
        "place", *ShardFile._fields
    )
    return [ShardFile(*fields) for _, *fields in sorted(manifest.collect())]


def _sum_size() -> Column:
    return F.sum("size").alias("size")


def plan_transfers(
    shard_sizes: dict[int, int], target_sizes: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Return byte counts by (old shard, new shard), minimizing the bytes moved between shards.

    Bytes that stay in place cost nothing. Moved bytes are routed through a hub node at unit cost,
    which keeps the network size linear in the number of shards. Flows into and out of the hub are
    then matched in shard order.
    """
    arcs = []
    for shard, size in sorted(shard_sizes.items()):
        arcs += [("source", ("old", shard), size, 0), (("old", shard), "hub", size, 1)]
        if shard < len(target_sizes):
            arcs.append((("old", shard), ("new", shard), size, 0))
    for shard, target_size in enumerate(target_sizes):
        arcs += [
            ("hub", ("new", shard), target_size, 0),
            (("new", shard), "sink", target_size, 0),
        ]
    flow = Counter(min_cost_flow(arcs, "source", "sink"))

    transfers = Counter(
        {(shard, shard): flow[("old", shard), ("new", shard)] for shard in shard_sizes}
    )
    destinations = [
        shard
        for shard in reversed(range(len(target_sizes)))
        if flow["hub", ("new", shard)]
    ]
    for source in sorted(shard_sizes):
        while flow[in_arc := (("old", source), "hub")]:
            out_arc = ("hub", ("new", destinations[-1]))
            n_bytes = transfers[source, destinations[-1]] = min(
                flow[in_arc], flow[out_arc]
            )
            flow.subtract({in_arc: n_bytes, out_arc: n_bytes})
            if not flow[out_arc]:
                destinations.pop()
    return +transfers


def _assign_blocks(
    blocks: Sequence[_Block], old_shards: Sequence[int], target_sizes: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Map each (file ID, block ID) to a new shard, approximating the planned transfers.

    Files that fit are assigned whole to avoid rewriting them. The remaining blocks are assigned
    greedily, largest first, to the shard with the largest deficit. Rounding differences carry over
    to the next source shard.
    """
    files_by_shard = defaultdict(list)
    for file, group in groupby(blocks, lambda block: block.file):
        files_by_shard[old_shards[file]].append(list(group))
    shard_sizes = {
        shard: sum(map(_total_block_size, files))
        for shard, files in files_by_shard.items()
    }

    assignments, deficits = {}, Counter()
    for source, transfers in groupby(
        sorted(plan_transfers(shard_sizes, target_sizes).items()), _source_shard
    ):
        bytes_by_dest = {dest: n_bytes for (_, dest), n_bytes in transfers}
        deficits.update(bytes_by_dest)
        destinations = sorted(bytes_by_dest, key=lambda dest: dest != source)
        unassigned_blocks = []
        for file in sorted(files_by_shard[source], key=_total_block_size, reverse=True):
            dest = next(
                (
                    dest
                    for dest in destinations
                    if _total_block_size(file) <= deficits[dest]
                ),
                None,
            )
            if dest is None:
                unassigned_blocks += file
            else:
                deficits[dest] -= _total_block_size(file)
                assignments |= {(block.file, block.number): dest for block in file}
        deficit_heap = sorted((-deficits[dest], dest) for dest in destinations)
        for block in sorted(unassigned_blocks, reverse=True):
            assignments[block.file, block.number] = dest = deficit_heap[0][1]
            deficits[dest] -= block.size
            heapq.heapreplace(deficit_heap, (-deficits[dest], dest))
    return assignments


def _source_shard(transfer: tuple[tuple[int, int], int]) -> int:
    return transfer[0][0]


def _total_block_size(blocks: Sequence[_Block]) -> int:
    return sum(block.size for block in blocks)


def _allocate_proportionally(total: int, capacities: Sequence[float]) -> list[int]:
    """Return integers proportional to ``capacities`` that sum to ``total``."""
    cumulative = list(accumulate(capacities, initial=0))
    bounds = [round(total * (capacity / cumulative[-1])) for capacity in cumulative]
    return [end - start for start, end in zip(bounds, bounds[1:])]


class _BlockPartitioner:
    """Hash-partitions rows into blocks identified by the ``home`` and ``block`` columns.

    ``home`` is the row's own file ID, or the lowest file ID in its co-located group.
    """

    def __init__(
        self,
        row_sizes: DataFrame,
        file_sizes: dict[int, int],
        target_sizes: Sequence[int],
        file_bytes: int,
        store: Store,
    ):
        max_group_bytes = min(file_bytes, min(filter(None, target_sizes)) // 2)
        groups = (
            row_sizes.dropna(subset="group")
            .groupBy("group")
            .agg(F.min("file").alias("home"), F.count("*").alias("n"), _sum_size())
            .filter((F.col("n") > 1) & (F.col("size") <= max_group_bytes))
        )
        self.homes = store(groups.select("group", "home"))
        target_block_bytes = min(
            file_bytes, sum(target_sizes) / (BLOCKS_PER_SHARD * len(target_sizes))
        )
        block_bytes = max(target_block_bytes, sum(target_sizes) / MAX_BLOCKS)
        block_counts = [
            {"home": file_id, "n_blocks": math.ceil(size / block_bytes)}
            for file_id, size in file_sizes.items()
        ]
        self.counts = _create_plan_df(row_sizes.sparkSession, block_counts)

    def apply(self, df: DataFrame) -> DataFrame:
        partition_hash = F.when(F.col("home").isNull(), F.xxhash64("index")).otherwise(
            F.col("group")
        )
        return (
            df.join(self.homes, "group", "left")
            .withColumns({"draw": partition_hash, "home": F.coalesce("home", "file")})
            .join(self.counts, "home")
            .withColumn("block", F.pmod("draw", "n_blocks"))
        )


def _rewrite_blocks(
    df: DataFrame,
    blocks: Sequence[tuple[int, int, int, int]],
    output_dir: str,
    file_bytes: int,
) -> list[ShardFile]:
    """Write ``df`` to new files without splitting blocks, and return their layout entries.

    ``blocks`` must be sorted tuples of (shard, home file ID, block ID, size).
    """
    partition_shards = []
    block_partitions = []
    remaining_bytes = 0
    for shard, file_id, block_id, size in blocks:
        if partition_shards[-1:] != [shard] or size > remaining_bytes:
            partition_shards.append(shard)
            remaining_bytes = file_bytes
        remaining_bytes -= size
        block_partitions.append(
            {"home": file_id, "block": block_id, "part": len(partition_shards) - 1}
        )

    spark = df.sparkSession
    schema = df.schema["row"].dataType
    partition_col = "part"
    while partition_col in map(str.lower, schema.names):
        partition_col += "_"
    (
        df.join(_create_plan_df(spark, block_partitions), ["home", "block"])
        .repartitionById(len(partition_shards), F.col("part").cast("int"))
        .sortWithinPartitions("part", "file", "index")
        .select("row.*", F.col("part").alias(partition_col))
        .write.partitionBy(partition_col)
        .parquet(f"{output_dir}/rows", compression="zstd")
    )
    written_files = sorted(
        _row_counts(spark.read.schema(schema).parquet(f"{output_dir}/rows"))
    )
    return [
        ShardFile(
            partition_shards[
                int(path.split("/")[-2].removeprefix(f"{partition_col}="))
            ],
            path,
            n_rows,
        )
        for path, n_rows in written_files
    ]


def _file_path(df: DataFrame) -> Column:
    # The path is a URI in which "+" is literal, so escape it to avoid decoding it as a space.
    uri = df.metadataColumn("_metadata")["file_path"]
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _row_counts(df: DataFrame) -> list[tuple[str, int]]:
    return df.groupBy(_file_path(df)).count().collect()


def _rows(
    spark: SparkSession, files: dict[int, ShardFile], together: str | None
) -> DataFrame:
    """Read ``files`` as ``row`` structs with ``file``, ``index``, ``size`` and ``group``."""
    df = spark.read.parquet(*(file.path for file in files.values()))
    rows = df.select(
        _file_path(df).alias("path"),
        df.metadataColumn("_metadata")["row_index"].alias("index"),
        row_size().alias("size"),
        (F.xxhash64(together) if together else F.lit(None).cast("long")).alias("group"),
        F.struct("*").alias("row"),
    )
    file_ids = _create_plan_df(
        spark, [{"path": file.path, "file": file_id} for file_id, file in files.items()]
    )
    unknown_path_error = F.raise_error(
        F.concat(F.lit("The layout must spell this path in full: "), "path")
    )
    joined = rows.join(file_ids, "path", "left")
    return joined.withColumn("file", F.coalesce("file", unknown_path_error)).drop(
        "path"
    )


def _create_plan_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a plan DataFrame, with a broadcast hint if it has at most ``2 * MAX_BLOCKS`` rows."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    return F.broadcast(df) if len(rows) <= 2 * MAX_BLOCKS else df
