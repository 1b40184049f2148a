"""Algorithms on a directed graph, given as distinct ``src``, ``dst`` rows without self-loops.

Each algorithm iteratively updates one small state row per node until convergence, with no depth
limit. Connected components and longest paths use pointer jumping: a node also reads the state of
one distant node it has already found, so a chain of length n takes about log2(n) iterations.
Shortest paths compress unbranched chains the same way and advance several hops per iteration
through the rest of the graph. No transitive closure is built.

Every iteration is checkpointed to the shared folder, so losing an executor only recomputes part of
one iteration. Superseded checkpoints are deleted. The state of a hub (a high-degree node) is
broadcast to avoid shuffling its edges, and messages to a hub are aggregated before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, union_all
from tallyward.operators.changes import first_rows
from tallyward.operators.skew import HotKeys, lookup_join, shuffle_partitions
from tallyward.sources.sizes import is_small
from tallyward.sources.workspace import (
    IterationCheckpointer,
    materialize,
    scratch_tables,
)

_MAX_HOPS_PER_PASS = 12


def _iterate_until_converged(
    start: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until no row is marked ``changed``. All rows start out as changed."""
    state = start.withColumn("changed", F.lit(True))
    checkpointer = IterationCheckpointer(start.sparkSession)
    while True:
        observation = Observation()
        state = checkpointer.store(
            step(state).observe(observation, F.count_if("changed").alias("changes"))
        )
        if not observation.get["changes"]:
            return state.drop("changed")
        state = _to_single_partition(state)


def _to_single_partition(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to one partition if known to be small, so aggregations need no shuffle."""
    return rows.coalesce(1) if is_small(rows) else rows


def _apply_best_candidates(
    state: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    rank: Sequence[ColumnOrName],
) -> DataFrame:
    """Keep the row with the lowest ``rank`` per key, preferring the current row on a tie."""
    current = state.withColumn("changed", F.lit(False))
    combined = current.unionByName(candidates.withColumn("changed", F.lit(True)))
    return first_rows(combined, keys, [*rank, "changed"])


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label``, keeping only edges with both endpoints in ``labels``.

    ``labels`` has two columns: a unique node and its label.
    """
    labelled = edges
    for endpoint in ("src", "dst"):
        labelled = HotKeys(edges, [endpoint]).join(
            labelled, labels.toDF(endpoint, f"{endpoint}_label")
        )
    return labelled


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its smallest connected node as ``component``, ignoring direction."""
    with scratch_tables(edges.sparkSession) as store:
        return _propagate_min_labels(
            _to_single_partition(store(edges.unionByName(_reverse_edges(edges))))
        )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    hubs = HotKeys(edges, ["src"])

    def propagate_labels(state: DataFrame) -> DataFrame:
        src_state = state.withColumnRenamed("node", "src")
        updated = src_state.filter("changed")
        parent_pointers = state.selectExpr("component AS src", "node")
        candidates = union_all(
            [
                state.selectExpr("node", "component", "component AS former"),
                hubs.join(edges, updated).selectExpr("dst AS node", "component"),
                # Send a smaller label to the previous representative, so nodes pointing to it get it.
                updated.selectExpr("former AS node", "component"),
                lookup_join(parent_pointers, src_state, ["src"]).select(
                    "node", "component"
                ),
            ]
        )
        min_labels = candidates.groupBy("node").agg(
            F.min("component").alias("component"), F.max("former").alias("former")
        )
        return min_labels.withColumn("changed", F.expr("component < former"))

    initial_state = edges.groupBy(F.col("dst").alias("node")).agg(
        F.min(F.least("src", "dst")).alias("component")
    )
    return _iterate_until_converged(
        initial_state.selectExpr("*", "node AS former"), propagate_labels
    ).drop("former")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with its ``component``, identified by its smallest node.

    Nodes in a component share the same minimum ancestor and minimum descendant. When the two are
    equal, that node identifies the component. Edges between nodes with different labels cannot be
    on a cycle and are dropped; the search repeats on the few remaining edges.
    """
    components = [edges.selectExpr("src AS node", "src AS component").filter("false")]
    while not (edges := _trim_to_edges_between_cycles(edges)).isEmpty():
        min_labels = _min_ancestors_and_descendants(edges)
        components.append(
            min_labels.filter("above = below").selectExpr("node", "above AS component")
        )
        unassigned = min_labels.filter("above != below").select(
            "node", F.struct("above", "below")
        )
        same_label_edges = label_edges(edges, unassigned).filter(
            "src_label = dst_label"
        )
        edges = materialize(same_label_edges.select("src", "dst"))
    members = union_all(components).filter("node != component")
    return members.unionByName(
        members.selectExpr("component AS node", "component").distinct()
    )


def _with_reversed_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, flagged by ``forward``, to process both in one pass."""
    directions = F.expr(
        "array(struct(true, src, dst), struct(false, dst AS src, src AS dst))"
    )
    return edges.select(F.inline(directions).alias("forward", "src", "dst"))


def _trim_to_edges_between_cycles(edges: DataFrame) -> DataFrame:
    """Keep edges with a cycle both upstream and downstream, using rake-and-compress contraction.

    Rake removes an edge whose source has no incoming edges. Compress replaces a source that has a
    single parent with that parent (Miller and Reif, 1985).
    """
    if edges.isEmpty():
        return edges

    def rake_and_compress(state: DataFrame) -> DataFrame:
        remaining = state.filter("src IS NOT NULL")
        new_src = F.when(F.min("src") == F.max("src"), F.min("src")).otherwise(
            F.col("dst")
        )
        src_mapping = (
            remaining.groupBy("forward", "dst")
            .agg(new_src)
            .toDF("forward", "src", "moved")
        )
        return lookup_join(
            remaining, src_mapping, ["forward", "src"], "left"
        ).selectExpr(
            "forward", "moved AS src", "dst", "edge", "moved IS NULL AS changed"
        )

    original_edge = F.expr(
        "if(forward, struct(src, dst), struct(dst AS src, src AS dst))"
    )
    trimmed = _iterate_until_converged(
        _with_reversed_edges(edges).withColumn("edge", original_edge), rake_and_compress
    )
    return materialize(
        trimmed.groupBy("edge").count().filter("count = 2").select("edge.*")
    )


def _min_ancestors_and_descendants(edges: DataFrame) -> DataFrame:
    """Find the minimum ancestor (``above``) and descendant (``below``) of each ``node``.

    Both minimums include the node itself. Every node must have a parent and a child. ``far`` is
    the ancestor used for pointer jumping; its distance doubles each iteration.
    """
    bidirectional_edges = _with_reversed_edges(_to_single_partition(edges))

    def propagate_labels(state: DataFrame) -> DataFrame:
        jump_edges = state.selectExpr(
            "forward", "far AS src", "node AS dst", "true AS jumped"
        )
        src_state = state.selectExpr("forward", "node AS src", "label", "far")
        messages = lookup_join(
            union_all([bidirectional_edges, jump_edges]), src_state, ["forward", "src"]
        )
        candidates = union_all(
            [
                state.selectExpr("forward", "node", "label", "label AS former"),
                messages.selectExpr(
                    "forward", "dst AS node", "label", "if(jumped, far, NULL) AS far"
                ),
            ]
        )
        return candidates.groupBy("forward", "node").agg(
            F.min("label").alias("label"),
            F.max("far").alias("far"),
            (F.min("label") < F.max("former")).alias("changed"),
        )

    initial_state = bidirectional_edges.groupBy(
        "forward", F.col("dst").alias("node")
    ).agg(F.min(F.least("src", "dst")).alias("label"), F.min("src").alias("far"))
    forward, label = F.col("forward"), F.col("label")
    return (
        _iterate_until_converged(initial_state, propagate_labels)
        .groupBy("node")
        .agg(
            F.max(F.when(forward, label)).alias("above"),
            F.max(F.when(~forward, label)).alias("below"),
        )
    )


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an incoming edge, with the ``hops`` of the longest path to it.

    The graph must be acyclic.
    """
    edges = _to_single_partition(materialize(edges)).withColumn("length", F.lit(1))

    def extend_paths(state: DataFrame) -> DataFrame:
        known_paths = state.selectExpr("start AS src", "node AS dst", "hops AS length")
        src_state = state.withColumnRenamed("node", "src")
        extended = lookup_join(edges.unionByName(known_paths), src_state, ["src"])
        candidates = extended.selectExpr(
            "dst AS node", "start", "hops + length AS hops"
        )
        return _apply_best_candidates(state, candidates, ["node"], [-F.col("hops")])

    initial_state = edges.groupBy(F.col("dst").alias("node")).agg(
        F.min("src").alias("start"), F.lit(1).alias("hops")
    )
    return _iterate_until_converged(initial_state, extend_paths).drop("start")


def shortest_paths(
    edges: DataFrame, origins: DataFrame, nearest_only: bool
) -> DataFrame:
    """Return ``node``, ``origin`` and minimum ``hops`` for every node reachable from ``origins``.

    The nodes in ``origins`` must be distinct. With ``nearest_only``, each node has one row for its
    nearest origin, with ties going to the smallest. Otherwise it has one per origin that reaches it.
    """
    routes = _compress_chains(edges, origins)
    keys = ["node"] if nearest_only else ["node", "origin"]
    rank = ["hops", "origin"]
    with scratch_tables(edges.sparkSession) as store:
        # Add a zero-length self-loop to every node so each hop retains the results of earlier hops.
        nodes = union_all([routes.select("dst"), origins.toDF("dst")]).distinct()
        routes = store(
            union_all([routes, nodes.selectExpr("dst AS src", "dst", "0 AS length")])
        )
        hubs = HotKeys(routes, ["src"])

        # Each iteration stores only its delta. Rows from its last hop are ``open``: not yet expanded.
        deltas = [
            origins.selectExpr("node", "node AS origin", "0 AS hops", "true AS open")
        ]
        while not (
            reached := _to_single_partition(deltas[-1]).filter("open")
        ).isEmpty():
            frontier_hot_keys = HotKeys(
                reached.withColumnRenamed("node", "src"), ["src"]
            )
            for _ in range(
                1
                if frontier_hot_keys.exist()
                else min(2 * len(deltas), _MAX_HOPS_PER_PASS)
            ):
                candidates = _pass_on(
                    routes,
                    reached.withColumnRenamed("node", "src"),
                    hubs,
                    frontier_hot_keys,
                )
                reached = first_rows(candidates, keys, [*rank, "open"])
            known = (
                union_all(deltas)
                .select(*keys, F.struct(*rank).alias("rank"))
                .alias("known")
            )
            is_known = [F.col(f"known.{key}") == F.col(f"new.{key}") for key in keys]
            is_known.append(F.col("known.rank") <= F.struct("new.hops", "new.origin"))
            deltas.append(
                store(reached.alias("new").join(known, is_known, "left_anti"))
            )
        return materialize(first_rows(union_all(deltas).drop("open"), keys, rank))


def _pass_on(
    routes: DataFrame, news: DataFrame, hubs: HotKeys, crowded: HotKeys
) -> DataFrame:
    """Extend the open paths in ``news`` along ``routes``, and retain all paths via self-loops.

    For hot keys in ``routes`` (``hubs``) or in ``news`` (``crowded``), the skewed side of the join
    is salted and the other side is replicated.
    """
    join_keys = ["src"]
    if hubs.exist() or crowded.exist():
        num_salts = shuffle_partitions(routes.sparkSession)
        all_salts = F.sequence(F.lit(0), F.lit(num_salts - 1))
        no_salt = F.array(F.lit(0))
        origin_salt, dst_salt = (
            F.array(F.pmod(F.hash(c), F.lit(num_salts))) for c in ("origin", "dst")
        )
        path_salts = F.when(crowded.is_hot, origin_salt).when(hubs.is_hot, all_salts)
        route_salts = F.when(crowded.is_hot, all_salts).when(hubs.is_hot, dst_salt)
        news = news.withColumn("salt", F.explode(path_salts.otherwise(no_salt)))
        routes = routes.withColumn("salt", F.explode(route_salts.otherwise(no_salt)))
        join_keys.append("salt")
    return (
        news.join(routes, join_keys)
        .filter("open OR length = 0")
        .selectExpr(
            "dst AS node", "origin", "hops + length AS hops", "length > 0 AS open"
        )
    )


def _compress_chains(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Move each edge's source to the head of its upstream unbranched chain, summing ``length``.

    A relay is a non-origin node with exactly one incoming edge, so every path to it uses that edge.
    Edges downstream of a cycle of relays have no chain head and are unreachable from any origin.
    """
    node_roles = union_all(
        [
            edges.selectExpr("src AS node"),
            edges.selectExpr("dst AS node", "true AS entered"),
            origins.selectExpr("node", "true AS origin"),
        ]
    )
    relay_flags = node_roles.groupBy("node").agg(
        F.expr("count(entered) = 1 AND count(origin) = 0")
    )
    initial_state = label_edges(edges, relay_flags).selectExpr(
        "src",
        "dst",
        "1 AS length",
        "dst_label AS into_relay",
        "src_label AS from_relay",
    )

    def bypass_relays(state: DataFrame) -> DataFrame:
        parent_edges = state.filter("into_relay").select(
            F.col("dst").alias("src"),
            F.struct("src", "length", "from_relay").alias("above"),
        )
        return lookup_join(state, parent_edges, ["src"], "left").selectExpr(
            "coalesce(above.src, src) AS src",
            "dst",
            "length + coalesce(above.length, 0) AS length",
            "into_relay",
            "above.from_relay IS TRUE AS from_relay",
            "above.from_relay IS FALSE AS changed",
        )

    converged = _iterate_until_converged(materialize(initial_state), bypass_relays)
    return converged.filter("NOT from_relay").select("src", "dst", "length")
