"""Table lineage and failure propagation.

Every definition with a source and a different target adds an edge between them, even if it is
invalid or inactive. Tables are named ``schema.table``. The graph may contain chains and cycles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import all_not_null
from tallyward.functions.text import qualified_name
from tallyward.functions.times import to_utc_date
from tallyward.functions.verdicts import KO
from tallyward.operators.graphs import (
    label_edges,
    longest_paths,
    shortest_paths,
    strongly_connected_components,
)
from tallyward.operators.history import RUN_KEY
from tallyward.operators.skew import HotKeys, lookup_join
from tallyward.schemas import DEFINITION_KEY
from tallyward.sources.workspace import materialize


def _select_table_names(definitions: DataFrame) -> DataFrame:
    return definitions.select(
        "check_id",
        qualified_name("source_schema", "source_table").alias("src"),
        qualified_name("target_schema", "target_table").alias("dst"),
    )


def _select_target_tables(definitions: DataFrame) -> DataFrame:
    return (
        _select_table_names(definitions).selectExpr("check_id", "dst AS node").dropna()
    )


def _get_declared_edges(definitions: DataFrame) -> DataFrame:
    return _select_table_names(definitions).filter("src != dst").select("src", "dst")


def get_lineage_edges(definitions: DataFrame) -> DataFrame:
    """Return the distinct edges from a source table (``src``) to its target table (``dst``)."""
    return _get_declared_edges(definitions).distinct()


def find_failing_tables(definitions: DataFrame, history: DataFrame) -> DataFrame:
    """Return the tables, as ``node``, that have a check with a ``KO`` among its latest results."""
    latest_is_ko = F.max(F.when(F.col("result") == KO, F.col("executed_at"))) == F.max(
        "executed_at"
    )
    failing_checks = (
        history.groupBy("check_id").agg(latest_is_ko.alias("fails")).filter("fails")
    )
    targets = lookup_join(
        _select_target_tables(definitions), failing_checks, DEFINITION_KEY, "left_semi"
    )
    return targets.select("node").distinct()


def find_downstream_impact(definitions: DataFrame, history: DataFrame) -> DataFrame:
    """Return failing tables and their downstream tables, each with the nearest failing table."""
    edges = materialize(get_lineage_edges(definitions))
    failing_tables = materialize(find_failing_tables(definitions, history))
    paths = shortest_paths(edges, failing_tables, nearest_only=True)
    return paths.selectExpr("node AS table_name", "hops", "origin AS nearest_failing")


def find_failure_root_causes(definitions: DataFrame, history: DataFrame) -> DataFrame:
    """Pair each failing table with every root cause that reaches it through failing tables.

    A root cause has no upstream failures, except on a cycle that it belongs to.
    """
    failing_tables = materialize(find_failing_tables(definitions, history))
    failing_edges = label_edges(
        _get_declared_edges(definitions), failing_tables.selectExpr("node", "true")
    )
    edges = materialize(failing_edges.select("src", "dst").distinct())
    groups = _cycle_groups(failing_tables, edges)
    downstream_groups = (
        _edges_between_groups(edges, groups).selectExpr("dst AS group_name").distinct()
    )
    roots = materialize(
        lookup_join(groups, downstream_groups, ["group_name"], "left_anti").select(
            "node"
        )
    )
    paths = shortest_paths(edges, roots, nearest_only=False)
    return paths.selectExpr("node AS table_name", "origin AS root_table", "hops")


def compute_check_run_order(definitions: DataFrame) -> DataFrame:
    """Assign each table a topological level, ``wave``, with its upstream tables in earlier waves.

    Tables with cyclic dependencies cannot be ordered. They form a group, named after the member
    that sorts first, and share a wave.
    """
    edges = materialize(get_lineage_edges(definitions))
    referenced_tables = _select_table_names(definitions).select(
        F.explode(F.array("src", "dst")).alias("node")
    )
    groups = _cycle_groups(referenced_tables.dropna().distinct(), edges)
    waves = longest_paths(_edges_between_groups(edges, groups)).withColumnRenamed(
        "node", "group_name"
    )
    group_stats = groups.groupBy("group_name").count().join(waves, "group_name", "left")
    return lookup_join(groups, group_stats, ["group_name"]).selectExpr(
        "node AS table_name",
        "group_name",
        "count AS group_size",
        "coalesce(hops, 0) AS wave",
    )


def _cycle_groups(tables: DataFrame, edges: DataFrame) -> DataFrame:
    with_components = tables.join(strongly_connected_components(edges), "node", "left")
    return materialize(
        with_components.select(
            "node", F.coalesce("component", "node").alias("group_name")
        )
    )


def _edges_between_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    cross_group_edges = label_edges(edges, groups).filter("src_label != dst_label")
    return cross_group_edges.selectExpr(
        "src_label AS src", "dst_label AS dst"
    ).distinct()


def failure_propagation_by_edge(
    definitions: DataFrame, history: DataFrame
) -> DataFrame:
    """For each edge, count the source's failure days on which the target also failed.

    A failure day is a UTC date on which one of the table's checks failed. Days are collected into
    arrays, which stay small regardless of run volume because they hold one entry per date.
    """
    check_failure_days = (
        history.filter(all_not_null(RUN_KEY) & (F.col("result") == KO))
        .groupBy("check_id")
        .agg(F.collect_set(to_utc_date("executed_at")).alias("days"))
    )
    table_failure_days = materialize(
        lookup_join(
            _select_target_tables(definitions), check_failure_days, DEFINITION_KEY
        )
        .select("node", F.explode("days").alias("day"))
        .groupBy("node")
        .agg(F.collect_set("day").alias("days"))
    )
    day_arrays = {
        "source_days": F.col("of_source"),
        "target_days": F.col("of_target"),
        "shared_days": F.array_intersect("of_source", "of_target"),
    }
    edges = get_lineage_edges(definitions)
    for endpoint, days_col in (("src", "of_source"), ("dst", "of_target")):
        hubs = HotKeys(_get_declared_edges(definitions), [endpoint])
        edges = hubs.join(edges, table_failure_days.toDF(endpoint, days_col), "left")
    return edges.select(
        F.col("src").alias("source_name"),
        F.col("dst").alias("target_name"),
        *(
            F.zeroifnull(F.array_size(d)).cast("long").alias(name)
            for name, d in day_arrays.items()
        ),
    ).withColumn("spread", F.try_divide("shared_days", "source_days"))
