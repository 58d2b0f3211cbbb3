"""Connected components using the alternating star algorithm of Kiveris et al. (SoCC 2014).

Edges always point from a `node` to a smaller `parent`. Each iteration shortens all paths at once,
so the number of iterations is logarithmic in the path length. The neighbours of a high-degree node
are never collected: their minimum is aggregated and joined back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtally.operators.keyed import attach
from fundtally.session import materialize


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _shortcut_to_grandparents(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return attach(edges, grandparents, ["parent"]).select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and connect the node's other parents to it."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return attach(edges, _min_parents(edges), ["node"]).select(
        child.alias("node"), F.col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and that parent is a root."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's minimum node. Root nodes are omitted."""
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_merge_parents(_shortcut_to_grandparents(edges)).distinct())
    return edges.withColumnRenamed("parent", "component")


def with_component(
    df: DataFrame,
    links: DataFrame,
    node_column: str,
    keys: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Label each row with the minimum node transitively connected to its node through shared keys.

    `links` maps nodes to keys. Nodes that share a key are connected to the smallest of them, so
    each key produces one edge per node rather than one per pair.
    """
    links = links.select(F.col(node_column).alias("node"), *keys)
    min_nodes = links.groupBy(*keys).agg(F.min("node").alias("parent"))
    edges = (
        attach(links, min_nodes, keys)
        .filter(F.col("node") != F.col("parent"))
        .select("node", "parent")
    )
    components = connected_components(edges).withColumnsRenamed(
        {"node": node_column, "component": output_column}
    )
    return attach(df, components, [node_column]).withColumn(
        output_column, F.coalesce(output_column, node_column)
    )
