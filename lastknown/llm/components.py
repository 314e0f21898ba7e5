"""Connected components of graphs with integer node IDs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from lastknown.llm.frames import materialize, with_group_totals


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map edges (``node``, ``other``) to (``node``, ``component_id``), labelling each component by its smallest ID.

    The smallest node of each component is omitted from the output. Uses alternating large-star and small-star steps
    (Kiveris et al., 2014), which never increase the edge count and take about log(n) iterations even for a path graph.
    The edges of a high-degree node are never collected in a single task.
    """
    edges = materialize(_canonicalize_edges(raw_edges), "links")
    while not _is_star_forest(edges):
        edges = materialize(
            _canonicalize_edges(_small_star(_large_star(edges))), "links"
        )
    return edges.withColumnRenamed("other", "component_id")


def with_components(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag, which is true for each component's smallest ID and for null IDs."""
    components_df = connected_components(edges).withColumnRenamed("node", id_column)
    joined_df = df.join(components_df, id_column, "left").withColumn(
        "component_id", coalesce("component_id", id_column)
    )
    return joined_df.withColumn("kept", col(id_column).eqNullSafe(col("component_id")))


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the root (smallest connected row index) of each row in a task, using vectorized union-find.

    One edge from each row to its root can then replace any number of edges within the component.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours_df = with_group_totals(
        _symmetrize_edges(edges),
        ["node"],
        "other",
        smallest=F.min(least("node", "other")),
    )
    return (
        neighbours_df.filter(col("other") > col("node"))
        .select("other", "smallest")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_totals(edges, ["node"], "other", smallest=F.min("other"))
    source_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    return neighbours_df.select(source_node, "smallest").toDF("node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return (
        nodes.filter((col("degree") > 1) & (col("smallest") < col("node"))).count() == 0
    )
