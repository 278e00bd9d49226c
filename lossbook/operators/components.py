"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, xxhash64

from lossbook.operators.joins import lookup_join
from lossbook.sources.scratch import materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the smallest member.

    ``raw_edges_df`` has the columns ``a`` and ``b``. Each iteration points every node at its
    smallest neighbour and contracts the resulting trees to their roots. The number of connected
    nodes at least halves every two iterations, so even long chains converge in O(log n) iterations.
    Each step is materialized to shared storage.
    """
    edges_df = _distinct_edges(raw_edges_df)
    roots_df = _find_tree_roots(edges_df)
    labels_df = roots_df
    while not (edges_df := _contract_edges(edges_df, roots_df)).isEmpty():
        roots_df = _find_tree_roots(edges_df)
        labels_df = materialize(
            _replace_with_parent(labels_df, "parent", roots_df, "node").unionByName(
                roots_df
            )
        )
    root_labels_df = labels_df.select(col("parent").alias("node"), "parent").distinct()
    return labels_df.unionByName(root_labels_df).select(
        "node", col("parent").alias("component")
    )


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    return materialize(
        edges_df.filter(col("a") != col("b")).select(*endpoints).distinct()
    )


def _find_tree_roots(edges_df: DataFrame) -> DataFrame:
    """Map each node that has a smaller neighbour to the root of its tree, by pointer jumping."""
    parents_df = materialize(
        edges_df.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
    )
    while True:
        previous_df = parents_df.withColumn("before", col("parent"))
        updated_df = materialize(
            _replace_with_parent(previous_df, "parent", parents_df, "node")
        )
        if updated_df.filter(col("parent") != col("before")).isEmpty():
            return parents_df
        parents_df = updated_df.drop("before")


def _contract_edges(edges_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    edges_df = edges_df.withColumn("edge", xxhash64("a", "b"))
    return _distinct_edges(
        _replace_with_parent(
            _replace_with_parent(edges_df, "a", roots_df, "edge"), "b", roots_df, "edge"
        )
    )


def _replace_with_parent(
    df: DataFrame, column: str, parents_df: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the node in ``column`` with its parent, if it has one."""
    lookup_df = parents_df.select(
        col("node").alias(column), col("parent").alias("_next")
    )
    joined_df = lookup_join(df, lookup_df, [column], spread_by)
    return joined_df.withColumn(column, coalesce("_next", column)).drop("_next")
