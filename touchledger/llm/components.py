"""Connected components, for both distributed graphs and task-local subgraphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from touchledger.operators.joins import as_lookup
from touchledger.runtime import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the lowest node in its component. Roots are omitted.

    ``edges`` point from a ``high`` node to a ``low`` one. In each iteration a node's parent is its
    lowest neighbour. The parent edge is redirected to the grandparent and other edges to their
    endpoints' parents, halving paths (Liu and Tarjan, 2019). The edges of a high-degree node are
    never collected in one place.
    """
    while True:
        parents = as_lookup(edges.groupBy("high").agg(F.min("low").alias("parent")))
        target = coalesce("above", "low")
        source = when(col("low") == col("parent"), col("high")).otherwise(col("parent"))
        edges = checkpoint(
            edges.join(parents, "high")
            .join(parents.toDF("low", "above"), "low", "left")
            .where(source != target)
            .groupBy(
                greatest(source, target).alias("high"),
                least(source, target).alias("low"),
            )
            .agg(
                F.max((source != col("high")) | col("above").isNotNull()).alias("moved")
            )
        )
        if not edges.where("moved").count():
            return edges.select(col("high").alias("node"), col("low").alias("root"))


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each node's component, for nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
