"""Connected components of a graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapecast.plans.staging import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (columns a and b, long); a component is named by one of its nodes.

    In each round every node joins its smallest neighbour, and edges inside a merged
    node go. With names that are hashes, a few rounds are enough for any graph.
    """
    edges = materialize(edges.where("a != b").distinct())
    names = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("parent")))
        if names is None:
            names = parents.withColumnRenamed("parent", "component")
        else:
            moved = parents.select(F.col("node").alias("component"), "parent")
            names = names.join(moved, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        names = materialize(names)
        left, right = parents.toDF("a", "x"), parents.toDF("b", "y")
        edges = materialize(edges.join(left, "a").join(right, "b").where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    return names if names is not None else edges.toDF("node", "component")
