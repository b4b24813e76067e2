"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.common import materialise


def _follow(parents: DataFrame) -> DataFrame:
    """Replace each parent by the root above it. A pass doubles the distance covered."""
    while True:
        above = parents.select(F.col("node").alias("via"), F.col("parent").alias("above"))
        stepped = materialise(parents.join(above, parents["parent"] == above["via"], "left")
                              .select("node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")),
                              "component-parents")
        parents = stepped.select("node", "parent")
        if stepped.filter("moved").isEmpty():
            return parents


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link; `component` is the smallest node that it can reach.

    Each round hangs every node below its smallest smaller neighbour, follows these parents to
    their roots, and goes on with the links between roots. Links and labels stay in tables.
    """
    low, high = F.least(F.col(left), F.col(right)), F.greatest(F.col(left), F.col(right))
    edges = materialise(links.select(low.alias("low"), high.alias("high")).filter("low <> high").distinct(), "component-links")
    labels = None
    while not edges.isEmpty():
        parents = _follow(materialise(edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent")), "component-parents"))
        if labels is None:
            roots = edges.select(F.col("low").alias("node")).join(parents, "node", "left_anti").distinct()
            labels = parents.unionByName(roots.withColumn("parent", F.col("node")))
        else:
            moved = parents.withColumnsRenamed({"node": "old", "parent": "new"})
            labels = labels.join(moved, labels["parent"] == moved["old"], "left").select("node", F.coalesce("new", "parent").alias("parent"))
        labels = materialise(labels, "component-labels")
        for end in ("low", "high"):
            moved = parents.withColumnsRenamed({"node": "old", "parent": "new"})
            edges = edges.join(moved, edges[end] == moved["old"], "left").withColumn(end, F.coalesce("new", end)).drop("old", "new")
        edges = materialise(edges.filter("low <> high").select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
                            .distinct(), "component-links")
    if labels is None:
        return edges.select(F.col("low").alias("node"), F.col("high").alias("component"))
    return labels.withColumnRenamed("parent", "component")
