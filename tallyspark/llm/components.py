"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.texts import remove, stored


def components(links: DataFrame) -> DataFrame:
    """(node, component), a stored table: for each node of the undirected ``links`` (a, b) the smallest node it is connected to.

    Each round gives every node the least label among itself and its neighbours, and then the label of that
    label, so the rounds grow with the logarithm of the longest path. Rounds are stored tables.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = (edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels["node"] == near["a"])
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("new")))
        of_label = labels.select(F.col("node").alias("new"), F.col("component").alias("further"))
        moved = stored(lower.join(of_label, "new").select("node", F.least("new", "further").alias("component"), "old"), "labels")
        remove(labels)
        labels = moved
        if moved.where("old != component").isEmpty():
            remove(edges)
            return labels
