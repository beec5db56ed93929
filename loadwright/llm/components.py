"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in links (columns a and b).

    Each round gives a node the smallest label among its neighbours and then
    the label of that label, so long chains shrink by more than half. Rounds
    end when no label changes. Null ends link nothing.
    """
    links = links.where("a is not null and b is not null").select("a", "b")
    both = materialize(links.union(links.select("b", "a")).distinct())
    labels = both.groupBy("a").agg(F.min("b").alias("_near")).select(
        F.col("a").alias("node"), F.least("a", "_near").alias("component"))
    labels = materialize(labels)
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("_near")))
        moved = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new"))
        target = labels.select(F.col("node").alias("_new"), F.col("component").alias("_next"))
        moved = materialize(moved.join(target, "_new").select("node", "_old", F.least("_new", "_next").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("_old <> component").isEmpty():
            return labels
