"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcraft.session import materialize


def smallest_reachable(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node that has a link.

    Each round every node takes the smallest label among its neighbours and then the label
    of that node, which doubles the distance covered. A node with very many links costs one
    row per task, as minima combine before the shuffle. Rounds end when no label changes.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b")
    both = materialize(links.union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        labels = materialize(lower.join(jump, lower["component"] == jump["via"], "left").select(
            "node", "before", F.least("component", F.coalesce("beyond", "component")).alias("component")))
        if labels.filter("component != before").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
