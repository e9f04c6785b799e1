"""Components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.session import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: its component's smallest node.

    Each round gives a node the smallest label among its own and its
    neighbours', then that label's own label, so chains shorten by halves.
    Labels are summarised before they meet the links again, and a node with
    very many links is a skewed join key that adaptive execution splits.
    """
    both = saved(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(), "links")
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    labels = saved(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels.node == near.a, "left")
                 .select("node", F.col("component").alias("was"), F.least("component", "near").alias("now")))
        jump = labels.select(F.col("node").alias("now"), F.col("component").alias("next"))
        moved = saved(lower.join(jump, "now", "left")
                      .select("node", "was", F.least("now", "next").alias("component")), "labels")
        labels = moved.drop("was")
        if moved.where("was <> component").isEmpty():
            return labels.union(alone).groupBy("node").agg(F.min("component").alias("component"))
