"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``component``.

    ``links`` has ``a`` and ``b``, each link once or more, in any direction.
    Each pass gives a node the smallest label among itself and its neighbours,
    then follows that label one step, so long chains settle in few passes.
    Every pass is written out and holds one row per linked node.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = written(labels, "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = written(lower.join(jump, "component").select("node", F.least("component", "next").alias("component"), "old"), "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
