"""Connected components of a graph whose nodes are long ids, in few rounds.

Each round joins every edge with the labels of both ends. An end with the larger label
offers the smaller one to its node and also to the node that its label names, so whole
trees merge at once, and every node then takes its label's label. Long chains need about as many rounds
as the logarithm of their length, whatever the order of their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.staging import Staging


def component_labels(edges: DataFrame) -> tuple[DataFrame, int]:
    """``node`` and ``label`` (the smallest node of its component) for every node of ``edges``.

    ``edges`` has long columns ``src`` and ``dst``. Also returns the number of rounds.
    """
    staging = Staging(edges.sparkSession)
    kept = staging.keep_together(edges.where(F.col("src") != F.col("dst"))
                        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    ends = F.explode(F.array("src", "dst")).alias("node")
    labels = staging.keep_together(kept.select(ends).distinct().select("node", F.col("node").alias("label")))
    rounds = 0
    while True:
        rounds += 1
        seen = (kept.join(labels.select(F.col("node").alias("src"), F.col("label").alias("a")), "src")
                .join(labels.select(F.col("node").alias("dst"), F.col("label").alias("b")), "dst")
                .where(F.col("a") != F.col("b")))
        low, high = F.least("a", "b"), F.greatest("a", "b")
        loser = F.when(F.col("a") > F.col("b"), F.col("src")).otherwise(F.col("dst"))
        offers = staging.keep_together(seen.select(F.explode(F.array(high, loser)).alias("node"), low.alias("label"))
                              .groupBy("node").agg(F.min("label").alias("label")))
        if offers.isEmpty():
            staging.drop(kept, offers)
            return labels, rounds
        hooked = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        jumped = labels
        parent = staging.keep_together(hooked)
        for _ in range(2):
            up = parent.select(F.col("node").alias("label"), F.col("label").alias("top"))
            jumped = staging.keep_together(parent.join(up, "label").select("node", F.col("top").alias("label")))
            staging.drop(parent)
            parent = jumped
        staging.drop(labels, offers)
        labels = jumped
