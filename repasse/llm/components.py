"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repasse.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node it reaches) for every node in ``links``.

    ``links`` has columns ``a`` and ``b`` of any type that can be ordered.
    Each round a node takes the smallest label around it, then the label of
    that label, so long chains close in few rounds.  A node with very many
    links is aggregated before the shuffle.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        around = (
            both.join(labels.withColumnRenamed("a", "b"), "b")
            .groupBy("a")
            .agg(F.min("label").alias("near"))
        )
        further = labels.select(F.col("a").alias("label"), F.col("label").alias("next"))
        spread = stored(
            labels.join(further, "label", "left")
            .join(around, "a", "left")
            .select("a", F.least("label", "next", "near").alias("label"), F.col("label").alias("old")),
            "labels",
        )
        labels = spread.select("a", "label")
        if spread.where("label <> old").isEmpty():
            return labels.withColumnRenamed("a", "node")
