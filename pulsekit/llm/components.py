"""Connected components of a distributed graph by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the smallest node it can reach.

    Returns ``node, component``. In each pass a node takes the smallest label among its neighbours
    and then its label's own label, so the number of passes grows with the logarithm of a chain's
    length. Minima are combined before the shuffle and labels are joined one row per node, so a node
    with very many links is neither gathered in one task nor sent to the driver. Links with a null
    end and links of a node to itself are no links; without links the result is empty.
    """
    links = links.where("a <> b").select("a", "b")
    both = materialize(links.union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
        best = labels.join(near.agg(F.min("component").alias("near")), "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = materialize(
            best.join(jump, "component", "left").select(
                "node", "old", F.least("component", "further").alias("component")
            )
        )
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels
