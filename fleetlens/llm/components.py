"""Connected components of a link table, with joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``: the smallest node it reaches.

    Every round takes the smallest label among a node's neighbours and then the
    label of that label, so a chain shortens by half each time.  Labels are written
    to the shared folder after each round; nothing reaches the driver but the count
    of labels that changed.
    """
    both = scratch.save(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{name}-links")
    labels = scratch.save(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        .select("node", F.least("node", "least").alias("component"), F.lit(True).alias("changed")),
        f"{name}-0",
    )
    step = 0
    while labels.filter("changed").limit(1).count():
        near = (
            both.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        step += 1
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = scratch.save(
            hooked.join(jump, "component").select(
                "node",
                F.least("component", "further").alias("component"),
                (F.least("component", "further") != F.col("before")).alias("changed"),
            ),
            f"{name}-{step}",
        )
        scratch.drop(f"{name}-{step - 1}")
        labels = new
    scratch.drop(f"{name}-links")
    return labels.select("node", "component")
