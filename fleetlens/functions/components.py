"""Connected components of a link table, with joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.scratch import Scratch


def _follow(up: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node, up`` with ``up`` replaced by the last node that the pointers lead to.  Every
    pass doubles the distance, so a chain of a million nodes takes 20."""
    step = 0
    moved = True
    while moved:
        further = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
        new = scratch.save(
            up.join(further, "up").select("node", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")),
            f"{name}/{step}")
        moved = not new.where("moved").isEmpty()
        up, step = new.select("node", "up"), step + 1
    return up


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``: the smallest node it reaches.

    In every round each node points at its smallest neighbour, if that is smaller; the nodes
    that these pointers lead to stand for all others, and only links between them stay.  Long
    chains therefore take few rounds too.  All tables are written to the shared folder; the
    driver only learns whether rows are left.
    """
    edges = scratch.save(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{name}-links-0")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    step = 0
    while not edges.where("a != b").isEmpty():
        up = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("up"))
        up = _follow(scratch.save(up, f"{name}-up-{step}"), scratch, f"{name}-follow-{step}")
        ends = [up.toDF(end, f"{end}_up") for end in ("a", "b")]
        step += 1
        labels = scratch.save(
            labels.join(up.toDF("component", "up"), "component", "left").select("node", F.coalesce("up", "component").alias("component")),
            f"{name}-{step}")
        edges = scratch.save(
            edges.join(ends[0], "a").join(ends[1], "b").select(F.col("a_up").alias("a"), F.col("b_up").alias("b"))
            .where("a != b").distinct(),
            f"{name}-links-{step}")
        scratch.drop(f"{name}-links-{step - 1}", f"{name}-up-{step - 1}", f"{name}-follow-{step - 1}",
                     *([f"{name}-{step - 1}"] if step > 1 else []))
    return labels
