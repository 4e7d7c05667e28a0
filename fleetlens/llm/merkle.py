"""Merkle manifest of a table: a digest of every row, proved against one root.

Rows are leaves, ranked within their group.  Every node is labelled with the interval
of leaf ranks it covers, so a node's ancestors are the intervals that contain its own,
and its siblings are what is left of its parent's interval without it.  Nodes are kept
in buckets of several levels: a join per bucket attaches to each subtree the node above
that contains it, with all ancestors of that node.  The roots of the groups are the
leaves of one more tree, whose root stands for the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.scratch import Scratch

SUBTREE_LEAVES = 1024


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as ``<bytes>:<text>``, or ``-`` if null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def fold(proof: Column, digest: Column) -> Column:
    """The root that a leaf's ``digest`` leads to along its ``proof``."""
    return F.aggregate(proof, digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _ranked(leaves: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``leaves(tree, id, digest, ...)`` with ``low``, the rank within the tree by id and
    digest, and ``leaves``, the tree's size.

    Ranks are counted within the parts of a range partitioning and shifted by the parts
    before, so that a large tree is never sorted in one task.
    """
    placed = scratch.save(leaves.repartitionByRange("tree", "id").withColumn("part", F.spark_partition_id()), name)
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part",
        (F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("tree")).alias("leaves"),
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy("id", "digest"))
    return placed.join(parts, ["tree", "part"]).withColumn("low", F.col("before") + within - 1).drop("part", "before")


def _levels(digests: Column, whole: Column, fan_out: int, depth: int) -> Column:
    """Digests of a subtree by level, its leaves first.  A subtree that is a whole tree
    ends at the first level of one node."""

    def add(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.floor((F.size(last) - 1) / fan_out).cast("int"))
        above = F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(last, run * fan_out + 1, fan_out), ""), 256))
        return F.when(whole & (F.size(last) == 1), levels).otherwise(F.concat(levels, F.array(above)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.array(digests), add)


def _siblings(levels: Column, place: Column, fan_out: int) -> Column:
    """For each level below a subtree's top, the digests in the parent's interval before
    and after the node that covers the leaf at ``place``."""

    def around(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(fan_out), height)).cast("int")
        first = at - at % fan_out
        return F.struct(
            F.array_join(F.slice(level, first + 1, at - first), "").alias("before"),
            F.array_join(F.slice(level, at + 2, first + fan_out - 1 - at), "").alias("after"),
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), around)


def _climb(leaves: DataFrame, fan_out: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """Subtrees ``tree, low, nodes, levels`` of all ranked leaves, lowest bucket of levels
    first.  In the last one every tree is one subtree, which ends in its root."""
    depth = 1
    while fan_out ** (depth + 1) <= SUBTREE_LEAVES:
        depth += 1
    nodes, width, buckets = scratch.save(leaves, f"{name}-leaves"), 1, []
    most = nodes.agg(F.max("leaves")).first()[0] or 0
    while not buckets or width < most:
        width *= fan_out**depth
        carried = [c for c in nodes.columns if c not in ("tree", "leaves")]
        members = F.array_sort(F.collect_list(F.struct(*carried)), lambda a, b: (a["low"] - b["low"]).cast("int"))
        subtrees = nodes.groupBy("tree", "leaves", (F.floor(F.col("low") / width) * width).alias("low")).agg(
            members.alias("nodes")
        ).withColumn("levels", _levels(F.col("nodes.digest"), F.col("leaves") <= width, fan_out, depth))
        buckets.append(scratch.save(subtrees, f"{name}-{len(buckets)}"))
        nodes = buckets[-1].select("tree", "leaves", "low", F.element_at("levels", -1)[0].alias("digest"))
    return buckets


def _descend(buckets: list[DataFrame], above: DataFrame, fan_out: int) -> DataFrame:
    """Leaves with the proof of each.  ``above(tree, low, proof, ...)`` has what continues
    the proofs of every tree; its other columns are handed on."""
    handed_on = [c for c in above.columns if c not in ("tree", "low", "proof")]
    for subtrees in reversed(buckets):
        proved = F.transform("nodes", lambda node, place: F.struct(
            node.alias("node"), F.concat(_siblings(F.col("levels"), place, fan_out), F.col("proof")).alias("proof")
        ))
        above = subtrees.join(above, ["tree", "low"]).select("tree", *handed_on, F.inline(proved)).select(
            "tree", *handed_on, "node.*", "proof"
        )
    return above


def merkle_manifest(rows: DataFrame, id_column: str = "doc_id", group_column: str = "lang", leaf_column: str = "leaf",
                    found_column: str | None = None, fan_out: int = 2) -> DataFrame:
    """One row per row: id, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root``, ``verified``.

    ``rows`` has a digest of every row (``row_digest``).  The leaves of a group ascend by
    id; every ``fan_out`` consecutive nodes (the last run may be shorter) become the
    SHA-256 of their joined digests, until one is left, the ``subroot``.  Subroots,
    ordered by group, become ``root`` likewise.  ``proof`` lists, level by level, the
    digests before and after the node in its run.  ``found_column`` names the digest of the
    row as it was found later (the leaf itself if null or not given); ``verified`` tells
    whether it still leads to ``root``.

    * Null groups come first and belong together; null ids come first in their group.
    * Rows repeated with one id are leaves of their own, ordered by digest.
    * A null digest counts as an empty text.
    * An empty table gives an empty result; other columns are ignored.
    """
    scratch = Scratch(rows.sparkSession, "merkle")
    group = F.col(group_column).cast("string")
    leaf = F.coalesce(F.col(leaf_column), F.lit(""))
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"), F.col(id_column).alias("id"),
        leaf.alias("digest"), (F.col(found_column) if found_column else F.lit(None).cast("string")).alias("found"),
    )
    # The digests are saved first, since a range partitioning reads its input twice.
    groups = _climb(_ranked(scratch.save(leaves, "digests"), scratch, "placed"), fan_out, scratch, "groups")
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.element_at("levels", -1)[0].alias("digest"))
    top = _climb(_ranked(subroots, scratch, "subroots"), fan_out, scratch, "top")
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    root = top[-1].select("tree", "low", nothing.alias("proof"), F.element_at("levels", -1)[0].alias("root"))
    above = _descend(top, root, fan_out).select(
        F.col("id").alias("tree"), F.lit(0).cast("long").alias("low"), "proof", F.col("digest").alias("subroot"), "root"
    )
    proved = _descend(groups, above, fan_out)
    return proved.withColumn("folded_root", fold(F.col("proof"), F.coalesce("found", "digest"))).select(
        F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
