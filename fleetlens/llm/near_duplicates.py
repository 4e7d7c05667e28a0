"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

One permutation scatters a document's word shingles; a second one, shifted by one
place for every coordinate, gives all coordinates of the signature.  Documents with
equal shingle sets form one class, and only the smallest id of a class goes on.  In
every band, classes with equal keys are compared with the smallest of them.  Where
that leaves a band's classes in several components, the pairs across components are
compared too, so large groups of copies cost one comparison per member and no link
is lost.  Parity sketches of the shingle sets rule out most unlike pairs before any text
is moved.  A pair counts as a link only after its full shingle sets were compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.components import connected_components
from fleetlens.sources.scratch import Scratch

SKETCH_LONGS = 16


def _mix32(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit integers."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def shingle_sets(column, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within a text, and their offsets.

    A text of fewer words than a shingle has its whole word sequence as its only
    shingle; a text without words has none.
    """
    data, offsets = arrays.text_bytes(column)
    data = arrays.LOWER[data]
    starts, ends, first = arrays.spans(~arrays.WHITE_SPACE[data], offsets)
    words = arrays.span_hashes(data, starts, ends)
    shingles, at = arrays.window_hashes(words, first, shingle_words)
    sets = []
    for row in range(len(column)):
        if at[row + 1] > at[row]:
            sets.append(np.unique(shingles[at[row] : at[row + 1]]))
        elif count := first[row + 1] - first[row]:
            sets.append(arrays.window_hashes(words[first[row] : first[row + 1]], np.array([0, count]), count)[0])
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum(sizes)])


def signatures(shingles: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of every non-empty set, one row per coordinate."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    out = np.full((coordinates, len(starts)), np.iinfo(np.uint32).max, dtype=np.uint32)
    scattered = _mix32((shingles >> np.uint64(32)).astype(np.uint32))
    block = 1 << 15  # stays in the processor's cache for all coordinates
    for low in range(0, len(scattered), block):
        part = scattered[low : low + block]
        sets = slice(np.searchsorted(starts, low, side="right") - 1, np.searchsorted(starts, low + len(part)))
        cuts = np.maximum(starts[sets] - low, 0)
        for k in range(coordinates):
            least = np.minimum.reduceat(_mix32(part + np.uint32(k)), cuts)
            np.minimum(out[k, sets], least, out=out[k, sets])
    return out


def parity_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``SKETCH_LONGS`` 64-bit integers per set: each bit tells whether an odd
    number of shingles fall on it.

    A shingle that only one of two sets has changes one bit, so the sketches differ in at
    most as many bits as the sets differ in shingles.
    """
    out = np.zeros((len(offsets) - 1) * SKETCH_LONGS, dtype=np.uint64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = (shingles & np.uint64(SKETCH_LONGS * 64 - 1)).astype(np.int64)
    np.bitwise_xor.at(out, rows * SKETCH_LONGS + (place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
    return out.reshape(-1, SKETCH_LONGS)


def _may_link(percent: int) -> Column:
    """Whether sets of ``n_shingles`` and ``size_b`` shingles can be similar enough by their
    sizes and sketches.  Never false for a link; sets of many thousand shingles fill their
    sketches, so that only sizes tell them apart."""
    differing = " + ".join(f"bit_count(sketch[{k}] ^ sketch_b[{k}])" for k in range(SKETCH_LONGS))
    return F.expr(
        f"100 * least(n_shingles, size_b) >= {percent} * greatest(n_shingles, size_b)"
        f" and {100 + percent} * ({differing}) <= {100 - percent} * (n_shingles + size_b)"
    )


def signature_table(docs: DataFrame, id_column: str, text_column: str, shingle_words: int,
                    bands: int, rows: int) -> DataFrame:
    """``doc, n_shingles, set_low, set_high, keys, sketch``: a 128-bit digest of the shingle
    set, one key per band (none for empty sets) and the set's parity sketch."""

    def sign(batches):
        for batch in arrays.chunks(batches, "text"):
            shingles, offsets = shingle_sets(batch.column("text"), shingle_words)
            sizes = np.diff(offsets)
            full = sizes > 0
            coordinates = signatures(shingles, offsets, bands * rows).astype(np.uint64)
            keys = np.tile(np.arange(bands, dtype=np.uint64), (coordinates.shape[1], 1))
            for k in range(rows):
                keys = arrays.mix64(keys * np.uint64(31) + coordinates[k::rows].T + np.uint64(1))
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(arrays.mix64(shingles ^ np.uint64(seed)))]) for seed in (1, 2)]
            low, high = ((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"), pa.array(sizes), pa.array(low), pa.array(high),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(full * bands)]), pa.int32()),
                                             pa.array(keys.reshape(-1).view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * SKETCH_LONGS, pa.int32()),
                                             pa.array(parity_sketches(shingles, offsets).reshape(-1).view(np.int64))),
                ],
                names=["doc", "n_shingles", "set_low", "set_high", "keys", "sketch"],
            )

    return docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).mapInArrow(
        sign, "doc long, n_shingles long, set_low long, set_high long, keys array<long>, sketch array<long>"
    )


def _links(pairs: DataFrame, texts: DataFrame, scratch: Scratch, name: str, shingle_words: int,
           percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full shingle sets are similar enough.

    Only texts that stand in a pair are moved to their partners.
    """
    if pairs.isEmpty():
        return pairs

    def confirm(batches):
        for batch in arrays.chunks(batches, "text_a"):
            (left, at), (right, to) = (shingle_sets(batch.column(c), shingle_words) for c in ("text_a", "text_b"))
            linked = []
            for row in range(batch.num_rows):
                x, y = left[at[row] : at[row + 1]], right[to[row] : to[row + 1]]
                common = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * common >= percent * (len(x) + len(y) - common) and common > 0)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    named = pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct()
    texts = scratch.save(texts.join(named, "doc", "left_semi"), f"{name}-texts")
    linked = (
        pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(confirm, "a long, b long")
    )
    linked = scratch.save(linked, name)
    scratch.drop(f"{name}-texts")
    return linked


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                    percent: int = 80, bands: int = 40, rows: int = 6) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  Documents are linked if their sets of ``shingle_words``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the one that bears it.

    With the default bands, a pair at exactly 0.8 is missed with a probability of
    about 5 in a million, and a closer pair less often.

    * Null or empty text, or white space only: no shingles, linked with nothing, kept.
    * Null id: ``component_id`` null, linked with nothing, kept.
    * Repeated ids: rows of one id count as one document that has each of their sets.
    * An empty table gives an empty result; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    signed = scratch.save(signature_table(docs, id_column, text_column, shingle_words, bands, rows), "signatures")
    same_set = ["n_shingles", "set_low", "set_high"]
    sets = signed.filter("n_shingles > 0 and doc is not null")
    classes = scratch.save(
        sets.groupBy(*same_set).agg(F.min(F.struct("doc", "keys", "sketch")).alias("least")).select(*same_set, "least.*"),
        "classes",
    )
    banded = classes.select("doc", "n_shingles", F.explode("keys").alias("key"))
    sketches = classes.select("doc", "n_shingles", "sketch")
    sketches_b = sketches.toDF("b", "size_b", "sketch_b")
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))

    buckets = banded.groupBy("key").agg(F.min("doc").alias("b"), F.count("*").alias("members"))
    shared = scratch.save(banded.join(buckets.filter("members > 1").drop("members"), "key"), "shared")
    first = scratch.save(
        shared.filter("doc != b").select("doc", "b").distinct()
        .join(sketches, "doc").join(sketches_b, "b").filter(_may_link(percent))
        .select(F.col("doc").alias("a"), "b").distinct(),
        "pairs",
    )
    members = sets.join(
        classes.select(*same_set, F.col("doc").alias("b")), same_set
    ).filter("doc != b").select(F.col("doc").alias("a"), "b")
    found = _links(first, texts, scratch, "links", shingle_words, percent)
    groups = connected_components(found, scratch, "groups")

    # Classes that share a band but no component after the comparisons so far.
    placed = shared.drop("b").join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc")
    )
    split = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    ).filter("low != high").select("key")
    open_rows = scratch.save(placed.join(split, "key", "left_semi").join(sketches, ["doc", "n_shingles"]), "open")
    other = open_rows.select(
        "key", F.col("doc").alias("b"), F.col("n_shingles").alias("size_b"), F.col("component").alias("component_b"),
        F.col("sketch").alias("sketch_b"),
    )
    rest = scratch.save(
        open_rows.join(other, "key")
        .filter((F.col("doc") > F.col("b")) & (F.col("component") != F.col("component_b")) & _may_link(percent))
        .select(F.col("doc").alias("a"), "b").distinct().join(first, ["a", "b"], "left_anti"),
        "rest",
    )
    across = _links(rest, texts, scratch, "links-across", shingle_words, percent)
    components = connected_components(found.union(across).union(members), scratch, "all")
    scratch.drop("classes", "shared", "pairs", "open", "rest")
    return (
        signed.select("doc", "n_shingles").join(components.withColumnRenamed("node", "doc"), "doc", "left")
        .select(
            F.col("doc").alias(id_column), "n_shingles", F.coalesce("component", "doc").alias("component_id"),
            F.coalesce(F.col("component") == F.col("doc"), F.lit(True)).alias("kept"),
        )
    )
