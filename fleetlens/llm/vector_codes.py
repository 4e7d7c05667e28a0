"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Entries are found by equal-average search.  The squared difference of two component
sums, divided by the number of components, never exceeds the squared distance.  So the
entries are sorted by sum, and the search moves outward from a part's own sum until that
bound strictly exceeds the best distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.scratch import Scratch

BLOCK_ROWS = 256
STRIDE = 64


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` for every row of ``parts`` (the lower one of
    equally near ones), and its squared distance.

    Parts are sorted by sum too: those of a block start together and move outward ``STRIDE``
    entries at a time, until none of them can find a nearer or equally near one.
    """
    size = entries.shape[1]
    peak = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    # Floating-point products are exact below 2^53, and much faster.
    kind = np.float64 if size * (2 * int(peak)) ** 2 < 1 << 53 else np.int64
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], parts.sum(axis=1)
    entries = entries[order].astype(kind)
    squares = (entries**2).sum(axis=1)
    farthest = np.iinfo(np.int64).max // (2 * size)
    best = np.full(len(parts), farthest)
    index = np.full(len(parts), len(entries))
    by_sum = np.argsort(own, kind="stable")
    for block in range(0, len(parts), BLOCK_ROWS):
        rows = by_sum[block : block + BLOCK_ROWS]
        vectors = parts[rows].astype(kind)
        lengths = (vectors**2).sum(axis=1)
        near, place = best[rows], index[rows]
        low = high = int(np.searchsorted(sums, own[rows[len(rows) // 2]]))
        while low > 0 or high < len(entries):
            for reach in (slice(max(low - STRIDE, 0), low), slice(high, high + STRIDE)):
                distance = squares[reach] - 2 * (vectors @ entries[reach].T) + lengths[:, None]
                least = distance.min(axis=1, initial=farthest).astype(np.int64)
                first = np.where(distance == least[:, None], order[reach], len(order)).min(axis=1, initial=len(order))
                better = (least < near) | (least == near) & (first < place)
                near, place = np.where(better, least, near), np.where(better, first, place)
            low, high = max(low - STRIDE, 0), min(high + STRIDE, len(entries))
            below = low > 0 and ((own[rows] - sums[low - 1]).clip(0) ** 2 <= near * size).any()
            above = high < len(entries) and ((sums[high] - own[rows]).clip(0) ** 2 <= near * size).any()
            low, high = low if below else 0, high if above else len(entries)
        best[rows], index[rows] = near, place
    return index, best


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the parts of a batch, their entries and squared distances."""
    vectors = batch.column("vector").flatten().to_numpy().astype(np.int64)
    vectors = vectors.reshape(batch.num_rows, len(codebooks), -1)
    for position, entries in enumerate(codebooks):
        parts = np.ascontiguousarray(vectors[:, position])
        yield parts, *nearest_entries(parts, entries)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry at the floor of the mean of its parts.

    Each task sums its own parts, so what is shuffled and what reaches the driver is
    bounded by the size of the codebooks.
    """
    positions, entries, size = codebooks.shape
    components = [f"c{k}" for k in range(size)]

    def add_up(batches):
        sums = np.zeros((positions * entries, size), np.int64)
        counts = np.zeros(positions * entries, np.int64)
        for batch in filter(len, batches):
            for position, (parts, index, _) in enumerate(_assigned(batch, codebooks)):
                own = slice(position * entries, (position + 1) * entries)
                counts[own] += np.bincount(index, minlength=entries)
                for k in range(size):
                    # Exact: a batch's sums stay far below 2^53.
                    sums[own, k] += np.bincount(index, parts[:, k], entries).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), *(pa.array(c) for c in sums[used].T)],
                                         names=["entry", "n", *components])

    sums = vectors.select("vector").mapInArrow(add_up, ", ".join(f"{c} long" for c in ["entry", "n", *components]))
    total = sums.groupBy("entry").agg(*(F.sum(c).alias(c) for c in ["n", *components])).toPandas().to_numpy(np.int64)
    moved = codebooks.reshape(-1, size).copy()
    moved[total[:, 0]] = total[:, 2:] // total[:, 1:2]
    return moved.reshape(codebooks.shape)


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) for integer vectors ``vectors(id, vector)``.

    They begin as the parts of the ``entries`` smallest ids (of a repeated id, its smallest
    vector); each round assigns all parts and moves the entries.  Fewer ids give fewer entries.
    """
    ids = vectors.select("id").distinct().orderBy("id").limit(entries)
    last = ids.agg(F.max("id")).first()[0]
    first = vectors.filter(F.col("id") <= F.lit(last)).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id")
    seeds = np.array([row.vector for row in first.collect()], np.int64)
    if not len(seeds):
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.ascontiguousarray(seeds.reshape(len(seeds), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def integer_vectors(table: DataFrame, id_column: str, vector_column: str, label_column: str, parts: int,
                    scale: int) -> DataFrame:
    """``id, label, vector`` with components floor(scale * x), without unusable vectors."""
    vector = F.col(vector_column).cast("array<double>")
    # Squared sums of a whole part must fit 64 bits.
    limit = F.lit(float(1 << 30)) / (scale * F.greatest(F.size(vector), F.lit(1)))
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < limit))
    return table.filter(usable & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("int")).alias("vector"),
    )


def encode_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", parts: int = 4, entries: int = 256, rounds: int = 4,
                   scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that decode them.

    The table has id, label, ``code`` (two hex digits a part), ``error`` (squared distance
    to the decoded vector, in units of 1 / ``scale``) and ``label_error``, the error summed
    over equal labels.

    * Left out: vectors that are null or empty, or hold a null, NaN or infinite component or
      one of 2^30 / (``scale`` * length) and more; those that ``parts`` does not divide; those
      of another length than the smallest id's.
    * Left out too: rows without an id.  Repeated rows are each coded.
    * Null labels belong together.
    * An empty table gives an empty result and empty codebooks; other columns are ignored.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits a part: 256 entries at most")
    scratch = Scratch(table.sparkSession, "vector-codes")
    vectors = scratch.save(integer_vectors(table, id_column, vector_column, label_column, parts, scale), "vectors")
    length = vectors.agg(F.min_by(F.size("vector"), F.struct("id", "vector"))).first()[0]
    vectors = vectors.filter(F.size("vector") == F.lit(length))
    codebooks = learn_codebooks(vectors, parts, entries, rounds)

    def encode(batches):
        for batch in filter(len, batches):
            _, index, distance = zip(*_assigned(batch, codebooks))
            codes = np.stack(index, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "label")), pa.array([row.tobytes().hex() for row in codes]),
                 pa.array(np.sum(distance, axis=0))],
                names=["id", "label", "code", "error"],
            )

    kinds = {field.name: field.dataType.simpleString() for field in vectors.schema}
    schema = f"id {kinds['id']}, label {kinds['label']}, code string, error long"
    coded = scratch.save(vectors.mapInArrow(encode, schema), "codes")
    totals = scratch.save(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "totals")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(id_column), F.col("label").alias(label_column), "code", "error", "label_error"
    ), codebooks
