"""Quality of documents: counts for plain rules, and how much a text reads like trusted ones.

Words and word pairs are hashed into buckets, whose number grows with that of distinct
words and pairs.  Their counts over all documents and over the trusted ones give two
multinomials; a text's score is the mean logarithm of the ratio of the two over its words
and pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays

#: More to a bucket, and rare words of bad texts drown among others; fewer, and good texts
#: that are not among the trusted ones lose by words that only they have.
PER_BUCKET = 10
LEAST_BUCKETS = 1 << 16
_PART_BITS = 16
_SKETCH = 1024
_HELD_KEYS = 1 << 23
_PLAIN_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and of every pair of neighbours, and the row each stands in."""
    words = arrays.span_hashes(arrays.LOWER[data], starts, ends)
    pairs, at = arrays.window_hashes(words, first, 2)
    rows = np.arange(len(first) - 1)
    return np.concatenate([words, pairs]), np.concatenate([np.repeat(rows, np.diff(first)), np.repeat(rows, np.diff(at))])


def _buckets(hashes: np.ndarray, count: int) -> np.ndarray:
    """Bucket of every hash, out of ``count`` (below 2^32)."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _hashed(batches):
    """Hashes of the words and pairs of every slice of texts, and whether each is trusted."""
    for batch in arrays.chunks(batches, "text"):
        data, offsets = arrays.text_bytes(batch.column("text"))
        hashes, rows = _hashes(data, *arrays.spans(~arrays.WHITE_SPACE[data], offsets))
        yield hashes, batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)[rows]


def _survey(docs: DataFrame) -> tuple[int, int, int]:
    """Number of buckets for ``docs``, and of all and of trusted words and pairs.

    Distinct ones are estimated from the smallest hashes, to some 3 %; every partition
    sends one row of at most 8 KB.
    """

    def survey(batches):
        least, raw, good = np.zeros(0, np.uint64), 0, 0
        for hashes, trusted in _hashed(batches):
            new = hashes[hashes < least[-1]] if len(least) == _SKETCH else hashes
            least = np.unique(np.concatenate([least, new]))[:_SKETCH]
            raw, good = raw + len(hashes), good + int(trusted.sum())
        yield pa.RecordBatch.from_arrays([pa.array([least.tobytes()], pa.binary()), pa.array([raw]), pa.array([good])],
                                         names=["least", "raw", "trusted"])

    found = docs.mapInArrow(survey, "least binary, raw long, trusted long").toArrow().to_pydict()
    least = np.unique(np.frombuffer(b"".join(found["least"]), np.uint64))[:_SKETCH]
    distinct = len(least) if len(least) < _SKETCH else int((_SKETCH - 1) / (float(least[-1]) / 2.0**64))
    return max(LEAST_BUCKETS, distinct // PER_BUCKET), sum(found["raw"]), sum(found["trusted"])


def _pack(keys: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending keys and their counts, compressed: mostly small steps and small counts."""
    values = np.concatenate([np.diff(keys, prepend=0), times]).astype("<u4")
    return pa.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(packed, 8 * count, "zstd", asbytes=True), np.uint8)
    steps, times = np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").reshape(2, -1).astype(np.int64)
    return np.cumsum(steps), times


def learn_ratios(docs: DataFrame, trusted_column: str, text_column: str = "text") -> np.ndarray:
    """Log ratio of trusted to all documents for every bucket.  The fewer trusted words there
    are, the closer the ratios stay to those of all documents.

    ``docs`` is read twice: to choose the number of buckets, and to count.  The counts are
    added up and turned into ratios on the executors, in parts of 2^16 buckets; the driver
    gets four bytes for every bucket, that is for every ten distinct words and pairs.
    """
    texts = docs.select(F.col(text_column).alias("text"), F.coalesce(trusted_column, F.lit(False)).alias("trusted"))
    size, all_raw, all_trusted = _survey(texts)

    def packed(held):
        # The lowest bit of a key tells trusted from other texts.
        keys, times = np.unique(np.concatenate(held), return_counts=True)
        parts, starts = np.unique(keys >> (_PART_BITS + 1), return_index=True)
        ends = [*starts[1:], len(keys)]
        inside = keys & ((2 << _PART_BITS) - 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(parts), pa.array(np.subtract(ends, starts)),
             pa.array([_pack(inside[a:b], times[a:b]) for a, b in zip(starts, ends)], pa.binary())],
            names=["part", "size", "packed"],
        )

    def count(batches):
        held, waiting = [], 0
        for hashes, trusted in _hashed(batches):
            held.append(_buckets(hashes, size) << 1 | trusted)
            waiting += len(hashes)
            if waiting >= _HELD_KEYS:
                yield packed(held)
                held, waiting = [], 0
        if waiting:
            yield packed(held)

    def compare(part: pa.Table) -> pa.Table:
        totals = np.zeros(2 << _PART_BITS)
        for number, own in zip(part.column("size").to_pylist(), part.column("packed").to_pylist()):
            keys, times = _unpack(own, number)
            totals[keys] += times
        other, trusted = totals.reshape(-1, 2).T
        raw = (other + trusted + 1) / (all_raw + size)
        ratios = np.log((trusted + size * raw) / (all_trusted + size) / raw).astype(np.float32)
        return pa.table({"part": part.column("part")[:1], "ratios": pa.array([ratios.tobytes()], pa.binary())})

    found = (
        texts.mapInArrow(count, "part long, size long, packed binary")
        .groupBy("part").applyInArrow(compare, "part long, ratios binary").toArrow()
    )
    out = np.full(size, np.log(size / (all_trusted + size)), dtype=np.float32)
    for part, ratios in zip(found.column("part").to_pylist(), found.column("ratios")):
        place = out[part << _PART_BITS : (part + 1) << _PART_BITS]
        place[:] = np.frombuffer(ratios.as_buffer(), np.float32)[: len(place)]
    return out


def _plain_counts(data: np.ndarray, offsets: np.ndarray, starts, ends, first) -> list[np.ndarray]:
    """word_chars, n_symbols, n_dup_lines and n_repeat_words of every row."""

    def per_row(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    rows = np.arange(len(offsets) - 1)
    solid = ~arrays.WHITE_SPACE[data]
    line_starts, line_ends, first_line = arrays.spans(data != 10, offsets)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_rows = np.repeat(rows, np.diff(first_line))[has_word]
    lines = arrays.span_hashes(data, line_starts, line_ends)[has_word]
    _, earliest = np.unique(arrays.mix64(lines + line_rows.astype(np.uint64)), return_index=True)
    distinct = np.bincount(line_rows[earliest], minlength=len(rows))

    windows, at = arrays.window_hashes(arrays.span_hashes(data, starts, ends), first, 3)
    window_rows = np.repeat(rows, np.diff(at))
    _, same, times = np.unique(
        arrays.mix64(windows + window_rows.astype(np.uint64)), return_inverse=True, return_counts=True
    )
    again = np.flatnonzero(times[same] > 1)
    begins = again + (first[:-1] - at[:-1])[window_rows[again]]
    repeated = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        repeated[begins + k] = True
    sums = np.concatenate([[0], np.cumsum(repeated)])
    return [
        per_row(solid & ((data & 0xC0) != 0x80)), per_row(_SYMBOLS[data]),
        np.bincount(line_rows, minlength=len(rows)) - distinct, sums[first[1:]] - sums[first[:-1]],
    ]


def judge_quality(docs: DataFrame, ratios: np.ndarray, id_column: str = "doc_id", text_column: str = "text",
                  least_words: int = 50, most_repeated_percent: int = 50, least_score: float = -0.2) -> DataFrame:
    """One row per row of ``docs``: the id, counts, ``base_failed``, ``score`` and ``kept``.

    Words are runs of characters other than ASCII white space.  ``word_chars`` counts
    their characters, ``n_symbols`` any of ``#*$%&|<>``, ``n_dup_lines`` lines with a
    word that equal an earlier line, ``n_repeat_words`` words inside three-word windows
    that occur twice or more.  ``base_failed``: fewer than ``least_words`` words, or
    more than ``most_repeated_percent`` % of them repeated.  ``kept``: not failed, and a
    mean log ratio (see ``learn_ratios``) of at least ``least_score``.

    Null, empty or blank texts have no words, a score of 0 and fail; repeated rows are
    judged alike; an empty table gives an empty result; other columns are ignored.
    """
    weights = docs.sparkSession.sparkContext.broadcast(ratios)

    def judge(batches):
        for batch in arrays.chunks(batches, "text"):
            data, offsets = arrays.text_bytes(batch.column("text"))
            starts, ends, first = arrays.spans(~arrays.WHITE_SPACE[data], offsets)
            hashes, rows = _hashes(data, starts, ends, first)
            count = batch.num_rows
            total = np.bincount(rows, weights=weights.value[_buckets(hashes, len(weights.value))], minlength=count)
            score = total / np.maximum(np.bincount(rows, minlength=count), 1)
            columns = [np.diff(first), *_plain_counts(data, offsets, starts, ends, first), score]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, columns)],
                names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    )
    return (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .mapInArrow(judge, f"id {kind}, {_PLAIN_FIELDS}, score double")
        .withColumnRenamed("id", id_column)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
    )
