"""Removal of repeated lines against levelled sorted runs of line hashes.

Documents are taken in batches of ascending ids.  Hashes of the lines seen so far
lie in runs: tables bucketed and sorted by hash.  A new batch is merge-anti-joined with
every run; what no run holds becomes a run of its own, with the document it came from.  Before a batch, levels
with ``fan_in`` runs are compacted into one run of the next level, so a batch meets
only a logarithmic number of runs, and runs are never shuffled for a join.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import WHITE_SPACE, ascii_lower, hash_pair, with_row_key
from fleetlens.sources.scratch import Scratch

_HASH = ["low", "high"]
_LAST = (1 << 63) - 1


class LineRuns:
    """Levelled runs of line hashes, each a bucketed and sorted table."""

    def __init__(self, spark: SparkSession, scratch: Scratch, fan_in: int = 2):
        self.spark, self.scratch, self.fan_in = spark, scratch, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, *_HASH).write.option("path", self.scratch.path(name))
         .bucketBy(self.buckets, *_HASH).sortBy(*_HASH).saveAsTable(name))
        return name

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> DataFrame:
        """Store those of ``lines`` (hash and first document) that no run holds as a run
        of their own and return it."""
        self.compact()
        fresh = self._write(reduce(lambda left, run: left.join(run, _HASH, "left_anti"), self.runs(), lines))
        self.levels[0].append(fresh)
        return self.spark.table(fresh)

    def compact(self) -> None:
        """Merge the runs of every full level into one run of the next."""
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fan_in:
                merged = self._write(reduce(DataFrame.union, map(self.spark.table, level)))
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(merged)
                self._remove(level)

    def _remove(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")
            self.scratch.drop(name)
        names.clear()

    def close(self) -> None:
        for level in self.levels:
            self._remove(level)


def _line_hashes(rows: DataFrame, least_chars: int) -> DataFrame:
    """``doc, text_hash, position, low, high`` of every line long enough to count."""
    key = F.btrim(F.col("line"), F.lit(WHITE_SPACE))
    return (
        rows.select("doc", "text_hash", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .select("doc", "text_hash", "position", key.alias("key"))
        .filter(F.length("key") >= least_chars)
        .select("doc", "text_hash", "position", *hash_pair(ascii_lower(F.col("key")), *_HASH))
    )


def _batches(docs: DataFrame, id_column: str, count: int) -> list:
    """Conditions that split ``docs`` into ranges of ascending ids of about equal size."""
    cuts = docs.agg(
        F.percentile_approx(id_column, [k / count for k in range(1, count)], 1000).alias("cuts")
    ).first()["cuts"] if count > 1 else None
    cuts = sorted(set(cuts or []))
    column, bounds = F.col(id_column), [None, *cuts, None]
    return [
        reduce(lambda a, b: a & b, [column > low if low is not None else F.lit(True),
                                    column <= high if high is not None else F.lit(True)])
        if high is not None else (column > low) | column.isNull() if low is not None else F.lit(True)
        for low, high in zip(bounds, bounds[1:])
    ]


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        least_chars: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` with repeated lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    Texts are split at line feeds.  A line's key is the line without white space at
    both ends, A-Z in lower case.  Lines whose key has ``least_chars`` characters or
    more and stands in several documents stay only in the document of the smallest
    id, there as often as they occur; all other lines stay.

    * Null or empty text: one empty line, nothing dropped, an empty text.
    * Null id: such rows count as one document after all others.
    * Repeated ids: rows of one id count as one document.
    * An empty table gives an empty result.
    * Other columns are passed through, but those named like a result are replaced.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "line-dedup")
    seen = LineRuns(spark, scratch)
    dropped = []
    for number, chosen in enumerate(_batches(docs, id_column, batches)):
        rows = with_row_key(docs.filter(chosen), id_column, text_column)
        lines = _line_hashes(rows, least_chars)
        owner = F.coalesce("doc", F.lit(_LAST))
        first = seen.add(lines.groupBy(*_HASH).agg(F.min(owner).alias("owner")))
        again = lines.withColumn("owner", owner).join(first, [*_HASH, "owner"], "left_anti")
        dropped.append(scratch.save(
            again.groupBy("doc", "text_hash").agg(F.collect_set("position").alias("positions")), f"dropped-{number}"
        ))
    seen.close()

    text = F.coalesce(F.col(text_column), F.lit(""))
    packed = docs.select(
        F.struct(*map(F.col, docs.columns)).alias("row"), F.col(id_column).alias("id"), text.alias("text"),
        F.xxhash64(text).alias("hash"),
    )
    lines = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("positions"))
    kept = F.when(F.col("positions").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda at: F.get(lines, at)), "\n")
    )
    match = F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("text_hash"))
    results = {
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.size(F.coalesce("positions", F.array().cast("array<int>"))).cast("long"),
    }
    columns = [kept.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns if c not in results]
    return packed.join(reduce(DataFrame.union, dropped), match, "left").select(
        *columns, *(column.alias(name) for name, column in results.items())
    )
