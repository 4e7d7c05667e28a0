"""Passages of benchmark items in training documents, by a positional inverted index.

The index holds postings (term, document, position) of the training texts for the
rarest terms of every benchmark window.  Postings are shifted by the term's place in
the item, so that the terms of one passage meet at one shift; only where a window's
rarest terms all meet are the words themselves compared.  Rare terms that stand
close to their places, but not exactly, make a proximity match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlens.llm.text import ascii_lower, with_row_key
from fleetlens.sources.scratch import Scratch

# Tasks that share the matches of one common item.
ITEM_SHARES = 32
# Texts are moved for comparison if their hash modulo this is that of a text with a match.
TAGS = 1 << 20

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of a text: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(text), _NO_WORD), "")


def _items(benchmark: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``item, item_id, words`` of every item that has words."""
    words = text_words(F.coalesce(F.col(text_column), F.lit("")))
    return (
        benchmark.select(F.col(id_column).cast("string").alias("item_id"), words.alias("words"))
        .distinct().filter(F.size("words") > 0)
        .select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words")
    )


def _windows(items: DataFrame, counts: DataFrame, window: int, rarest: int) -> DataFrame:
    """``item, start, rare``: each window's rarest terms with their places in the item.

    Windows with a term that no document holds are left out, and so are those that
    repeat an earlier window of the item: they occur in the same places.
    """
    last = F.greatest(F.size("words") - window, F.lit(0))
    starts = items.select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
    starts = starts.groupBy("item", F.slice("words", F.col("start") + 1, window).alias("words")).agg(F.min("start").alias("start"))
    places = items.select("item", F.size("words").alias("length"), F.posexplode("words").alias("at", "term"))
    last = F.greatest(F.col("length") - window, F.lit(0))
    begins = F.sequence(F.greatest(F.col("at") - window + 1, F.lit(0)), F.least("at", last))
    return (
        places.join(counts, "term", "left")
        .select("item", F.explode(begins).alias("start"), F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term").alias("place"))
        .join(starts.select("item", "start"), ["item", "start"], "left_semi")
        .groupBy("item", "start").agg(F.sort_array(F.collect_list("place")).alias("places"))
        .filter(F.col("places")[0]["n"] > 0)
        .select("item", "start", F.slice("places", 1, rarest).alias("rare"))
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", window: int = 10,
                  rarest: int = 2, slack: int = 3) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_words``, and what it shares with ``benchmark``.

    ``passages`` lists (item_id, position, length) of every window of ``window``
    item words that stands in the document word by word; an item of fewer words is
    one window.  ``near_items`` lists items with a window whose ``rarest`` terms all stand
    within ``slack`` words of where they would in a copy, whether or not it is one.

    * Null or empty text, or no words: nothing found; items without words never occur.
    * Repeated documents are each reported; repeated items count once.
    * Null ids of documents are kept; items without an id are found with a null id.
    * Empty tables: no rows, or no passages.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = scratch.save(_items(benchmark, item_column, item_text_column), "items")
    rows = with_row_key(docs, id_column, text_column)
    vocabulary = scratch.save(items.select(F.explode("words").alias("term")).distinct(), "vocabulary")
    words = rows.select(F.explode(text_words(F.col("text"))).alias("term"))
    counts = scratch.save(words.join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("n")), "counts")
    windows = scratch.save(_windows(items, counts, window, rarest), "windows")
    places = windows.select("item", F.explode("rare").alias("rare")).select("item", "rare.at", "rare.term").distinct()
    places = scratch.save(places, "places")

    # Repeated rows share their postings.
    postings = scratch.save(
        rows.select("doc", "text_hash", F.posexplode(text_words(F.col("text"))).alias("position", "term"))
        .join(places.select("term").distinct(), "term").distinct(),
        "postings",
    )
    shifted = postings.join(places, "term").select(
        "doc", "text_hash", "item", (F.col("position") - F.col("at")).alias("shift"), "at"
    )
    along = Window.partitionBy("doc", "text_hash", "item").orderBy("shift")
    rare = windows.groupBy("item").agg(
        F.collect_list(F.struct("start", F.col("rare.at").alias("at"))).alias("windows"),
        F.min(F.size("rare")).alias("fewest"),
    )

    def shared(table: DataFrame) -> DataFrame:
        return table.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(ITEM_SHARES - 1))))

    def complete(places: str) -> Column:
        inside = F.filter("windows", lambda w: F.size(F.array_except(w["at"], F.col(places))) == 0)
        return F.transform(inside, lambda w: w["start"])

    aligned = (
        shifted.withColumn("exact", F.collect_set("at").over(along.rangeBetween(0, 0)))
        .withColumn("close", F.collect_set("at").over(along.rangeBetween(0, slack)))
        .groupBy("doc", "text_hash", "item", "shift").agg(F.first("exact").alias("exact"), F.first("close").alias("close"))
        .withColumn("share", F.pmod("text_hash", F.lit(ITEM_SHARES)).cast("int"))
        .join(shared(rare), ["item", "share"]).filter(F.size("close") >= F.col("fewest"))
        .select("doc", "text_hash", "item", "share", "shift", complete("exact").alias("starts"),
                (F.size(complete("close")) > 0).alias("near"))
        .filter("near")
        .join(shared(items), ["item", "share"])
        .groupBy("doc", "text_hash")
        .agg(F.collect_list(F.struct("item_id", "shift", "starts", "words")).alias("found"))
    )
    found = scratch.save(aligned.select(F.col("doc").alias("_doc"), F.col("text_hash").alias("_hash"), "found"), "found")
    scratch.drop("postings")

    def copied(match: Column) -> Column:
        size = F.least(F.lit(window), F.size(match["words"]))
        same = F.filter(match["starts"], lambda start: (match["shift"] + start >= 0) & (
            F.slice("words", F.greatest(match["shift"] + start, F.lit(0)) + 1, size) == F.slice(match["words"], start + 1, size)
        ))
        return F.transform(same, lambda start: F.struct(
            match["item_id"].alias("item_id"), (match["shift"] + start).alias("position"), size.alias("length")
        ))

    # Only texts with a match go to where the matches are, at every size alike.
    tag = F.pmod("text_hash", F.lit(TAGS))
    tags = found.select(F.pmod("_hash", F.lit(TAGS)).alias("tag")).distinct().withColumn("matched", F.lit(True))
    counted = (
        rows.withColumn("tag", tag).join(F.broadcast(tags), "tag", "left")
        .select("doc", "text_hash", F.size(text_words(F.col("text"))).cast("long").alias("n_words"), F.when(F.col("matched"), F.col("text")).alias("text"))
    )
    found_here = F.coalesce("found", F.array().cast(found.schema["found"].dataType))
    return (
        counted.join(found.hint("merge"), F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")), "left")
        .select("doc", "n_words", text_words(F.col("text")).alias("words"), found_here.alias("found"))
        .select(
            F.col("doc").alias(id_column), "n_words", F.flatten(F.transform("found", copied)).alias("passages"),
            F.array_sort(F.array_distinct(F.transform("found", lambda m: m["item_id"]))).alias("near_items"),
        )
    )


def words_in_passages(passages: Column) -> Column:
    """Number of document words inside any of ``passages``."""
    covered = F.transform(passages, lambda p: F.sequence(p["position"], p["position"] + p["length"] - 1))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")


def items_in_passages(passages: Column) -> Column:
    """Ids of the items that ``passages`` come from, each once, in text order."""
    ids = F.array_distinct(F.transform(passages, lambda p: p["item_id"]))
    return F.array_sort(F.array_compact(ids))
