"""Licences that texts name or quote, by a positional index of rare words.

The index holds, for every notice, the places of its words of the highest inverse
document frequency.  A text's places of these words, shifted by their places in the
notice, meet at one shift where the notice is quoted, even if other words were changed.
A notice counts only if its key phrase stands at that shift word for word.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.decontamination import text_words
from fleetlens.sources.scratch import Scratch

# Phrases that name a licence wherever they stand.
NAMES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening words of the usual notices: licence, notice, and the phrase that every copy must have.
NOTICES = [
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at "
     "http www apache org licenses license 2 0", "except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "use in source and binary forms"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either "
     "version 3 of the license or at your option any later version", "free software foundation either version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted", "for any purpose with or without fee"),
    ("lgpl-3", "under the terms of the gnu lesser general public license as published by the free software foundation "
     "either version 3 of the license or at your option any later version", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files", "granted free of charge to any person obtaining a copy"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]


def _document_counts(docs: DataFrame, text_column: str, words: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Number of texts, and of those that hold each of ``words``."""
    known = F.array(*map(F.lit, words))
    held = docs.select(F.array_intersect(text_words(F.coalesce(F.col(text_column), F.lit(""))), known).alias("held"))
    # An empty word stands for the text itself.
    counted = held.select(F.explode(F.concat("held", F.array(F.lit("")))).alias("word")).groupBy("word").count()
    counts = {row["word"]: row["count"] for row in counted.collect()}
    return counts.pop("", 0), counts


def _phrase_places(words: str, places: str, phrase: list[str], counts: dict[str, int]) -> Column:
    """Where ``phrase`` begins, looked for only around its rarest word."""
    anchor = min(phrase, key=lambda word: (counts.get(word, 0), word))
    offset = phrase.index(anchor)
    same = lambda p: (p["word"] == anchor) & (p["at"] >= offset) & (
        F.slice(words, F.greatest(p["at"] - offset, F.lit(0)) + 1, len(phrase)) == F.array(*map(F.lit, phrase))
    )
    return F.transform(F.filter(places, same), lambda p: F.struct((p["at"] - offset).alias("at"), F.lit(" ".join(phrase)).alias("word")))


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", names: dict[str, str] = NAMES,
                  notices: Sequence[tuple[str, str, str]] = NOTICES, rarest: int = 5, least_score: float = 0.6) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_words``, ``names``, ``labels`` and ``score``.

    ``names`` lists (at, label) of every place where a phrase of ``names`` stands word for
    word, in text order.  ``labels`` has their licences and those of all ``notices`` quoted in
    the text, each once, in order.  A notice is quoted where its key phrase stands and its
    ``rarest`` words of the highest inverse document frequency stand in their places, by at
    least ``least_score`` of their weight.  ``score`` is the greatest such share among the
    notices found, 1 where a name stands, else 0.

    Names and notices are short lists of the caller's: they become part of the query, and
    only the document counts of their words reach the driver.

    * Null or empty text, or no words: no places, no labels, score 0.
    * Repeated rows and null ids are scanned like all others.
    * An empty table gives an empty result; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "licences")
    split = [(label, notice.split(), phrase.split()) for label, notice, phrase in notices]
    phrases = [*map(str.split, names), *(phrase for _, _, phrase in split)]
    vocabulary = sorted({word for words in [*phrases, *(notice for _, notice, _ in split)] for word in words})
    total, counts = _document_counts(docs, text_column, vocabulary)

    index, terms = [], {min(p, key=lambda word: (counts.get(word, 0), word)) for p in phrases}
    for number, (label, notice, phrase) in enumerate(split):
        found = sorted({word for word in notice if word in counts}, key=lambda word: (counts[word], word))[:rarest]
        weights = {at: log(1 + total / counts[word]) for at, word in enumerate(notice) if word in found}
        whole = sum(weights.values())
        index += [(notice[at], number, label, at, weight / whole, 0) for at, weight in weights.items()]
        begin = next(k for k in range(len(notice)) if notice[k : k + len(phrase)] == phrase)
        index.append((" ".join(phrase), number, label, begin, 0.0, 1))
        terms |= set(found)

    words = text_words(F.coalesce(F.col(text_column), F.lit("")))
    place = lambda word, at: F.when(word.isin(*sorted(terms)), F.struct(at.alias("at"), word.alias("word")))
    places = F.when(F.arrays_overlap("words", F.array(*map(F.lit, sorted(terms)))), F.array_compact(F.transform("words", place)))
    unique = {" ".join(phrase): phrase for phrase in phrases}
    scanned = scratch.save(
        docs.select(F.col(id_column).alias("doc"), words.alias("words")).withColumn("places", places)
        .withColumn("phrases", F.concat(*(_phrase_places("words", "places", p, counts) for p in unique.values())))
        .select(F.monotonically_increasing_id().alias("row"), "doc", F.size("words").cast("long").alias("n_words"), "phrases",
                F.when(F.size("phrases") > 0, F.col("places")).alias("places")),
        "scanned",
    )
    postings = docs.sparkSession.createDataFrame(
        index, "word string, notice int, label string, offset int, weight double, is_key int")
    quoted = (
        scanned.filter("size(phrases) > 0").select("row", F.inline(F.concat("places", "phrases")))
        .join(postings, "word").groupBy("row", "notice", "label", (F.col("at") - F.col("offset")).alias("shift"))
        .agg(F.sum("weight").alias("share"), F.max("is_key").alias("has_key"))
        .filter((F.col("has_key") == 1) & (F.col("share") >= least_score))
        .groupBy("row").agg(F.collect_set("label").alias("quoted"), F.max("share").alias("share"))
    )
    label_of = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    named = F.filter("phrases", lambda p: p["word"].isin(*names))
    named = F.transform(named, lambda p: F.struct(p["at"].alias("at"), label_of[p["word"]].alias("label")))
    nothing = F.array().cast("array<struct<at: int, label: string>>")
    return scanned.select("row", "doc", "n_words", F.array_sort(F.coalesce(named, nothing)).alias("names")).join(
        quoted, "row", "left"
    ).select(
        F.col("doc").alias(id_column), "n_words", "names",
        F.array_sort(F.array_union("names.label", F.coalesce("quoted", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.least(F.coalesce("share", F.lit(0.0)), F.lit(1.0))).alias("score"),
    )
