"""A corpus of raw documents made ready for training: known languages, no repeated lines,
no near copies, no benchmark passages, encoded as tokens.

``STAGES`` lists the stages in order.  Each takes the session, the documents that the
stage before it kept, and the folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.byte_bpe import encode
from fleetlens.llm.decontamination import find_passages
from fleetlens.llm.language_id import identify_language, learn_languages
from fleetlens.llm.line_dedup import drop_repeated_lines
from fleetlens.llm.near_duplicates import near_duplicates
from fleetlens.sources.scratch import Scratch


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled ones teach."""
    judged = identify_language(docs, learn_languages(docs))
    return judged.filter("not rejected").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that a document of a smaller id has."""
    kept = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaked = found.filter(F.size("passages") > 0).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left_anti")


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the byte offset at which each token ends."""
    return encode(docs).select("doc_id", "lang", "source", "token_ids", "token_ends")


STAGES = [
    ("known languages", known_languages),
    ("without repeated lines", without_repeated_lines),
    ("without near copies", without_near_copies),
    ("without benchmark passages", without_benchmark_passages),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, folder), f"stage-{number}")
    return docs
