"""The operators applied to whole tables, with the columns a report needs."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.byte_bpe import decode, encode
from fleetlens.llm.decontamination import find_passages, items_in_passages, words_in_passages
from fleetlens.llm.language_id import identify_language, learn_languages
from fleetlens.llm.licences import scan_licences
from fleetlens.llm.line_dedup import drop_repeated_lines
from fleetlens.llm.main_text import extract_main_text, learn_blocks
from fleetlens.llm.near_duplicates import near_duplicates
from fleetlens.llm.text_quality import judge_quality, learn_ratios
from fleetlens.llm.toxicity import learn_toxicity, score_toxicity
from fleetlens.llm.url_rules import judge_urls
from fleetlens.llm.vector_codes import encode_vectors
from fleetlens.llm.warc import read_archives, write_archives
from fleetlens.sources.scratch import Scratch

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(count: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``count``."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many were dropped as repeated, and a digest of the rest."""
    kept = drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a copied passage of a benchmark item."""
    found = find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = items_in_passages(F.col("passages"))
    return found.select("doc_id", "n_words", words_in_passages(F.col("passages")).alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document; those labelled good are the trusted ones."""
    docs = _table(spark, folder, "documents")
    good = _table(spark, folder, "labels").filter("quality = 1").select("doc_id").distinct().withColumn("trusted", F.lit(True)).hint("broadcast")
    return judge_quality(docs, learn_ratios(docs.select("doc_id", "text").join(good, "doc_id", "left"), "trusted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without the fold that is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    models = learn_languages(docs.filter(_fold(5) != 0))
    return identify_language(docs.select("doc_id", held_out, "text"), models).drop("text")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of what they decode to."""
    encoded = encode(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    digest = F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
    counted = encoded.withColumns({"n_tokens": F.size("token_ids").cast("long"), "ids_sha256": digest})
    return decode(counted).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size and digest of the
    record, and for a revisit the page that holds its payload."""
    index = write_archives(_table(spark, folder, "pages"), Scratch(spark, "archives"))
    digest = F.when(F.col("payload").isNotNull(), F.sha1("payload"))
    return read_archives(index).withColumn("payload_sha1", digest).select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to", "payload_sha1",
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the fold that is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    weights = learn_toxicity(docs, _table(spark, folder, "labels").filter(_fold(3) != 1))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    return score_toxicity(docs.select("doc_id", held_out, "text"), weights).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, learn_blocks(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, its error, and a digest of the codebooks."""
    codes, codebooks = encode_vectors(_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = scan_licences(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.at").cast("long").alias("first_word"), F.array_max("names.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("names.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score",
    )
