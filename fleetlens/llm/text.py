"""Text expressions shared by the operators that run on built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def hash_pair(text: Column, low: str, high: str) -> list[Column]:
    """Two independent 64-bit hashes of ``text`` that together stand for it."""
    return [F.xxhash64(text).alias(low), F.xxhash64(F.lit(low), text).alias(high)]


def with_row_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc, text_hash, text``: the id with a hash of the text tells rows of one id apart."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("doc"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
