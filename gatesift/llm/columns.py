"""Column expressions shared by the training-text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text with null read as the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only.

    Text of one byte per character takes the fast built-in ``lower``, which
    does the same there; other text goes through ``translate``.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def digest_pair(value: Column) -> Column:
    """A 128-bit digest as two longs: two 64-bit hashes with different seeds."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))
