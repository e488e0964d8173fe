"""Removes lines that many documents share (menus, notices, footers).

Every text is split into lines, and each line gets a key: the line without
outer white space and with A-Z lower-cased.  Keys are hashed, each document
counts once per key, and lines whose key reaches the threshold go.  Only
hashes and positions travel for this.  What to drop depends on the text
alone, so it is worked out once per distinct text and joined back to the
documents, where the other lines are put together again in their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.llm.columns import ASCII_SPACE, ascii_lower, digest_pair, read_documents, whole_text


def line_keys(text: Column, min_chars: int) -> Column:
    """A digest per line, null where the key is shorter than ``min_chars``."""

    def key_digest(line: Column) -> Column:
        key = F.btrim(line, F.lit(ASCII_SPACE))
        return F.when(F.char_length(key) >= min_chars, digest_pair(key))

    return F.transform(F.split(ascii_lower(text), "\n", -1), key_digest)


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, text: str = "text"
) -> DataFrame:
    """Drops every line whose key occurs in at least ``min_docs`` documents.

    Returns the columns of ``docs`` and a struct ``line_dedup`` with ``text``
    (the lines that stay, joined by line feeds), ``n_lines`` and
    ``n_dropped``.  A column that already has this name is replaced.

    Each row is a document.  A null or empty text is one empty line.  A key
    shorter than ``min_chars`` characters never counts.  If every line goes,
    the text is empty.  An empty table gives an empty result.
    """
    whole = whole_text(text)
    lines = docs.select(digest_pair(whole).alias("digest"), line_keys(whole, min_chars).alias("keys"))
    common = (
        lines.select(F.explode(F.array_distinct("keys")).alias("key"))
        .filter(F.col("key").isNotNull())
        .groupBy("key.a", "key.b")
        .agg(F.count(F.lit(1)).alias("docs"))
        .filter(F.col("docs") >= min_docs)
        .select("a", "b")
    )
    placed = lines.select("digest", F.posexplode("keys").alias("position", "key")).select(
        "digest", "position", "key.a", "key.b"
    )
    dropped = (
        placed.join(common, ["a", "b"], "left_semi")
        .groupBy("digest")
        .agg(F.collect_set("position").alias("drop"))
        .select(F.col("digest.a").alias("_digest_a"), F.col("digest.b").alias("_digest_b"), "drop")
    )
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "line_dedup"])
    packed = docs.select(row.alias("row"), whole.alias("whole"), digest_pair(whole).alias("digest")).select(
        "row", "whole", F.col("digest.a").alias("_digest_a"), F.col("digest.b").alias("_digest_b")
    )
    joined = packed.join(dropped, ["_digest_a", "_digest_b"], "left").select(
        "row", F.split("whole", "\n", -1).alias("lines"), F.coalesce("drop", F.array().cast("array<int>")).alias("drop")
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drop"))
    # The lines are bound to a lambda variable so that the text is split once, not once per line.
    kept = F.flatten(
        F.transform(F.array("lines"), lambda own: F.transform(stay, lambda position: F.get(own, position)))
    )
    result = joined.select(
        "row",
        F.struct(
            F.array_join(kept, "\n").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size("drop").cast("long").alias("n_dropped"),
        ).alias("line_dedup"),
    )
    return result.select("row.*", "line_dedup")


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines found in ten or more ``documents`` go; counts and a digest of what stays."""
    cleaned = drop_common_lines(read_documents(spark, folder).select("doc_id", "text"))
    return cleaned.select(
        "doc_id",
        "line_dedup.n_lines",
        "line_dedup.n_dropped",
        F.sha2("line_dedup.text", 256).alias("kept_sha256"),
    )
