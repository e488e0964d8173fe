"""Shards of limited size by extendible hashing.

The directory is indexed by the leading bits of a hash of the document key.
A bucket over the byte limit splits on its next bit; the others stay as they
are, so a shard's documents move only when the shard itself grows too large.
One aggregation gives the sizes of all prefixes of the next few bits, and
only documents of buckets that are still too large enter the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.llm.columns import read_documents, whole_text
from gatesift.session import cut_lineage

HASH_BITS = 128
#: Bits that one pass over the oversized buckets looks ahead.
STEP_BITS = 12


def _hash_bits(*columns: Column) -> Column:
    """128 hash bits as a text of 0 and 1."""
    halves = [F.lpad(F.bin(F.xxhash64(F.lit(seed), *columns)), 64, "0") for seed in (1, 2)]
    return F.concat(*halves)


def assign_shards(
    docs: DataFrame, max_bytes: int = 32 * 1024 * 1024, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Gives every document a shard of at most ``max_bytes`` of UTF-8 text.

    Returns one row per document: the id column, ``bytes``, ``shard`` (the hash
    bits that its documents share, empty for the only shard), ``shard_docs``
    and ``shard_bytes``.

    A null text has 0 bytes.  The first half of the bits depends on the id
    alone, the second on the place in the input, so that repeated and null ids
    stay together unless they fill more than a shard.  A document longer than
    the limit gets a shard without any other text.  An empty table gives an
    empty result.
    """
    place = F.monotonically_increasing_id()
    bits = F.concat(F.substring(_hash_bits(F.col(id_column)), 1, 64), F.substring(_hash_bits(place), 1, 64))
    # Written once: the place in the input must not change between the passes.
    rows = cut_lineage(
        docs.select(F.col(id_column).alias("id"), F.octet_length(whole_text(text)).cast("long").alias("bytes"), bits.alias("bits"))
    )
    directory = None
    depth, open_rows = 0, rows.select("bytes", "bits")
    while True:
        last = min(depth + STEP_BITS, HASH_BITS)
        # Sizes at the finest level first; the coarser levels add those up.
        cells = open_rows.groupBy(F.substring("bits", 1, last).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("docs"), F.count_if(F.col("bytes") > 0).alias("filled")
        )
        levels = cells.select(
            "cell", "bytes", "docs", "filled", F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth")
        )
        prefix = F.expr("substring(cell, 1, depth)")
        sizes = levels.groupBy(prefix.alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs"), F.sum("filled").alias("filled")
        )
        fits = (F.col("bytes") <= max_bytes) | (F.col("filled") <= 1) | (F.length("prefix") == HASH_BITS)
        sizes = cut_lineage(sizes.withColumn("fits", fits))
        # A shard is a prefix that fits while the prefix one bit shorter does not.
        parents = sizes.filter("not fits").select(F.col("prefix").alias("parent"))
        parent = F.expr("substring(prefix, 1, length(prefix) - 1)")
        split = sizes.filter(F.col("fits") & (F.length("prefix") > depth)).join(parents, parent == F.col("parent"), "left_semi")
        whole = sizes.filter(F.col("fits") & (F.length("prefix") == depth))
        found = whole.unionByName(split).select("prefix", F.col("bytes").alias("shard_bytes"), F.col("docs").alias("shard_docs"))
        directory = found if directory is None else directory.unionByName(found)
        too_large = sizes.filter(~F.col("fits") & (F.length("prefix") == last)).select("prefix")
        if too_large.isEmpty():
            break
        open_rows = open_rows.join(too_large, F.substring("bits", 1, last) == F.col("prefix"), "left_semi")
        depth = last
    return _look_up(rows, cut_lineage(directory), id_column)


def _look_up(rows: DataFrame, directory: DataFrame, id_column: str) -> DataFrame:
    """Joins each row to the one directory entry that its bits start with."""
    depths = [r[0] for r in directory.select(F.length("prefix")).distinct().collect()]  # at most 129 numbers
    prefixes = F.explode(F.transform(F.array(*map(F.lit, depths)), lambda n: F.substr(F.col("bits"), F.lit(1), n)))
    if not depths:
        prefixes = F.lit("")
    return (
        rows.withColumn("prefix", prefixes)
        .join(directory, "prefix")
        .select(F.col("id").alias(id_column), "bytes", F.col("prefix").alias("shard"), "shard_docs", "shard_bytes")
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = 32 * 1024 * 1024, id_column: str = "doc_id") -> None:
    """Writes ``docs``, whose ids must be unique, as Parquet folders ``shard=<bits>`` under ``path``."""
    shards = assign_shards(docs, max_bytes, id_column=id_column).select(id_column, F.concat(F.lit("b"), "shard").alias("shard"))
    docs.drop("shard").join(shards, id_column).repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each of the ``documents``, 32 MiB of text at most."""
    return assign_shards(read_documents(spark, folder))
