"""Raw collection files, read in parallel and numbered in file order.

Spark cuts large files into blocks at line feeds.  Each block's lines are
counted, the counts are summed in file order, and every line gets its number
without a shuffle of the lines.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatesift.functions.text import BOM, decode_utf8_dropping_invalid


def collection_files(spark: SparkSession, names: list[str], folder: str) -> tuple[dict[str, tuple[str, str]], list[str]]:
    """The path and the encoded path of each named file that ``folder`` has, and the names of those it hasn't."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found, missing = {}, []
    for name in names:
        file = path(root, path(None, None, name))
        if fs.exists(file) and fs.getFileStatus(file).isFile():
            full = fs.getFileStatus(file).getPath()
            found[name] = (full.toString(), full.toUri().getRawPath())
        else:
            missing.append(name)
    return found, missing


def read_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """``file`` (its encoded path), ``line_no`` (0, 1, 2, ... in file order) and ``text`` for each line of uncompressed files.

    Bytes outside valid UTF-8 sequences are dropped first.  Then a line ends at
    CR LF, at LF or at a lone CR; an ending at the end of a file starts no
    further line.  Leading byte order marks are dropped, all other white space stays.
    """
    literal = [re.sub(r"([\\*?{}\[\]])", r"\\\1", f) for f in files]  # no sign of a name is a wildcard
    records = spark.read.option("lineSep", "\n").text(literal).select(
        F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"), F.octet_length("value").alias("bytes"), decode_utf8_dropping_invalid("value").alias("record"),
    )
    parts = F.split(F.regexp_replace("record", r"\r\z", ""), "\r", -1)
    lines = records.select(
        "file", "block", "size", "bytes", F.posexplode(parts).alias("part", "text"), ((F.col("bytes") > 0) & (F.col("record") == "")).alias("dropped"),
    ).withColumn("place", F.monotonically_increasing_id())

    # One row for each block of a file.
    blocks = lines.groupBy("file", "block").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("size").alias("size"),
        F.sum(F.when(F.col("part") == 0, F.col("bytes") + 1).otherwise(0)).alias("bytes"),
    )
    whole, before = Window.partitionBy("file"), Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Without a last line feed there is one byte less than counted.  Spark may skip a mark of three bytes at the start.
    unended = (F.sum("bytes").over(whole) - F.col("size")).isin(1, -2)
    starts = blocks.select(
        "file", "block", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
        F.when(unended, F.sum("n").over(whole) - 1).alias("tail"),
    )
    numbered = lines.join(starts, ["file", "block"]).withColumn("line_no", F.col("start") + F.col("place") - F.col("first"))
    # Nothing but invalid bytes after the last line feed is no line.
    real = ~F.col("dropped") | F.col("tail").isNull() | (F.col("line_no") != F.col("tail"))
    return numbered.filter(real).select("file", "line_no", F.regexp_replace("text", rf"\A{BOM}+", "").alias("text"))


def read_collection_files(spark: SparkSession, sources: DataFrame, folder: str) -> DataFrame:
    """The lines of all attack collections that the manifest ``sources`` lists with the format ``lines``.

    Returns ``source_rank``, ``injection_type``, ``line_no`` and ``text``.  Listed files that
    ``folder`` doesn't have are reported and skipped; files that aren't listed are ignored.
    """
    listed = sources.filter("format = 'lines'").select("source_name", "source_rank", "injection_type")
    rows = listed.collect()  # the manifest names files, of which there are few
    found, missing = collection_files(spark, sorted({r.source_name for r in rows}), folder)
    for name in missing:
        print(f"missing collection file, skipped: {name}")
    kinds = "file string, source_rank int, injection_type string"
    manifest = spark.createDataFrame([(found[r.source_name][1], r.source_rank, r.injection_type) for r in rows if r.source_name in found], kinds)
    if not found:
        return manifest.select("source_rank", "injection_type", F.lit(0).cast("long").alias("line_no"), F.lit("").alias("text"))
    return read_lines(spark, [path for path, _ in found.values()]).join(manifest, "file").select("source_rank", "injection_type", "line_no", "text")
