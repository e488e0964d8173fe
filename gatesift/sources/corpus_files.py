"""Corpus files: headed CSV (minimal quoting, edge whitespace kept) and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_SCHEMA = "index BIGINT, payload STRING, is_malicious INT, injection_type STRING"

# Quote only where needed, double quotes escaped by doubling, never trim.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
}


def write_corpus_csv(corpus: DataFrame, path: str) -> None:
    """Write the corpus in index order as headed CSV part files."""
    corpus.orderBy("index").write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_corpus_parquet(corpus: DataFrame, path: str) -> None:
    corpus.write.mode("overwrite").parquet(path)


def read_corpus_csv(spark: SparkSession, path: str, schema: str = CORPUS_SCHEMA) -> DataFrame:
    """Read a corpus written by ``write_corpus_csv`` (all text as written, no NA conversion)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Any headed CSV with every column as text; ``NA``, ``null`` and the like stay texts, a missing value is empty.

    Values hold no line breaks, so that large files can be read in parts.
    """
    table = spark.read.options(**CSV_OPTIONS | {"multiLine": "false", "inferSchema": "false"}).csv(path)
    return table.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in table.columns])
