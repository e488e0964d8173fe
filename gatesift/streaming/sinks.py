"""Replay-safe sinks for ``foreachBatch``.

A micro-batch may run twice after a failure.  Batch outputs are written to
a folder named by the batch id with overwrite, so a replay replaces its own
earlier attempt.  Tables that are updated in place (upserts) are kept as
versions: version k is built from the newest version below k and batch k,
so replaying batch k rebuilds the same version k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def batch_folders(spark: SparkSession, table: str, prefix: str = "batch_id=") -> list[int]:
    """Ids of the batch (or version) folders under ``table``, ascending."""
    fs, p = _jvm_fs(spark, table)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                ids.append(int(name[len(prefix):]))
            except ValueError:
                continue
    return sorted(ids)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows written by ``write_batch`` (optionally only batches below ``before``)."""
    ids = [i for i in batch_folders(spark, table) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/batch_id={i}" for i in ids])


def batch_of(path: str) -> Column:
    """The batch that wrote a file, from the file's path."""
    return F.regexp_extract(path, r"/batch_id=(\d+)/", 1).cast("long")


def read_numbered(spark: SparkSession, table: str, schema: str, ids: list[int]) -> DataFrame:
    """The rows of some batches, with their ``batch_id``."""
    return spark.read.schema(schema).parquet(*[f"{table}/batch_id={i}" for i in ids]).withColumn("batch_id", batch_of("_metadata.file_path"))


def write_shares(rows: DataFrame, table: str) -> None:
    """Stores rows under their ``batch_id``, replacing what the same batches stored before."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table)


def note_ids(ids: DataFrame, table: str, batch_id: int) -> None:
    """Adds a batch's ``request_id`` by ``day``, one file each; a replay replaces its own earlier attempt."""
    ids.repartition("day").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "day", "batch_id").parquet(table)


def seen_ids(spark: SparkSession, table: str, days: list[str], before: int) -> DataFrame:
    """The ``request_id`` values that batches below ``before`` noted for ``days``."""
    fs, _ = _jvm_fs(spark, table)
    folders = [f"{table}/day={d}" for d in days]
    found = [f for f in folders if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f))]
    if not found:
        return spark.createDataFrame([], "request_id long")
    noted = spark.read.schema("request_id long, batch_id long, day string").option("basePath", table).parquet(*found)
    return noted.filter(F.col("batch_id") < before).select("request_id")


def latest_version(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest version of a versioned table (below ``before`` when given), or an empty table."""
    ids = [i for i in batch_folders(spark, table, "v=") if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/v={ids[-1]}")


def write_version(df: DataFrame, table: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/v={version}")
