"""Order-dependent operators that scale: gap-free numbering and first-row dedup.

A window with no partition key (``row_number() over (order by ...)``) runs
in a single task.  ``dense_index`` instead range-partitions by the order,
numbers rows inside each partition and adds per-partition offsets taken
from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesift.session import cut_lineage


def dense_index(df: DataFrame, order: list[Column | str], name: str = "index", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in ``order`` without gaps.

    ``order`` must be unique per row for the numbering to be deterministic.
    The range-partitioned, sorted rows are written to the checkpoint folder
    once, so both passes (partition counts and numbering) read the same
    partitioning even if an executor is lost in between.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    # One row per partition: a size bound of the partition count.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("long"))
        .drop("_part", "_mono", "_first", "_offset")
    )


def first_by(df: DataFrame, keys: list[str], order: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that comes first in ``order``.

    A hash aggregate of ``min(struct(order, rest))``: it combines map-side
    before the shuffle, so a key repeated in a third of all rows costs one
    partial row per task rather than one huge window partition.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + keep])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + keep])


def last_by(df: DataFrame, keys: list[str], order: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that comes last in ``order`` (see ``first_by``)."""
    keep = keep if keep is not None else [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + keep])).alias("_last")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in order + keep])
