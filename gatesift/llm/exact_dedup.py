"""Exact deduplication by sorting content.

Rows are range-partitioned by their normalised text: Spark samples the keys
and picks the splitters.  The key is the start of the text, then a hash of
all of it, then the id.  Sampled keys therefore stay short however long the
texts are, and a text that fills a third of the table is split at some id and
spreads over many partitions.  Sorting each partition puts equal texts side
by side, and whole texts are compared there.  A cut between partitions can
split one group at most, so the table of split groups is shorter than the
list of partitions and is broadcast to stitch them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatesift.llm.columns import ascii_lower, read_documents, whole_text
from gatesift.session import cut_lineage

#: Characters of the text that lead the sort key.
HEAD_CHARS = 24


def _sorted_groups(docs: DataFrame, text: str, id_column: str, keep: str, carry_rows: bool) -> DataFrame:
    """One row per document: its group within its partition and its rank there.

    With ``carry_rows`` only the first row of each group is returned, with all
    columns of ``docs`` packed in ``row``.
    """
    norm = ascii_lower(whole_text(text))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]) if carry_rows else F.lit(None).cast("string")
    keyed = docs.select(
        F.col(id_column).alias("id"), norm.alias("norm"), row.alias("row")
    ).select("*", F.substring("norm", 1, HEAD_CHARS).alias("head"), F.xxhash64("norm").alias("hash"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keyed.repartitionByRange(partitions, "head", "hash", "id").withColumn("part", F.spark_partition_id())
    group = Window.partitionBy("part", "head", "hash", "norm")
    best_first = F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last()
    ranked = ranged.select(
        "id",
        "part",
        "norm",
        "row",
        F.row_number().over(group.orderBy(best_first)).alias("rank"),
        F.first("id").over(group.orderBy(best_first)).alias("best"),
        F.count(F.lit(1)).over(group).alias("copies"),
    )
    if carry_rows:
        ranked = ranked.filter("rank = 1")
    marked = ranked.select("id", "part", "rank", "best", "copies", "row", F.sha2("norm", 256).alias("text_sha256"))
    # Splitters are sampled anew in every run of the plan; later steps need one and the same cut.
    return cut_lineage(marked)


def _order(best: Column, part: Column, keep: str) -> Column:
    if keep == "largest":
        return F.max(F.struct(best.alias("best"), (-part).alias("part")))
    return F.min(F.struct(best.isNull().alias("none"), best.alias("best"), (-part).alias("part")))


def _stitched(groups: DataFrame, keep: str) -> DataFrame:
    """Joins the parts of groups that a partition boundary cut."""
    split = (
        groups.filter("rank = 1")
        .groupBy("text_sha256")
        .agg(
            F.count(F.lit(1)).alias("parts"),
            F.sum("copies").alias("all_copies"),
            _order(F.col("best"), F.col("part"), keep).alias("winner"),
        )
        .filter("parts > 1")
        .select("text_sha256", "all_copies", F.col("winner.best").alias("all_best"), (-F.col("winner.part")).alias("home"))
    )
    cut = F.col("all_copies").isNotNull()
    return groups.join(F.broadcast(split), "text_sha256", "left").select(
        "id",
        "row",
        "text_sha256",
        F.when(cut, F.col("all_best")).otherwise(F.col("best")).alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"),
        ((F.col("rank") == 1) & (~cut | (F.col("home") == F.col("part")))).alias("kept"),
    )


def mark_exact_duplicates(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", keep: str = "smallest"
) -> DataFrame:
    """Groups documents whose texts are equal after lower-casing A-Z.

    Returns one row per document: the id column, ``keep_id`` (the id of the
    row that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text).  ``keep`` is ``"smallest"`` or ``"largest"``.

    A null text counts as empty.  A null id never wins against another id.
    Of fully repeated rows exactly one is kept.  An empty table gives an
    empty result.  Other columns are ignored.
    """
    groups = _sorted_groups(docs, text, id_column, keep, carry_rows=False)
    return _stitched(groups, keep).select(
        F.col("id").alias(id_column), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", keep: str = "smallest"
) -> DataFrame:
    """One whole row of ``docs`` for each distinct text (see ``mark_exact_duplicates``)."""
    groups = _sorted_groups(docs, text, id_column, keep, carry_rows=True)
    return _stitched(groups, keep).filter("kept").select("row.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts of ``documents``; of each group the row with the largest id stays."""
    return mark_exact_duplicates(read_documents(spark, folder), keep="largest")
