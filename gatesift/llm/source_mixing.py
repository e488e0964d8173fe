"""Mixes sources to target weights by cube-method balanced sampling.

Each source gets a target number of words.  A document is taken
``target / source size`` times on average: the whole part of this ratio for
certain, and once more with the remaining probability.  Drawing the extra
copies independently would miss the targets by chance, so the cube method
(Deville and Tille, 2004) moves the probabilities of three documents at a time
along the one direction that changes neither the expected words nor the
expected number of documents, until one of them is 0 or 1.  Each block of
documents leaves at most two undecided.  These gather into new blocks, level
by level, until one small block per source is left, which is rounded with a
random draw.

Reference: Chauvet and Tille, "A fast algorithm for balanced sampling", 2006.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatesift.llm.columns import digest_pair, read_documents, whole_text
from gatesift.operators.ordering import dense_index
from gatesift.session import cut_lineage

#: Documents decided together in one task.
BLOCK_ROWS = 20_000
#: Probabilities this close to 0 or 1 count as decided.
CLOSE = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, ceiling: float) -> DataFrame:
    """Target words per source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order,
    null last, take the weights in turn and divide ``share`` times all words.
    No target exceeds ``ceiling`` times its source; what is cut off goes to
    the other sources by weight, until none is above.  Only sums reach the
    driver, whatever the number of sources.
    """
    ranked = dense_index(sizes, [F.col("source").isNull(), F.col("source")], "rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = cut_lineage(
        ranked.select("source", "source_size", F.get(cycle, (F.col("rank") % len(weights)).cast("int")).alias("weight"))
    )
    most = F.col("source_size") * ceiling
    level = 0.0
    while True:
        full = most <= F.col("weight") * level
        sums = ranked.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, most)).alias("fixed"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if not sums["open"]:
            break
        higher = ((sums["all"] or 0) * share - (sums["fixed"] or 0.0)) / sums["open"]
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return ranked.select("source", "source_size", F.least(most, F.col("weight") * level).alias("target"))


def _draw(words: list[float], chance: list[float], seed: int, last: bool) -> list[float]:
    """Moves the chances of one block until at most two are undecided (none if ``last``)."""
    rng = random.Random(seed)
    chance = [round(p) if min(p, 1 - p) < CLOSE else p for p in chance]
    held: list[int] = []
    for unit, p in enumerate(chance):
        if p in (0, 1):
            continue
        held.append(unit)
        if len(held) == 3:
            a, b, c = (words[i] for i in held)
            # The null space of the two constraints: the moves and the words they move both sum to zero.
            moves = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
            held = _move(chance, held, moves, rng)
    if last:
        while held:
            if len(held) == 2 and min(words[i] for i in held) > 0:
                held = _move(chance, held, (words[held[1]], -words[held[0]]), rng)  # keeps the words only
            else:
                chance[held[0]] = float(rng.random() < chance[held[0]])
                held = held[1:]
    return chance


def _move(chance: list[float], held: list[int], moves: tuple[float, ...], rng: random.Random) -> list[int]:
    """One step along ``moves`` to a border, forwards or back, so that each expectation stays."""
    ahead = min((1 - chance[i]) / m if m > 0 else chance[i] / -m for i, m in zip(held, moves) if m)
    back = min(chance[i] / m if m > 0 else (1 - chance[i]) / -m for i, m in zip(held, moves) if m)
    step = ahead if rng.random() * (ahead + back) < back else -back
    for i, m in zip(held, moves):
        p = chance[i] + step * m
        chance[i] = 0.0 if p < CLOSE else 1.0 if p > 1 - CLOSE else p
    return [i for i in held if 0 < chance[i] < 1]


def balanced_draw(units: DataFrame, seed: int = 1, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Decides every unit of ``units`` (``stratum``, ``unit``, ``words``, ``chance``).

    Returns ``unit`` and ``drawn`` (0 or 1).  Within each stratum the drawn
    words and the drawn number of units stay close to their expectation.
    Units with equal ``unit`` must not occur.  The same input and seed give the same draw.
    """

    def decide(block: pd.DataFrame) -> pd.DataFrame:
        # Long documents first, so that what stays undecided is short.
        block = block.sort_values(["words", "unit"], ascending=[False, True])
        start = int(block["unit"].iloc[0]) ^ seed
        block["chance"] = _draw(
            block["words"].tolist(), block["chance"].tolist(), start, bool(block["blocks"].iloc[0] == 1)
        )
        return block

    done = None
    open_units = units.select("stratum", "unit", "words", F.col("chance").cast("double").alias("chance"))
    level = 0
    while True:
        counts = open_units.groupBy("stratum").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("long").alias("blocks"))
        dealt = open_units.join(counts, "stratum").withColumn(
            "block", F.pmod(F.xxhash64("unit", F.lit(seed + level)), F.col("blocks"))
        )
        decided = cut_lineage(dealt.groupBy("stratum", "block").applyInPandas(decide, dealt.schema))
        final = decided.filter("chance in (0, 1)").select("unit", F.col("chance").cast("int").alias("drawn"))
        done = final if done is None else done.unionByName(final)
        open_units = decided.filter("chance not in (0, 1)").select("stratum", "unit", "words", "chance")
        if open_units.isEmpty():
            return done
        level += 1


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    ceiling: float = 2.0,
    seed: int = 1,
    text: str = "text",
    id_column: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """How often each document enters a mix of all sources.

    Returns one row per document: its id, ``digest`` (of its text), ``source``,
    ``size`` (words), ``source_size``, ``target`` (both of its source) and
    ``copies``.  The copies of a source's documents hold close to its target in words.

    A null text has size 0.  Null sources form one source.  Rows with equal
    id, source and text are told apart by their count only: they share their
    copies as evenly as whole numbers allow.  An empty table gives an empty result.
    """
    sized = docs.select(
        F.col(id_column).alias("id"),
        F.col(source).cast("string").alias("source"),
        word_count(whole_text(text)).alias("size"),
        digest_pair(whole_text(text)).alias("digest"),
    )
    # A key for each row; the rows are written once, so that it stays the same in every later step.
    unit = F.xxhash64("id", "digest", "source", "repeat")
    repeat = F.row_number().over(Window.partitionBy("id", "digest.a", "digest.b", "source").orderBy("size"))
    sized = cut_lineage(sized.withColumn("repeat", repeat).withColumn("unit", unit))
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, ceiling
    ).withColumn("ratio", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    targets = cut_lineage(targets.withColumnRenamed("source", "of"))
    rated = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    drawn = balanced_draw(
        rated.select(
            F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("stratum"),
            "unit",
            F.col("size").cast("double").alias("words"),
            (F.col("ratio") - F.floor("ratio")).alias("chance"),
        ),
        seed,
    )
    return rated.join(drawn, "unit").select(
        F.col("id").alias(id_column),
        "digest",
        "source",
        "size",
        "source_size",
        "target",
        (F.floor("ratio") + F.col("drawn")).cast("long").alias("copies"),
    )


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it."""
    names = {"text": "text", "id_column": "doc_id", "source": "source"} | options
    plan = (
        mix_sources(docs, **options)
        .groupBy(F.xxhash64(names["id_column"], "source", "digest").alias("key"))
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    digest = digest_pair(whole_text(names["text"]))
    keyed = docs.select(
        row.alias("row"),
        F.xxhash64(names["id_column"], F.col(names["source"]).cast("string"), digest).alias("key"),
    )
    once = Window.partitionBy("key").orderBy("key")  # fully repeated rows share the copies of their key
    return (
        keyed.withColumn("nth", F.row_number().over(once))
        .filter("nth = 1")
        .join(plan, "key")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each of the ``documents`` that a mix of 150% of all words takes."""
    mix = mix_sources(read_documents(spark, folder))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
