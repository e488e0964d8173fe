"""Phrases whose words come together more often than their parts would suggest.

Only the longest windows are counted: every word with the words that follow
it in the same piece of text, padded where the piece ends.  Each shorter
phrase is the start of such a window, so its frequency is a sum over windows,
which a ROLLUP forms for all lengths.  Tasks count the windows of a block of
text before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatesift.llm.columns import read_documents, whole_text
from gatesift.session import cut_lineage

#: Text whose windows are counted together, and the bytes that are split into words at a time.
BLOCK_BYTES, SPLIT_BYTES = 12 << 20, 4 << 20

_BORDER = b"."
#: Upper-case letters become lower-case ones, and all that ends a piece becomes the border sign.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 9 * _BORDER)


def _words(texts: list[str]) -> pa.DictionaryArray:
    """All words in order, with a border between pieces and between texts."""
    data = "\n".join(texts).encode("utf-8", "surrogatepass").translate(_PLAIN)
    parts, start = [], 0
    while start < len(data):
        end = data.find(b" ", start + SPLIT_BYTES)
        end = len(data) if end < 0 else end
        parts.append(pa.array(data[start:end].replace(_BORDER, b" . ").split(), pa.binary()))
        start = end
    return pa.chunked_array([*parts, pa.array([_BORDER], pa.binary())]).combine_chunks().dictionary_encode()


def count_windows(texts: list[str], longest: int) -> tuple[pa.Array, np.ndarray]:
    """The distinct windows of ``longest`` words, as space-joined phrases, and how often each one comes.

    Windows at the end of a piece are shorter.
    """
    words = _words(texts)
    border = words.dictionary.index(pa.scalar(_BORDER, pa.binary())).as_py()
    own = words.indices.to_numpy()
    columns, ended = [own], own == border
    for k in range(1, longest):
        following = np.full(len(own), border, own.dtype)
        following[:-k] = own[k:]
        ended = ended | (following == border)
        columns.append(np.where(ended, border, following))
    columns = [c[own != border] for c in columns]
    if not len(columns[0]):
        return pa.array([], pa.string()), np.empty(0, np.int64)
    size = len(words.dictionary)
    key, largest = columns[0].astype(np.int64), size
    for column in columns[1:]:
        if largest * size >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            largest = int(key.max()) + 1
        key, largest = key * size + column, largest * size
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    later = pc.if_else(
        pc.equal(words.dictionary, pa.scalar(_BORDER, pa.binary())), pa.scalar(b"", pa.binary()),
        pc.binary_join_element_wise(pa.scalar(b"", pa.binary()), words.dictionary, pa.scalar(b" ", pa.binary())),
    )
    parts = [(later if k else words.dictionary).take(pa.array(c[first])) for k, c in enumerate(columns)]
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.binary())).cast(pa.string()), counts


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 1, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each phrase of up to ``longest`` words comes in each language, if at least ``least`` times.

    Returns ``lang``, ``words`` (the length), ``phrase`` and ``n``; a row with
    no words and an empty phrase holds the number of all words of a language.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), whole_text(text).alias("text"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[str]] = {}
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for name, texts in held.items():
                phrases, counts = count_windows(texts, longest)
                for i in range(0, len(phrases), 100_000):
                    part = phrases.slice(i, 100_000)
                    yield pa.RecordBatch.from_arrays([pa.repeat(name, len(part)), part, pa.array(counts[i : i + 100_000])], ["lang", "window", "n"])

        for batch in batches:
            for name, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(name, []).append(own.as_py())
                size += own.as_buffer().size
                if size >= BLOCK_BYTES:
                    yield from counted()
                    held, size = {}, 0
        yield from counted()

    longer = rows.mapInArrow(windows, "lang string, window string, n long").groupBy("lang", "window").agg(F.sum("n").alias("n"))
    names = [f"word{k}" for k in range(1, longest)]  # an empty word where a window is shorter
    sums = (
        longer.select("lang", "n", *[F.split_part("window", F.lit(" "), F.lit(k)).alias(name) for k, name in enumerate(names, 1)])
        .rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    )
    # Each word that a level leaves out sets one more bit of its number.
    size = F.lit(longest - 1) - F.bit_count("level")
    shorter = sums.select("lang", size.cast("int").alias("words"), F.concat_ws(" ", *names).alias("phrase"), "n")
    whole = longer.select("lang", F.lit(longest).alias("words"), F.col("window").alias("phrase"), "n")
    # Written before any other filter, so that both halves read the same shuffle.
    counts = cut_lineage(shorter.unionByName(whole).filter((F.col("words") <= 0) | (F.col("n") >= least)))
    # A short window reaches all levels, but is a phrase of its own length only.
    full = F.size(F.split(F.rtrim("phrase"), " ")) == F.col("words")
    return counts.filter(F.col("lang").isNotNull() & ((F.col("words") == 0) | full))


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000,
    text: str = "text", lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language by how tightly their words belong together.

    A phrase that comes ``a`` times is cut in two at each of its gaps.  The
    score of a cut is ``1000000 * a * a / (l * r)``, rounded down, where ``l`` and
    ``r`` are the frequencies of the two parts; the lowest cut counts.  A phrase
    gives way to a longer one that holds it and has ``covered_percent`` of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``, ordered by falling score, falling ``a`` and phrase.

    Words are separated by spaces and tabs; punctuation and line ends part
    phrases; A-Z equals a-z.  Null and empty texts hold no words, and a null
    language is ``und``.  Repeated rows count each time.  An empty table gives an empty result.
    """
    # Parts come at least as often as the whole phrase, so rarer ones are never looked up.
    counts = phrase_counts(docs, longest, least, text, lang)
    candidates = counts.filter("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    gap = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = candidates.select("*", gap).selectExpr(
        "*", "substring_index(phrase, ' ', k) as first", "substring_index(phrase, ' ', k - words) as rest"
    )
    of = counts.filter("words > 0")
    scored = (
        cuts.join(of.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(of.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        # 38 digits hold the products of any counts up to 10^16.
        .withColumn("score", F.expr("(1000000 * cast(a as decimal(19, 0)) * a) div (cast(l as decimal(19, 0)) * r)"))
        .groupBy("lang", "phrase").agg(F.any_value("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = """flatten(transform(sequence(2, words - 1), size -> transform(
        sequence(1, words - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))))"""
    covers = (
        candidates.filter("words > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    left = scored.join(covers, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counts.filter("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The tightest phrases of two and three words in each language of ``documents``."""
    return collocations(read_documents(spark, folder))
