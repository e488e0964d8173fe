"""Near-duplicate documents by improved consistent weighted sampling.

1. A document is a weighted set of five-word shingles: count times inverse
   document frequency.
2. Improved consistent weighted sampling (Ioffe, 2010) draws one shingle per
   hash function, such that two documents draw the same one with a
   probability equal to their weighted Jaccard similarity.
3. Three draws form a band.  Documents that share a band are candidates.
4. A bucket's members are first compared with its centre: the text whose bands
   fall into the largest buckets, as those of a much copied original do.
   Members that have no link to it elect another centre.  Then members that
   are still in different classes are compared with each other, unless one has too many
   shingles that no other text has.  Every pair of a bucket is so compared,
   linked by way of others, or shown to be too different.
5. Whole texts decide: candidates with a weighted or a plain Jaccard
   similarity of at least 0.8 are linked, and linked documents form a class.
   The plain one keeps a copy in a large group, whose shared shingles are
   frequent and so weigh less than the copy's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.llm.columns import read_documents, whole_text
from gatesift.llm.components import connected_components
from gatesift.llm.shingles import mix, shingle_hashes
from gatesift.session import cut_lineage

SIMILARITY = 0.8
#: At a similarity of 0.8, a pair misses all ten bands with a probability of 0.0008.
BANDS, BAND_DRAWS = 10, 3
#: Shingles in fewer documents than this share all count as equally rare.
COMMON_SHARE = 0.01
#: Centres that a bucket elects before the rest is compared pair by pair.
ELECTIONS = 2
#: 64-bit words of a text's bitmaps of rare and of common shingles.
RARE_WORDS, COMMON_WORDS = 48, 16
#: Shingles and documents counted together before they are merged.
_CHUNK_SHINGLES, _CHUNK_DOCS = 4_000_000, 400


class ShingleWeights:
    """Inverse document frequency, from 1 (in every document) to 2 (in less than ``COMMON_SHARE``).

    Only common shingles are listed, so the table stays small: there are at
    most ``shingles per document / COMMON_SHARE`` of them, however many
    documents there are.  The narrow range keeps a large group of near copies
    together although its shared shingles are frequent.
    """

    def __init__(self, common: np.ndarray, share: np.ndarray):
        order = np.argsort(common)
        self.common = common[order]
        self.weight = (1 + np.log(share[order]) / np.log(COMMON_SHARE)).astype(np.float32)

    def weighted_set(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles, sorted, and their weights."""
        shingles, counts = np.unique(shingle_hashes(text, any_case=True), return_counts=True)
        weights = np.full(len(shingles), 2, np.float32)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
            listed = self.common[at] == shingles
            weights[listed] = self.weight[at[listed]]
        return shingles, weights * counts.astype(np.float32)

    def bitmaps(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One bit for each rare and for each common shingle, at a place that depends on the shingle alone."""
        common = np.isin(shingles, self.common, assume_unique=True)
        maps = []
        for some, words in ((shingles[~common], RARE_WORDS), (shingles[common], COMMON_WORDS)):
            bits = np.zeros(words * 64, np.uint8)
            bits[(mix(some) % np.uint64(len(bits))).astype(np.int64)] = 1
            maps.append(np.packbits(bits).view(np.int64))
        return maps[0], maps[1]


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard: the sum of the smaller weights over the sum of the larger ones."""
    _, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(one[1][i], other[1][j]).sum(dtype=np.float64))
    total = float(one[1].sum(dtype=np.float64) + other[1].sum(dtype=np.float64)) - shared
    return shared / total if total else 1.0


def alike(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], least: float) -> bool:
    """Whether the weighted or the plain Jaccard similarity reaches ``least``."""
    if similarity(one, other) >= least:
        return True
    shared = len(np.intersect1d(one[0], other[0], assume_unique=True))
    return shared >= least * (len(one[0]) + len(other[0]) - shared)


def _unit(bits: np.ndarray) -> np.ndarray:
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-32)


def draws(shingles: np.ndarray, weights: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One consistent weighted sample per seed, as a hash of the drawn shingle and its level."""
    low, half = np.uint64(0xFFFFFFFF), np.uint64(32)
    best = np.full(len(seeds), np.inf, np.float32)
    drawn = np.zeros(len(seeds), np.uint64)
    row = np.arange(len(seeds))
    for start in range(0, len(shingles), 512):
        keys = shingles[start : start + 512]
        log_weight = np.log(weights[start : start + 512])
        first = mix(keys[None, :] ^ seeds[:, None])
        second = mix(first)
        # Gamma(2, 1) variables as sums of two exponential ones.
        r = -np.log(_unit(first & low) * _unit(first >> half)) + np.float32(1e-6)
        c = -np.log(_unit(second & low) * _unit(second >> half)) + np.float32(1e-12)
        shift = _unit((first ^ (second >> np.uint64(7))) & low)
        level = np.floor(log_weight / r + shift)
        cost = np.log(c) - r * (level - shift + 1)
        at = cost.argmin(axis=1)
        lowest = cost[row, at]
        better = lowest < best
        best[better] = lowest[better]
        chosen = mix(keys[at] + level[row, at].astype(np.int64).astype(np.uint64))
        drawn[better] = chosen[better]
    return drawn


def shingle_weights(docs: DataFrame, text: str = "text") -> ShingleWeights:
    """Document frequencies of the common shingles, counted over all documents.

    A shingle of a given share of all documents has at least half that share
    in some of the chunks, and these hold at least half of its documents.
    A first pass lists such shingles and a second pass counts them exactly.
    """
    texts = docs.select(whole_text(text).alias("text"))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shingles, count = [], 0, 0

        def merged() -> pa.RecordBatch:
            keys, docs_with = np.unique(np.concatenate(held), return_counts=True) if held else (np.empty(0, np.uint64), np.empty(0, np.int64))
            often = docs_with >= COMMON_SHARE / 2 * count
            return pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(docs_with[often].astype(np.int64))], ["shingle", "n"])

        for batch in batches:
            for own in batch.column(0).to_pylist():
                held.append(np.unique(shingle_hashes(own, any_case=True)))
                shingles, count = shingles + len(held[-1]), count + 1
                if shingles >= _CHUNK_SHINGLES and count >= _CHUNK_DOCS:
                    yield merged()
                    held, shingles, count = [], 0, 0
        yield merged()

    total = texts.count()
    listed = (
        texts.mapInArrow(frequent, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= COMMON_SHARE / 2 * total)
        .select("shingle")
        .toArrow()
    )
    keys = np.sort(listed.column(0).to_numpy().view(np.uint64))
    spread = docs.sparkSession.sparkContext.broadcast(keys)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = spread.value
        counts = np.zeros(len(keys), np.int64)
        for batch in batches:
            for own in batch.column(0).to_pylist() if len(keys) else []:
                shingles = np.unique(shingle_hashes(own, any_case=True))
                at = np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)
                counts[at[keys[at] == shingles]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["place", "n"])

    counted = (
        texts.mapInArrow(exact, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= COMMON_SHARE * total)
        .toArrow()
    )
    return ShingleWeights(keys[counted.column("place").to_numpy()], counted.column("n").to_numpy() / max(total, 1))


def _with_centre(members: DataFrame) -> DataFrame:
    """Pairs each member of a bucket with the bucket's centre.  ``members``: ``bucket``, ``node``, ``crowd``."""
    rank = F.struct(F.col("crowd"), F.xxhash64("node").alias("order"), F.col("node").alias("node"))
    centres = members.groupBy("bucket").agg(F.max(rank).alias("top"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return (
        members.join(centres.select("bucket", F.col("top.node").alias("centre")), "bucket")
        .filter("node != centre")
        .select("bucket", "centre", "node")
    )


def _compare(pairs: DataFrame, texts: DataFrame, weights: ShingleWeights, least: float) -> DataFrame:
    """The pairs (``centre``, ``node``) with ``alike``: whether their whole texts reach ``least``."""
    table = pairs.sparkSession.sparkContext.broadcast(weights)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre_set = None, None
        for batch in batches:
            linked = []
            for centre, centre_text, text in zip(*(batch.column(c).to_pylist() for c in ("centre", "centre_text", "text"))):
                if centre != last:  # pairs of one centre mostly follow each other
                    last, centre_set = centre, table.value.weighted_set(centre_text)
                linked.append(alike(centre_set, table.value.weighted_set(text), least))
            yield pa.RecordBatch.from_arrays([batch.column("centre"), batch.column("node"), pa.array(linked, pa.bool_())], ["centre", "node", "alike"])

    with_text = pairs.select("centre", "node").join(texts, "node")
    both = with_text.join(texts.select(F.col("node").alias("centre"), F.col("text").alias("centre_text")), "centre")
    return cut_lineage(both.mapInArrow(decide, "centre string, node string, alike boolean"))


def _room(texts: DataFrame, weights: ShingleWeights) -> DataFrame:
    """How many shingles (``size``, ``weight``) each text has, and how many of them are in other texts too (``shared``, ``shared_weight``).

    Two texts have no more in common than the smaller of their shared parts.  The bitmaps
    (``rare_bits``, ``common_bits``) show shingles of one text that another lacks.
    """
    table = texts.sparkSession.sparkContext.broadcast(weights)
    numbered = texts.select(F.xxhash64("node").alias("key"), "text")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own in batch.column("text").to_pylist():
                found, weight = table.value.weighted_set(own)
                rows.append((len(found), float(weight.sum(dtype=np.float64)), *table.value.bitmaps(found)))
            kinds = (pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], ["key", "size", "weight", "rare_bits", "common_bits"])

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, own in zip(batch.column("key").to_pylist(), batch.column("text")):
                found, weight = table.value.weighted_set(own.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.repeat(key, len(found)), pa.array(weight)], ["shingle", "key", "weight"])

    alone = (
        numbered.mapInArrow(shingles, "shingle long, key long, weight float").groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("n"), F.any_value("key").alias("key"), F.any_value("weight").alias("weight")).filter("n = 1")
        .groupBy("key").agg(F.count(F.lit(1)).alias("alone"), F.sum("weight").alias("alone_weight"))
    )
    room = numbered.mapInArrow(sizes, "key long, size long, weight double, rare_bits array<long>, common_bits array<long>").join(alone, "key", "left")
    return room.select(
        "key", "size", "weight", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared"),
        (F.col("weight") - F.coalesce("alone_weight", F.lit(0.0))).alias("shared_weight"), "rare_bits", "common_bits",
    )


def _can_be_alike(least: float) -> Column:
    """Whether two texts ``a`` and ``b`` with this room can be similar at all.

    A bit that only one text has set stands for at least one shingle that the other lacks.
    Such a shingle weighs at least 1, a rare one at least 2.  Of two similar texts' total
    size (or weight), at most (1 - least) / (1 + least) is not shared.
    """
    size, weight = F.col("a.size") + F.col("b.size"), (F.col("a.weight") + F.col("b.weight")) * (1 + 1e-4)
    apart = (1 - least) / (1 + least) * (1 + 1e-9)

    def unshared(bits: str) -> Column:
        differing = F.zip_with(f"a.{bits}", f"b.{bits}", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        return F.aggregate(differing, F.lit(0), lambda total, n: total + n)

    by_room = (size - 2 * F.least("a.shared", "b.shared") <= apart * size) | (
        weight - 2 * F.least("a.shared_weight", "b.shared_weight") <= apart * weight + 2e-4 * weight
    )
    rare, common = unshared("rare_bits"), unshared("common_bits")
    by_bits = (rare + common <= apart * size) | (2 * rare + common <= apart * weight)
    return F.when(by_room, by_bits).otherwise(False)


def _linked_nodes(members: DataFrame, texts: DataFrame, weights: ShingleWeights, least: float) -> DataFrame:
    """``node`` and ``component`` of all nodes with a link to another member of one of their buckets."""

    def compare_new(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("centre", "node").distinct()
        if known is not None:
            mirrored = known.select(F.col("node").alias("centre"), F.col("centre").alias("node"))
            pairs = pairs.join(known.select("centre", "node").unionByName(mirrored), ["centre", "node"], "left_anti")
        return _compare(pairs, texts, weights, least)

    def with_links(compared: DataFrame) -> DataFrame:
        links = compared.filter("alike").select(F.col("centre").alias("a"), F.col("node").alias("b"))
        if classes is not None:
            links = links.unionByName(classes.select(F.col("node").alias("a"), F.col("component").alias("b")))
        return connected_components(links)

    known = classes = main = None
    apart = members
    for _ in range(ELECTIONS):
        pairs = cut_lineage(_with_centre(apart))
        compared = compare_new(pairs)
        classes = with_links(compared)
        known = compared if known is None else known.unionByName(compared)
        main = pairs.select("bucket", "centre").distinct() if main is None else main
        placed = members.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
        centres = main.join(classes.withColumnRenamed("node", "centre"), "centre", "left").select(
            "bucket", F.coalesce("component", "centre").alias("main")
        )
        # One end of each pair of different classes is outside the first centre's class.
        apart = cut_lineage(placed.join(centres, "bucket").filter("component != main").select("bucket", "node", "crowd", "component"))
    # Most of the texts left have too many shingles of their own to be like any other.
    met = cut_lineage(placed.join(apart.select("bucket").distinct(), "bucket", "left_semi").select("bucket", "node", "component"))
    room = cut_lineage(_room(texts.join(met.select("node").distinct(), "node", "left_semi"), weights))
    met = met.withColumn("key", F.xxhash64("node")).join(room.filter(F.greatest(F.col("shared") / F.col("size"), F.col("shared_weight") * (1 + 1e-4) / F.col("weight")) >= least), "key")
    outside = met.join(apart.select("bucket", "node"), ["bucket", "node"], "left_semi")
    rest = outside.alias("a").join(met.alias("b"), (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component")) & _can_be_alike(least))
    return with_links(compare_new(rest.select(F.greatest("a.node", "b.node").alias("centre"), F.least("a.node", "b.node").alias("node"))))


def near_duplicate_classes(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", least: float = SIMILARITY
) -> DataFrame:
    """Puts documents with similar texts into classes.

    Returns one row per document: the id column, ``class_id`` (the smallest id
    of its class), ``class_size`` and ``text_md5``.  Documents are linked if the weighted
    or plain Jaccard similarity of their five-word shingles is at least ``least``; a
    class holds everything that links connect.

    Words are separated by ASCII white space; A-Z equals a-z.  Equal texts
    always share a class, so all null and empty texts do.  A text of fewer
    than five words is one shingle.  Null ids count, but only name a class if it has
    no other id.  An empty table gives an empty result.
    """
    weights = shingle_weights(docs, text)
    table = docs.sparkSession.sparkContext.broadcast(weights)
    seeds = mix(np.arange(1, BANDS * BAND_DRAWS + 1, dtype=np.uint64) << np.uint64(20))

    def band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for own in batch.column("text").to_pylist():
                shingles, weight = table.value.weighted_set(own)
                if not len(shingles):
                    keys.append([])
                    continue
                bands = draws(shingles, weight, seeds).reshape(BANDS, BAND_DRAWS)
                key = np.arange(BANDS, dtype=np.uint64)
                for column in bands.T:
                    key = mix(key ^ column)
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("node"), pa.array(keys, pa.list_(pa.int64()))], ["id", "node", "bands"])

    source = docs.select(F.col(id_column).alias("id"), F.md5(whole_text(text)).alias("node"), whole_text(text).alias("text"))
    kind = dict(source.dtypes)["id"]
    rows = cut_lineage(source.mapInArrow(band_keys, f"id {kind}, node string, bands array<long>"))

    # From here on equal texts are one node.
    nodes = cut_lineage(rows.groupBy("node").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.any_value("bands").alias("bands")))
    every = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = every.join(every.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "bucket")
    crowds = shared.groupBy("node").agg(F.sum("n").alias("crowd"))
    members = cut_lineage(shared.select("bucket", "node").join(crowds, "node"))
    wanted = members.select("node").distinct().join(nodes.select("node", "id"), "node")
    # Node and id together name one copy of each text, so that thousands of copies don't meet in one task.
    named = source.withColumn("id", F.coalesce(F.col("id").cast("string"), F.lit("")))
    wanted = wanted.withColumn("id", F.coalesce(F.col("id").cast("string"), F.lit("")))
    texts = cut_lineage(named.join(wanted, ["node", "id"], "left_semi").dropDuplicates(["node", "id"]).select("node", "text"))

    classes = nodes.join(_linked_nodes(members, texts, weights, least), "node", "left").select(
        "node", "id", "n", F.coalesce("component", "node").alias("component")
    )
    named_classes = classes.groupBy("component").agg(F.min("id").alias("class_id"), F.sum("n").alias("class_size"))
    by_node = classes.select("node", "component").join(named_classes, "component")
    return rows.select("id", "node").join(by_node, "node").select(
        F.col("id").alias(id_column), "class_id", "class_size", F.col("node").alias("text_md5")
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The row with the smallest id of each class of near-duplicate documents.

    Rows repeated with the same id and text count as one.
    """
    classes = near_duplicate_classes(docs, text, id_column)
    stay = classes.filter(F.col(id_column).eqNullSafe(F.col("class_id"))).groupBy("class_id").agg(F.min("text_md5").alias("md5"))
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.struct(F.col(id_column), F.md5(whole_text(text))).alias("key"),
    )
    stay = stay.select(F.struct(F.col("class_id"), F.col("md5")).alias("of"))
    return (
        keyed.join(stay, F.xxhash64("key") == F.xxhash64("of"), "left_semi").dropDuplicates(["key"]).select("row.*")
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of ``documents``; the row whose id names the class is the one to keep."""
    classes = near_duplicate_classes(read_documents(spark, folder))
    return classes.select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))
