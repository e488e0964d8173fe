"""Approximate nearest neighbours by an adaptive scan of dimensions.

1. An index is fitted on a bounded sample: the centres of the lists, a random
   rotation, and how many lists a query must probe.
2. Every vector joins the list of its nearest centre.  Large lists are cut
   into pieces, so that a task never holds more than one piece.
3. A query visits the lists whose centres are nearest.  There, vectors are
   rotated and laid out in blocks of columns.  After each block, the partial
   distance is an estimate of the whole one, and a hypothesis test drops the
   vectors that are almost surely too far (Gao and Long, "High-Dimensional
   Approximate Nearest Neighbor Search", 2023).  The bound comes from the
   query's nearest vectors in the sample.
4. Distances of the vectors that are left are computed from the original values.

Equal vectors are one entry with their smallest ids, so thousands of copies
neither crowd a list nor hide other neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatesift.session import cut_lineage

#: Vectors that the index is fitted on, at most, and lists that it has, at most.
SAMPLE_VECTORS, MAX_LISTS = 20_000, 1024
#: Share of true neighbours within the sample that the probed lists must hold.
COVERAGE = 0.98
#: Vectors of a list that one task holds at a time.
PIECE_VECTORS = 16_384
#: Columns added to the partial distances before each test.
BLOCK_COLUMNS = 16
#: Standard errors that a partial distance may exceed the bound by; 2.1 loses next to no neighbour.
TEST_ERRORS = 2.1


@dataclass
class Index:
    centres: np.ndarray
    rotation: np.ndarray
    sample: np.ndarray
    sample_lists: np.ndarray
    probes: int

    def lists(self, vectors: np.ndarray, count: int = 1) -> np.ndarray:
        """The ``count`` lists nearest to each vector, in no order."""
        apart = squares(vectors, self.centres)
        return np.argpartition(apart, min(count, len(self.centres)) - 1, axis=1)[:, :count]

    def reach(self, queries: np.ndarray, probed: np.ndarray, count: int) -> np.ndarray:
        """A squared distance within which each query's probed lists hold more than ``count`` vectors."""
        seen = np.zeros((len(queries), len(self.centres)), bool)
        np.put_along_axis(seen, probed, True, axis=1)
        apart = np.where(seen[:, self.sample_lists], squares(queries, self.sample), np.inf)
        return np.partition(apart, count, axis=1)[:, count] if apart.shape[1] > count else np.full(len(queries), np.inf)


def squares(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices."""
    return np.maximum((one**2).sum(1)[:, None] + (other**2).sum(1)[None, :] - 2 * one @ other.T, 0)


def fit_index(sample: np.ndarray, total: int, k: int, seed: int = 0) -> Index:
    """An index for ``total`` vectors that are like those of ``sample``."""
    rng = np.random.default_rng(seed)
    n, width = sample.shape
    count = int(np.clip(np.sqrt(total) / 4, 1, min(MAX_LISTS, max(1, n // 8))))
    centres = sample[rng.choice(n, count, replace=False)].copy()
    for _ in range(10):
        nearest = squares(sample, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    rotation = np.linalg.qr(rng.standard_normal((width, width)))[0].astype(np.float32)
    asked = sample[rng.choice(n, min(n, 500), replace=False)]
    near = np.argsort(squares(asked, sample), axis=1)[:, 1 : k + 1]
    places = np.argsort(np.argsort(squares(asked, centres), axis=1), axis=1)
    own = squares(sample, centres).argmin(1)
    needed = np.sort(np.take_along_axis(places, own[near], axis=1).ravel())
    probes = int(needed[int(COVERAGE * (len(needed) - 1))]) + 1 if len(needed) else count
    return Index(centres, rotation, sample, own, probes)


def scan(query: np.ndarray, columns: list[np.ndarray], width: int, reach: float) -> np.ndarray:
    """The vectors that may lie within the squared distance ``reach`` of a rotated query.

    ``columns`` holds blocks of the rotated vectors' columns.
    """
    left = np.arange(len(columns[0]))
    partial = np.zeros(len(left), np.float32)
    done = 0
    for block in columns:
        part = (block if len(left) == len(block) else block[left]) - query[done : done + block.shape[1]]
        partial += np.einsum("ij,ij->i", part, part)
        done += block.shape[1]
        slack = 1.0001 if done == width else (1 + TEST_ERRORS / np.sqrt(done)) ** 2 * done / width
        near = partial <= reach * slack
        left, partial = left[near], partial[near]
    return left


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, vector: str = "embedding", id_column: str = "vec_id"
) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance, but for the query's own row.

    Both tables hold ids and vectors.  Returns ``query_id``, ``rank`` (from 1), the id
    column and ``score``, the distance in double precision.  Equal distances
    ascend by id.  A query with fewer than ``k`` other vectors in reach gets those it has.

    Rows without an id take no part, nor do vectors that are null, zero, hold
    a null or a value that isn't finite, or have another length than most.
    Repeated rows count once.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession

    def valid(rows: DataFrame) -> DataFrame:
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.filter(F.col("id").isNotNull() & fine & F.exists("vector", lambda x: x != 0))

    def result(hits: DataFrame) -> DataFrame:
        return hits.select("query_id", "rank", F.col("id").alias(id_column), "score")

    known = valid(vectors)
    usual = known.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return result(spark.createDataFrame([], "query_id long, rank int, id long, score double"))
    width = usual["width"]
    # A neighbour's ids beyond the first k + 1 can never be in a result, as ties go to the smaller id.
    copies = Window.partitionBy("vector").orderBy("id")
    entries = cut_lineage(
        known.filter(F.size("vector") == width).distinct().withColumn("place", F.row_number().over(copies)).filter(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    total = entries.count()
    share = min(1.0, 0.9 * SAMPLE_VECTORS / total)
    sample = entries.select("vector").sample(share, seed=1).limit(SAMPLE_VECTORS).toArrow().column(0).combine_chunks()
    sample = _matrix(sample if len(sample) else entries.select("vector").limit(1).toArrow().column(0).combine_chunks()).astype(np.float32)
    shared = spark.sparkContext.broadcast(fit_index(sample, total, k))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = shared.value.lists(_matrix(batch.column("vector")).astype(np.float32))[:, 0]
                yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), batch.column("ids"), batch.column("vector")], ["list", "ids", "vector"])

    listed = cut_lineage(entries.mapInArrow(assign, "list int, ids array<long>, vector array<double>"))
    sizes = {r["list"]: r["count"] for r in listed.groupBy("list").count().collect()}  # at most MAX_LISTS rows
    pieces = {own: -(-n // PIECE_VECTORS) for own, n in sizes.items()}

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                if not len(part):
                    continue
                own = _matrix(part.column("vector")).astype(np.float32)
                probed = index.lists(own, index.probes)
                reach = index.reach(own, probed, 2 * k) * 1.0001 + 1e-4 * (own**2).sum(1)  # with room for rounding errors
                to = [(i, own_list, piece) for i, found in enumerate(probed.tolist())
                      for own_list in found for piece in range(pieces.get(own_list, 0))]
                of, lists, piece = (np.array(c, np.int64) for c in zip(*to))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists.astype(np.int32)), pa.array(piece.astype(np.int32)), part.column("id").take(pa.array(of)),
                     pa.array(reach[of].astype(np.float64)), part.column("vector").take(pa.array(of))], ["list", "piece", "query", "reach", "vector"]
                )

    # Equal queries are searched for once, under the smallest of their ids.
    asked = valid(queries).filter(F.size("vector") == width).distinct()
    first = asked.groupBy("vector").agg(F.min("id").alias("id"))
    visits = first.mapInArrow(visit, "list int, piece int, query long, reach double, vector array<double>")
    by_list = F.create_map(*[F.lit(x) for pair in pieces.items() for x in pair])
    candidates = listed.select(
        "list", F.pmod(F.xxhash64("vector"), by_list[F.col("list")]).cast("int").alias("piece"),
        F.lit(None).cast("long").alias("query"), F.lit(None).cast("double").alias("reach"), "vector", "ids",
    )
    dealt = candidates.unionByName(visits.withColumn("ids", F.lit(None).cast("array<long>")))
    dealt = dealt.repartition("list", "piece").sortWithinPartitions("list", "piece", F.col("query").asc_nulls_first())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = shared.value.rotation
        place, held, ids, columns = None, [], [], None
        for batch in batches:
            queries, hits, scores = [], [], []
            vectors = _matrix(batch.column("vector")) if len(batch) else None
            names = ("list", "piece", "query", "reach", "ids")
            for i, (own_list, piece, query, reach, own_ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in names))):
                if place != (own_list, piece):
                    place, held, ids, columns = (own_list, piece), [], [], None
                if query is None:  # the vectors of a piece come before its queries
                    held.append(vectors[i].copy())
                    ids.append(own_ids)
                    continue
                if not held:
                    continue
                if columns is None:
                    original = np.array(held)
                    turned = original.astype(np.float32) @ rotation
                    columns = [np.ascontiguousarray(turned[:, c : c + BLOCK_COLUMNS]) for c in range(0, width, BLOCK_COLUMNS)]
                left = scan(vectors[i].astype(np.float32) @ rotation, columns, width, reach)
                apart = np.sqrt(((original[left] - vectors[i]) ** 2).sum(1))
                if len(left) > k + 1:
                    near = apart <= np.partition(apart, k)[k]
                    left, apart = left[near], apart[near]
                for at, score in zip(left.tolist(), apart.tolist()):
                    queries.append(query)
                    hits.append(ids[at])
                    scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(scores, pa.float64())], ["query", "ids", "score"]
            )

    found = dealt.mapInArrow(search, "query long, ids array<long>, score double").select("query", F.explode("ids").alias("id"), "score")
    near = Window.partitionBy("query").orderBy("score", "id")
    best = found.withColumn("rank", F.row_number().over(near)).filter(F.col("rank") <= k + 1)
    lists = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("best"))
    named = asked.withColumnRenamed("id", "query_id").join(first.withColumnRenamed("id", "query"), "vector").select("query_id", "query")
    others = F.slice(F.filter("best", lambda hit: hit["id"] != F.col("query_id")), 1, k)
    return result(
        named.join(lists, "query").select("query_id", F.posexplode(others).alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.id", "hit.score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest of all ``embeddings`` to every hundredth of them."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
