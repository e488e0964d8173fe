"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch keeps the k smallest distinct hashes of a text's five-word shingles
(Broder, 1997).  Sketches of parts merge into the sketch of the whole, and two
sketches estimate resemblance, containment and the number of distinct
shingles without the texts.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.llm.columns import read_documents, whole_text
from gatesift.llm.shingles import SHINGLE_WORDS, shingle_hashes

#: Hashes in a sketch; the error of a resemblance r is about sqrt(r (1 - r) / k).
SKETCH_SIZE = 128


def sketch(text: str, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The ``size`` smallest distinct shingle hashes in rising order."""
    hashes = shingle_hashes(text, words)
    if len(hashes) > 8 * size:
        # The smallest hashes repeat rarely; take more until enough are distinct.
        take = 2 * size
        while take < len(hashes):
            low = np.unique(np.partition(hashes, take)[:take])
            if len(low) >= size:
                return low[:size]
            take *= 4
    return np.unique(hashes)[:size]


def merge(one: np.ndarray, other: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(one, other)[:size]


def resemblance(one: np.ndarray, other: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimates the share of distinct shingles that two texts have in common; 1.0 if both have none."""
    both = merge(one, other, size)
    if not len(both):
        return 1.0
    shared = np.intersect1d(one, other, assume_unique=True)
    return float(np.isin(both, shared, assume_unique=True).sum() / len(both))


def distinct_shingles(one: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimates the number of distinct shingles; exact below ``size``."""
    return float(len(one)) if len(one) < size else (size - 1) / (float(one[-1]) / 2**64)


def containment(one: np.ndarray, other: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimates the share of the first text's shingles that the second has too; 1.0 if it has none."""
    if not len(one):
        return 1.0
    alike = resemblance(one, other, size)
    union = (distinct_shingles(one, size) + distinct_shingles(other, size)) / (1 + alike)
    return min(1.0, alike * union / distinct_shingles(one, size))


def to_text(one: np.ndarray) -> str:
    """The sketch as base64 of its hashes, eight bytes each."""
    return base64.b64encode(one.astype(">u8").tobytes()).decode()


def from_text(value: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(value), ">u8").astype(np.uint64)


def fingerprint_documents(docs: DataFrame, text: str = "text", size: int = SKETCH_SIZE) -> DataFrame:
    """Adds ``fingerprint`` (see ``to_text``) and ``distinct_shingles`` to ``docs``.

    A null text counts as empty and has an empty fingerprint.  Columns that
    already have these names are replaced.
    """

    @F.pandas_udf("fingerprint string, distinct_shingles double")
    def compute(texts):
        sketches = [sketch(t, size) for t in texts]
        return texts.to_frame().assign(
            fingerprint=[to_text(s) for s in sketches], distinct_shingles=[distinct_shingles(s, size) for s in sketches]
        )[["fingerprint", "distinct_shingles"]]

    made = docs.withColumn("fingerprint", compute(whole_text(text)))
    return made.withColumn("distinct_shingles", F.col("fingerprint.distinct_shingles")).withColumn(
        "fingerprint", F.col("fingerprint.fingerprint")
    )


def with_next_document(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Deals the texts so that each one lies next to its follower by falling id.

    Returns ``bucket``, ``ahead``, ``id``, ``tie`` and ``text``, in partitions
    sorted by (``bucket``, ``ahead``, ``id`` descending, ``tie``).  Splitters taken from a small
    sample cut the order into buckets.  The first document of a bucket is also
    sent to the bucket before it, marked ``ahead``: that is the follower of the
    last one there.  The last bucket looks ahead to the very first document.
    """
    keyed = docs.select(F.col(id_column).cast("long").alias("id"), whole_text(text).alias("text")).withColumn(
        "tie", F.xxhash64("text")
    )
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank = F.struct(F.col("id").isNull().alias("none"), (-F.col("id")).alias("fall"), F.col("tie"))
    summary = keyed.agg(F.count(F.lit(1)).alias("n"), F.min(rank).alias("first")).first()
    if not summary["n"]:
        return keyed.select(F.lit(0).alias("bucket"), F.lit(False).alias("ahead"), "id", "tie", "text")
    # About 40 sampled keys for each bucket, whatever the size of the table.
    sample = keyed.select(rank.alias("r")).sample(min(1.0, 40 * buckets / summary["n"]), seed=7).collect()

    def key(none: bool, fall: int | None, tie: int) -> tuple:
        return (bool(none), 0 if fall is None else int(fall), int(tie))

    found = sorted(key(*row["r"]) for row in sample)
    starts = sorted({key(*summary["first"]), *(found[i * len(found) // buckets] for i in range(1, buckets) if found)})

    @F.pandas_udf("array<int>")
    def places(none, ids, ties):
        result = []
        for own in map(key, none, -ids, ties):
            bucket = bisect.bisect_right(starts, own) - 1
            result.append([bucket, -1 - (bucket - 1) % len(starts)] if starts[bucket] == own else [bucket])
        return pd.Series(result)

    place = F.col("place")
    return (
        keyed.withColumn("place", F.explode(places(F.isnull("id"), F.coalesce("id", F.lit(0)), F.col("tie"))))
        .select(F.when(place < 0, -1 - place).otherwise(place).alias("bucket"), (place < 0).alias("ahead"), "id", "tie", "text")
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", "ahead", F.col("id").desc_nulls_last(), "tie")
    )


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of ``documents``, of an edited copy of each, and how alike they are.

    In the edited text the second half gives way to the start of the next
    document by falling id (the last is followed by the first).
    """
    fields = [
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("bucket", "ahead", "id", "text"))
            for bucket, ahead, doc_id, text in zip(*columns):
                own = sketch(text)
                if before and before[0] == bucket:
                    _, last_id, last_text, last = before
                    half = len(last_text) // 2
                    edited = last_text[: len(last_text) - half] + text[:half]
                    changed = sketch(edited)
                    rows.append((
                        last_id, len(last_text), hashlib.sha256(edited.encode()).hexdigest(), to_text(last),
                        to_text(changed), resemblance(last, changed), resemblance(last, own),
                    ))
                before = None if ahead else (bucket, doc_id, text, own)
            values = list(zip(*rows)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, kind) for v, (_, kind) in zip(values, fields)], names=[name for name, _ in fields]
            )

    return with_next_document(read_documents(spark, folder)).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
