"""Document quality by hierarchical empirical Bayes.

A logistic classifier judges each text by a few counts (symbols, capitals,
repetition).  Its evidence is then combined with what is known about the place
the text comes from: each host, and each path within it, has a share of good
documents.  Shares of places with few documents are pulled toward the level
above (path to host, host to the whole table), as strongly as the spread
between places warrants.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.llm.columns import read_documents, whole_text
from gatesift.session import cut_lineage

#: Labelled documents used to fit the classifier, at most.
MAX_LABELLED = 50_000
#: A probability of 0 or 1 would ignore all other evidence.
SUREST = 1e-4

_PROSE_MARK = re.compile(r"[.,;:!?'\"()\-]")


def text_features(text: str) -> list[float]:
    """Counts that tell prose from junk, each nearly independent of the text's length."""
    words = text.split()
    if not words:
        return [1.0] + [0.0] * 8
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    small = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    capitals = int((points != small).sum()) if len(points) == len(small) else 0
    capitals -= sum(word[0].isupper() for word in words)
    lines = text.split("\n")
    low = points[points < 128]
    letters = ((low | 32) >= 97) & ((low | 32) <= 122)
    digits = (low >= 48) & (low <= 57)
    symbols = (low > 32) & ~letters & ~digits
    marks = len(_PROSE_MARK.findall(text))
    n = len(words) + 2  # a few words prove little
    return [
        0.0,
        max(0, capitals) / len(text),
        (int(symbols.sum()) - marks) / n,
        marks / n,
        float(digits.mean()) if len(low) else 0.0,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(words)) / n ** 0.8,
        min(1.0, len(text) / n / 20),
        1 - len(set(lines)) / len(lines),
    ]


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - SUREST)), F.lit(SUREST))
    return F.log(p / (1 - p))


def classifier_odds(features: DataFrame, labels: DataFrame, id_column: str, label: str, max_labelled: int) -> Column:
    """Fits the classifier on labelled documents; the log-odds of being good as an expression of ``features``.

    At most ``max_labelled`` labelled documents are used, picked by a hash of their ids.
    With labels of one class only, every document gets the odds of that class.
    """
    known = labels.filter(F.col(label).isNotNull()).select(F.col(id_column).alias("id"), F.col(label).cast("double").alias("label"))
    sample = features.join(known, "id").orderBy(F.xxhash64("id")).limit(max_labelled)
    train = cut_lineage(sample.select("label", array_to_vector("features").alias("features")))
    classes = [r[0] for r in train.select("label").distinct().collect()]
    if len(classes) < 2:
        return _log_odds(F.lit(float(classes[0] if classes else 1.0)))
    model = LogisticRegression(regParam=1e-4, maxIter=200).fit(train)
    terms = [F.get("features", i) * float(c) for i, c in enumerate(model.coefficients)]
    return sum(terms, F.lit(float(model.intercept)))


def _pull(groups: DataFrame, parent: Column) -> tuple[float, float]:
    """Variances within places and between places, around the mean of the level above."""
    row = groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("n")).alias("n2"),
        F.sum("within").alias("within"),
        F.sum(F.col("n") * (F.col("mean") - parent) ** 2).alias("between"),
    ).first()
    if not row["n"] or row["n"] == row["groups"]:
        return 1.0, 0.0
    inner = row["within"] / (row["n"] - row["groups"])
    spread = row["n"] - row["n2"] / row["n"]
    outer = (row["between"] - (row["groups"] - 1) * inner) / spread if spread > 0 else 0.0
    return inner, max(0.0, outer)


def _shrunk(groups: DataFrame, parent: Column, name: str) -> DataFrame:
    """Adds ``name``: each place's mean, pulled toward ``parent`` the more, the fewer documents it has."""
    inner, outer = _pull(groups, parent)
    share = F.col("n") * outer / (F.col("n") * outer + inner) if outer > 0 and inner > 0 else F.lit(float(outer > 0))
    return groups.withColumn(name, parent + share * (F.col("mean") - parent))


def _row_key(text: str, id_column: str) -> Column:
    """Tells rows apart that share an id or have none."""
    return F.struct(F.col(id_column).alias("id"), F.md5(whole_text(text)).alias("md5"))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    host: str = "source",
    path: str = "lang",
    label: str = "quality",
    threshold: float = 0.5,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """The probability that each document is good.

    ``host`` and ``path`` name the columns for the outer and the inner place,
    for example a site and a section of it.  ``labels`` holds 0 or 1 in
    ``label`` for some documents.

    Returns one row per document: the id column, ``text_score`` (classifier
    alone), ``host_share`` and ``path_share`` (share of good documents there, after
    shrinkage), ``quality`` (all evidence) and ``kept`` (``quality`` reaches ``threshold``).

    A null text counts as empty.  Null hosts or paths form a place of their
    own.  Without any labels all documents are kept.  An empty table gives an empty result.
    """

    scores = _scored_rows(docs, labels, text, id_column, host, path, label, threshold, max_labelled)
    return scores.select(F.col("key.id").alias(id_column), "text_score", "host_share", "path_share", "quality", "kept")


def _scored_rows(
    docs: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id", host: str = "source", path: str = "lang",
    label: str = "quality", threshold: float = 0.5, max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """The scores of ``score_quality``, with the row's ``key`` in place of its id."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    features = cut_lineage(
        docs.select(
            F.col(id_column).alias("id"),
            _row_key(text, id_column).alias("key"),
            F.col(host).cast("string").alias("host"),
            F.col(path).cast("string").alias("path"),
            measure(whole_text(text)).alias("features"),
        )
    )
    odds = classifier_odds(features, labels, id_column, label, max_labelled)
    scored = features.select("key", "host", "path", odds.alias("odds")).withColumn("score", 1 / (1 + F.exp(-F.col("odds"))))

    stats = [F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"), (F.var_pop("score") * F.count(F.lit(1))).alias("within")]
    overall = F.lit(scored.agg(F.avg("score")).first()[0] or 0.0)
    hosts = _shrunk(scored.groupBy("host").agg(*stats), overall, "host_share").select(F.col("host").alias("of_host"), "host_share")
    same_host = F.col("host").eqNullSafe(F.col("of_host"))
    paths = scored.groupBy("host", "path").agg(*stats).join(hosts, same_host).drop("of_host")
    paths = cut_lineage(_shrunk(paths, F.col("host_share"), "path_share").select(
        F.col("host").alias("of_host"), F.col("path").alias("of_path"), "host_share", "path_share"
    ))
    combined = F.col("odds") + _log_odds(F.col("path_share")) - _log_odds(overall)
    return (
        scored.join(paths, same_host & F.col("path").eqNullSafe(F.col("of_path")))
        .withColumn("quality", 1 / (1 + F.exp(-combined)))
        .select(
            "key", F.col("score").alias("text_score"), "host_share", "path_share", "quality",
            (F.col("quality") >= threshold).alias("kept"),
        )
    )


def good_documents(docs: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id", **options: object) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps.

    Rejected rows are few, so they are what is looked up, by id and text.
    """
    rejected = _scored_rows(docs, labels, text, id_column, **options).filter("not kept").select(F.col("key").alias("of")).distinct()
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _row_key(text, id_column).alias("key"))
    return keyed.join(cut_lineage(rejected), F.col("key").eqNullSafe(F.col("of")), "left_anti").select("row.*")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each of the ``documents``, with its source as host and its language as path."""
    return score_quality(read_documents(spark, folder), read_labels(spark, folder))
