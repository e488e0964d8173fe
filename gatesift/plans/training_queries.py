"""Queries over the detectors' training data: rows, labels, split, features, Naive Bayes.

Each function takes a session and the folder that holds the tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.operators import evaluation, features, naive_bayes, training_data
from gatesift.plans.detector_data import detector_data
from gatesift.sources.tables import read_table
from gatesift.functions.labels import DECIMAL_NUMBER
from gatesift.functions.text import WS


def coerce_binary_labels(spark: SparkSession, root: str) -> DataFrame:
    return training_data.coerce_binary_labels(read_table(spark, root, "labelled_samples"))


def derive_xss_labels(spark: SparkSession, root: str) -> DataFrame:
    return training_data.derive_attack_labels(read_table(spark, root, "labelled_samples"), "xss")


def training_rows_sql(spark: SparkSession, root: str) -> DataFrame:
    return detector_data(spark, root, "SQLInjection").rows


def training_rows_xss(spark: SparkSession, root: str) -> DataFrame:
    return detector_data(spark, root, "XSS").rows


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return training_data.class_balance(detector_data(spark, root).rows)


def stratified_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return detector_data(spark, root).split().select("sample_id", "label", "split")


def tokenize_payloads(spark: SparkSession, root: str) -> DataFrame:
    return features.tokenize_payloads(detector_data(spark, root).rows)


def payload_ngram_counts(spark: SparkSession, root: str) -> DataFrame:
    return detector_data(spark, root).counts.select("sample_id", "term", "tf")


def fit_ngram_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return detector_data(spark, root).vocabulary


def vocabulary_size_by_min_df(spark: SparkSession, root: str) -> DataFrame:
    return features.vocabulary_size_by_min_df(detector_data(spark, root).counts)


def naive_bayes_weights(spark: SparkSession, root: str) -> DataFrame:
    data = detector_data(spark, root)
    return naive_bayes.fit_naive_bayes(data.counts, data.vocabulary, data.rows).weights


def naive_bayes_scores(spark: SparkSession, root: str) -> DataFrame:
    data = detector_data(spark, root)
    model = naive_bayes.fit_naive_bayes(data.counts, data.vocabulary, data.rows)
    return naive_bayes.score_rows(model, data.rows, data.counts, ["sample_id"])


def naive_bayes_holdout_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean, vectorise, split, fit on train rows, predict the test rows, report."""
    data = detector_data(spark, root)
    split = data.split()
    counts = data.split_counts()
    train_rows = split.filter(F.col("split") == "train")
    test_rows = split.filter(F.col("split") == "test")
    model = naive_bayes.fit_naive_bayes(counts.filter(F.col("split") == "train"), data.vocabulary, train_rows)
    scored = naive_bayes.score_rows(model, test_rows, counts.filter(F.col("split") == "test"), ["sample_id"])
    pred = scored.join(test_rows.select("sample_id", "label"), "sample_id")
    return evaluation.class_report(pred)


# DuckDB statements over the tables (as views of the same names) stating what some queries return.

# DuckDB spelling of the whitespace strip and the lenient label, for the statements below.
_STRIP = f"'^{WS}+|{WS}+$'"
_LABEL = (
    f"CASE WHEN regexp_full_match(t, '{DECIMAL_NUMBER[1:-1]}') THEN CAST(trunc(CAST(t AS DOUBLE)) AS INTEGER) "
    "WHEN t <> '' THEN 1 ELSE 0 END"
)

COERCE_BINARY_LABELS = f"""
SELECT sample_id, {_LABEL} AS label
FROM (SELECT sample_id, regexp_replace(coalesce(is_malicious, ''), {_STRIP}, '', 'g') AS t FROM labelled_samples)
"""

TRAINING_ROWS_SQL = f"""
WITH s AS (
  SELECT sample_id, regexp_replace(coalesce(payload, ''), {_STRIP}, '', 'g') AS payload, {_LABEL} AS label
  FROM (SELECT *, regexp_replace(coalesce(is_malicious, ''), {_STRIP}, '', 'g') AS t FROM labelled_samples)
), f AS (
  SELECT sample_id, payload, label, row_number() OVER (PARTITION BY payload ORDER BY sample_id) AS rn
  FROM s WHERE payload <> ''
)
SELECT sample_id, payload, label FROM f WHERE rn = 1 AND label IN (0, 1)
"""

CLASS_BALANCE = f"""
WITH r AS ({TRAINING_ROWS_SQL})
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM r GROUP BY label
"""
