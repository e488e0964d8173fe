import math

import pytest
from pyspark.sql import functions as F

from gatesift.operators import features, naive_bayes, training_data


@pytest.fixture(scope="module")
def tiny_model(spark):
    rows = spark.createDataFrame(
        [(1, "red book", 0), (2, "blue book", 0), (3, "red pen", 0), (4, "union select name", 1)],
        "sample_id long, payload string, label int")
    counts = features.ngram_counts(rows, ["sample_id"], carry=["label"])
    vocab = features.fit_vocabulary(counts)
    return rows, counts, vocab, naive_bayes.fit_naive_bayes(counts, vocab, rows)


def test_naive_bayes_worked_example(spark, tiny_model):
    rows, counts, vocab, model = tiny_model
    assert vocab.count() == 13
    w = {r.term: (r.n0, r.n1) for r in model.weights.collect()}
    assert sum(a for a, _ in w.values()) == 9 and sum(b for _, b in w.values()) == 6
    assert math.isclose(model.prior_log_odds, math.log(1 / 4) - math.log(3 / 4))
    probe = spark.createDataFrame([(10, "UNION SELECT"), (11, "red book"), (12, "select"), (13, "union/**/select")],
                                  "sample_id long, payload string")
    scored = naive_bayes.score_rows(model, probe, features.ngram_counts(probe, ["sample_id"]), ["sample_id"])
    got = {r.sample_id: (round(r.log_odds, 6), r.prediction) for r in scored.collect()}
    assert got == {10: (1.420640, 1), 11: (-3.549174, 0), 12: (-0.258862, 0), 13: (-1.098612, 0)}


def test_vocabulary_ids_follow_code_point_order(tiny_model):
    _, _, vocab, _ = tiny_model
    terms = [r.term for r in vocab.orderBy("term_id").collect()]
    assert terms == sorted(terms)


def test_split_quotas(spark):
    assert training_data.test_quotas({0: 90, 1: 10}, 0.2) == {0: 18, 1: 2}
    assert training_data.test_quotas({0: 5, 1: 3}, 0.2) in ({0: 1, 1: 1},)
    rows = spark.range(100).select(F.col("id").alias("sample_id"), F.concat(F.lit("p"), F.col("id")).alias("payload"),
                                   F.when(F.col("id") < 10, 1).otherwise(0).alias("label"))
    split = training_data.stratified_split(rows)
    got = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert got == {(0, "test"): 18, (0, "train"): 72, (1, "test"): 2, (1, "train"): 8}
    again = training_data.stratified_split(rows.repartition(7))
    assert sorted(split.filter("split = 'test'").select("sample_id").collect()) == sorted(
        again.filter("split = 'test'").select("sample_id").collect())


def test_training_rows_rules(spark):
    samples = spark.createDataFrame(
        [(1, " x", "1", None), (2, "x\t", "0", None), (3, "X", "0", None), (4, "y", "2", None), (5, "y", "1", None),
         (6, "  ", "1", None), (7, None, "1", None)],
        "sample_id long, payload string, is_malicious string, attack_type string")
    got = sorted(tuple(r) for r in training_data.training_rows_sql(samples).collect())
    assert got == [(1, "x", 1), (3, "X", 0)]
