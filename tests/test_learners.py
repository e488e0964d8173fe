import pytest
from pyspark.sql import functions as F

from gatesift.operators import features
from gatesift.plans.detector_data import build_detector_data


@pytest.fixture(scope="module")
def separable(spark):
    """A small made-up corpus: attacks share keywords the benign rows never use."""
    attacks = [f"union select col{i} from t{i % 7}" for i in range(60)] + [f"<script>alert({i})</script> x" for i in range(40)]
    benign = [f"red book number {i} blue pen" for i in range(150)] + [f"garden lamp {i} chair" for i in range(150)]
    rows = [(i, p, 1) for i, p in enumerate(attacks)] + [(1000 + i, p, 0) for i, p in enumerate(benign)]
    df = spark.createDataFrame(rows, "sample_id long, payload string, label int")
    counts = features.ngram_counts(df, ["sample_id"], carry=["label"])
    vocab = features.fit_vocabulary(counts)
    train = df.filter(F.col("sample_id") % 5 != 0)
    test = df.filter(F.col("sample_id") % 5 == 0)
    return df, counts, vocab, train, test


def test_fitting_rows_are_bounded_and_test_rows_all_stay(separable):
    df = separable[0]
    data = build_detector_data(df, "SQLInjection")
    some, every = data.for_fitting(100), data.for_fitting(df.count())
    assert 60 < some.rows.count() < 140 and every.rows.count() == df.count()
    assert some.split().filter("split = 'test'").count() == data.split().filter("split = 'test'").count()
    assert some.vocabulary.count() < every.vocabulary.count() == data.vocabulary.count()
