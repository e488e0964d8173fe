from pyspark.sql import functions as F

from gatesift.operators.ordering import dense_index, first_by, last_by


def test_dense_index_is_gap_free_and_ignores_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"), F.col("id").alias("v"))
    for parts in (1, 3, 11):
        out = dense_index(df.repartition(parts), ["k"], partitions=parts).orderBy("index").collect()
        assert [r["index"] for r in out] == list(range(500))
        assert [r.k for r in out] == sorted(r.k for r in out)


def test_first_and_last_by(spark):
    df = spark.createDataFrame([("x", 1, "a"), ("x", 0, "b"), ("y", 5, "c"), ("x", 3, "d")], "p string, o int, v string")
    first = {r.p: r.v for r in first_by(df, ["p"], ["o"]).collect()}
    last = {r.p: r.v for r in last_by(df, ["p"], ["o"]).collect()}
    assert first == {"x": "b", "y": "c"} and last == {"x": "d", "y": "c"}
