import pytest

from gatesift.functions.labels import attack_label, integer_or_zero, lenient_label


def test_lenient_label(spark):
    values = ["1.9", "-0.5", "2", "False", "nan", "", None, " 1", "1.0", "True", "yes", "inf", "-1", "0.0", "1e0"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.l for r in df.select("i", lenient_label("v").alias("l")).orderBy("i").collect()]
    assert got == [1, 0, 2, 1, 1, 0, 0, 1, 1, 1, 1, 1, -1, 0, 1]


def test_integer_or_zero(spark):
    values = ["1", " 0", "1.0", "yes", "NA", "", "+2", "-3"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    assert [r.l for r in df.select("i", integer_or_zero("v").alias("l")).orderBy("i").collect()] == [1, 0, 0, 0, 0, 0, 2, -3]


def test_attack_label_reads_text_when_any_row_names_attack(spark):
    df = spark.createDataFrame([(1, "Stored XSS"), (2, "sql"), (3, "1"), (4, None), (5, "dom-Xss")], "sample_id long, type string")
    got = [r.l for r in df.select("sample_id", attack_label(df, "xss").alias("l")).orderBy("sample_id").collect()]
    assert got == [1, 0, 0, 0, 1]


def test_attack_label_falls_back_to_numbers(spark):
    df = spark.createDataFrame([(1, "1"), (2, "0"), (3, "abc"), (4, "1.7")], "sample_id long, attack_type string")
    got = [r.l for r in df.select("sample_id", attack_label(df, "xss").alias("l")).orderBy("sample_id").collect()]
    assert got == [1, 0, 0, 1]


def test_attack_label_prefers_flag_columns(spark):
    df = spark.createDataFrame([(1, "x", "xss here"), (2, "XSS", "no")], "sample_id long, attack_type string, IS_XSS string")
    got = [r.l for r in df.select("sample_id", attack_label(df, "xss").alias("l")).orderBy("sample_id").collect()]
    assert got == [1, 0]


def test_attack_label_reads_flags(spark):
    text = spark.createDataFrame([(1, "1"), (2, "0")], "sample_id long, is_xss string")
    truth = spark.createDataFrame([(1, True), (2, False), (3, None)], "sample_id long, is_xss boolean")
    assert [r.l for r in text.select("sample_id", attack_label(text).alias("l")).orderBy("sample_id").collect()] == [1, 0]
    assert [r.l for r in truth.select("sample_id", attack_label(truth).alias("l")).orderBy("sample_id").collect()] == [1, 0, 0]


def test_attack_label_needs_a_label_column(spark):
    with pytest.raises(ValueError):
        attack_label(spark.createDataFrame([(1,)], "sample_id long"))
