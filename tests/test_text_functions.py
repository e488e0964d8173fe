import csv
import urllib.parse
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatesift.functions import text as T
from gatesift.sources.payload_files import csv_fields

# Characters that exercise whitespace handling, quoting and case mapping.
ALPHABET = st.sampled_from(list("ab Z,\"'\t\n\r\x0b\x0c\x1c\x85\xa0    　éΣİx1=&%+"))


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.out for r in df.select("i", expr(F.col("s")).alias("out")).orderBy("i").collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=20))
def test_strip_and_tokens_match_python(spark, values):
    assert one_column(spark, values, T.strip_ws) == [v.strip() for v in values]
    assert one_column(spark, values, T.tokenize) == [v.lower().split() for v in values]


def test_ngram_term_counts_match_python(spark):
    values = ["a b a b a", "UNION select  union SELECT", "x", "1=1-- or 1=1--", "ΟΔΟΣ σ"]

    def expected_terms(v):
        toks = v.lower().split()
        terms = [" ".join(toks[i:i + n]) for n in (1, 2, 3) for i in range(len(toks) - n + 1)]
        return sorted(Counter(terms).items())

    got = one_column(spark, values, lambda c: T.term_counts(T.ngram_terms(T.tokenize(c))))
    assert [sorted((r.term, r.tf) for r in row) for row in got] == [expected_terms(v) for v in values]


def test_percent_decode_matches_unquote(spark):
    values = ["a%20b", "%2527", "100%", "%zz", "a+b", "%41%42", "%e6%9d%b1", "x%2", "%%41", "é%C3%A9"]
    assert one_column(spark, values, T.percent_decode) == [urllib.parse.unquote(v) for v in values]
    assert one_column(spark, values, T.form_decode) == [urllib.parse.unquote_plus(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(st.sampled_from(list('ab,"x ')), min_size=1, max_size=14), min_size=1, max_size=15))
def test_csv_fields_match_python_csv(spark, lines):
    got = one_column(spark, lines, csv_fields)
    assert got == [next(csv.reader([line])) for line in lines]


def test_normalize_and_unwrap(spark):
    assert one_column(spark, ["a\ufeffb", "a\r\nb", " ", "", None], T.normalize_payload) == ["ab", "a  b", " ", "", ""]
    assert one_column(spark, ["b'abc'", "b'abc", 'b"x"', "b'", "B'x'", "ab"], T.unwrap_byte_literal) == [
        "abc", "ab", "x", "", "B'x'", "ab"]
