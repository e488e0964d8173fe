import os

import pytest

from gatesift.operators import corpus
from gatesift.sources import payload_files
from gatesift.sources.corpus_files import read_corpus_csv, write_corpus_csv


def test_corpus_keeps_the_first_copy_in_reading_order(spark):
    """Payloads made up for the test; sources are read by rank, lines by position, whatever their ids are."""
    sources = spark.createDataFrame(
        [(3, "plain.csv", "LEGAL", "csv"), (1, "sql.txt", "SQL", "lines"), (2, "xss.txt", "XSS", "lines")],
        "source_rank int, source_name string, injection_type string, format string")
    lines = spark.createDataFrame(
        [(1, "plain.csv", 1, b"1,lamp,0,LEGAL"), (2, "plain.csv", 2, b"2,or 1=1,0,LEGAL"), (3, "plain.csv", 3, b'3,"red, green",1,'),
         (9, "sql.txt", 1, b"\xef\xbb\xbfor 1=1\r"), (8, "sql.txt", 2, b""), (7, "sql.txt", 3, b"a\xffb"), (6, "sql.txt", 4, b"or 1=1"),
         (5, "xss.txt", 1, b"<b>"), (4, "xss.txt", 2, b"ab"), (10, "other.txt", 1, b"unlisted")],
        "line_id long, source_name string, line_pos long, line binary")
    got = corpus.prepare_corpus(sources, lines)
    assert sorted(tuple(r) for r in got.collect()) == [
        (0, "or 1=1", 1, "SQL"), (1, "ab", 1, "SQL"), (2, "<b>", 1, "XSS"), (3, "lamp", 0, "LEGAL"), (4, "red, green", 1, "LEGAL")]
    counts = {r.injection_type: (r.loaded, r.kept) for r in corpus.cleaning_counts(sources, lines, got).collect()}
    assert counts == {"SQL": (3, 2), "XSS": (2, 1), "LEGAL": (3, 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus_keeps_every_distinct_payload_once(spark, data_root, folder):
    sources = spark.read.parquet(os.path.join(data_root, folder, "payload_sources.parquet"))
    lines = spark.read.parquet(os.path.join(data_root, folder, "source_lines.parquet"))
    got = corpus.prepare_corpus(sources, lines)
    rows = got.collect()
    assert sorted(r["index"] for r in rows) == list(range(len(rows)))
    assert len({r.payload for r in rows}) == len(rows)
    counts = corpus.cleaning_counts(sources, lines, got).collect()
    assert sum(r.kept for r in counts) == len(rows) <= sum(r.loaded for r in counts)


def test_ragged_csv_cases(spark):
    manifest = spark.createDataFrame([(5, "benign.csv", "LEGAL", "csv")], "source_rank int, source_name string, injection_type string, format string")
    texts = ["7,garden,0,LEGAL", "8,red,green,0,LEGAL", '9,"a,b",1,SQL', "10,lamp,1.0,", "11,desk,1", "chair,1", ",5",
             "sofa", "id,payload,is_malicious,injection_type", "12,,0,LEGAL", ""]
    lines = spark.createDataFrame([(i, "benign.csv", i, t.encode()) for i, t in enumerate(texts)],
                                  "line_id long, source_name string, line_pos long, line binary")
    got = {r.line_id: (r.payload, r.is_malicious, r.injection_type)
           for r in payload_files.parse_benign_csv(manifest, lines).collect()}
    assert got == {0: ("garden", 0, "LEGAL"), 1: ("red,green", 0, "LEGAL"), 2: ("a,b", 1, "SQL"), 3: ("lamp", 0, "LEGAL"),
                   4: ("desk", 1, "LEGAL"), 5: ("chair", 1, "LEGAL"), 6: ("5", 5, "LEGAL"), 7: ("sofa", 0, "LEGAL"),
                   8: ("payload", 0, "injection_type")}


def test_attack_beats_later_benign_copy_and_legacy_keeps_last(spark):
    manifest = spark.createDataFrame([(1, "sql.txt", "SQL", "lines"), (2, "benign.csv", "LEGAL", "csv")],
                                     "source_rank int, source_name string, injection_type string, format string")
    lines = spark.createDataFrame(
        [(1, "sql.txt", 1, b"x"), (2, "sql.txt", 2, b";"), (3, "benign.csv", 1, b"x"), (4, "unlisted.txt", 1, b"zz"),
         (5, "sql.txt", 3, b"b'abc'"), (6, "sql.txt", 4, b"NA")],
        "line_id long, source_name string, line_pos long, line binary")
    first = {r.payload: r.is_malicious for r in corpus.prepare_corpus(manifest, lines).collect()}
    assert first["x"] == 1 and "zz" not in first
    legacy = {r.payload: r.is_malicious for r in corpus.prepare_corpus_legacy(manifest, lines).collect()}
    assert legacy["x"] == 0 and ";" not in legacy and "abc" in legacy and "NA" not in legacy


def test_shuffle_is_a_seeded_permutation(spark, sf_mid):
    from gatesift.plans import corpus_queries

    a = corpus_queries.shuffle_corpus(spark, sf_mid, seed=7).collect()
    b = corpus_queries.shuffle_corpus(spark, sf_mid, seed=7).collect()
    c = corpus_queries.shuffle_corpus(spark, sf_mid, seed=8).collect()
    assert sorted(r["index"] for r in a) == list(range(len(a)))
    assert {r.payload: r["index"] for r in a} == {r.payload: r["index"] for r in b}
    assert {r.payload: r["index"] for r in a} != {r.payload: r["index"] for r in c}


def test_corpus_csv_round_trip_keeps_awkward_payloads(spark, tmp_path):
    rows = [(0, " lead", 1, "SQL"), (1, "trail\t", 1, "XSS"), (2, 'q"uote,comma', 0, "LEGAL"), (3, "null", 0, "LEGAL"),
            (4, "NA", 0, "LEGAL"), (5, "   ", 0, "LEGAL"), (6, "a\\", 1, "SHELL")]
    df = spark.createDataFrame(rows, "index long, payload string, is_malicious int, injection_type string")
    path = str(tmp_path / "corpus")
    write_corpus_csv(df, path)
    assert sorted(tuple(r) for r in read_corpus_csv(spark, path).collect()) == rows
