import re

import pytest
from pyspark.sql import functions as F

from gatesift.operators import detection
from gatesift.operators.candidates import explode_candidates, extract_candidates, with_candidates
from gatesift.operators.naive_bayes import NaiveBayesModel

SCHEMA = "request_id long, path string, query_string string, content_type string, body string"


def candidates_of(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = {}
    for r in extract_candidates(df).orderBy("request_id", "pos").collect():
        out.setdefault(r.request_id, []).append(r.payload)
    return out


def test_candidate_extraction_cases(spark):
    rows = [(1, "/user/ann", None, None, None), (2, "/user/", None, None, None), (3, "/a/b%252Fc", None, None, None),
            (4, "/find", "q=a+b&q=late&e=&r=%2527", None, None), (5, "/x", "a=x&b=%20x", None, None),
            (6, "/", None, "application/x-www-form-urlencoded", "a=1%2B1&b=two"),
            (7, "/", None, "application/json", '{"z":"%41","a":[1,2],"n":null,"e":""}'),
            (8, "/", None, "text/plain", "a+b 100%"),
            (9, "/", None, "application/json; charset=utf-8", '{"a": 1, "b": {"y": 2, "x": [3]}, "a": "last"}'),
            (10, "/", None, "application/json", "[1,2"), (11, "/", None, "application/json", '["x", 2]')]
    got = candidates_of(spark, rows)
    assert got[1] == ["ann"]
    assert 2 not in got
    assert got[3] == ["c"]
    assert got[4] == ["find", "a b", "'"]
    assert got[5] == ["x"]
    assert got[6] == ["1+1", "two"]
    assert got[7] == ["%41", "[1, 2]", "null", '""', '{"z":"A","a":[1,2],"n":null,"e":""}']
    assert got[8] == ["a+b 100%"]
    assert got[9][:2] == ["last", '{"y": 2, "x": [3]}']
    assert got[10] == ["[1,2"]
    assert got[11] == ['["x", 2]']


def _detector(spark, name, rank, weights, prior=-1.0):
    table = spark.createDataFrame([(t, 0, 0, 0.0, w) for t, w in weights.items()],
                                  "term string, n0 long, n1 long, log_p0 double, log_p1 double")
    return detection.Detector(name, rank, NaiveBayesModel(table, prior, {}))


def test_a_candidate_is_one_group_for_all_detectors(spark):
    candidates = spark.createDataFrame([(1, 0, "a b a"), (1, 1, "b"), (1, 1, "b"), (2, 0, "unknown"), (3, 0, None), (None, 0, "a"), (4, 0, "")],
                                       "request_id long, pos int, payload string")
    detectors = [_detector(spark, "First", 1, {"a": 2.0, "b": 0.5}), _detector(spark, "Second", 2, {"b": -1.0, "c": 9.0}, prior=1.5)]
    scores = detection.score_candidates(detection.candidate_terms(candidates), detectors)
    assert {tuple(r) for r in scores.collect()} == {
        (1, 0, "First", 1, 3.5, True), (1, 0, "Second", 2, 0.5, True),
        (1, 1, "First", 1, 0.0, False), (1, 1, "Second", 2, -0.5, False),
        (None, 0, "First", 1, 1.0, True),
    }
    assert re.search(r"Aggregate \[request_id#\d+L?, pos#\d+\]", scores._jdf.queryExecution().optimizedPlan().toString())


@pytest.fixture(scope="module")
def screened(spark):
    reqs = spark.createDataFrame([
        (1, "2026-03-01 00:00:00", "10.0.0.1", "/", "a=c0&b=c1&c=c2", None, None),
        (2, "2026-03-01 00:00:01", "10.0.0.1", "/", "a=c0", None, None),
        (3, "2026-03-01 00:00:02", "192.0.2.10", "/", "a=c2", None, None),
        (4, "2026-03-01 00:00:03", "10.0.0.9", "/", "a=unknown", None, None),
        (5, "2026-03-01 00:00:04", None, "/", None, None, None),
    ], "request_id long, ts string, src_ip string, path string, query_string string, content_type string, body string"
    ).withColumn("ts", F.to_timestamp("ts"))
    first = _detector(spark, "First", 1, {"c2": 5.0})
    second = _detector(spark, "Second", 2, {"c0": 5.0})
    with_cands = with_candidates(reqs)
    scores = detection.score_candidates(detection.candidate_terms(explode_candidates(with_cands)), [first, second])
    verdicts = detection.request_verdicts(with_cands, scores)
    allow = spark.createDataFrame([("default", ["192.0.2.10", " 10.0.0.9"])], "list_name string, whitelisted_ips array<string>")
    return verdicts, allow


def test_first_detector_then_first_candidate_decides(screened):
    verdicts, _ = screened
    v = {r.request_id: (r.action, r.attack_type, r.payload, r.status) for r in verdicts.collect()}
    assert v[1] == ("BLOCKED", "First", "c2", 400)
    assert v[2] == ("BLOCKED", "Second", "c0", 400)
    assert v[3] == ("BLOCKED", "First", "c2", 400)
    assert v[4] == ("ALLOWED", None, None, None)
    assert v[5] == ("ALLOWED", None, None, None)


def test_blocklist_and_allowlisted_attackers(screened):
    verdicts, allow = screened
    assert sorted(r.src_ip for r in detection.request_blocklist(verdicts, allow).collect()) == ["10.0.0.1"]
    spared = [tuple(r) for r in detection.allowlisted_attackers(verdicts, allow).collect()]
    assert spared == [("192.0.2.10", 1, 1)]
    top = [tuple(r) for r in detection.top_offending_addresses(verdicts).collect()]
    assert top == [(1, "10.0.0.1", 2, 2), (2, "192.0.2.10", 1, 1)]


def test_one_verdict_per_request_at_scale(spark, sf_mid):
    from gatesift.plans import screening_queries

    v = screening_queries.screen_requests_with_detectors(spark, sf_mid)
    n_requests = spark.read.parquet(f"{sf_mid}/http_requests.parquet").select("request_id").distinct().count()
    assert v.count() == n_requests == v.select("request_id").distinct().count()


def test_dedupe_job_reports_copies(spark, sf_small, tmp_path):
    from gatesift.plans import screening_queries

    report = screening_queries.run_dedupe_job(spark, sf_small, str(tmp_path))
    raw = spark.read.parquet(f"{sf_small}/http_requests.parquet")
    assert report["rows"] == raw.count() and report["requests"] == raw.select("request_id").distinct().count()
    assert spark.read.parquet(str(tmp_path / "requests")).count() == report["requests"]


def test_candidates_are_built_once_before_they_are_exploded(spark, sf_small):
    from gatesift.operators.candidates import explode_candidates, with_candidates
    from gatesift.sources.tables import read_table

    def parsers(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")

    requests = with_candidates(read_table(spark, sf_small, "http_requests"))
    assert 0 < parsers(explode_candidates(requests)) <= parsers(requests)
