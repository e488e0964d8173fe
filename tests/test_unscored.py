from gatesift.operators import detection
from gatesift.plans import screening_queries


def test_requests_are_decoded_once(spark, sf_small, monkeypatch):
    seen, real = [], screening_queries.traffic
    monkeypatch.setattr(screening_queries, "traffic", lambda *a: seen.append(real(*a)) or seen[-1])
    got = screening_queries.unscored_candidate_counts(spark, sf_small).collect()
    assert len(seen) == 1
    scores = detection.score_candidates(seen[0].terms, screening_queries.naive_bayes_detectors(spark, sf_small))
    assert sorted(got) == sorted(detection.unscored_counts(seen[0].candidates, scores, list(screening_queries.DETECTORS)).collect())
