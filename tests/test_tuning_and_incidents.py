import datetime as dt
import math
from collections import Counter

import pytest

from gatesift.operators import incidents, tuning
from gatesift.operators.features import ngram_counts


def _plain_accuracy(rows, folds, min_df, alpha):
    """The same search for one grid point, in plain Python over single words."""
    result = []
    for i in range(5):
        train = [r for r in rows if folds[r[0]] != i]
        df = Counter(t for _, text, _ in train for t in set(text.split()))
        known = {t for t in df if df[t] >= min_df}
        n = {y: Counter(t for _, text, label in train if label == y for t in text.split() if t in known) for y in (0, 1)}
        per = {y: sum(label == y for *_, label in train) for y in (0, 1)}
        right = []
        for _, text, label in (r for r in rows if folds[r[0]] == i):
            odds = math.log(per[1] / per[0]) + sum(
                math.log((n[1][t] + alpha) / (sum(n[1].values()) + alpha * len(known)))
                - math.log((n[0][t] + alpha) / (sum(n[0].values()) + alpha * len(known)))
                for t in text.split() if t in known
            )
            right.append((odds > 0) == (label == 1))
        result.append(sum(right) / len(right))
    return sum(result) / 5


def test_grid_search_equals_plain_search(spark):
    """Made-up payloads of a few words each."""
    words = "select union from where lamp book chair pen".split()
    rows = [(i, " ".join(words[(i * k + k * k) % 8] for k in range(1, 4)) + (" script" if i % 3 == 0 and i % 7 else ""), int(i % 3 == 0)) for i in range(83)]
    df = spark.createDataFrame(rows, "sample_id long, payload string, label int")
    folds = {r.sample_id: r.fold for r in tuning.consecutive_folds(df).collect()}
    for label in (0, 1):
        own = [folds[i] for i, _, y in rows if y == label]
        sizes = [own.count(k) for k in range(5)]
        assert own == sorted(own) and sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[4] <= 1
    points = tuning.cross_validate(df, ngram_counts(df, ["sample_id"], n_max=1), (1, 5, 20), (0.01, 1.0))
    assert len(points) == 6
    for p in points:
        assert p.accuracy == pytest.approx(_plain_accuracy(rows, folds, p.min_df, p.alpha), abs=1e-9)


def test_ties_take_the_least_smoothing_then_the_larger_vocabulary():
    points = [tuning.GridPoint(1, 1.0, 0.9), tuning.GridPoint(5, 0.1, 0.9 - 1e-12), tuning.GridPoint(2, 0.1, 0.9), tuning.GridPoint(1, 0.01, 0.8)]
    assert tuning.best_point(points) == points[2]


def test_incidents_end_after_a_long_pause(spark):
    start = dt.datetime(2026, 3, 1, 10, 29)

    def at(minutes, seconds=0):
        return start + dt.timedelta(minutes=minutes, seconds=seconds)

    rows = [("a", at(0), "BLOCKED", "XSS"), ("a", at(30), "BLOCKED", "SQLi"), ("a", at(60), "BLOCKED", "XSS"),
            ("a", at(90, 1), "BLOCKED", "XSS"), ("b", at(5), "BLOCKED", "XSS"), (None, at(5), "BLOCKED", "XSS"),
            ("a", at(-1), "ALLOWED", None), ("a", at(0), "ALLOWED", None), ("a", at(59), "ALLOWED", None), ("a", at(60), "ALLOWED", None),
            ("a", at(61), "ALLOWED", None), ("b", at(6), "ALLOWED", None), ("c", at(6), "ALLOWED", None)]
    verdicts = spark.createDataFrame(rows, "src_ip string, ts timestamp, action string, rule_type string")
    got = sorted(tuple(r) for r in incidents.attack_incidents(verdicts).collect())
    assert got == [("a", at(0), at(60), 3, 2, 3), ("a", at(90, 1), at(90, 1), 1, 1, 0), ("b", at(5), at(5), 1, 1, 0)]
