import re
from collections import Counter

import pytest

from gatesift.llm.source_mixing import mix_sources, mixed_documents
from .rows import SCHEMA, documents, odd_rows


def targets(sizes, weights=(3, 1, 2), share=1.5, ceiling=2.0):
    """Shares out by weight and caps, again and again, as one would on paper."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, total = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in fixed]
        rest = total - sum(fixed.values())
        given = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if given[s] >= ceiling * sizes[s]]
        if not over:
            return fixed | given
        fixed |= {s: ceiling * sizes[s] for s in over}
        if len(fixed) == len(names):
            return fixed


def test_targets_and_taken_words(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), f"s{i % 7}" if i % 3 else "big") for i in range(3000)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    expected = targets(sizes)
    docs = documents(spark, rows)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 60, source  # about one document
    again = {r.doc_id: r.copies for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in got}


def test_odd_rows(spark):
    rows = odd_rows()
    docs = documents(spark, rows).selectExpr("*", "1 as size", "2 as unit", "3 as target", "4 as `key`")
    got = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    assert all(r.size == size[r.doc_id] for r in got)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in got)
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chances_hold_over_many_seeds(spark):
    docs = documents(spark, [(i, "w " * (5 + i % 4), "a" if i < 30 else "b") for i in range(60)])
    total = Counter()
    for seed in range(12):
        for r in mix_sources(docs, seed=seed).collect():
            total[r.source] += r.copies
    share = {r.source: r.target / r.source_size for r in mix_sources(docs).collect()}
    for source, n in total.items():
        assert n / 12 / 30 == pytest.approx(share[source], abs=0.06)
