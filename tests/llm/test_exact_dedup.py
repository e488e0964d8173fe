import hashlib
from collections import defaultdict

import pytest

from gatesift.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from .rows import SCHEMA, documents, odd_rows


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_equals_brute_force(spark, keep):
    rows = odd_rows()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[lowered(text)].append(i)
    best = min if keep == "smallest" else max
    expected = sorted(
        (i, best(groups[lowered(t)]), len(groups[lowered(t)]), hashlib.sha256(lowered(t).encode()).hexdigest())
        for i, t, _ in rows
    )
    got = mark_exact_duplicates(documents(spark, rows), keep=keep).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sorted(r.doc_id for r in got if r.kept) == sorted(best(g) for g in groups.values())


def test_a_group_cut_by_partitions_is_joined_again(spark):
    rows = [(i, "copy", "a") for i in range(400)] + [(1000 + i, f"t{i}", "a") for i in range(100)]
    got = mark_exact_duplicates(documents(spark, rows).repartition(4), keep="largest").collect()
    assert {(r.keep_id, r.group_size) for r in got if r.doc_id < 1000} == {(399, 400)}
    assert sum(r.kept for r in got) == 101


def test_whole_rows_stay_and_clashing_names_do_no_harm(spark):
    docs = documents(spark, odd_rows()).selectExpr("*", "doc_id as part", "text as norm", "1 as `rank`", "2 as `a.b`")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({lowered(t) for _, t, _ in odd_rows()})
    assert drop_exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_null_id_never_wins(spark):
    for keep in ("smallest", "largest"):
        got = mark_exact_duplicates(documents(spark, [(None, "a", "x"), (7, "A", "x"), (None, "b", "x")]), keep=keep)
        assert sorted((r.text_sha256[:2], str(r.keep_id), r.kept) for r in got.collect()) == [
            ("3e", "None", True), ("ca", "7", False), ("ca", "7", True)]
