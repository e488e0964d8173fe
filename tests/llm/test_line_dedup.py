from collections import Counter

import pytest

from gatesift.llm.line_dedup import drop_common_lines
from .rows import SCHEMA, documents, odd_rows

SPACE = " \t\n\x0b\x0c\r"


def brute_force(rows, min_docs, min_chars):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    docs = Counter(k for _, t, _ in rows for k in {key(line) for line in (t or "").split("\n")})
    common = {k for k, n in docs.items() if n >= min_docs and len(k) >= min_chars}
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        stay = [line for line in lines if key(line) not in common]
        yield i, "\n".join(stay), len(lines), len(lines) - len(stay)


@pytest.mark.parametrize("min_docs,min_chars", [(10, 1), (2, 1), (2, 0), (3, 6)])
def test_equals_brute_force(spark, min_docs, min_chars):
    rows = odd_rows() + [(70, "x\n\n" + "same TEXT\n" * 50 + "end\n", "a")]
    got = drop_common_lines(documents(spark, rows), min_docs, min_chars).select("doc_id", "line_dedup.*").collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows, min_docs, min_chars))


def test_empty_table_and_clashing_names(spark):
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = documents(spark, odd_rows()).selectExpr("*", "1 as digest", "2 as line_dedup", "3 as `drop`", "4 as lines")
    got = drop_common_lines(docs)
    assert got.columns == [c for c in docs.columns if c != "line_dedup"] + ["line_dedup"]
    assert got.count() == len(odd_rows())
