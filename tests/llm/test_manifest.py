import hashlib

from pyspark.sql import functions as F

from gatesift.llm import manifest
from gatesift.llm.manifest import digest, folded, merkle_manifest, tagged
from .rows import SCHEMA, odd_rows


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(nodes, fan_out):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)]
    return nodes[0]


def check(spark, rows, fan_out):
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as tree", "2 as place", "3 as own", "4 as leaf")
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    found = merkle_manifest(docs, digest(*[tagged(F.col(c)) for c in columns]), fan_out=fan_out)
    got = found.withColumn("folded", folded(F.col("leaf"), F.col("proof"))).withColumn("forged", folded(F.lit("0"), F.col("proof"))).collect()
    groups = {}
    for doc_id, text, lang, source, n_chars in rows:
        leaf = sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    subroots = {lang: top([leaf for *_, leaf in sorted(own)], fan_out) for lang, own in groups.items()}
    root = top([subroots[lang] for lang in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))], fan_out)
    want = sorted((leaf, subroots[lang], root) for lang, own in groups.items() for *_, leaf in own)
    assert sorted((r.leaf, r.subroot, r.root) for r in got) == want
    assert all(r.folded == root for r in got) and (len(rows) == 1 or all(r.forged != root for r in got))


def test_equals_plain_python_over_several_layers(spark, monkeypatch):
    rows = [(i, t, ["en", None, "zh"][i % 3], s, len(t or "")) for i, t, s in odd_rows()]  # holds repeated rows
    rows += [(None, "no id", "en", None, None), (500, "alone", "fr", "s", 5)]
    check(spark, rows, 2)
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", 4)
    check(spark, rows, 2)


def test_other_widths_and_small_tables(spark):
    check(spark, [(i, f"text {i}", "en" if i % 4 else "de", "s", 6) for i in range(23)], 3)
    check(spark, [(1, "one", "en", "s", 3)], 2)
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), F.lit("x")).count() == 0
