import random
import re
from collections import Counter, defaultdict

from gatesift.llm import collocations as module
from gatesift.llm.collocations import collocations
from .rows import SCHEMA, odd_rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, longest, least, covered, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang, of in counts.items():
        often = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        left = []
        for p, a in often.items():
            if p not in longer or 100 * longer[p] < covered * a:
                cuts = [(10**6 * a * a // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                left.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(left)[:top], 1):
            result.add((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return result


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(module, "SPLIT_BYTES", 300)
    rng = random.Random(8)
    words = ["a", "B", "new", "York", "é", "É", "x\x1cy", "don't", "of", "the"]
    signs = [" ", " ", "  ", "\t", ", ", ".", "\r\n", " ! ", "\x0b"]
    rows = [(i, "".join(rng.choice(words) + rng.choice(signs) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None]), "s", 0) for i in range(300)]
    rows += [(i, t, "en", s, 0) for i, t, s in odd_rows()]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n", "2 as phrase", "3 as words", "4 as `window`")
    for longest, least, covered, top in [(3, 10, 50, 2000), (4, 3, 90, 25), (2, 5, 50, 7)]:
        got = {tuple(r) for r in collocations(docs, longest, least, covered, top).collect()}
        assert got == brute_force(rows, longest, least, covered, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
