import random

from gatesift.llm.quality import good_documents
from .rows import PROSE, documents


def test_junk_goes_alone_if_ids_are_shared_or_missing(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices(PROSE.split(), k=60)) + "." for _ in range(100)]
    texts = [t if i % 2 else " ".join(w.upper() + "!!#" for w in t.split()) for i, t in enumerate(good)]
    ids = list(range(60)) + [None if i % 4 < 2 else 1000 for i in range(60, 100)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    kept = good_documents(documents(spark, [(i, t, "a") for i, t in zip(ids, texts)]), labels).collect()
    assert sorted(r.text for r in kept) == sorted(texts[1::2])
