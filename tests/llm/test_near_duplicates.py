import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from gatesift.llm.components import connected_components
from gatesift.llm.near_duplicates import (
    _can_be_alike, _room, alike, draws, drop_near_duplicates, near_duplicate_classes, shingle_weights, similarity,
)
from gatesift.llm.shingles import mix, shingle_hashes, word_hashes
from .rows import SCHEMA, documents, odd_rows


def test_draws_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    keys = np.sort(mix(np.arange(300, dtype=np.uint64)))
    one, other = (rng.uniform(0.5, 3, 300).astype(np.float32) for _ in range(2))
    seeds = mix(np.arange(4000, dtype=np.uint64))
    equal = (draws(keys, one, seeds) == draws(keys, other, seeds)).mean()
    assert abs(equal - similarity((keys, one), (keys, other))) < 0.03


def test_frequent_shingles_do_not_part_near_copies():
    keys = np.arange(1080, dtype=np.uint64)
    weights = np.where(keys < 920, 1.24, 2).astype(np.float32)  # the shared ones are in a third of all documents
    one, other = (keys[:1000], weights[:1000]), (np.r_[keys[:920], keys[1000:]], np.r_[weights[:920], weights[1000:]])
    assert similarity(one, other) < 0.8 and alike(one, other, 0.8) and not alike(one, other, 0.86)


def test_words_and_shingles():
    assert len(word_hashes(" a  b\tc\n")) == 3 and len(shingle_hashes("")) == 0
    assert len(shingle_hashes("one two")) == 1 and len(shingle_hashes("a b c d e f")) == 2
    long = "word another " * 200_000  # longer than the pieces that are hashed at a time
    assert np.array_equal(word_hashes(long), np.tile(word_hashes("word another"), 200_000))


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    rows, group = [], {}
    for base in range(40):
        text = rng.choices(words, k=300)
        for copy in range(1 if base % 2 else 6):
            own = list(text)
            if copy:
                own[rng.randrange(300)] = "changed"
            group[len(rows)] = base
            rows.append((len(rows), " ".join(own), "a"))
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicate_classes(documents(spark, rows)).collect()}
    members = defaultdict(list)
    for i, base in group.items():
        members[base].append(i)
    assert got == {i: (min(members[b]), len(members[b])) for i, b in group.items()}


def test_copies_edited_in_different_places_share_a_class(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    original = rng.choices(words, k=1000)
    rows = [(1000 + i, " ".join(rng.choices(words, k=20)), "a") for i in range(800)]
    for copy in range(400):
        own = list(original)
        for place in rng.sample(range(0, 1000, 5), 12 + copy % 2 * 4) if copy else []:
            own[place] = f"edit{copy}"
        rows.append((copy, " ".join(own), "a"))
    got = {r.doc_id: r.class_size for r in near_duplicate_classes(documents(spark, rows)).collect()}
    assert got == {i: 400 if i < 400 else 1 for i, _, _ in rows}


def test_bounds_never_part_similar_texts(spark):
    rng = random.Random(5)
    original = [f"w{i}" for i in range(400)]
    texts = []
    for edits in range(60):
        own = list(original)
        for place in rng.sample(range(400), edits // 3):
            own[place] = f"edit{rng.randrange(40)}"
        texts.append(" ".join(own[: 400 - edits % 7] * (1 + edits % 2)))
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "node string, text string")
    weights = shingle_weights(rows)
    room = _room(rows, weights).join(rows.select("node", F.xxhash64("node").alias("key")), "key")
    pairs = room.alias("a").join(room.alias("b"), F.col("a.node") < F.col("b.node")).select(
        F.col("a.node").alias("one"), F.col("b.node").alias("other"), _can_be_alike(0.8).alias("possible")).collect()
    sets = [weights.weighted_set(t) for t in texts]
    similar = {(r.one, r.other): alike(sets[int(r.one)], sets[int(r.other)], 0.8) for r in pairs}
    assert 100 < sum(similar.values()) < len(pairs) - 100
    assert all(r.possible for r in pairs if similar[r.one, r.other])
    different = [r for r in pairs if not similar[r.one, r.other]]
    assert sum(r.possible for r in different) < 0.2 * len(different)


def test_odd_rows(spark):
    docs = documents(spark, odd_rows()).selectExpr("*", "1 as node", "2 as `key`")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got[1] == got[2] == 1 and {got[i] for i in range(40, 52)} == {40}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(got.values()))
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 101), (102, 101), (200, 201)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(31)} | {100: 100, 101: 100, 102: 100, 200: 200, 201: 200}
