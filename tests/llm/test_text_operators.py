import os
import random

import pytest
import tiktoken

from gatesift.llm.byte_bpe import SPLIT_PATTERN, decode_documents, encode_documents, read_ranks
from gatesift.llm.fingerprints import containment, distinct_shingles, from_text, merge, resemblance, sketch, to_text, with_next_document
from gatesift.llm.quality import good_documents, score_quality
from gatesift.llm.sharding import assign_shards
from gatesift.llm.surrogates import replace_private_data
from .rows import PROSE, SCHEMA, documents, odd_rows


def test_bpe_equals_the_library(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encode = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    spaces = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", chr(0x3000), chr(0x2003), "a", "it's", "É1,", "x.", "\x00"]
    rng = random.Random(5)
    rows = odd_rows() + [(100 + i, "".join(rng.choices(spaces, k=30)), "a") for i in range(300)]
    docs = documents(spark, rows).selectExpr("*", "1 as block", "2 as `c0`")
    got = decode_documents(encode_documents(docs, ranks), ranks).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.token_ids == encode(r.text or "") and bytes(r.decoded).decode() == (r.text or "")
    assert encode_documents(spark.createDataFrame([], SCHEMA), ranks).count() == 0


def test_sketches_estimate_and_merge():
    words = [f"w{i}" for i in range(6000)]
    one, other, both = " ".join(words[:4000]), " ".join(words[2000:]), " ".join(words)
    a, b = sketch(one), sketch(other)
    assert abs(resemblance(a, b) - 1 / 3) < 0.15 and abs(containment(a, b) - 0.5) < 0.2
    assert abs(distinct_shingles(sketch(both)) / 5996 - 1) < 0.3
    assert abs(resemblance(merge(a, b), sketch(both)) - 1) < 0.05
    assert (from_text(to_text(a)) == a).all()
    assert resemblance(sketch(""), sketch("")) == 1 and resemblance(sketch(""), a) == 0


def test_each_document_meets_its_follower(spark):
    rows = [(i * 7 % 101, f"text {i}", "a") for i in range(101)]
    dealt = with_next_document(documents(spark, rows)).collect()
    followers, before = {}, None
    for r in sorted(dealt, key=lambda r: (r.bucket, r.ahead, -r.id)):
        if before and before.bucket == r.bucket:
            followers[before.id] = r.id
        before = None if r.ahead else r
    assert followers == {i: (i - 1) % 101 for i in range(101)}


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices(PROSE.split(), k=60)) + "." for _ in range(100)]
    rows = [(i, t if i % 2 else " ".join(w.upper() + "!!#" for w in t.split()), f"s{i % 5}") for i, t in enumerate(good)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    docs = documents(spark, rows)
    assert {r.doc_id for r in score_quality(docs, labels).collect() if r.kept} == set(range(1, 100, 2))
    none = labels.limit(0)
    assert good_documents(documents(spark, odd_rows()), none).count() == len(odd_rows())
    assert good_documents(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_shards_keep_their_limit(spark):
    rows = odd_rows() + [(7, "same id" * 10, "a")] * 50 + [(1000 + i, "x" * (i % 90), "a") for i in range(500)]
    got = assign_shards(documents(spark, rows), max_bytes=2000).collect()
    assert len(got) == len(rows)
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(r.bytes)
    assert all(sum(b) <= 2000 or sum(x > 0 for x in b) == 1 for b in shards.values())
    assert all((r.shard_docs, r.shard_bytes) == (len(shards[r.shard]), sum(shards[r.shard])) for r in got)
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def test_surrogates(spark):
    # All personal data here is made up for the test.
    first = "Mrs. Anna Smith, anna.smith@mail.example, +1 (743) 555-2485, 4111 1111 1111 1111, 10.1.2.3, version 4.0."
    rows = [(1, first, "a"), (2, "Ask ANNA.SMITH@mail.example or 743-555-2485; 1234567890123456 is a number", "a")]
    got = {r.doc_id: r for r in replace_private_data(documents(spark, rows + odd_rows()[5:]), "key").collect()}
    one, two = got[1].text, got[2].text
    for value in ("Anna", "Smith", "anna.smith", "555-2485", "4111 1111", "10.1.2.3"):
        assert value not in one
    assert one.startswith("Mrs. ") and one.endswith("version 4.0.") and got[1].n_replaced == 6
    assert one.split(", ")[1].lower() == two.split()[1].lower() and one.split(", ")[2][-8:] == two.split()[3][-9:-1]
    assert "1234567890123456" in two
    assert replace_private_data(spark.createDataFrame([], SCHEMA), "key").count() == 0


def test_secrets_after_any_form_of_key_word(spark):
    # All secrets here are made up for the test.
    forms = ['TOKEN = "{}"', "access_token={}", "DB_PASSWORD={}", '{{"password": "{}"}}', "'api_key':'{}'", "Secret: {}", "pwd={}"]
    rows = [(i, form.format(f"9233A8EC{i}x"), "a") for i, form in enumerate(forms)]
    got = {r.doc_id: r for r in replace_private_data(documents(spark, rows), "key").collect()}
    for i, form in enumerate(forms):
        start, end = form.format("|").split("|")
        assert got[i].n_replaced == 1 and "9233A8EC" not in got[i].text
        assert got[i].text.startswith(start) and got[i].text.endswith(end)


def test_other_mentions_of_a_name_change_too(spark):
    # The people are made up for the test.
    rows = [(1, "Smith? Mrs Anna Smith called. Smith said that Anna's Smithy, not Smith, is shut.", "a"), (2, "Smith is a trade.", "a"),
            (3, "Mr Paul Paul met Paul: yes.", "a")]
    got = {r.doc_id: r for r in replace_private_data(documents(spark, rows), "key").collect()}
    given, surname = got[1].text.split()[2:4]
    assert got[1].text == f"{surname}? Mrs {given} {surname} called. {surname} said that {given}'s Smithy, not {surname}, is shut."
    assert got[1].n_replaced == 6 and got[2].text == rows[1][1] and got[3].n_replaced == 3 and "Smith" not in (given, surname)


def test_very_long_mail_domains_and_a_missing_key(spark):
    # The addresses are made up for the test.
    domain = ".".join(["ab"] * 20_000)
    rows = [(1, f"write to someone@{domain}.example now", "a"), (2, f"no address: @{domain}", "a")]
    got = {r.doc_id: r for r in replace_private_data(documents(spark, rows), "key").collect()}
    assert got[1].n_replaced == 1 and "someone" not in got[1].text and domain not in got[1].text
    assert got[1].text.startswith("write to ") and got[1].text.endswith(".example now") and len(got[1].text) == len(rows[0][1])
    assert got[2].text == rows[1][1]
    with pytest.raises(ValueError):
        replace_private_data(documents(spark, rows), "")
