import re

from pyspark.sql import functions as F

from gatesift.operators.rule_proposals import propose_rules, sequence_pattern, sequences

RULES = "rule_pos int, id int, type string, pattern string, enabled boolean, source string, comment string"
LOG = "line_id long, action string, path string, payload string, src_ip string"


def _proposals(spark, blocked, allowed, rules=(), **options):
    """Proposals for made-up log records; blocked payloads come from three addresses in turn."""
    rows = [(i, "BLOCKED", "/q", p, f"10.0.0.{i % 3}") for i, p in enumerate(blocked)]
    rows += [(1000 + i, "ALLOWED", path, p, "10.0.0.9") for i, (path, p) in enumerate(allowed)]
    log = spark.createDataFrame(rows, LOG).withColumn("ts", F.lit(None).cast("timestamp"))
    return propose_rules(log, spark.createDataFrame(list(rules), RULES), **options).collect()


def _search(pattern, text):
    return re.search(pattern.replace("(?i)", "", 1), text, re.IGNORECASE | re.ASCII)


def test_shared_and_covered_sequences_are_not_proposed(spark):
    blocked = [f"zzprobe shared n{i}" for i in range(6)] + ["../etc covered"] * 9
    got = _proposals(spark, blocked, [("/", "shared words")], [(0, 1, "Traversal", r"\.\./", True, None, None)])
    assert [(r.sequence, r.blocked_records, r.added_share) for r in got] == [("zzprobe shared", 6, 1.0)]


def test_proposals_match_no_allowed_text_and_cover_the_blocked_ones(spark):
    blocked = ["1 UNION select a", "x' union  SELECT b", "7 union\tselect c"] * 3 + ["login; ping -c 5", "or;ping -c 77", ";  PING - c 1"] * 2 + [None, "", "once"]
    allowed = [("/User/LOGIN.php", None), (None, "red FORD"), ("/", "the union will select one"), ("/", "ping pong; c"), ("/pinging", "select")]
    got = _proposals(spark, blocked, allowed)
    assert len(got) == 2
    for r in got:
        hits = [p for p in blocked if p and _search(r.proposed_pattern, p)]
        assert len(hits) == r.blocked_records >= 5
        assert not any(_search(r.proposed_pattern, text) for pair in allowed for text in pair if text)
    assert abs(sum(r.added_share for r in got) - 15 / 17) < 1e-9


def test_few_records_or_addresses_give_no_rule(spark):
    assert _proposals(spark, ["zzprobe"] * 4, []) == []
    assert _proposals(spark, ["zzprobe"] * 9, [], min_addresses=4) == []
    assert _proposals(spark, [], []) == []


def test_patterns_match_exactly_the_texts_with_the_sequence(spark):
    texts = ["a(b) 12", "a (b)12", "xa(b) 12", "A(éb) 1x", "1 or 1=1", "for 1=1", "or\n22 = 3", "$^[x]\\{y}|z/", " a (b", "", "a  b", "ab"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("found", sequences(F.col("text")))
    patterns = rows.select(F.explode("found").alias("sequence")).distinct().withColumn("pattern", sequence_pattern(F.col("sequence")))
    both = patterns.crossJoin(rows).select(
        "sequence", "pattern", "text", F.array_contains("found", F.col("sequence")).alias("has"),
        F.rlike(F.col("text"), F.col("pattern")).alias("matches")).collect()
    assert len(both) > 500
    assert [r for r in both if r.has != r.matches] == []
