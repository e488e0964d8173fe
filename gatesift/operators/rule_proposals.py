"""Rules proposed from what the proxy blocked although no active rule would block it now.

A payload is cut into words and single symbols.  Sequences of up to five of
them that many blocked payloads share, and that no allowed text contains, are
candidates.  From these a few are chosen that together cover as many of the
blocked records as possible: again and again the one that covers most of those
still left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.functions.text import bind, lower_ascii, ngram_terms
from gatesift.operators.features import sized_for_join
from gatesift.operators.log_reports import BLOCKED
from gatesift.operators.rule_matching import match_rules
from gatesift.session import cut_lineage
from gatesift.sources.rules import active_rule_list

LONGEST = 5
_PART = r"[0-9A-Za-z_]+|[^0-9A-Za-z_ \t\n\x0B\f\r]"
_WORD, _NUMBER = "^[0-9a-z_]", "^[0-9]+$"


def sequences(text: Column) -> Column:
    """Distinct sequences of 1 to ``LONGEST`` parts, joined by spaces; every number is written as 0."""
    parts = F.transform(F.regexp_extract_all(lower_ascii(text), F.lit(_PART), F.lit(0)), lambda p: F.when(p.rlike(_NUMBER), "0").otherwise(p))
    return F.array_distinct(ngram_terms(parts, 1, LONGEST))


def sequence_pattern(sequence: Column) -> Column:
    """A regular expression that matches exactly the texts whose ``sequences`` include this one."""

    def build(parts: Column) -> Column:
        def piece(part: Column, i: Column) -> Column:
            word = part.rlike(_WORD)
            after_word = F.coalesce(F.get(parts, i - 1).rlike(_WORD), F.lit(False))
            gap = F.when(i == 0, F.when(word, r"(?<!\w)").otherwise("")).when(word & after_word, r"\s+").otherwise(r"\s*")
            symbol = F.regexp_replace(part, r"([!-/:-@\[-`{-~])", r"\\$1")
            return F.concat(gap, F.when(part == "0", r"\d+").when(word, part).otherwise(symbol))

        end = F.when(F.element_at(parts, -1).rlike(_WORD), r"(?!\w)").otherwise("")
        return F.concat(F.lit("(?i)"), F.array_join(F.transform(parts, piece), ""), end)

    return bind(F.split(sequence, " "), build)


def _greedy_cover(held: DataFrame, min_support: int) -> DataFrame:
    """(``sequence``, ``step``, ``payload_md5``, ``n``): the chosen sequences with the payloads that each covers first.

    ``held`` lists the sequences of each payload and the payload's number of records ``n``.
    In one step all sequences are chosen that most of their remaining payloads prefer to any other.  The one
    with the most records always is, so that every step makes progress and few steps are needed.
    """
    chosen = []
    while True:
        gain = held.groupBy("sequence").agg(F.sum("n").alias("gain")).filter(F.col("gain") >= min_support)
        # Of equally frequent sequences the longest is the most specific.
        rank = F.struct("gain", F.char_length("sequence").alias("length"), "sequence")
        votes = cut_lineage(held.join(gain, "sequence").groupBy("payload_md5", "n").agg(F.max(rank).alias("best")))
        won = votes.groupBy("best").agg(F.sum("n").alias("votes")).filter((F.col("votes") >= min_support) & (2 * F.col("votes") > F.col("best.gain")))
        won = cut_lineage(won.select(F.col("best.sequence").alias("sequence"), F.col("best").alias("rank")))
        if won.isEmpty():
            break
        covered = held.join(sized_for_join(won), "sequence").groupBy("payload_md5", "n").agg(F.max("rank").alias("best"))
        covered = cut_lineage(covered.select(F.col("best.sequence").alias("sequence"), F.lit(len(chosen) + 1).alias("step"), "payload_md5", "n"))
        chosen.append(covered)
        held = cut_lineage(held.join(covered.select("payload_md5"), "payload_md5", "left_anti"))
    none = held.select("sequence", F.lit(0).alias("step"), "payload_md5", "n").limit(0)
    return reduce(DataFrame.unionByName, chosen, none)


def propose_rules(log: DataFrame, rules: DataFrame, min_support: int = 5, min_addresses: int = 2) -> DataFrame:
    """The few patterns that would block most of what was blocked before and no active rule blocks now.

    One row per proposal: ``proposed_pattern``; ``sequence``, its words and symbols;
    ``blocked_records`` and ``addresses`` it matches among those records, with ``first_seen`` and ``last_seen``;
    ``step``, in which it was chosen; and ``added_share``, the share of those records that it covers and
    no earlier proposal does.  The sum of these shares is what all proposals cover.

    A proposal matches at least ``min_support`` records from ``min_addresses`` addresses, contains a
    letter, and matches neither path nor payload of any allowed record.
    """
    payloads = log.filter((F.col("action") == BLOCKED) & F.col("payload").isNotNull()).select(
        F.md5("payload").alias("payload_md5"), "payload", "src_ip", "ts")
    distinct = cut_lineage(payloads.groupBy("payload_md5").agg(F.any_value("payload").alias("payload"), F.count(F.lit(1)).alias("n")))
    known = match_rules(distinct.select(F.col("payload_md5").alias("request_id"), F.lit(0).alias("pos"), "payload"), active_rule_list(rules))
    left = cut_lineage(distinct.join(known.select(F.col("request_id").alias("payload_md5")).distinct(), "payload_md5", "left_anti"))

    held = left.select("payload_md5", "n", F.explode(sequences(F.col("payload"))).alias("sequence")).filter(F.col("sequence").rlike("[a-z]"))
    frequent = held.groupBy("sequence").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_support).select("sequence")
    held = cut_lineage(held.join(frequent, "sequence"))
    records = payloads.select("payload_md5", "src_ip", "ts").join(held.drop("n"), "payload_md5")
    seen = cut_lineage(records.groupBy("sequence").agg(
        F.count(F.lit(1)).alias("blocked_records"), F.count_distinct("src_ip").alias("addresses"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
    ).filter(F.col("addresses") >= min_addresses))

    fields = [F.col(c) for c in ("path", "payload") if c in log.columns]
    texts = log.filter(F.col("action") != BLOCKED).select(F.explode(F.array(*fields)).alias("text")).filter("text IS NOT NULL").distinct()
    allowed = texts.select(F.explode(sequences(F.col("text"))).alias("sequence")).join(sized_for_join(seen.select("sequence")), "sequence", "left_semi")
    fresh = cut_lineage(seen.join(allowed.distinct(), "sequence", "left_anti"))

    cover = _greedy_cover(cut_lineage(held.join(fresh.select("sequence"), "sequence")), min_support)
    total = left.agg(F.sum("n")).first()[0] or 1
    added = cover.groupBy("sequence", "step").agg((F.sum("n") / total).alias("added_share"))
    return added.join(fresh, "sequence").select(
        sequence_pattern(F.col("sequence")).alias("proposed_pattern"), "sequence", "blocked_records", "addresses",
        "first_seen", "last_seen", "step", "added_share",
    )
