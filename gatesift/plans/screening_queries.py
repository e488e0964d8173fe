"""Screening recorded traffic with the Naive Bayes detectors and with regex rules.

Detectors: 'SQLInjection' (rank 1) and 'XSS' (rank 2), each multinomial
Naive Bayes fitted on all of its training rows with its own vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.operators import detection, incidents, rule_matching
from gatesift.operators.candidates import decode_request_fields as decode_fields
from gatesift.operators.candidates import explode_candidates, with_candidates
from gatesift.operators.features import known_term_counts
from gatesift.operators.log_reports import utc_day
from gatesift.operators.naive_bayes import fit_naive_bayes
from gatesift.plans.detector_data import detector_data
from gatesift.session import cut_lineage, keep
from gatesift.sources.rules import active_rule_list, load_waf_rules as load_rules, quarantined_rules, read_rules
from gatesift.sources.tables import read_table

DETECTORS = ("SQLInjection", "XSS")
# The request columns screening reads; the scan prunes the rest.
SCREENED_COLUMNS = ("request_id", "ts", "src_ip", "path", "query_string", "content_type", "body")


@dataclass
class Traffic:
    requests: DataFrame     # one row per request_id, with its candidates array
    candidates: DataFrame   # (request_id, pos, location, payload)
    terms: DataFrame        # (request_id, pos, term, tf)




def traffic(spark: SparkSession, root: str) -> Traffic:
    # Deduplication hash-partitions by request_id; everything after it is
    # projections, explodes, broadcast joins and aggregates on request_id,
    # so the verdict plan reuses that one shuffle.
    # request_id is never null; saying so keeps both branches of the
    # verdict plan identical, so the deduplication shuffle is reused.
    raw = read_table(spark, root, "http_requests").select(*SCREENED_COLUMNS).filter(F.col("request_id").isNotNull())
    requests = with_candidates(detection.dedupe_requests(raw))
    candidates = explode_candidates(requests)
    return Traffic(requests, candidates, detection.candidate_terms(candidates))


def naive_bayes_detectors(spark: SparkSession, root: str) -> list[detection.Detector]:
    """Both detectors, fitted once on each state of the labelled samples."""
    out = []
    for rank, name in enumerate(DETECTORS, start=1):
        data = detector_data(spark, root, name)
        if data.naive_bayes is None:
            data.naive_bayes = fit_naive_bayes(data.counts, data.vocabulary, data.rows)
        out.append(detection.Detector(name, rank, data.naive_bayes))
    return out


def _scores(spark: SparkSession, root: str, seen: Traffic | None = None) -> DataFrame:
    return detection.score_candidates((seen or traffic(spark, root)).terms, naive_bayes_detectors(spark, root))


def _verdicts(spark: SparkSession, root: str) -> DataFrame:
    t = traffic(spark, root)
    return detection.request_verdicts(t.requests, _scores(spark, root, t))


def dedupe_redelivered_requests(spark: SparkSession, root: str) -> DataFrame:
    return detection.dedupe_requests(read_table(spark, root, "http_requests"))


def run_dedupe_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, int]:
    """Write one row per request to ``out_dir/requests`` and report the redelivered copies dropped."""
    raw = read_table(spark, root, "http_requests")
    kept = cut_lineage(detection.dedupe_requests(raw))
    kept.write.mode("overwrite").parquet(f"{out_dir}/requests")
    rows, requests = raw.count(), kept.count()
    print(f"{rows - requests} redelivered copies dropped; {requests} requests kept")
    return {"rows": rows, "requests": requests, "redelivered": rows - requests}


def decode_request_fields(spark: SparkSession, root: str) -> DataFrame:
    return decode_fields(traffic(spark, root).requests)


def extract_request_candidates(spark: SparkSession, root: str) -> DataFrame:
    return traffic(spark, root).candidates


def request_ingest_validation(spark: SparkSession, root: str) -> DataFrame:
    return detection.ingest_validation(read_table(spark, root, "http_requests"))


def candidate_term_counts(spark: SparkSession, root: str) -> DataFrame:
    vocab = detector_data(spark, root, "SQLInjection").vocabulary
    return known_term_counts(traffic(spark, root).terms, vocab).select("request_id", "pos", "term_id", "tf")


def unscored_candidate_counts(spark: SparkSession, root: str) -> DataFrame:
    # Decoding requests costs most, so both the total and the scores read the candidates that were made once.
    candidates = keep(traffic(spark, root).candidates.select("request_id", "pos", "payload"))
    scores = detection.score_candidates(detection.candidate_terms(candidates), naive_bayes_detectors(spark, root))
    counts = cut_lineage(detection.unscored_counts(candidates, scores, list(DETECTORS)))
    candidates.unpersist()
    return counts


def score_candidates(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root)


def screen_requests_with_detectors(spark: SparkSession, root: str) -> DataFrame:
    return _verdicts(spark, root).drop("location")


def request_blocklist(spark: SparkSession, root: str) -> DataFrame:
    return detection.request_blocklist(_verdicts(spark, root), read_table(spark, root, "ip_allowlist"))


def allowlisted_attackers(spark: SparkSession, root: str) -> DataFrame:
    return detection.allowlisted_attackers(_verdicts(spark, root), read_table(spark, root, "ip_allowlist"))


def top_offending_addresses(spark: SparkSession, root: str) -> DataFrame:
    return detection.top_offending_addresses(_verdicts(spark, root))


def attack_location_mix(spark: SparkSession, root: str) -> DataFrame:
    return detection.attack_location_mix(_verdicts(spark, root))


def run_screening_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, int]:
    """Write the verdict table and the blocklist side output; report unscored candidates."""
    verdicts = cut_lineage(_verdicts(spark, root))
    verdicts.drop("location").write.mode("overwrite").parquet(f"{out_dir}/verdicts")
    detection.request_blocklist(verdicts, read_table(spark, root, "ip_allowlist")).write.mode("overwrite").parquet(
        f"{out_dir}/blocklist")
    unscored = {r.detector: r.unscored for r in unscored_candidate_counts(spark, root).collect()}
    print(f"candidates no detector could score: {unscored}")
    return {"requests": verdicts.count(), **{f"unscored_{k}": v for k, v in unscored.items()}}


# Rule proxy

def load_waf_rules(spark: SparkSession, root: str) -> DataFrame:
    return load_rules(read_table(spark, root, "waf_rules"))


def _rules(spark: SparkSession, root: str):
    return active_rule_list(read_table(spark, root, "waf_rules"))


def match_rules(spark: SparkSession, root: str) -> DataFrame:
    return rule_matching.match_rules(traffic(spark, root).candidates, _rules(spark, root))


def _rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    seen, rules = traffic(spark, root), _rules(spark, root)
    if len(rules) > rule_matching.PROJECTED_RULES:
        return rule_matching.rule_verdicts(seen.requests, seen.candidates, rules)
    return rule_matching.rule_verdicts_by_row(seen.requests, rules)


def screen_requests_with_rules(spark: SparkSession, root: str) -> DataFrame:
    return _rule_verdicts(spark, root)


def rule_hit_summary(spark: SparkSession, root: str) -> DataFrame:
    t = traffic(spark, root)
    return rule_matching.rule_hit_summary(t.requests, t.candidates, _rules(spark, root))


def rule_switch_impact(spark: SparkSession, root: str) -> DataFrame:
    """What switching each rule on or off would change on recorded traffic."""
    return rule_matching.rule_switch_impact(traffic(spark, root).requests, read_rules(read_table(spark, root, "waf_rules")))


def attack_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Blocked requests of each address grouped into incidents, with what passed meanwhile."""
    verdicts = _rule_verdicts(spark, root).select("src_ip", "ts", "action", "rule_type")
    return incidents.attack_incidents(cut_lineage(verdicts))


def rules_on_labelled_samples(spark: SparkSession, root: str) -> DataFrame:
    return rule_matching.rules_on_labelled(detector_data(spark, root).rows, _rules(spark, root))


def detector_rule_agreement(spark: SparkSession, root: str) -> DataFrame:
    model = _verdicts(spark, root).select("request_id", F.col("action").alias("model_action"))
    rules = _rule_verdicts(spark, root).select("request_id", F.col("action").alias("rule_action"))
    return model.join(rules, "request_id").groupBy("model_action", "rule_action").agg(F.count(F.lit(1)).alias("requests"))


def daily_distinct_attackers_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ per UTC day over blocked addresses; rsd 1% keeps estimates well within 5%."""
    blocked = _rule_verdicts(spark, root).filter((F.col("action") == "BLOCKED") & F.col("src_ip").isNotNull())
    return blocked.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("src_ip", rsd).cast("double").alias("approx_attackers"))


def candidate_length_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Exact counts and approximate length percentiles (accuracy 1e4: rank error within 0.01 n)."""
    c = traffic(spark, root).candidates
    q = F.percentile_approx(F.length("payload"), [0.5, 0.9, 0.99], 10000)
    return c.groupBy("location").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "location", "n", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("q50", "q90", "q99"))])


def run_rule_proxy_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, int]:
    """Validate rules (quarantining bad ones), screen, write the verdict table and the proxy log."""
    raw = read_table(spark, root, "waf_rules")
    quarantined_rules(raw).write.mode("overwrite").parquet(f"{out_dir}/rule_quarantine")
    verdicts = cut_lineage(_rule_verdicts(spark, root))
    verdicts.write.mode("overwrite").parquet(f"{out_dir}/rule_verdicts")
    rule_matching.log_lines(verdicts).select("line").write.mode("overwrite").text(f"{out_dir}/proxy_log")
    return {"requests": verdicts.count(), "blocked": verdicts.filter(F.col("action") == "BLOCKED").count()}


# DuckDB statement over the tables (as views of the same names) stating what the query returns.
DEDUPE_REDELIVERED_REQUESTS = """
SELECT DISTINCT request_id, ts, received_at, src_ip, method, host, path, query_string, content_type, body,
  user_agent, cookie FROM http_requests
"""
