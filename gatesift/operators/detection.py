"""Screening recorded traffic: score candidates with detectors, decide verdicts, derive blocklists.

The plan keeps everything keyed by ``request_id``: deduplication hash
partitions by it, candidates are a projection and an explode of that,
weights are broadcast when their size allows, so scoring, hit selection
and the verdict join reuse one partitioning instead of reshuffling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.operators.features import ngram_counts, sized_for_join
from gatesift.operators.naive_bayes import NaiveBayesModel

BLOCKED, ALLOWED = "BLOCKED", "ALLOWED"
MODEL_BLOCK_STATUS = 400


@dataclass
class Detector:
    """A named Naive Bayes detector and its priority (1 decides first)."""

    name: str
    rank: int
    model: NaiveBayesModel


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; redelivered copies are identical, so any copy is kept.

    ``min(struct(...))`` per request_id: a hash aggregate that combines
    copies map-side and leaves the rows hash-partitioned by request_id.
    """
    rest = [c for c in requests.columns if c != "request_id"]
    kept = requests.groupBy("request_id").agg(F.min(F.struct(*rest)).alias("_row"))
    return kept.select("request_id", *[F.col(f"_row.{c}").alias(c) for c in rest])


def candidate_terms(candidates: DataFrame) -> DataFrame:
    """(request_id, pos, term, tf) of every candidate."""
    return ngram_counts(candidates, ["request_id", "pos"], text="payload")


def detector_weights(detectors: list[Detector]) -> DataFrame:
    """(detector, detector_rank, term, w) over all detectors, one table."""
    parts = [d.model.delta().select(F.lit(d.name).alias("detector"), F.lit(d.rank).alias("detector_rank"), "term", "w")
             for d in detectors]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_candidates(terms: DataFrame, detectors: list[Detector]) -> DataFrame:
    """(request_id, pos, detector, detector_rank, log_odds, hit) for candidates with a known term."""
    if not detectors:
        return terms.sparkSession.createDataFrame(
            [], "request_id long, pos int, detector string, detector_rank int, log_odds double, hit boolean")
    # A weight column for each detector: a candidate then takes one group and its terms one row each, however many detectors there are.
    of = [F.when(F.col("detector") == d.name, F.col("w")) for d in detectors]
    weights = sized_for_join(detector_weights(detectors).groupBy("term").agg(*[F.sum(w).alias(f"w{i}") for i, w in enumerate(of)]))
    summed = terms.join(weights, "term", "inner").groupBy("request_id", "pos").agg(
        *[F.sum(F.col("tf") * F.col(f"w{i}")).alias(f"evidence{i}") for i in range(len(detectors))]
    )
    scores = F.array(*[
        F.struct(F.lit(d.name).alias("detector"), F.lit(d.rank).cast("int").alias("detector_rank"),
                 (F.lit(d.model.prior_log_odds) + F.col(f"evidence{i}")).alias("log_odds"))
        for i, d in enumerate(detectors)
    ])
    # A detector that knows none of a candidate's terms has no evidence.
    return summed.select("request_id", "pos", F.inline(scores)).filter(F.col("log_odds").isNotNull()).withColumn("hit", F.col("log_odds") > 0)


def deciding_hits(scores: DataFrame) -> DataFrame:
    """(request_id, detector_rank, pos, detector): the first hit by detector rank, then position."""
    first = scores.filter("hit").groupBy("request_id").agg(F.min(F.struct("detector_rank", "pos", "detector")).alias("d"))
    return first.select("request_id", "d.detector_rank", "d.pos", "d.detector")


def request_verdicts(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """One verdict per request: blocked (400) on the deciding hit, otherwise allowed.

    ``requests`` carries each request's ``candidates`` array (see
    ``with_candidates``), so the deciding payload is looked up by position
    and the only join is on request_id: when both sides descend from the
    same deduplication they share its partitioning and nothing reshuffles.
    """
    decided = deciding_hits(scores)
    blocked = F.col("detector").isNotNull()
    chosen = F.element_at(F.col("candidates"), F.col("pos") + 1)
    return requests.select("request_id", "ts", "src_ip", "candidates").join(decided, "request_id", "left").select(
        "request_id", "ts", "src_ip",
        F.when(blocked, F.lit(BLOCKED)).otherwise(F.lit(ALLOWED)).alias("action"),
        F.col("detector").alias("attack_type"),
        F.when(blocked, chosen["payload"]).alias("payload"),
        F.when(blocked, F.lit(MODEL_BLOCK_STATUS)).alias("status"),
        F.when(blocked, chosen["location"]).alias("location"),
    )


def allowlist_entries(allowlist: DataFrame) -> DataFrame:
    """(src_ip) entries exactly as written (case and spaces count)."""
    return allowlist.select(F.explode("whitelisted_ips").alias("src_ip")).distinct()


def request_blocklist(verdicts: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Distinct non-null addresses with a blocked request that are not allowlisted."""
    offenders = verdicts.filter((F.col("action") == BLOCKED) & F.col("src_ip").isNotNull()).select("src_ip").distinct()
    return offenders.join(sized_for_join(allowlist_entries(allowlist)), "src_ip", "left_anti")


def address_traffic(verdicts: DataFrame) -> DataFrame:
    """(src_ip, blocked_requests, total_requests) per non-null address (verdicts are one per request)."""
    return verdicts.filter(F.col("src_ip").isNotNull()).groupBy("src_ip").agg(
        F.count_if(F.col("action") == BLOCKED).alias("blocked_requests"), F.count(F.lit(1)).alias("total_requests")
    )


def allowlisted_attackers(verdicts: DataFrame, allowlist: DataFrame) -> DataFrame:
    listed = sized_for_join(allowlist_entries(allowlist))
    return address_traffic(verdicts.join(listed, "src_ip", "left_semi")).filter(F.col("blocked_requests") > 0)


def top_offending_addresses(verdicts: DataFrame, k: int = 10) -> DataFrame:
    """The k addresses with most blocked requests (ties by address), ranked from 1."""
    from pyspark.sql import Window

    top = address_traffic(verdicts).filter(F.col("blocked_requests") > 0).orderBy(
        F.desc("blocked_requests"), F.asc("src_ip")).limit(k)
    # The window runs over the k rows left after the distributed top-k.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("blocked_requests"), F.asc("src_ip"))).alias("rank"),
        "src_ip", "blocked_requests", "total_requests",
    )


def attack_location_mix(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("action") == BLOCKED).groupBy("attack_type", "location").agg(
        F.count(F.lit(1)).alias("requests"))


def unscored_counts(candidates: DataFrame, scores: DataFrame, detectors: list[str]) -> DataFrame:
    """(detector, candidates, unscored): candidates without any term in each detector's vocabulary."""
    total = candidates.count()
    scored = scores.groupBy("detector").agg(F.count(F.lit(1)).alias("scored"))
    names = candidates.sparkSession.createDataFrame([(d,) for d in detectors], "detector string")
    return names.join(scored, "detector", "left").select(
        "detector", F.lit(total).cast("long").alias("candidates"),
        (F.lit(total) - F.coalesce("scored", F.lit(0))).cast("long").alias("unscored"))


def ingest_validation(requests: DataFrame, late_after_seconds: int = 7200) -> DataFrame:
    """Rows, distinct requests, redelivered copies, late arrivals, null addresses, malformed JSON bodies."""
    from gatesift.operators.candidates import JSON_TYPE, media_type
    from gatesift.functions.strict_json import is_json_value

    body = F.col("body")
    bad_json = (media_type(F.col("content_type")) == JSON_TYPE) & ~is_json_value(body)
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > late_after_seconds * 1_000_000
    per_request = requests.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(late.cast("int")).alias("late"),
        F.max(F.col("src_ip").isNull().cast("int")).alias("null_ip"),
        F.max(bad_json.cast("int")).alias("bad_json"),
    )
    return per_request.agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("requests"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.sum("late").alias("late"), F.sum("null_ip").alias("null_src_ip"), F.sum("bad_json").alias("bad_json"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
               ("rows", "requests", "redelivered", "late", "null_src_ip", "bad_json")])
