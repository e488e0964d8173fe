"""Detectors and the payload corpus: screening with detectors fitted on it, and judging others by it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.functions.text import strip_ws
from gatesift.operators import detection
from gatesift.operators.candidates import explode_candidates
from gatesift.operators.corpus import prepare_corpus
from gatesift.operators.features import fit_vocabulary, ngram_counts
from gatesift.operators.naive_bayes import fit_naive_bayes
from gatesift.operators.ordering import first_by
from gatesift.plans.learner_queries import Trained
from gatesift.plans.screening_queries import naive_bayes_detectors, traffic
from gatesift.plans.training_jobs import load_detector, save_detector
from gatesift.session import cut_lineage, keep, scratch_path
from gatesift.sources.corpus_files import write_corpus_parquet
from gatesift.sources.tables import read_table


def distinct_payloads(corpus: DataFrame) -> DataFrame:
    """Corpus rows with stripped payloads: no empty ones, and the first by index of each."""
    stripped = corpus.withColumn("payload", strip_ws(F.coalesce("payload", F.lit("")))).filter(F.col("payload") != "")
    return first_by(stripped, keys=["payload"], order=["index"])


def attack_types(sources: DataFrame) -> list[str]:
    """The attack types of the line files, in the order in which the manifest first lists them."""
    listed = sources.filter((F.col("format") == "lines") & F.col("injection_type").isNotNull())
    return [r["injection_type"] for r in listed.groupBy("injection_type").agg(F.min("source_rank").alias("rank")).orderBy("rank").collect()]


def run_corpus_screening_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """From raw collection files to verdicts on recorded traffic; returns the verdict table as written.

    Fits one Naive Bayes detector per attack type of the corpus, all over the terms of all payloads.
    Writes under ``out_dir``: ``corpus``, ``vocabulary``, ``models/<type>``, ``verdicts`` and ``blocklist``.
    A type that all payloads or none have makes no detector.
    """
    sources = read_table(spark, root, "payload_sources")
    write_corpus_parquet(prepare_corpus(sources, read_table(spark, root, "source_lines")), f"{out_dir}/corpus")
    rows = keep(distinct_payloads(spark.read.parquet(f"{out_dir}/corpus")).select(F.col("index").alias("sample_id"), "payload", "injection_type"))
    counts = keep(ngram_counts(rows, ["sample_id"], carry=["injection_type"]))
    fit_vocabulary(counts).write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    vocabulary = spark.read.parquet(f"{out_dir}/vocabulary")

    detectors = []
    for rank, name in enumerate(attack_types(sources), start=1):
        named = F.coalesce(F.contains(F.lower("injection_type"), F.lit(name.lower())), F.lit(False)).cast("int")
        model = fit_naive_bayes(counts.withColumn("label", named), vocabulary, rows.withColumn("label", named))
        if len(model.class_rows) < 2:
            print(f"{name}: all payloads have the same label; this detector blocks nothing")
            continue
        save_detector(spark, Trained("NaiveBayes", model, rows), f"{out_dir}/models/{name}")
        detectors.append(detection.Detector(name, rank, load_detector(spark, f"{out_dir}/models/{name}")))

    for used in (counts, rows):
        used.unpersist()

    # Verdicts and the report below both read these.  On disk, they leave the memory to the tasks.
    requests = traffic(spark, root).requests.select("request_id", "ts", "src_ip", "candidates").persist(StorageLevel.DISK_ONLY)
    candidates = explode_candidates(requests)
    scores = detection.score_candidates(detection.candidate_terms(candidates), detectors).persist(StorageLevel.DISK_ONLY)
    detection.request_verdicts(requests, scores).drop("location").write.mode("overwrite").parquet(f"{out_dir}/verdicts")
    verdicts = spark.read.parquet(f"{out_dir}/verdicts")
    detection.request_blocklist(verdicts, read_table(spark, root, "ip_allowlist")).write.mode("overwrite").parquet(f"{out_dir}/blocklist")
    for r in detection.unscored_counts(candidates, scores, [d.name for d in detectors]).collect():
        print(f"{r['detector']}: {r['unscored']} of {r['candidates']} candidates could not be scored")
    for used in (scores, requests):
        used.unpersist()
    return verdicts


def screen_requests_with_corpus_detectors(spark: SparkSession, root: str) -> DataFrame:
    return run_corpus_screening_job(spark, root, scratch_path(spark, "corpus-screening"))


def detectors_on_payloads(payloads: DataFrame, detectors: list[detection.Detector]) -> DataFrame:
    """Payloads, unscored ones and hits of each detector by ``injection_type`` and ``is_malicious``."""
    terms = ngram_counts(payloads.select(F.col("index").alias("request_id"), F.lit(0).alias("pos"), "payload"), ["request_id", "pos"])
    scores = detection.score_candidates(terms, detectors).select(F.col("request_id").alias("index"), "detector", "hit")
    names = F.array(*[F.lit(d.name) for d in detectors])
    judged = payloads.select("index", "injection_type", "is_malicious", F.explode(names).alias("detector"))
    return judged.join(scores, ["index", "detector"], "left").groupBy("detector", "injection_type", "is_malicious").agg(
        F.count(F.lit(1)).alias("payloads"), F.count_if(F.col("hit").isNull()).alias("unscored"), F.count_if("hit").alias("hits")
    )


def evaluate_detectors_on_corpus(spark: SparkSession, root: str) -> DataFrame:
    """How the detectors do on collected payloads that no labelled sample has."""
    corpus = prepare_corpus(read_table(spark, root, "payload_sources"), read_table(spark, root, "source_lines"))
    trained_on = read_table(spark, root, "labelled_samples").select(strip_ws(F.coalesce("payload", F.lit(""))).alias("payload"))
    new = cut_lineage(distinct_payloads(corpus).join(trained_on, "payload", "left_anti"))
    return detectors_on_payloads(new, naive_bayes_detectors(spark, root))
