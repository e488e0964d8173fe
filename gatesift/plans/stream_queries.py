"""Stream queries over the given tables.

A table becomes a stream source by writing it, in order of its arrival
column, as a few sequential file drops into a landing folder; each stream
then reads that folder a drop per micro-batch, runs to the end of the
available data and its output is read back.  Streams over the verdict table
take all new files at once: a verdict batch has a file per task, so a limit on
files would start more micro-batches the larger the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.plans.screening_queries import naive_bayes_detectors
from gatesift.session import scratch_path
from gatesift.sources.rules import active_rule_list
from gatesift.sources.tables import read_table, table_state
from gatesift.streaming import jobs

DROPS = 4

_RUNS: dict[tuple, dict] = {}


def _runs(spark: SparkSession, sf_dir: str) -> dict:
    """Folders of this application's streams over one state of the tables."""
    tables = (table_state(spark, sf_dir, t) for t in ("http_requests", "proxy_log_lines", "labelled_samples", "waf_rules", "ip_allowlist"))
    return _RUNS.setdefault((spark.sparkContext.applicationId, sf_dir, *tables), {})


def files_per_drop(spark: SparkSession) -> int:
    """One file for each core, so that all of them work on a drop, however large it is."""
    return max(2, spark.sparkContext.defaultParallelism)


def stage_drops(df: DataFrame, order_col: str, folder: str, drops: int = DROPS, files: int | None = None) -> str:
    """Write ``df`` as ``drops`` sequential appends of ``files`` files (see ``files_per_drop``), each a range of ``order_col``."""
    files = files or files_per_drop(df.sparkSession)
    bounds = df.agg(F.min(F.col(order_col).cast("double")).alias("lo"), F.max(F.col(order_col).cast("double")).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / drops if hi is not None and hi > lo else 1.0
    drop = F.least(F.floor((F.col(order_col).cast("double") - F.lit(lo or 0.0)) / F.lit(width)), F.lit(drops - 1))
    for i in range(drops):
        df.filter(drop == i).repartition(files).write.mode("append").parquet(folder)
    return folder


def _run_dir(spark: SparkSession, sf_dir: str, name: str) -> str:
    runs = _runs(spark, sf_dir)
    if name not in runs:
        runs[name] = scratch_path(spark, name)
    return runs[name]


def _landing(spark: SparkSession, sf_dir: str, table: str, order_col: str) -> str:
    runs = _runs(spark, sf_dir)
    if f"landing:{table}" not in runs:
        runs[f"landing:{table}"] = stage_drops(read_table(spark, sf_dir, table), order_col,
                                              f"{scratch_path(spark, 'landing-' + table)}")
    return runs[f"landing:{table}"]


def _verdict_out(spark: SparkSession, sf_dir: str) -> str:
    base = _run_dir(spark, sf_dir, "stream-verdicts")
    runs = _runs(spark, sf_dir)
    if "verdicts_done" not in runs:
        landing = _landing(spark, sf_dir, "http_requests", "received_at")
        q = jobs.start_request_verdicts(jobs.request_stream(spark, landing, files_per_drop(spark)),
                                        naive_bayes_detectors(spark, sf_dir), f"{base}/verdicts", f"{base}/checkpoint")
        jobs.wait_all([q])
        runs["verdicts_done"] = True
    return f"{base}/verdicts"


def stream_request_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jobs.read_verdicts(spark, _verdict_out(spark, sf_dir))


def stream_blocklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = _verdict_out(spark, sf_dir)
    base = _run_dir(spark, sf_dir, "stream-blocklist")
    q = jobs.start_blocklist(jobs.verdict_stream(spark, out), read_table(spark, sf_dir, "ip_allowlist"),
                             f"{base}/blocklist", f"{base}/checkpoint")
    jobs.wait_all([q])
    return spark.read.schema("src_ip string").parquet(f"{base}/blocklist")


def merge_blocklist_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = _verdict_out(spark, sf_dir)
    base = _run_dir(spark, sf_dir, "stream-merge")
    q = jobs.start_blocklist_merge(out, read_table(spark, sf_dir, "ip_allowlist"), f"{base}/table", f"{base}/checkpoint")
    jobs.wait_all([q])
    return jobs.read_blocklist(spark, f"{base}/table")


def stream_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = _run_dir(spark, sf_dir, "stream-rules")
    landing = _landing(spark, sf_dir, "http_requests", "received_at")
    q = jobs.start_rule_verdicts(jobs.request_stream(spark, landing, files_per_drop(spark)), read_table(spark, sf_dir, "waf_rules"),
                                 f"{base}/verdicts", f"{base}/log", f"{base}/rule_quarantine", f"{base}/checkpoint")
    jobs.wait_all([q])
    return jobs.read_verdicts(spark, f"{base}/verdicts", jobs.RULE_VERDICT_SCHEMA)


def stream_hourly_attack_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = _run_dir(spark, sf_dir, "stream-hourly")
    landing = _landing(spark, sf_dir, "http_requests", "received_at")
    rules = active_rule_list(read_table(spark, sf_dir, "waf_rules"))
    qs = jobs.start_hourly_attack_counts(jobs.request_stream(spark, landing, files_per_drop(spark)), rules, f"{base}/counts",
                                         f"{base}/late", f"{base}/checkpoint")
    jobs.wait_all(qs)
    return jobs.read_latest(spark, f"{base}/counts", jobs.HOURLY_SCHEMA)


def stream_proxy_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = _run_dir(spark, sf_dir, "stream-log")
    landing = _landing(spark, sf_dir, "proxy_log_lines", "line_id")
    q = jobs.start_log_ingest(jobs.log_line_stream(spark, landing, files_per_drop(spark)), f"{base}/log", f"{base}/quarantine",
                              f"{base}/checkpoint")
    jobs.wait_all([q])
    return jobs.read_verdicts(spark, f"{base}/log", jobs.LOG_SCHEMA)


def stream_traffic_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = _run_dir(spark, sf_dir, "stream-totals")
    landing = _landing(spark, sf_dir, "proxy_log_lines", "line_id")
    q = jobs.start_traffic_totals(jobs.log_line_stream(spark, landing, files_per_drop(spark)), f"{base}/totals",
                                  f"{base}/checkpoint")
    jobs.wait_all([q])
    return jobs.read_latest(spark, f"{base}/totals", jobs.TOTALS_SCHEMA)
