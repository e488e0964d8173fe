"""Structured Streaming jobs: screening, blocklists, proxy-log ingest and dashboard totals.

Sources are folders of Parquet files that arrive over time (read with an
explicit schema).  Every job checkpoints its progress, so a restart resumes
after the last committed batch; outputs are replay-safe (see ``sinks``).

Redelivered requests carry the same ``request_id`` and the same
``received_at`` as the original.  Each batch therefore notes its request ids by
the day of ``received_at``, and a later batch looks up only the days that it
holds itself.  No request is dropped for being late, however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatesift.operators import detection, rule_matching
from gatesift.operators.candidates import explode_candidates, with_candidates
from gatesift.operators.features import sized_for_join
from gatesift.session import keep
from gatesift.sources import proxy_log
from gatesift.sources.rules import Rule, active_rule_list, quarantined_rules
from gatesift.sources.tables import SCHEMAS
from gatesift.streaming import sinks

VERDICT_SCHEMA = ("request_id long, ts timestamp, src_ip string, action string, attack_type string, "
                  "payload string, status int")
RULE_VERDICT_SCHEMA = ("request_id long, ts timestamp, src_ip string, path string, payload string, "
                       "matched_rule string, rule_id int, rule_type string, action string, status int")
LOG_SCHEMA = ("line_id long, log_file string, ts timestamp, src_ip string, path string, payload string, "
              "matched_rule string, action string")
MERGE_SCHEMA = "src_ip string, first_blocked timestamp, last_blocked timestamp, blocked_requests long"
HOURLY_SCHEMA = "window_start timestamp, rule_type string, blocked long"
TOTALS_SCHEMA = "total long, blocked long, attack_pct double"


def request_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["http_requests"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def log_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["proxy_log_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def new_requests(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The requests of a batch that no earlier batch had, one row each; notes their ids in the table ``seen``.

    A write to ``seen`` drops what is persisted of frames that read it, so ids are noted before anything is kept.
    The result is not computed here: it later reads only the columns that the caller uses.
    """
    day = F.coalesce(F.date_format("received_at", "yyyy-MM-dd"), F.lit("none")).alias("day")
    ids = keep(batch.select("request_id", day))
    try:
        days = [r["day"] for r in ids.select("day").distinct().collect()]
        earlier = sinks.seen_ids(batch.sparkSession, seen, days, batch_id)
        sinks.note_ids(ids.dropDuplicates(["request_id"]).join(earlier, "request_id", "left_anti"), seen, batch_id)
    finally:
        ids.unpersist()
    return batch.dropDuplicates(["request_id"]).join(earlier, "request_id", "left_anti")


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_request_verdicts(stream: DataFrame, detectors: list[detection.Detector], out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Detector verdicts per arriving request, written per batch to ``out``.

    Detectors are loaded once (their weight tables are fixed).  Request ids
    of earlier batches are dropped (see ``new_requests``).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_requests(batch, batch_id, f"{checkpoint}-seen")
        # Both the scores and the verdicts read the candidates, and decoding them costs most.
        requests = keep(with_candidates(fresh).select("request_id", "ts", "src_ip", "candidates"))
        try:
            scores = detection.score_candidates(detection.candidate_terms(explode_candidates(requests)), detectors)
            sinks.write_batch(detection.request_verdicts(requests, scores).drop("location"), out, batch_id)
        finally:
            requests.unpersist()

    return _run(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def start_rule_verdicts(stream: DataFrame, rule_file: DataFrame, out: str, log_out: str, quarantine: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Rule-proxy verdicts per arriving request; the verdict table and the proxy log are both sinks.

    Rules are loaded once; those with an invalid pattern are written to ``quarantine``.
    """
    quarantined_rules(rule_file).write.mode("overwrite").parquet(quarantine)
    rules = active_rule_list(rule_file)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_requests(batch, batch_id, f"{checkpoint}-seen")
        verdicts = rule_matching.rule_verdicts_by_row(with_candidates(fresh), rules).persist()
        try:
            sinks.write_batch(verdicts, out, batch_id)
            sinks.write_batch(rule_matching.log_lines(verdicts), log_out, batch_id)
        finally:
            verdicts.unpersist()

    return _run(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def start_blocklist(verdicts: DataFrame, allowlist: DataFrame, out: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """A never-expiring set of offending addresses: stream-static anti join, then stateful dedupe.

    The state holds one entry per listed address and is never evicted.
    """
    entries = sized_for_join(detection.allowlist_entries(allowlist))
    offenders = (verdicts.filter((F.col("action") == detection.BLOCKED) & F.col("src_ip").isNotNull())
                 .select("src_ip").join(entries, "src_ip", "left_anti").dropDuplicates(["src_ip"]))
    writer = offenders.writeStream.format("parquet").option("path", out).outputMode("append")
    return _run(writer, checkpoint, available_now)


def blocked_by_batch(verdicts: DataFrame, allowlist: DataFrame) -> DataFrame:
    """What each batch of verdicts adds to the blocklist: ``MERGE_SCHEMA`` and ``batch_id``."""
    entries = sized_for_join(detection.allowlist_entries(allowlist))
    blocked = verdicts.filter((F.col("action") == detection.BLOCKED) & F.col("src_ip").isNotNull())
    return blocked.join(entries, "src_ip", "left_anti").groupBy("batch_id", "src_ip").agg(
        F.min("ts").alias("first_blocked"), F.max("ts").alias("last_blocked"), F.count_distinct("request_id").alias("blocked_requests"))


def start_blocklist_merge(verdicts: str, allowlist: DataFrame, table: str, checkpoint: str, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keeps a blocklist with first and last block times and hit counts (see ``read_blocklist``).

    ``verdicts`` is the folder that ``start_request_verdicts`` writes.  Its new files
    only tell which verdict batches have come; each of these is read whole, and what it
    adds is stored under its own number.  A verdict batch that is written again
    so replaces its own share and changes nothing, and a batch costs as much as it holds.
    """
    spark = allowlist.sparkSession
    arrivals = verdict_stream(spark, verdicts, files_per_batch).select(sinks.batch_of("_metadata.file_path").alias("batch_id"))

    def handle(batch: DataFrame, _: int) -> None:
        ids = [r["batch_id"] for r in batch.distinct().collect()]  # at most one for each file of the trigger
        if ids:
            sinks.write_shares(blocked_by_batch(sinks.read_numbered(spark, verdicts, VERDICT_SCHEMA, ids), allowlist), table)

    return _run(arrivals.writeStream.foreachBatch(handle), checkpoint, available_now)


def read_blocklist(spark: SparkSession, table: str) -> DataFrame:
    """The merged blocklist: ``src_ip``, ``first_blocked``, ``last_blocked`` and ``blocked_requests``."""
    shares = sinks.read_batches(spark, table, MERGE_SCHEMA)
    return shares.groupBy("src_ip").agg(
        F.min("first_blocked").alias("first_blocked"), F.max("last_blocked").alias("last_blocked"),
        F.sum("blocked_requests").alias("blocked_requests"))


def start_hourly_attack_counts(stream: DataFrame, rules: list[Rule], out: str, late_out: str, checkpoint: str,
                               lateness_hours: int = 2, available_now: bool = True) -> list[StreamingQuery]:
    """Blocked requests per event-time hour and rule type, with a lateness limit.

    A request received more than ``lateness_hours`` after its ``ts`` is late:
    it goes to the ``late_out`` side output and is not counted.  On-time
    requests are deduplicated within the watermark on ``ts`` and counted in
    one-hour windows; an hour's state is dropped once the watermark passes
    it.  Counts are upserted per batch into a versioned table.
    """
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > lateness_hours * 3_600_000_000
    verdicts = rule_matching.rule_verdicts_by_row(with_candidates(stream), rules, keep=["received_at"])
    on_time = verdicts.filter(~late & (F.col("action") == "BLOCKED"))
    counts = (on_time.withWatermark("ts", f"{lateness_hours} hours")
              .dropDuplicatesWithinWatermark(["request_id"])
              .groupBy(F.window("ts", "1 hour").alias("w"), "rule_type")
              .agg(F.count(F.lit(1)).alias("blocked"))
              .select(F.col("w.start").alias("window_start"), "rule_type", "blocked"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = sinks.latest_version(spark, out, HOURLY_SCHEMA, before=batch_id)
        updated = batch.select("window_start", "rule_type", F.col("blocked").cast("long"))
        kept = current.join(updated.select("window_start", "rule_type"), ["window_start", "rule_type"], "left_anti")
        sinks.write_version(kept.unionByName(updated), out, batch_id)

    q_counts = _run(counts.writeStream.outputMode("update").foreachBatch(upsert), f"{checkpoint}/counts", available_now)

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(new_requests(batch, batch_id, f"{checkpoint}/late-seen"), late_out, batch_id)

    q_late = _run(stream.filter(late).writeStream.foreachBatch(set_aside), f"{checkpoint}/late", available_now)
    return [q_counts, q_late]


def start_log_ingest(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Parse arriving proxy-log lines into the typed table; unparsable lines go to quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist()
        sinks.write_batch(proxy_log.parse_proxy_log(staged), table, batch_id)
        sinks.write_batch(proxy_log.quarantine(staged), quarantine, batch_id)
        staged.unpersist()

    return _run(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def start_traffic_totals(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running totals over parsed log lines: one-row state, a snapshot version per batch."""
    parsed = proxy_log.parse_proxy_log(stream)
    totals = parsed.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("action") == "BLOCKED").alias("blocked"))

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        sinks.write_version(batch.select("total", "blocked", F.try_divide(100.0 * F.col("blocked"), F.col("total"))
                                         .alias("attack_pct")), out, batch_id)

    return _run(totals.writeStream.outputMode("complete").foreachBatch(snapshot), checkpoint, available_now)


def wait_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_verdicts(spark: SparkSession, out: str, schema: str = VERDICT_SCHEMA) -> DataFrame:
    return sinks.read_batches(spark, out, schema)


def read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return sinks.latest_version(spark, table, schema)


def verdict_stream(spark: SparkSession, out: str, files_per_batch: int | None = None) -> DataFrame:
    """The verdict table written by ``start_request_verdicts``, read as a stream."""
    reader = spark.readStream.schema(VERDICT_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(out)

