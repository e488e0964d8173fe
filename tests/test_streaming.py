import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatesift.operators import detection
from gatesift.plans import screening_queries, stream_queries
from gatesift.sources.tables import read_table
from gatesift.streaming import jobs, sinks


def _drops(df, n):
    lo, hi = [float(x) for x in df.agg(F.min(F.col("received_at").cast("double")), F.max(F.col("received_at").cast("double"))).first()]
    width = (hi - lo) / n
    k = F.least(F.floor((F.col("received_at").cast("double") - lo) / width), F.lit(n - 1))
    return [df.filter(k == i) for i in range(n)]


def test_verdict_stream_equals_batch_across_restart(spark, sf_small, tmp_path):
    requests = read_table(spark, sf_small, "http_requests")
    drops = _drops(requests, 3)
    # A redelivered copy of early requests arrives with the last drop.
    copies = drops[0].limit(5)
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "verdicts"), str(tmp_path / "checkpoint")
    detectors = screening_queries.naive_bayes_detectors(spark, sf_small)

    drops[0].write.mode("append").parquet(landing)
    jobs.wait_all([jobs.start_request_verdicts(jobs.request_stream(spark, landing, 1), detectors, out, ckpt)])
    drops[1].write.mode("append").parquet(landing)
    drops[2].unionByName(copies).write.mode("append").parquet(landing)
    jobs.wait_all([jobs.start_request_verdicts(jobs.request_stream(spark, landing, 1), detectors, out, ckpt)])

    streamed = jobs.read_verdicts(spark, out)
    batch = screening_queries.screen_requests_with_detectors(spark, sf_small)
    assert streamed.count() == streamed.select("request_id").distinct().count()
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())

    allow = read_table(spark, sf_small, "ip_allowlist")
    bl_out, bl_ckpt = str(tmp_path / "blocklist"), str(tmp_path / "bl_checkpoint")
    jobs.wait_all([jobs.start_blocklist(jobs.verdict_stream(spark, out, 1), allow, bl_out, bl_ckpt)])
    jobs.wait_all([jobs.start_blocklist(jobs.verdict_stream(spark, out, 1), allow, bl_out, bl_ckpt)])
    listed = sorted(r.src_ip for r in spark.read.parquet(bl_out).collect())
    assert listed == sorted(r.src_ip for r in detection.request_blocklist(batch, allow).collect())

    m_out, m_ckpt = str(tmp_path / "merged"), str(tmp_path / "m_checkpoint")
    jobs.wait_all([jobs.start_blocklist_merge(out, allow, m_out, m_ckpt, 1)])
    merged = jobs.read_blocklist(spark, m_out)
    blocked = batch.filter("action = 'BLOCKED' AND src_ip IS NOT NULL").join(
        detection.allowlist_entries(allow), "src_ip", "left_anti")
    expected = blocked.groupBy("src_ip").agg(F.min("ts"), F.max("ts"), F.count(F.lit(1)))
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in expected.collect())


def test_a_verdict_batch_that_is_written_again_changes_nothing(spark, tmp_path):
    allow = spark.createDataFrame([("d", ["9.9.9.9"])], "list_name string, whitelisted_ips array<string>")
    out, table, checkpoint = (str(tmp_path / name) for name in ("verdicts", "table", "checkpoint"))

    def write(batch_id, *rows):
        found = [(i, f"2026-03-01 0{i}:00:00", ip, "BLOCKED") for i, ip in rows]
        verdicts = spark.createDataFrame(found, "request_id long, ts string, src_ip string, action string").withColumn("ts", F.to_timestamp("ts"))
        sinks.write_batch(verdicts.selectExpr("*", "null as attack_type", "null as payload", "400 as status").to(
            StructType.fromDDL(jobs.VERDICT_SCHEMA)), out, batch_id)
        jobs.wait_all([jobs.start_blocklist_merge(out, allow, table, checkpoint)])
        return {r.src_ip: (r.first_blocked.hour, r.last_blocked.hour, r.blocked_requests) for r in jobs.read_blocklist(spark, table).collect()}

    first = [(1, "1.1.1.1"), (2, "1.1.1.1"), (3, "9.9.9.9")]
    assert write(0, *first) == {"1.1.1.1": (1, 2, 2)}
    both = {"1.1.1.1": (1, 5, 3), "2.2.2.2": (4, 4, 1)}
    assert write(1, (4, "2.2.2.2"), (5, "1.1.1.1")) == both
    assert write(0, *first) == both


def test_hourly_stream_equals_batch(spark, sf_small):
    streamed = stream_queries.stream_hourly_attack_counts(spark, sf_small)
    verdicts = screening_queries.screen_requests_with_rules(spark, sf_small)
    received = read_table(spark, sf_small, "http_requests").dropDuplicates(["request_id"]).select("request_id", "received_at")
    on_time = verdicts.join(received, "request_id").filter(
        (F.unix_micros("received_at") - F.unix_micros("ts") <= 2 * 3_600_000_000) & (F.col("action") == "BLOCKED"))
    expected = on_time.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "rule_type").agg(F.count(F.lit(1)).alias("blocked"))
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in expected.collect())


def test_late_requests_are_kept_and_copies_dropped(spark, tmp_path):
    """An original that comes three days late, with a copy of an earlier request; the second batch runs twice."""
    def batch(*rows):
        return spark.createDataFrame(rows, "request_id long, received_at string").withColumn("received_at", F.to_timestamp("received_at"))

    seen = str(tmp_path / "seen")
    first = batch((1, "2026-03-05 10:00:00"), (2, "2026-03-05 11:00:00"), (2, "2026-03-05 11:00:00"), (5, None))
    second = batch((1, "2026-03-05 10:00:00"), (3, "2026-03-02 10:00:00"), (4, "2026-03-05 12:00:00"), (5, None))
    assert sorted(r.request_id for r in jobs.new_requests(first, 0, seen).collect()) == [1, 2, 5]
    for _ in range(2):
        assert sorted(r.request_id for r in jobs.new_requests(second, 1, seen).collect()) == [3, 4]


def test_noting_ids_reads_a_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(at):
        read.add(1)
        return at

    ids = [(1, "2026-03-05 10:00:00"), (1, "2026-03-06 10:00:00"), (2, None), (None, "2026-03-05 10:00:00")]
    plain = spark.createDataFrame(ids, "request_id long, received_at string")
    batch = plain.withColumn("received_at", F.udf(counted, "string")("received_at").cast("timestamp"))
    held = set(spark.sparkContext._jsc.getPersistentRDDs())
    fresh = jobs.new_requests(batch, 0, str(tmp_path / "seen"))
    assert read.value == len(ids)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= held
    assert {r.request_id for r in fresh.collect()} == {None, 1, 2}
    later = jobs.new_requests(plain.withColumn("received_at", F.to_timestamp("received_at")), 1, str(tmp_path / "seen"))
    assert [r.request_id for r in later.collect()] == [None]  # no id to know it by


def test_blocklist_streams_take_all_verdict_files_at_once(spark, sf_small):
    listed = {r.src_ip for r in stream_queries.stream_blocklist(spark, sf_small).collect()}
    assert listed == {r.src_ip for r in stream_queries.merge_blocklist_table(spark, sf_small).collect()}
    assert listed == {r.src_ip for r in screening_queries.request_blocklist(spark, sf_small).collect()}
    for name in ("stream-blocklist", "stream-merge"):
        commits = os.listdir(f"{stream_queries._run_dir(spark, sf_small, name)}/checkpoint/commits".removeprefix("file:"))
        assert len([c for c in commits if c.isdigit()]) <= 2  # one with data, at most one that only closes the stream


def test_noted_ids_take_one_file_a_day(spark, tmp_path):
    ids = spark.range(0, 900, 1, 9).selectExpr("id as request_id", "concat('2026-03-0', id % 3 + 1) as day")
    sinks.note_ids(ids, f"{tmp_path}/seen", 0)
    assert len(list(tmp_path.glob("seen/day=*/batch_id=0/*.parquet"))) == 3
    assert sinks.seen_ids(spark, f"{tmp_path}/seen", ["2026-03-01", "2026-03-03"], 1).count() == 600


def test_every_core_gets_a_file_of_a_drop(spark, tmp_path):
    rows = spark.range(4000).withColumn("at", F.col("id"))
    folder = stream_queries.stage_drops(rows, "at", str(tmp_path / "landing"))
    files = spark.read.parquet(folder).groupBy(F.floor(F.col("at") / 1000)).agg(F.count_distinct("_metadata.file_path").alias("n")).collect()
    assert len(files) == 4 and all(f.n >= spark.sparkContext.defaultParallelism for f in files)


def test_requests_are_decoded_once(spark, sf_small, tmp_path, monkeypatch):
    decoded = spark.sparkContext.accumulator(0)

    def counted(path):
        decoded.add(1)
        return path

    plain = jobs.with_candidates
    monkeypatch.setattr(jobs, "with_candidates", lambda rows: plain(rows.withColumn("path", F.udf(counted, "string")("path"))))
    requests = read_table(spark, sf_small, "http_requests")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "verdicts")
    for drop in _drops(requests, 2):
        drop.coalesce(1).write.mode("append").parquet(landing)
    detectors = screening_queries.naive_bayes_detectors(spark, sf_small)
    held = set(spark.sparkContext._jsc.getPersistentRDDs())
    jobs.wait_all([jobs.start_request_verdicts(jobs.request_stream(spark, landing, 1), detectors, out, str(tmp_path / "checkpoint"))])
    assert decoded.value == jobs.read_verdicts(spark, out).count() == requests.select("request_id").distinct().count()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= held  # no batch stays in memory
