"""Attack incidents: an address's blocked requests without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attack_incidents(verdicts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per incident: address, start, end, blocked requests, rule types, and requests that passed meanwhile.

    ``verdicts`` has one row per request with ``src_ip``, ``ts``, ``action`` and ``rule_type``;
    it is read twice.  Blocked requests of an address belong together as long as each comes at
    most ``gap_minutes`` after the one before.

    Time is first cut into slots as long as the gap.  Requests in one slot are always in the same
    incident, and an incident has blocked requests in each slot from its first to its last.  An
    address therefore brings one row per slot to the window, however many requests it sends.
    """
    gap = gap_minutes * 60_000_000
    micros = F.unix_micros("ts")
    timed = verdicts.filter(F.col("src_ip").isNotNull()).select(
        "src_ip", "ts", "action", "rule_type", (micros - F.pmod(micros, F.lit(gap))).alias("slot")
    )
    slots = timed.filter(F.col("action") == "BLOCKED").groupBy("src_ip", "slot").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.collect_set("rule_type").alias("types")
    )
    in_order = Window.partitionBy("src_ip").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = slots.withColumn("opens", F.coalesce((pause > gap).cast("int"), F.lit(1))).withColumn(
        "incident", F.sum("opens").over(in_order)
    )
    incidents = numbered.groupBy("src_ip", "incident").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("n").alias("blocked"),
        F.size(F.array_distinct(F.flatten(F.collect_list("types")))).cast("long").alias("rule_types"),
        F.collect_list("slot").alias("slots"),
    )
    covered = incidents.select("src_ip", "incident", "started", "ended", F.explode("slots").alias("slot"))
    passed = (
        timed.filter(F.col("action") == "ALLOWED").join(covered, ["src_ip", "slot"])
        .filter(F.col("ts").between(F.col("started"), F.col("ended")))
        .groupBy("src_ip", "incident").agg(F.count(F.lit(1)).alias("passed"))
    )
    return incidents.join(passed, ["src_ip", "incident"], "left").select(
        "src_ip", "started", "ended", "blocked", "rule_types", F.coalesce("passed", F.lit(0)).cast("long").alias("passed")
    )
