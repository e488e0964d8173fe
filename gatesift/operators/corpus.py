"""Corpus preparation: label, normalise, deduplicate, number and shuffle payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.functions.text import MISSING_VALUE_TEXTS, normalize_payload, strip_ws, unwrap_byte_literal
from gatesift.operators.ordering import dense_index, first_by, last_by
from gatesift.sources.payload_files import decode_payload_lines, decoded_text_line, listed_lines, parse_benign_csv

CORPUS_COLUMNS = ["index", "payload", "is_malicious", "injection_type"]


def normalize_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Normalise ``payload`` and drop rows that become empty (whitespace-only rows stay)."""
    return df.withColumn(payload, normalize_payload(payload)).filter(F.col(payload) != "")


def loaded_rows(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """All corpus rows before deduplication, in reading order (source_rank, line_pos).

    Attack lines get label 1 and their file's type; the benign CSV gives at
    most one row per line.  Payloads are normalised and empty ones dropped.
    """
    attacks = decode_payload_lines(sources, lines).select(
        "source_rank", "line_pos", F.col("text").alias("payload"),
        F.lit(1).alias("is_malicious"), "injection_type",
    )
    attacks = normalize_payloads(attacks)
    benign = parse_benign_csv(sources, lines, strip_bom=True).select("source_rank", "line_pos", "payload", "is_malicious", "injection_type")
    return attacks.unionByName(benign)


def prepare_corpus(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """(index, payload, is_malicious, injection_type): first copy of each payload, numbered in reading order."""
    firsts = first_by(loaded_rows(sources, lines), keys=["payload"], order=["source_rank", "line_pos"])
    return dense_index(firsts, ["source_rank", "line_pos"]).select(*CORPUS_COLUMNS)


def cleaning_counts(sources: DataFrame, lines: DataFrame, corpus: DataFrame) -> DataFrame:
    """(injection_type, loaded, kept) per type that occurs among the loaded rows."""
    loaded = loaded_rows(sources, lines).groupBy("injection_type").agg(F.count(F.lit(1)).alias("loaded"))
    kept = corpus.groupBy("injection_type").agg(F.count(F.lit(1)).alias("kept"))
    return loaded.join(kept, "injection_type", "left").select(
        "injection_type", "loaded", F.coalesce("kept", F.lit(0)).cast("long").alias("kept")
    )


def shuffle_corpus(corpus: DataFrame, seed: int = 42) -> DataFrame:
    """Renumber the corpus in a seeded random order that depends only on seed and contents."""
    keyed = corpus.drop("index").withColumn("_h", F.xxhash64(F.lit(seed), F.col("payload")))
    return dense_index(keyed, ["_h", "payload"]).select(*CORPUS_COLUMNS)


def legacy_rows(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of every listed file, decoded: attacks labelled, csv lines whole and benign."""
    listed = listed_lines(sources, lines)
    is_attack = F.col("format") == "lines"
    return listed.select(
        "source_rank", "line_pos", decoded_text_line("line").alias("payload"),
        F.when(is_attack, 1).otherwise(0).alias("is_malicious"),
        F.when(is_attack, F.col("injection_type")).otherwise(F.lit("LEGAL")).alias("injection_type"),
    )


def legacy_steps(sources: DataFrame, lines: DataFrame, seed: int = 42) -> dict[str, DataFrame]:
    """The earlier cleaning order, one DataFrame per step (for per-step removal counts).

    strip, drop empties, drop one-character attacks, keep the last copy,
    unwrap byte literals, shuffle (index assigned here), drop missing-value texts.
    """
    steps: dict[str, DataFrame] = {}
    rows = legacy_rows(sources, lines)
    steps["loaded"] = rows
    rows = rows.withColumn("payload", strip_ws("payload"))
    steps["stripped"] = rows
    rows = rows.filter(F.col("payload") != "")
    steps["non_empty"] = rows
    rows = rows.filter((F.col("is_malicious") == 0) | (F.length("payload") > 1))
    steps["no_short_attacks"] = rows
    rows = last_by(rows, keys=["payload"], order=["source_rank", "line_pos"])
    steps["deduplicated"] = rows
    rows = rows.withColumn("payload", unwrap_byte_literal("payload"))
    steps["unwrapped"] = rows
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col("payload"), F.col("source_rank"), F.col("line_pos")))
    rows = dense_index(keyed, ["_h", "source_rank", "line_pos"]).select(*CORPUS_COLUMNS)
    steps["shuffled"] = rows
    rows = rows.filter(~F.col("payload").isin(*MISSING_VALUE_TEXTS))
    steps["final"] = rows
    return steps


def prepare_corpus_legacy(sources: DataFrame, lines: DataFrame, seed: int = 42) -> DataFrame:
    return legacy_steps(sources, lines, seed)["final"]


def unwrap_byte_literals(decoded: DataFrame) -> DataFrame:
    """(line_id, payload) with byte-literal wrappers removed from decoded lines."""
    return decoded.select("line_id", unwrap_byte_literal("text").alias("payload"))
