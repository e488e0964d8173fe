"""Corpus preparation queries and the corpus job.

The raw collection files come as the manifest (``payload_sources``) and
their raw lines (``source_lines``).  The job writes the labelled,
deduplicated corpus as CSV and Parquet and reports row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatesift.operators import corpus as ops
from gatesift.sources import payload_files
from gatesift.sources.corpus_files import write_corpus_csv, write_corpus_parquet
from gatesift.sources.tables import read_table
from gatesift.session import cut_lineage


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "payload_sources"), read_table(spark, root, "source_lines")


def decode_payload_lines(spark: SparkSession, root: str) -> DataFrame:
    return payload_files.decode_payload_lines(*_inputs(spark, root))


def parse_benign_csv(spark: SparkSession, root: str) -> DataFrame:
    return payload_files.parse_benign_csv(*_inputs(spark, root)).select(
        "line_id", "payload", "is_malicious", "injection_type"
    )


def normalize_payloads(spark: SparkSession, root: str) -> DataFrame:
    samples = read_table(spark, root, "labelled_samples").select("sample_id", "payload")
    return ops.normalize_payloads(samples)


def unwrap_byte_literals(spark: SparkSession, root: str) -> DataFrame:
    return ops.unwrap_byte_literals(payload_files.decode_payload_lines(*_inputs(spark, root)))


def prepare_payload_corpus(spark: SparkSession, root: str) -> DataFrame:
    return ops.prepare_corpus(*_inputs(spark, root))


def corpus_cleaning_counts(spark: SparkSession, root: str) -> DataFrame:
    sources, lines = _inputs(spark, root)
    return ops.cleaning_counts(sources, lines, ops.prepare_corpus(sources, lines))


def shuffle_corpus(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return ops.shuffle_corpus(ops.prepare_corpus(*_inputs(spark, root)), seed)


def prepare_payload_corpus_legacy(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return ops.prepare_corpus_legacy(*_inputs(spark, root), seed=seed)


def source_line_validation(spark: SparkSession, root: str) -> DataFrame:
    return payload_files.source_line_validation(*_inputs(spark, root))


def run_corpus_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, int]:
    """Build the corpus, write ``corpus_csv`` and ``corpus_parquet`` under ``out_dir``.

    Listed files without lines are reported as missing and skipped.  Returns
    the raw (loaded) and deduplicated row counts.
    """
    sources, lines = _inputs(spark, root)
    missing = [r.source_name for r in payload_files.missing_sources(payload_files.source_line_validation(sources, lines)).collect()]
    for name in missing:
        print(f"missing collection file, skipped: {name}")
    corpus = cut_lineage(ops.prepare_corpus(sources, lines))
    write_corpus_csv(corpus, f"{out_dir}/corpus_csv")
    write_corpus_parquet(corpus, f"{out_dir}/corpus_parquet")
    raw = ops.loaded_rows(sources, lines).count()
    kept = corpus.count()
    print(f"loaded {raw} raw payload rows; {kept} after deduplication")
    return {"loaded": raw, "deduplicated": kept, "missing_files": len(missing)}


def run_legacy_corpus_job(spark: SparkSession, root: str, out_dir: str, seed: int = 42) -> dict[str, int]:
    """The earlier cleaning order: writes CSV and a binary (Parquet) copy; returns rows removed per step."""
    sources, lines = _inputs(spark, root)
    steps = ops.legacy_steps(sources, lines, seed)
    sizes = {name: df.count() for name, df in steps.items()}
    names = list(sizes)
    removed = {f"removed_by_{b}": sizes[a] - sizes[b] for a, b in zip(names, names[1:])}
    final = cut_lineage(steps["final"])
    final.orderBy("index").write.mode("overwrite").option("header", "true").option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(f"{out_dir}/legacy_csv")
    final.write.mode("overwrite").parquet(f"{out_dir}/legacy_parquet")
    return {"loaded": sizes["loaded"], **removed, "final": sizes["final"]}


# DuckDB statement over the tables (as views of the same names) stating what the query returns.
NORMALIZE_PAYLOADS = """
SELECT sample_id, p AS payload FROM (
  SELECT sample_id, replace(replace(replace(coalesce(payload, ''), chr(65279), ''), chr(13), ' '), chr(10), ' ') AS p
  FROM labelled_samples) WHERE p <> ''
"""

SOURCE_LINE_VALIDATION = """
WITH per AS (
  SELECT source_name, count(*) AS lines,
    count(*) FILTER (WHERE try(decode(line)) IS NULL) AS invalid_utf8,
    count(*) FILTER (WHERE regexp_matches(hex(line), '^(?:..)*?EFBBBF')) AS bom,
    count(*) FILTER (WHERE ends_with(hex(line), '0D')) AS crlf,
    count(*) FILTER (WHERE octet_length(line) = 0) AS empty
  FROM source_lines GROUP BY source_name)
SELECT coalesce(p.source_name, s.source_name) AS source_name, s.source_name IS NOT NULL AS listed,
  coalesce(lines, 0) AS lines, coalesce(invalid_utf8, 0) AS invalid_utf8, coalesce(bom, 0) AS bom,
  coalesce(crlf, 0) AS crlf, coalesce(empty, 0) AS empty
FROM per p FULL JOIN (SELECT DISTINCT source_name FROM payload_sources) s ON p.source_name = s.source_name
"""
