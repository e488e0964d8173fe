"""Table readers with explicit schemas.

Every input table is read as Parquet with its declared schema, so a scan
never infers types and column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "payload_sources": "source_rank INT, source_name STRING, injection_type STRING, format STRING",
    "source_lines": "line_id BIGINT, source_name STRING, line_pos BIGINT, line BINARY",
    "labelled_samples": "sample_id BIGINT, payload STRING, is_malicious STRING, attack_type STRING, collected_from STRING",
    "http_requests": (
        "request_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, src_ip STRING, method STRING, host STRING, "
        "path STRING, query_string STRING, content_type STRING, body STRING, user_agent STRING, cookie STRING"
    ),
    "ip_allowlist": "list_name STRING, whitelisted_ips ARRAY<STRING>, updated_at TIMESTAMP",
    "waf_rules": (
        "rule_pos INT, id INT, type STRING, pattern STRING, enabled BOOLEAN, source STRING, comment STRING"
    ),
    "proxy_log_lines": "line_id BIGINT, log_file STRING, line STRING",
    "model_ledger": (
        "entry_id BIGINT, target STRING, model STRING, accuracy STRING, report_file STRING, model_file STRING"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def table_state(spark: SparkSession, root: str, name: str) -> tuple:
    """Names, sizes and times of a table's files: changes when its data do."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
