"""Queries over the rule proxy's log and the results ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatesift.operators import log_reports
from gatesift.operators.rule_proposals import propose_rules
from gatesift.sources import ledger, proxy_log
from gatesift.sources.tables import read_table
from gatesift.functions.labels import DECIMAL_NUMBER
from gatesift.functions.text import WS


def _log(spark: SparkSession, root: str) -> DataFrame:
    return proxy_log.parse_proxy_log(read_table(spark, root, "proxy_log_lines"))


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "waf_rules")


def parse_proxy_log(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root)


def proxy_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return proxy_log.quarantine(read_table(spark, root, "proxy_log_lines"))


def traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    return log_reports.traffic_totals(_log(spark, root))


def attack_mix(spark: SparkSession, root: str) -> DataFrame:
    return log_reports.attack_mix(_log(spark, root), _rules(spark, root))


def recent_log(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return log_reports.recent_log(_log(spark, root), _rules(spark, root), k)


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return log_reports.hourly_traffic(_log(spark, root))


def retired_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    return log_reports.retired_rule_hits(_log(spark, root), _rules(spark, root))


def frequent_blocked_terms_approx(spark: SparkSession, root: str) -> DataFrame:
    return log_reports.frequent_blocked_terms(_log(spark, root))


def propose_rules_from_log(spark: SparkSession, root: str) -> DataFrame:
    return propose_rules(_log(spark, root), _rules(spark, root))


def read_model_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger.read_model_ledger(read_table(spark, root, "model_ledger"))


def pending_models(spark: SparkSession, root: str) -> DataFrame:
    return ledger.pending_models(ledger.learner_specs(spark), read_table(spark, root, "model_ledger"))


def best_model_of_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger.best_model_of_ledger(read_model_ledger(spark, root))


# DuckDB statements over the tables (as views of the same names) stating what some queries return.
_STRIP = f"'^{WS}+|{WS}+$'"

PENDING_MODELS = """
WITH specs(target, model, seq) AS (VALUES
  ('SQLInjection', 'NaiveBayes', 1), ('SQLInjection', 'SVM', 2), ('SQLInjection', 'LogisticRegression', 3),
  ('SQLInjection', 'DecisionTree', 4), ('SQLInjection', 'Bagging', 5), ('SQLInjection', 'AdaBoost', 6),
  ('SQLInjection', 'RandomForest', 7), ('SQLInjection', 'Stacking', 8),
  ('XSS', 'NaiveBayes', 1), ('XSS', 'SVM', 2), ('XSS', 'LogisticRegression', 3),
  ('XSS', 'DecisionTree', 4), ('XSS', 'Bagging', 5), ('XSS', 'AdaBoost', 6))
SELECT target, model, seq FROM specs s
WHERE NOT EXISTS (SELECT 1 FROM model_ledger l WHERE l.target = s.target AND l.model = s.model)
"""

READ_MODEL_LEDGER = f"""
SELECT entry_id, target, model,
  CASE WHEN regexp_full_match(t, '{DECIMAL_NUMBER[1:-1]}') THEN CAST(t AS DOUBLE) END AS accuracy,
  report_file, model_file
FROM (SELECT *, regexp_replace(accuracy, {_STRIP}, '', 'g') AS t FROM model_ledger)
"""

BEST_MODEL_OF_LEDGER = f"""
WITH l AS ({READ_MODEL_LEDGER}), ok AS (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY accuracy DESC, entry_id) AS rn
  FROM l WHERE accuracy IS NOT NULL AND (target <> 'XSS' OR model_file IS NOT NULL))
SELECT target, entry_id, model, accuracy, model_file FROM ok WHERE rn = 1
"""

TRAFFIC_TOTALS = f"""
WITH parsed AS (
  SELECT CASE
    WHEN json_valid(line) AND json_type(line) = 'OBJECT' AND json_extract_string(line, '$.action') IS NOT NULL
      THEN upper(json_extract_string(line, '$.action'))
    WHEN regexp_full_match(line, 'ALLOWED: [^ ]+ .*', 's') THEN 'ALLOWED'
  END AS action
  FROM proxy_log_lines)
SELECT count(*) AS total, count(*) FILTER (WHERE action = 'BLOCKED') AS blocked,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE action = 'BLOCKED') / count(*) END AS attack_pct
FROM parsed WHERE action IS NOT NULL
"""
