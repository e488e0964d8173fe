"""The rule proxy's log: JSON records and older ``ALLOWED: <ip> <path>`` text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.functions.strict_json import STRICT, is_json_value
from gatesift.functions.text import strip_ws

LOG_COLUMNS = ["line_id", "log_file", "ts", "src_ip", "path", "payload", "matched_rule", "action"]
RECORD_SCHEMA = "timestamp string, src_ip string, path string, payload string, matched_rule string, action string"
TEXT_LINE = r"(?s)^ALLOWED: ([^ ]+) (.*)$"
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def iso_to_utc(text: Column) -> Column:
    """ISO 8601 date-time to a timestamp; an offset is honoured, none means UTC; else null."""
    t = F.trim(text)
    has_offset = t.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    with_offset = F.when(has_offset, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIME), F.try_to_timestamp(F.replace(with_offset, F.lit(" "), F.lit("T"))))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``form`` ('json', 'text' or null) and the parsed record to each raw line.

    A JSON record is a whole line holding one object (whitespace around it
    allowed) with an ``action``; text after the object makes it no record.
    """
    rec = F.from_json(F.col("line"), RECORD_SCHEMA, STRICT)
    trimmed = strip_ws(F.col("line"))
    looks_json = trimmed.startswith("{") & is_json_value(F.col("line"))
    is_json = looks_json & rec.isNotNull() & rec["action"].isNotNull()
    is_text = F.col("line").rlike(TEXT_LINE)
    return lines.select(
        "line_id", "log_file", "line",
        F.when(is_json, F.lit("json")).when(is_text, F.lit("text")).alias("form"),
        rec.alias("rec"),
    )


def parse_proxy_log(lines: DataFrame) -> DataFrame:
    """One typed row per JSON or text line; other lines are left out (see ``quarantine``)."""
    c = classify_lines(lines).filter(F.col("form").isNotNull())
    is_json = F.col("form") == "json"
    return c.select(
        "line_id", "log_file",
        F.when(is_json, iso_to_utc(F.col("rec.timestamp"))).alias("ts"),
        F.when(is_json, F.col("rec.src_ip")).otherwise(F.regexp_extract("line", TEXT_LINE, 1)).alias("src_ip"),
        F.when(is_json, F.col("rec.path")).otherwise(F.regexp_extract("line", TEXT_LINE, 2)).alias("path"),
        F.when(is_json, F.col("rec.payload")).alias("payload"),
        F.when(is_json, F.col("rec.matched_rule")).alias("matched_rule"),
        F.upper(F.when(is_json, F.col("rec.action")).otherwise(F.lit("ALLOWED"))).alias("action"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """(line_id, log_file, line, reason) for lines of neither form."""
    c = classify_lines(lines).filter(F.col("form").isNull())
    reason = (
        F.when(F.trim("line") == "", F.lit("blank"))
        .when(strip_ws(F.col("line")).startswith("{"), F.lit("malformed or incomplete JSON record"))
        .otherwise(F.lit("free text"))
    )
    return c.select("line_id", "log_file", "line", reason.alias("reason"))
