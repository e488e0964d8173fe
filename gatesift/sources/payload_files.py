"""Raw payload collections: the manifest and the lines of its files.

Files arrive as a table of raw lines (bytes, position within the file).
Line-format files hold one attack per line; the benign file is a ragged
CSV.  Both are decoded with column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.functions.labels import integer_or_zero
from gatesift.functions.text import BOM, decode_utf8_dropping_invalid, normalize_payload
from gatesift.operators.features import sized_for_join

# One CSV field after a comma: a quoted field (doubled quotes inside, text
# after the closing quote up to the next comma appended), or plain text up
# to the next comma.  Possessive quantifiers keep long fields linear.
CSV_FIELD = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def decoded_line(line: Column | str) -> Column:
    """Bytes as UTF-8 with invalid bytes dropped and trailing CRs removed."""
    return F.regexp_replace(decode_utf8_dropping_invalid(line), r"\r+\z", "")


def decoded_text_line(line: Column | str) -> Column:
    """``decoded_line`` with leading byte order marks removed too."""
    return F.regexp_replace(decoded_line(line), rf"\A{BOM}+", "")


def listed_lines(sources: DataFrame, lines: DataFrame, fmt: str | None = None) -> DataFrame:
    """Lines of files named in the manifest (optionally of one format), with manifest columns.

    Lines of unlisted files are dropped; a listed file without lines adds
    nothing.  The manifest is a configuration table, broadcast after a size check.
    """
    manifest = sources if fmt is None else sources.filter(F.col("format") == fmt)
    manifest = sized_for_join(manifest.select("source_name", "source_rank", "injection_type", "format"))
    return lines.join(manifest, "source_name", "inner")


def decode_payload_lines(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """(line_id, source_rank, injection_type, line_pos, text) for line-format files."""
    return listed_lines(sources, lines, "lines").select(
        "line_id", "source_rank", "injection_type", "line_pos", decoded_text_line("line").alias("text")
    )


def csv_fields(text: Column | str) -> Column:
    """Split one CSV line into field values (Python ``csv`` module semantics, one line)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text if isinstance(text, Column) else F.col(text)), F.lit(CSV_FIELD), 1)

    def value(f: Column) -> Column:
        inner = F.replace(F.regexp_extract(f, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
        return F.when(f.startswith('"'), F.concat(inner, F.regexp_extract(f, QUOTED_FIELD, 2))).otherwise(f)

    return F.transform(raw, value)


def ragged_csv_row(fields: Column) -> tuple[Column, Column, Column]:
    """(payload, label, type) from a field array of any length.

    4 or more fields: payload is fields 2..n-2 joined by commas, then label,
    then type ('LEGAL' when empty).  3: id, payload, label.  2: payload (the
    second field when the first is empty), label.  1: payload, label 0.
    """
    n = F.size(fields)

    def f(i: int) -> Column:
        return F.element_at(fields, i)

    payload = (
        F.when(n >= 4, F.array_join(F.slice(fields, 2, F.greatest(n - 3, F.lit(1))), ","))
        .when(n == 3, f(2))
        .when(n == 2, F.when(f(1) != "", f(1)).otherwise(f(2)))
        .otherwise(f(1))
    )
    label = (
        F.when(n >= 4, integer_or_zero(f(-2)))
        .when(n == 3, integer_or_zero(f(3)))
        .when(n == 2, integer_or_zero(f(2)))
        .otherwise(F.lit(0))
    )
    kind = F.when((n >= 4) & (f(-1) != ""), f(-1)).otherwise(F.lit("LEGAL"))
    return payload, label, kind


def parse_benign_csv(sources: DataFrame, lines: DataFrame, strip_bom: bool = False) -> DataFrame:
    """(line_id, source_rank, line_pos, payload, is_malicious, injection_type) of csv files.

    Empty lines and rows whose normalised payload is empty give no row.
    Header lines are ordinary rows.
    """
    decode = decoded_text_line if strip_bom else decoded_line
    base = listed_lines(sources, lines, "csv").select("line_id", "source_rank", "line_pos", decode("line").alias("text"))
    parsed = base.filter(F.col("text") != "").select(
        "line_id", "source_rank", "line_pos", csv_fields("text").alias("fields")
    )
    payload, label, kind = ragged_csv_row(F.col("fields"))
    return parsed.select(
        "line_id", "source_rank", "line_pos",
        normalize_payload(payload).alias("payload"), label.cast("int").alias("is_malicious"), kind.alias("injection_type"),
    ).filter(F.col("payload") != "")


def source_line_validation(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file named in the lines or the manifest: listed, line count and byte-level defects."""
    per_file = lines.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.is_valid_utf8(F.col("line").cast("string"))).alias("invalid_utf8"),
        F.count_if(F.hex("line").rlike("^(?:..)*?EFBBBF")).alias("bom"),
        F.count_if(F.hex("line").endswith("0D")).alias("crlf"),
        F.count_if(F.length("line") == 0).alias("empty"),
    )
    listed = sources.select("source_name", F.lit(True).alias("_listed")).distinct()
    return per_file.join(listed, "source_name", "full").select(
        "source_name",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "invalid_utf8", "bom", "crlf", "empty")],
    )


def missing_sources(validation: DataFrame) -> DataFrame:
    """Listed files without any line: the files that are missing."""
    return validation.filter(F.col("listed") & (F.col("lines") == 0)).select("source_name")
