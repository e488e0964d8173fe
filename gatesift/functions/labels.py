"""Lenient label parsing, as the training scripts read free-text labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.functions.text import col_of, strip_ws

# A finite decimal number: optional sign, digits with an optional point,
# optional exponent.  Anything else (nan, inf, yes, True) is not a number.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole decimal integer with an optional sign.
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"

INT_MAX = 2147483647
INT_MIN = -2147483648


def _truncate_to_int(d: Column) -> Column:
    return (
        F.when(d >= INT_MAX, F.lit(INT_MAX))
        .when(d <= INT_MIN, F.lit(INT_MIN))
        .otherwise(d.cast("int"))
    )


def _whole_number(text: Column) -> Column:
    """A decimal number without its fraction; null for other text."""
    return F.when(text.rlike(DECIMAL_NUMBER), _truncate_to_int(text.cast("double")))


def lenient_label(c: Column | str) -> Column:
    """A number is truncated toward zero; other non-blank text is 1; blank is 0."""
    t = strip_ws(F.coalesce(col_of(c), F.lit("")))
    return F.coalesce(_whole_number(t), F.when(t != "", F.lit(1)), F.lit(0)).cast("int")


def integer_or_zero(c: Column | str) -> Column:
    """The text read as a whole decimal integer (whitespace and sign allowed), else 0."""
    t = strip_ws(F.coalesce(col_of(c), F.lit("")))
    return F.when(t.rlike(DECIMAL_INTEGER), F.coalesce(t.try_cast("int"), F.lit(0))).otherwise(F.lit(0)).cast("int")


#: Where a table may keep its labels, most specific first; {attack} is the attack's name.
LABEL_COLUMNS = (
    "is_{attack}", "is_{attack}_malicious", "is_{attack}malicious",
    "attack_type", "type", "label", "attack", "attackname", "is_malicious", "malicious",
)


def find_column(df: DataFrame, names: Iterable[str]) -> str:
    """The column of ``df`` that has the first of ``names`` to be found there, ignoring case."""
    present = {column.lower(): column for column in df.columns}
    wanted = [name.lower() for name in names]
    found = [present[name] for name in wanted if name in present]
    if not found:
        raise ValueError(f"none of the columns {', '.join(wanted)} in {', '.join(df.columns)}")
    return found[0]


def attack_label(df: DataFrame, attack: str = "xss") -> Column:
    """A 0/1 label for one attack, read from the label column that ``df`` has.

    Where the column names attacks, rows that mention this one are 1.  A
    column in which no row mentions it holds numbers, and text that isn't a
    number is 0.  Which of the two it is, Spark finds with a scalar subquery
    of the same plan.
    """
    column = find_column(df, [name.format(attack=attack) for name in LABEL_COLUMNS])
    values = F.col(column)
    mentions = F.coalesce(F.contains(F.lower(values.cast("string")), F.lit(attack.lower())), F.lit(False))
    is_flag = dict(df.dtypes)[column] == "boolean"
    number = values.cast("int") if is_flag else _whole_number(strip_ws(values.cast("string")))
    names_attacks = df.select(F.bool_or(mentions)).scalar()
    return F.when(names_attacks, mentions.cast("int")).otherwise(F.coalesce(number, F.lit(0)))
