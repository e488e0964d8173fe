"""Tells well-formed JSON from text that Spark's lenient reader would accept too."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: No single quotes, no NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_value(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value; false for null.

    Spark's reader stops after the first value and ignores what follows.  Inside
    an array and inside an object nothing can follow: text that closes
    one of them early leaves the other malformed.  Repeated keys are allowed.
    """
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", STRICT)
    return F.coalesce((F.size(in_array) == 1) & (F.size(in_object) == 1), F.lit(False))
