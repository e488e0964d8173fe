"""Column expressions for payload text: whitespace, normalisation, decoding,
tokens and word n-grams.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside the JVM and composes into whole-stage code generation (the array
lambdas are interpreted, but still JVM-side and per row, with no shuffle).
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.split()/str.strip() whitespace: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Written as a Java regex character class (RE2 accepts the same text).
WS = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# The same set as plain characters, for btrim.
WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

BOM = "\ufeff"

# Texts that pandas' CSV reader turns into a missing value by default.
MISSING_VALUE_TEXTS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove whitespace (the ``WS`` set) from both ends, like ``str.strip()``.

    ``btrim`` with the character set: no regex, one pass from each end.
    """
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or whitespace only (null stays null)."""
    return col_of(c).rlike(rf"\A{WS}*\z")


def normalize_payload(c: Column | str) -> Column:
    """Null to empty, every byte order mark removed, each CR and LF to a space."""
    return F.translate(F.replace(F.coalesce(col_of(c), F.lit("")), F.lit(BOM), F.lit("")), "\r\n", "  ")


# Each valid UTF-8 sequence, with one character standing for each byte.
_VALID_BYTES = (
    r"[\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def decode_utf8_dropping_invalid(b: Column | str) -> Column:
    """Bytes to text with every byte outside a valid UTF-8 sequence dropped.

    Valid lines are cast as they are; the others are searched byte by byte.
    """
    as_text = col_of(b).cast("string")
    by_byte = F.decode(col_of(b).cast("binary"), "ISO-8859-1")
    kept = F.encode(F.regexp_replace(by_byte, f"(?s)({_VALID_BYTES})|.", "$1"), "ISO-8859-1")
    return F.when(F.is_valid_utf8(as_text), as_text).otherwise(kept.cast("string"))


def percent_decode(c: Column | str) -> Column:
    """Decode each ``%XX`` to its byte and read the bytes as UTF-8.

    Everything else stays as it is: a bare ``%``, a malformed escape such as
    ``%zz`` and ``+``.  Invalid byte sequences become U+FFFD.
    """
    escaped = F.replace(F.regexp_replace(col_of(c), r"%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(escaped)


def form_decode(c: Column | str) -> Column:
    """Form decoding: every ``+`` is a space, then ``percent_decode``."""
    return percent_decode(F.replace(col_of(c), F.lit("+"), F.lit(" ")))


def lower_ascii(c: Column | str) -> Column:
    """A-Z in lower case; all other characters stay, and so does the length."""
    return F.translate(col_of(c), string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii_text(text: str) -> str:
    """``lower_ascii`` for a Python string."""
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def tokenize(c: Column | str) -> Column:
    """Lower-case (full Unicode mapping) and split at whitespace runs, no empty tokens."""
    return F.array_remove(F.split(F.lower(col_of(c)), f"{WS}+"), "")


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark does not share common subexpressions inside array lambdas, so an
    expression used per element would be recomputed for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def ngram_terms(tokens: Column | str, n_min: int = 1, n_max: int = 3) -> Column:
    """All word n-grams for n in [n_min, n_max], joined by one space.

    A row with k tokens has k - n + 1 n-grams of each length (none when that
    is not positive).
    """

    def build(t: Column) -> Column:
        parts = []
        for n in range(n_min, n_max + 1):
            if n == 1:
                parts.append(t)
                continue
            grams = F.transform(F.sequence(F.lit(0), F.size(t) - n), _gram_at(t, n))
            parts.append(F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>")))
        return parts[0] if len(parts) == 1 else F.concat(*parts)

    return bind(col_of(tokens), build)


def _gram_at(t: Column, n: int):
    def gram(i: Column) -> Column:
        return F.concat_ws(" ", *[t[i + k] for k in range(n)])

    return gram


def term_counts(terms: Column | str) -> Column:
    """``array<struct<term, tf>>``: each distinct term of the array and its count.

    Sorts the array once and measures runs of equal terms, so counting
    happens inside the row: no explode and no shuffle.
    """

    def runs_of(s: Column) -> Column:
        n = F.size(s)

        def with_starts(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda st, j: F.struct(
                    F.element_at(s, st).alias("term"),
                    (F.coalesce(F.try_element_at(starts, j + 2), n + 1) - st).cast("long").alias("tf"),
                ),
            )

        starts = F.filter(
            F.sequence(F.lit(1), n),
            lambda i: (i == 1) | (F.element_at(s, i) != F.element_at(s, F.greatest(i - 1, F.lit(1)))),
        )
        empty = F.array().cast("array<struct<term:string,tf:bigint>>")
        return F.when(n > 0, bind(starts, with_starts)).otherwise(empty)

    return bind(F.array_sort(col_of(terms)), runs_of)


def unwrap_byte_literal(c: Column | str) -> Column:
    """Drop a leading ``b'`` or ``b"`` and the last character, whatever it is."""
    x = col_of(c)
    wrapped = x.startswith("b'") | x.startswith('b"')
    return F.when(wrapped, x.substr(F.lit(3), F.greatest(F.length(x) - 3, F.lit(0)))).otherwise(x)
