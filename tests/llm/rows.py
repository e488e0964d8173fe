"""Small document tables with odd rows, made up for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

NOTICE = "All rights reserved."
PROSE = "the quick brown fox jumps over the lazy dog while nine grey geese watch from the far bank of the river"


def documents(spark, rows):
    """Rows of (doc_id, text, source)."""
    return spark.createDataFrame([(i, t, "en", s, None) for i, t, s in rows], SCHEMA)


def odd_rows():
    """Nulls, empty and very long texts, ties, repeated rows, one group of copies with a third of all rows."""
    rows = [(1, None, "a"), (2, "", "a"), (3, "  \n\t\n ", None), (4, "one", "b"), (4, "one", "b"), (5, "ÀÉ One", "b")]
    rows += [(10 + i, f"{PROSE} {i}\n  {NOTICE.upper() if i % 2 else NOTICE}\t\nline {i}", "a") for i in range(12)]
    rows += [(40 + i, "Same Text" if i % 2 else "same text", "hot") for i in range(12)]
    rows += [(60, "word " * 30_000, "long"), (61, "x" * 100_000, "long"), (62, "a\x00b \U0001f600 　 z", None)]
    return rows
