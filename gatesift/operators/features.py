"""Word n-gram features: tokens, per-row term counts and the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.functions.text import ngram_terms, term_counts, tokenize
from gatesift.operators.ordering import dense_index
from gatesift.session import keep

# Rows of a table that may be shipped whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def tokenize_payloads(rows: DataFrame, id_cols: list[str] | None = None, text: str = "payload") -> DataFrame:
    """(ids..., tokens): lower-cased whitespace tokens of each row."""
    ids = id_cols if id_cols is not None else ["sample_id"]
    return rows.select(*ids, tokenize(text).alias("tokens"))


def ngram_counts(rows: DataFrame, id_cols: list[str] | None = None, text: str = "payload",
                 carry: list[str] | None = None, n_min: int = 1, n_max: int = 3) -> DataFrame:
    """(ids..., carry..., term, tf): distinct word n-grams of each row and their counts.

    Counting is done inside each row (sorted-run lengths), so the only work
    is a projection and an explode: no shuffle.
    """
    ids = id_cols if id_cols is not None else ["sample_id"]
    extra = carry or []
    counted = term_counts(ngram_terms(tokenize(text), n_min, n_max))
    return rows.select(*ids, *extra, F.inline(counted))


def document_frequencies(counts: DataFrame) -> DataFrame:
    """(term, df): rows containing each term.  ``counts`` has one row per row and term."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def fit_vocabulary(counts: DataFrame, min_df: int = 1) -> DataFrame:
    """(term, term_id, df): every term in at least ``min_df`` rows, ids in code-point order.

    Spark compares strings by UTF-8 bytes, which is code-point order.  The ids
    are assigned by ``dense_index`` (range partitions plus offsets, computed
    from rows written once to the checkpoint folder), so recomputing a lost
    block gives the same ids.
    """
    terms = document_frequencies(counts).filter(F.col("df") >= min_df)
    return keep(dense_index(terms, ["term"], name="term_id").select("term", "term_id", "df"))


def vocabulary_size_by_min_df(counts: DataFrame, grid: tuple[int, ...] = (1, 2, 5, 10, 20, 40)) -> DataFrame:
    """(min_df, terms) for each grid value, from one pass over document frequencies."""
    dfs = document_frequencies(counts)
    aggs = [F.count_if(F.col("df") >= m).alias(f"m{m}") for m in grid]
    wide = dfs.agg(*aggs)
    stack = ", ".join(f"{m}, m{m}" for m in grid)
    return wide.select(F.expr(f"stack({len(grid)}, {stack}) as (min_df, terms)")).select(
        F.col("min_df").cast("int"), F.col("terms").cast("long")
    )


def sized_for_join(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``small`` only when its row count is within ``limit``.

    Beyond the limit the join stays a shuffle join, where adaptive execution
    can still split skewed keys.  Callers pass tables that are already
    materialised, so the count is cheap.
    """
    return F.broadcast(small) if small.count() <= limit else small


def known_term_counts(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep the terms that are in the vocabulary and add their ``term_id``."""
    vocab = sized_for_join(vocabulary.select("term", "term_id"))
    return counts.join(vocab, "term", "inner")
