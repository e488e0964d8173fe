"""Multinomial Naive Bayes as a term weight table.

Fitting is one aggregation per term; scoring is a join of a row's terms to
the weights and a sum.  With add-one smoothing the weight of term t for
class c is ln((N_ct + 1) / (N_c + V)); the priors ln(n_c / n) use plain row
counts.  MLlib's NaiveBayes smooths the priors, which changes predictions
on small or unbalanced data, so it is not used here.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.operators.features import sized_for_join
from gatesift.session import keep


@dataclass
class NaiveBayesModel:
    """Term weights (term, n0, n1, log_p0, log_p1) plus the prior log-odds."""

    weights: DataFrame
    prior_log_odds: float
    class_rows: dict[int, int]

    def delta(self) -> DataFrame:
        return self.weights.select("term", (F.col("log_p1") - F.col("log_p0")).alias("w"))


def fit_naive_bayes(counts: DataFrame, vocabulary: DataFrame, rows: DataFrame, alpha: float = 1.0) -> NaiveBayesModel:
    """Fit on ``counts`` (row id, label, term, tf) over ``vocabulary`` (term, ...).

    ``rows`` (label per training row) gives the priors.  The vocabulary
    decides V, so it may include terms that occur only in held-out rows.
    """
    class_rows = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = class_rows.get(0, 0), class_rows.get(1, 0)
    per_term = counts.groupBy("term").agg(
        F.sum(F.when(F.col("label") == 0, F.col("tf")).otherwise(0)).alias("n0"),
        F.sum(F.when(F.col("label") == 1, F.col("tf")).otherwise(0)).alias("n1"),
    )
    table = vocabulary.select("term").join(per_term, "term", "left").select(
        "term", F.coalesce("n0", F.lit(0)).cast("long").alias("n0"), F.coalesce("n1", F.lit(0)).cast("long").alias("n1")
    )
    table = keep(table)
    totals = table.agg(F.count(F.lit(1)).alias("v"), F.sum("n0").alias("t0"), F.sum("n1").alias("t1")).first()
    v, t0, t1 = totals["v"], totals["t0"] or 0, totals["t1"] or 0
    weights = table.select(
        "term", "n0", "n1",
        F.log((F.col("n0") + alpha) / F.lit(t0 + alpha * v)).alias("log_p0"),
        F.log((F.col("n1") + alpha) / F.lit(t1 + alpha * v)).alias("log_p1"),
    )
    n = n0 + n1
    if n0 == 0 or n1 == 0:
        prior = math.inf if n0 == 0 else -math.inf
    else:
        prior = math.log(n1 / n) - math.log(n0 / n)
    return NaiveBayesModel(weights, prior, class_rows)


def term_scores(model: NaiveBayesModel, counts: DataFrame, id_cols: list[str]) -> DataFrame:
    """(ids..., evidence, known_terms): summed weight differences of known terms.

    Rows without a known term produce no output row.
    """
    w = sized_for_join(model.delta())
    return (
        counts.join(w, "term", "inner")
        .groupBy(*id_cols)
        .agg(F.sum(F.col("tf") * F.col("w")).alias("evidence"), F.count(F.lit(1)).alias("known_terms"))
    )


def score_rows(model: NaiveBayesModel, rows: DataFrame, counts: DataFrame, id_cols: list[str]) -> DataFrame:
    """(ids..., log_odds, prediction) for every row of ``rows``, known terms or not."""
    ev = term_scores(model, counts, id_cols)
    log_odds = F.lit(model.prior_log_odds) + F.coalesce(F.col("evidence"), F.lit(0.0))
    return rows.select(*id_cols).join(ev, id_cols, "left").select(
        *id_cols, log_odds.alias("log_odds"), F.when(log_odds > 0, 1).otherwise(0).alias("prediction")
    )
