"""Cross-validated choice of vocabulary and smoothing for Naive Bayes.

All folds and all grid points are fitted and judged together: one aggregation
per term gives what the other folds know about it, one join hands each
held-out row the weights of every grid point, and one sum per grid point
scores the row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.operators.ordering import dense_index
from gatesift.session import cut_lineage

MIN_DFS = (1, 2, 5, 10, 20, 40)
ALPHAS = (0.0005, 0.001, 0.01, 0.1, 1.0)


@dataclass(frozen=True)
class GridPoint:
    min_df: int
    alpha: float
    accuracy: float


def consecutive_folds(rows: DataFrame, folds: int = 5) -> DataFrame:
    """(sample_id, label, fold): each label's rows by ``sample_id``, cut into runs of nearly equal size, longer ones first."""
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    numbered = dense_index(rows.select("sample_id", "label"), ["label", "sample_id"], name="place")
    fold, start = F.lit(None).cast("int"), 0
    for label in sorted(sizes):
        short, longer = divmod(sizes[label], folds)
        place, border = F.col("place") - start, longer * (short + 1)
        own = F.when(place < border, F.floor(place / (short + 1))).otherwise(longer + F.floor((place - border) / max(short, 1)))
        fold = F.when(F.col("label") == label, own.cast("int")).otherwise(fold)
        start += sizes[label]
    return numbered.select("sample_id", "label", fold.alias("fold"))


def _prior(rows: dict[int, int]) -> float:
    """Log-odds of label 1 by row counts; infinite if a label is missing."""
    if not rows.get(0) or not rows.get(1):
        return math.inf if rows.get(1) else -math.inf
    return math.log(rows[1] / rows[0])


def cross_validate(
    rows: DataFrame, counts: DataFrame, min_dfs: tuple[int, ...] = MIN_DFS, alphas: tuple[float, ...] = ALPHAS, folds: int = 5
) -> list[GridPoint]:
    """The mean accuracy over the folds of each pair of ``min_df`` and smoothing.

    ``rows`` has ``sample_id`` and ``label`` (0 or 1), ``counts`` has ``sample_id``,
    ``term`` and ``tf``.  A held-out row without any known term is decided by the priors.
    """
    fold_of = cut_lineage(consecutive_folds(rows, folds))
    held = cut_lineage(counts.select("sample_id", "term", "tf").join(fold_of, "sample_id"))
    in_fold: dict[int, dict[int, int]] = {i: {} for i in range(folds)}
    for r in fold_of.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect():
        in_fold[r["fold"]][r["label"]] = r["n"]
    others = [{label: sum(in_fold[k].get(label, 0) for k in in_fold if k != i) for label in (0, 1)} for i in range(folds)]

    stats = []
    for i in range(folds):
        other = F.col("fold") != i
        stats += [F.count_if(other).alias(f"df{i}")]
        stats += [F.sum(F.when(other & (F.col("label") == y), F.col("tf")).otherwise(0)).alias(f"n{y}_{i}") for y in (0, 1)]
    terms = cut_lineage(held.groupBy("term").agg(*stats))

    known = {(i, m): F.col(f"df{i}") >= m for i in range(folds) for m in min_dfs}
    totals = terms.agg(*[
        total for (i, m), listed in known.items() for total in (
            F.count_if(listed).alias(f"v{i}_{m}"),
            *[F.coalesce(F.sum(F.when(listed, F.col(f"n{y}_{i}"))), F.lit(0)).alias(f"t{y}_{i}_{m}") for y in (0, 1)],
        )
    ]).first()

    grid = list(product(min_dfs, alphas))

    def weight(i: int, m: int, alpha: float):
        share = [
            F.log((F.col(f"n{y}_{i}") + alpha) / F.lit(float(totals[f"t{y}_{i}_{m}"] + alpha * max(totals[f"v{i}_{m}"], 1))))
            for y in (0, 1)
        ]
        return F.when(known[i, m], share[1] - share[0])

    weights = terms.select("term", F.posexplode(F.array(*[F.array(*[weight(i, m, a) for m, a in grid]) for i in range(folds)])).alias("fold", "w"))
    scores = held.join(weights, ["term", "fold"]).groupBy("sample_id").agg(
        *[F.sum(F.col("tf") * F.get("w", F.lit(g))).alias(f"e{g}") for g in range(len(grid))]
    )
    prior = F.get(F.array(*[F.lit(_prior(o)) for o in others]), F.col("fold"))
    right = [
        F.avg((((prior + F.coalesce(f"e{g}", F.lit(0.0))) > 0) == (F.col("label") == 1)).cast("double")).alias(f"a{g}")
        for g in range(len(grid))
    ]
    by_fold = fold_of.join(scores, "sample_id", "left").groupBy("fold").agg(*right).collect()
    return [GridPoint(m, a, math.fsum(r[f"a{g}"] for r in by_fold) / max(len(by_fold), 1)) for g, (m, a) in enumerate(grid)]


def best_point(points: list[GridPoint], tie: float = 1e-9) -> GridPoint:
    """The most accurate point; on a tie the least smoothing, then the smallest ``min_df``."""
    top = max(p.accuracy for p in points)
    return min((p for p in points if top - p.accuracy < tie), key=lambda p: (p.alpha, p.min_df))
