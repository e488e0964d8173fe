"""Training rows, class balance and the stratified hold-out split."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatesift.functions.labels import attack_label, lenient_label
from gatesift.functions.text import strip_ws
from gatesift.operators.ordering import dense_index, first_by
from gatesift.session import cut_lineage


def coerce_binary_labels(samples: DataFrame) -> DataFrame:
    """(sample_id, label): the free-text ``is_malicious`` read leniently."""
    return samples.select("sample_id", lenient_label("is_malicious").alias("label"))


def derive_attack_labels(samples: DataFrame, attack: str = "xss") -> DataFrame:
    """(sample_id, label): the attack-specific 0/1 label (see ``attack_label``)."""
    return samples.select("sample_id", attack_label(samples, attack).alias("label"))


def clean_training_rows(labelled: DataFrame) -> DataFrame:
    """Strip payloads, drop empties, keep the first row per exact payload, then keep labels 0/1.

    ``labelled`` has (sample_id, payload, label).  The label filter runs after
    deduplication on purpose: a payload whose first row has label 2 is gone
    even if a later copy had 0 or 1.
    """
    stripped = labelled.select(
        "sample_id", strip_ws(F.coalesce(F.col("payload"), F.lit(""))).alias("payload"), "label"
    ).filter(F.col("payload") != "")
    firsts = first_by(stripped, keys=["payload"], order=["sample_id"], keep=["label"])
    return firsts.filter(F.col("label").isin(0, 1)).select("sample_id", "payload", "label")


def training_rows_sql(samples: DataFrame) -> DataFrame:
    """SQL-injection detector rows: label from ``is_malicious``."""
    return clean_training_rows(samples.select("sample_id", "payload", lenient_label("is_malicious").alias("label")))


def training_rows_xss(samples: DataFrame, min_rows: int = 10) -> DataFrame:
    """XSS detector rows: label from the free-text class column.

    Stops with an error when fewer than ``min_rows`` rows survive.
    """
    rows = clean_training_rows(samples.select("sample_id", "payload", attack_label(samples, "xss").alias("label")))
    if rows.limit(min_rows).count() < min_rows:
        raise ValueError(f"fewer than {min_rows} cleaned rows: too small to train")
    return rows


def resolve_columns(table: DataFrame, names: tuple[str, ...] = ("payload", "is_malicious")) -> list[str]:
    """The columns with these names, ignoring case; unless all are there, the first ones of the table."""
    known = {c.lower(): c for c in reversed(table.columns)}
    found = [known[name] for name in names if name in known]
    if len(found) < len(names):
        found = table.columns[: len(names)]
    if len(found) < len(names):
        raise ValueError(f"needs the columns {', '.join(names)}, or as many columns")
    return found


def training_rows_from_text(table: DataFrame) -> DataFrame:
    """Training rows of a table of texts, such as a headed CSV (see ``resolve_columns``).

    Rows are ordered by the column ``index``, if it holds whole numbers, else as they come.
    """
    payload, label = resolve_columns(table)
    order = next((F.col(f"`{c}`").try_cast("long") for c in table.columns if c.lower() == "index"), F.monotonically_increasing_id())
    rows = table.select(order.alias("sample_id"), F.col(f"`{payload}`").alias("payload"), F.col(f"`{label}`").alias("_label"))
    return clean_training_rows(cut_lineage(rows).select("sample_id", "payload", lenient_label("_label").alias("label")))


def class_balance(rows: DataFrame) -> DataFrame:
    """(label, n, share) per label value present.

    The share's denominator is a window over the per-label counts: a table
    with one row per label, never over the rows themselves.
    """
    per = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return per.select("label", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def test_quotas(class_counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Exact test rows per class: floor shares, then largest remainders.

    The test set has ceil(test_share * n) rows.  Each class first gets
    floor(t * n_c / n); open slots go one each to the classes with the
    largest fractional parts (ties by class value).
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    t = math.ceil(test_share * n)
    quotas = {c: (t * k) // n for c, k in class_counts.items()}
    left = t - sum(quotas.values())
    by_fraction = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), c))
    for c in by_fraction[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(rows: DataFrame, test_share: float = 0.2, seed: int = 42, label: str = "label",
                     key: str = "payload", tiebreak: str = "sample_id") -> DataFrame:
    """Add ``split`` ('test' or 'train') with exact per-class test quotas.

    Rows are ordered within their class by a seeded 64-bit hash of their
    content, so the split depends only on the seed and the data, never on
    the cluster layout.  The first quota rows of each class are the test
    rows; ranks come from ``dense_index`` (range-partitioned), not from a
    window over a whole class.
    """
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(counts, test_share)
    classes = sorted(counts)
    start, offset = {}, 0
    for c in classes:
        start[c] = offset
        offset += counts[c]
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = dense_index(hashed, [label, "_h", tiebreak], name="_global")
    start_col = F.lit(None).cast("long")
    quota_col = F.lit(None).cast("long")
    for c in classes:
        start_col = F.when(F.col(label) == c, F.lit(start[c])).otherwise(start_col)
        quota_col = F.when(F.col(label) == c, F.lit(quotas[c])).otherwise(quota_col)
    rank_in_class = F.col("_global") - start_col
    return ranked.withColumn("split", F.when(rank_in_class < quota_col, "test").otherwise("train")).drop("_h", "_global")
