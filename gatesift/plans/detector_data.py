"""Shared inputs of the detector jobs: cleaned rows, n-gram counts, vocabulary."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.operators.features import fit_vocabulary, ngram_counts
from gatesift.operators.naive_bayes import NaiveBayesModel
from gatesift.operators.training_data import stratified_split, training_rows_sql, training_rows_xss
from gatesift.session import cut_lineage, keep
from gatesift.sources.tables import read_table, table_state

TARGETS = ("SQLInjection", "XSS")

#: Labelled rows that learners other than Naive Bayes are fitted on, at most (about).
#: Their models and the list of terms must fit in memory.
MAX_LABELLED_ROWS = 50_000


@dataclass
class DetectorData:
    """One detector's training set.

    rows: (sample_id, payload, label); counts: (sample_id, label, term, tf);
    vocabulary: (term, term_id, df) over all rows, min_df 1.  Counts and
    vocabulary are made when first asked for, as most learners need them only for the rows they are fitted on.
    """

    target: str
    rows: DataFrame
    naive_bayes: NaiveBayesModel | None = field(default=None, repr=False)
    _split: DataFrame | None = field(default=None, repr=False)
    _fitting: dict[tuple[int, int], DetectorData] = field(default_factory=dict, repr=False)

    @cached_property
    def counts(self) -> DataFrame:
        return keep(ngram_counts(self.rows, ["sample_id"], carry=["label"]))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return fit_vocabulary(self.counts)

    def split(self, test_share: float = 0.2, seed: int = 42) -> DataFrame:
        """(sample_id, payload, label, split), computed once per data set."""
        if self._split is None:
            self._split = cut_lineage(stratified_split(self.rows, test_share, seed))
        return self._split

    def split_counts(self) -> DataFrame:
        """(sample_id, label, split, term, tf) of all rows of the split."""
        return ngram_counts(self.split(), ["sample_id"], carry=["label", "split"])

    def for_fitting(self, max_rows: int = MAX_LABELLED_ROWS, seed: int = 42) -> DetectorData:
        """The same data with about ``max_rows`` labelled rows to fit on, and every term of those rows.

        Rows are picked by a hash of their ids, so that labels keep their shares;
        all are used where there are no more.  Test rows all stay.
        """
        if (max_rows, seed) not in self._fitting:
            used = F.pmod(F.xxhash64(F.lit(seed), F.col("sample_id")), F.lit(max(1, self.rows.count()))) < max_rows
            split = self.split().filter((F.col("split") == "test") | used)
            self._fitting[max_rows, seed] = DetectorData(self.target, self.split().filter(used).drop("split"), _split=split)
        return self._fitting[max_rows, seed]


def build_detector_data(rows: DataFrame, target: str) -> DetectorData:
    return DetectorData(target, keep(rows))


_CACHE: dict[tuple[str, str], tuple[tuple, DetectorData]] = {}


def release(data: DetectorData) -> None:
    data.rows.unpersist()
    for made in ("counts", "vocabulary"):
        if made in vars(data):
            getattr(data, made).unpersist()
    for fitting in data._fitting.values():
        release(fitting)


def detector_data(spark: SparkSession, root: str, target: str = "SQLInjection") -> DetectorData:
    """The training set of ``target`` from the labelled samples under ``root``.

    Built once for all jobs of an application.  When the table's files change, it is built anew.
    """
    state = (spark.sparkContext.applicationId, table_state(spark, root, "labelled_samples"))
    known, data = _CACHE.get((root, target), (None, None))
    if known != state:
        if known and known[0] == state[0]:
            release(data)
        samples = read_table(spark, root, "labelled_samples")
        rows = training_rows_sql(samples) if target == "SQLInjection" else training_rows_xss(samples)
        data = build_detector_data(rows, target)
        _CACHE[root, target] = (state, data)
    return data


def forget_detector_data(spark: SparkSession) -> None:
    """Releases all training sets, so that the next job builds them again."""
    for state, data in _CACHE.values():
        if state[0] == spark.sparkContext.applicationId:
            release(data)
    _CACHE.clear()


def row_terms(data: DetectorData) -> DataFrame:
    return data.counts.select("sample_id", "term", "tf")


def label_of(rows: DataFrame) -> DataFrame:
    return rows.select("sample_id", F.col("label"))
