"""Toxicity scoring with a toxic and a non-toxic Kneser-Ney language model."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, col, exp, expr, rint

from ledgerlift.llm.calibration import fit_platt_scaling
from ledgerlift.llm.corpus import deduplicate_labels, select_texts
from ledgerlift.llm.kneser_ney import Smoothing, fit_class_terms
from ledgerlift.llm.likelihoods import MAX_BROADCAST_TERMS, ClassTerms, MarginScorer
from ledgerlift.operators.joins import lookup_join
from ledgerlift.runtime import materialize, scratch_scope

# Margins beyond this many nats per word are scaled logarithmically, so that a few very short texts
# cannot dominate the calibration. On that scale a few thousand bins cover every possible margin.
_LINEAR_MARGIN = 0.01
_BINS_PER_UNIT = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Scores each row independently on its full text, so null and duplicate ids pass through.

    Null and empty texts are treated as having no informative words, and identical texts get the
    same score. Empty input gives an empty result.
    """

    terms: ClassTerms
    margins: MarginScorer
    slope: float
    intercept: float

    def scores(self, documents_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``margin`` and ``score`` (the probability of toxicity) for each row.

        The margin is the toxic minus the non-toxic log-likelihood, per word. Other columns are
        ignored.
        """
        margins_df = self.margins(documents_df.select("doc_id", "text")).select(
            "row.doc_id", "margin"
        )
        return margins_df.withColumn("score", self._score())

    def keep_below(self, documents_df: DataFrame, threshold: float) -> DataFrame:
        """Return the rows scoring below ``threshold``, with all input columns regardless of name."""
        return (
            self.margins(documents_df).filter(self._score() < threshold).select("row.*")
        )

    def _score(self) -> Column:
        return 1 / (
            1 + exp(-self.slope * _compress_margin(col("margin")) - self.intercept)
        )


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> ToxicityModel:
    """Fit and calibrate the models on all documents that have a ``label``, where 1 is toxic.

    Documents with a null id, a null label or conflicting labels are excluded from training, and
    duplicate rows add no weight. Other columns are ignored. If no term separates the classes, as
    when one is missing, every text scores the smoothed toxic label rate: 0.5 for empty input.

    Models of up to ``max_broadcast_terms`` terms score without a shuffle; larger ones compute the
    same scores with joins.
    """
    with scratch_scope() as retain:
        unique_labels_df = materialize(deduplicate_labels(labels_df))
        labelled_df = materialize(
            lookup_join(
                select_texts(documents_df), unique_labels_df, ["doc_id"], "inner"
            )
        )
        fitted_terms = fit_class_terms(labelled_df, smoothing)
        terms = ClassTerms(fitted_terms.backoff, retain(fitted_terms.table))
        margin_scorer = terms.margins(max_broadcast_terms)
        margin_bin = (
            rint(_compress_margin(col("margin")) * _BINS_PER_UNIT) / _BINS_PER_UNIT
        )
        histogram_df = (
            margin_scorer(labelled_df)
            .select(margin_bin.alias("bin"), "row.label")
            .groupBy("bin")
            .agg(expr("sum(label)"), expr("sum(1 - label)"))
        )
        bin_centres, toxic_counts, non_toxic_counts = (
            np.array(sorted(histogram_df.collect()), float).reshape(-1, 3).T
        )
    slope, intercept = fit_platt_scaling(
        bin_centres[:, None], toxic_counts, non_toxic_counts
    ).tolist()
    return ToxicityModel(terms, margin_scorer, slope, intercept)


def _compress_margin(margin: Column) -> Column:
    return asinh(margin / _LINEAR_MARGIN)
