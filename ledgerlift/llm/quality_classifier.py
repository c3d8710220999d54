"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One logistic model uses a document's content features and another its metadata features. In each
round, Spark scores all unlabelled documents with both, and each model's high-confidence
predictions become pseudo-labels for the other. Both models are calibrated on out-of-fold labelled
rows, and a final logistic model combines them.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from ledgerlift.llm.calibration import (
    fit_platt_scaling,
    fit_logistic,
    linear_margins,
    sigmoid,
)
from ledgerlift.llm.corpus import deduplicate_labels
from ledgerlift.llm.quality_views import VIEW_WIDTHS, to_matrix, extract_views
from ledgerlift.llm.student_fit import ModelsByView, fit_students
from ledgerlift.operators.joins import lookup_join
from ledgerlift.operators.reshape import union_all
from ledgerlift.runtime import materialize, scratch_scope
from ledgerlift.schema import SEED

METADATA_FIELDS = ("source", "lang")

_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_NUM_FOLDS = 4
_RIDGE = 0.05


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    The models are fitted on at most ``max_labelled`` labelled documents, sampled by id hash.
    ``exchanges`` is the number of rounds. In each round, a view receives all remaining documents
    that the other view classified with a calibrated probability of at least ``confidence``. If
    ``growth`` is set, it receives at most that many, stratified by the labelled class proportions.
    """

    max_labelled: int = 8000
    exchanges: int = 3
    growth: int | None = None
    confidence: float = 0.9
    seed: int = SEED


@dataclass(frozen=True)
class QualityClassifier:
    """Calibrated log-odds coefficients for each view, and the coefficients that combine them."""

    per_view: dict[str, np.ndarray]
    combination: np.ndarray
    pseudo_labels: dict[str, int]

    def scores(self, views_col: Column) -> Column:
        """Return a struct of ``score``, ``content_score`` and ``metadata_score`` for ``views_col``.

        Each is the probability that the document is high quality. Identical views score equally.
        """

        def score_batch(batch: pa.Array) -> pa.Array:
            log_odds = np.column_stack(
                [
                    linear_margins(coefs, to_matrix(batch.field(v), v))
                    for v, coefs in self.per_view.items()
                ]
            )
            probabilities = map(
                sigmoid, [linear_margins(self.combination, log_odds), *log_odds.T]
            )
            names = ["score", *(f"{view}_score" for view in self.per_view)]
            return pa.StructArray.from_arrays(
                [p.round(12) for p in probabilities], names
            )

        return_type = (
            "struct<score: double, content_score: double, metadata_score: double>"
        )
        return arrow_udf(score_batch, return_type)(views_col)


class _Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray

    @property
    def folds(self) -> np.ndarray:
        return np.arange(len(self.labels)) % _NUM_FOLDS

    def without(self, fold: int) -> "_Examples":
        return _Examples(*(values[self.folds != fold] for values in self))

    def as_bytes(self) -> "_Examples":
        return _Examples(np.rint(self.features * 255).astype(np.uint8), self.labels)


def featurize_documents(
    documents: DataFrame, fields: Sequence[str] = METADATA_FIELDS
) -> DataFrame:
    """Materialize each row's ``doc_id`` and feature ``views`` for training and scoring.

    Views cover the full text. Null text is treated as empty, and a null field as a distinct value.
    Rows with null or duplicate ids are featurized individually. Other columns are ignored.
    """
    doc_id = col("doc_id").cast("bigint")
    return materialize(
        documents.select(doc_id.alias("doc_id"), extract_views(fields).alias("views"))
    )


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityClassifier:
    """Fit the classifier on partially labelled output of ``featurize_documents``.

    A ``label`` of 1 means high quality. Documents with null or conflicting labels are treated as
    unlabelled, and those with a null id are excluded. With no labels, including for empty input,
    every document scores 0.5; with labels of only one class, all scores are biased towards it.
    """
    with scratch_scope():
        unique_labels = materialize(deduplicate_labels(labels))
        joined_df = lookup_join(
            features_df.filter("doc_id IS NOT NULL"), unique_labels, ["doc_id"], "left"
        )
        labelled_ids = joined_df.filter("label IS NOT NULL").select("doc_id", "label")
        sample_df = _sample_by_hash(labelled_ids, config.max_labelled, config.seed)
        sample_table = _collect_with_views(sample_df, features_df)
        examples_by_view = {
            view: _build_examples(sample_table, view) for view in VIEW_WIDTHS
        }
        models = {
            view: _fit_view(examples) for view, examples in examples_by_view.items()
        }
        pseudo_label_counts = Counter(dict.fromkeys(VIEW_WIDTHS, 0))
        classifier = _build_calibrated_classifier(
            examples_by_view, models, pseudo_label_counts
        )

        y_true = examples_by_view["content"].labels
        training_sets = {
            view: [examples.without(fold).as_bytes() for fold in range(_NUM_FOLDS)]
            for view, examples in examples_by_view.items()
        }
        unlabelled_df, pseudo_label_dfs = joined_df.filter("label IS NULL"), []
        for _ in range(config.exchanges if 0 < y_true.sum() < len(y_true) else 0):
            scores = classifier.scores(col("views")).alias("scores")
            scored_df = materialize(unlabelled_df.select("doc_id", "views", scores))
            selected_df = materialize(
                _select_pseudo_labels(scored_df, float(y_true.mean()), config)
            )
            round_counts = dict(selected_df.groupBy("student").count().collect())
            if not round_counts:
                break
            pseudo_label_dfs.append(selected_df)
            pseudo_label_counts.update(round_counts)
            models = fit_students(
                training_sets, union_all(pseudo_label_dfs), _RIDGE, models
            )
            classifier = _build_calibrated_classifier(
                examples_by_view, models, pseudo_label_counts
            )
            unlabelled_df = scored_df.join(
                selected_df.select("doc_id"), "doc_id", "anti"
            )
    return classifier


def _sample_by_hash(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    return df.orderBy(xxhash64(lit(seed), "doc_id"), *df.columns).limit(sample_size)


def _select_pseudo_labels(
    scored_df: DataFrame, positive_rate: float, config: CoTrainingConfig
) -> DataFrame:
    """Select confident teacher predictions unless the ``student`` view confidently disagrees."""
    selected_dfs = []
    for student, teacher in _OTHER_VIEW.items():
        for label, class_prior in enumerate((1 - positive_rate, positive_rate)):
            teacher_confident = (
                F.abs(col(f"scores.{teacher}_score") - label) <= 1 - config.confidence
            )
            student_disagrees = (
                F.abs(col(f"scores.{student}_score") - label) >= config.confidence
            )
            class_df = scored_df.filter(
                teacher_confident & ~student_disagrees
            ).selectExpr("doc_id", f"{label} AS label", f"views.{student} AS features")
            if config.growth is not None:
                class_df = _sample_by_hash(
                    class_df,
                    round(class_prior * config.growth),
                    config.seed + len(selected_dfs),
                )
            selected_dfs.append(class_df.withColumn("student", lit(student)))
    return union_all(selected_dfs)


def _collect_with_views(sample_df: DataFrame, features_df: DataFrame) -> pa.Table:
    """Collect a bounded sample with its views, one row per sampled row, in deterministic order."""
    grouped = features_df.join(broadcast(sample_df), "doc_id").groupBy(
        *sample_df.columns
    )
    table = grouped.agg(F.min("views").alias("views")).toArrow()
    return table.sort_by([("label", "ascending"), ("doc_id", "ascending")])


def _build_examples(sample_table: pa.Table, view: str) -> _Examples:
    encoded_features = sample_table["views"].combine_chunks().field(view)
    return _Examples(
        to_matrix(encoded_features, view),
        sample_table["label"].to_numpy().astype(float),
    )


def _build_calibrated_classifier(
    examples_by_view: dict[str, _Examples],
    models: ModelsByView,
    pseudo_label_counts: dict[str, int],
) -> QualityClassifier:
    """Average each view's fold models and calibrate the result on out-of-fold margins."""
    y_true = examples_by_view["content"].labels
    coefs_by_view, log_odds = {}, []
    for view, examples in examples_by_view.items():
        coefs = models[view].mean(axis=0)
        margins = np.zeros(len(y_true))
        for fold, model in enumerate(models[view]):
            margins[examples.folds == fold] = linear_margins(
                model, examples.features[examples.folds == fold]
            )
        slope, intercept = fit_platt_scaling(margins[:, None], y_true, 1 - y_true)
        coefs_by_view[view] = np.append(
            slope * coefs[:-1], slope * coefs[-1] + intercept
        )
        log_odds.append(slope * margins + intercept)
    ensemble_coefs = fit_platt_scaling(np.column_stack(log_odds), y_true, 1 - y_true)
    return QualityClassifier(coefs_by_view, ensemble_coefs, dict(pseudo_label_counts))


def _fit_view(examples: _Examples) -> np.ndarray:
    """Fit one model per fold on the labelled rows, holding that fold out."""
    models = []
    for fold in range(_NUM_FOLDS):
        features, labels = examples.without(fold)
        warm_start = models[-1] if models else None
        models.append(fit_logistic(features, labels, 1 - labels, _RIDGE, warm_start))
    return np.array(models)
