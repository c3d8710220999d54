"""Logistic regression on in-memory labelled rows plus any number of pseudo-labelled rows.

Each Newton iteration is one Spark pass that sums the loss, gradient and Hessian of all models.
The models of a view share one Hessian, which affects the steps but not the optimum they reach.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlift.llm.batches import utf8_bytes
from ledgerlift.llm.calibration import sigmoid
from ledgerlift.llm.quality_views import VIEW_WIDTHS

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4
_GRAM_CHUNK_ROWS = 1024

# Each task returns one Hessian per view, about 2 MB in total.
_MAX_TASKS = 64

# Features are bytes and per-row terms are quantized, so their sums do not depend on row order.
_QUANTIZATION_SCALE = 255
_RESIDUAL_GRID, _ROOT_GRID = 2**24, 2**10

# Maps each view to a coefficient matrix with one row per model.
ModelsByView = dict[str, np.ndarray]


def fit_students(
    labelled: dict[str, list[tuple[np.ndarray, np.ndarray]]],
    pseudo_labelled_df: DataFrame,
    ridge: float,
    initial_models: ModelsByView,
) -> ModelsByView:
    """Fit each model on its own ``labelled`` feature bytes and labels plus the pseudo-labelled rows.

    ``pseudo_labelled_df`` has the columns ``student`` (the target view), ``features`` and ``label``.
    """
    pseudo_labelled_df = pseudo_labelled_df.coalesce(
        min(pseudo_labelled_df.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS)
    )
    best_models = {view: models.copy() for view, models in initial_models.items()}
    best_losses = {
        view: np.full(len(models), np.inf) for view, models in initial_models.items()
    }
    steps = {view: np.zeros_like(models) for view, models in initial_models.items()}
    for _ in range(_MAX_ITERATIONS):
        candidates = {view: best_models[view] - step for view, step in steps.items()}
        for view, totals in _aggregate_newton_terms(
            pseudo_labelled_df, candidates
        ).items():
            losses, gradients, hessian = _split(totals, candidates[view])
            converged = True
            for i, model in enumerate(candidates[view]):
                labelled_terms = _split(
                    _terms(*labelled[view][i], model[None]), model[None]
                )
                loss = losses[i] + labelled_terms[0][0] + ridge * model @ model / 2
                if loss > best_losses[view][i] + _TOLERANCE:
                    steps[view][i] /= 2
                    converged = False
                    continue
                gradient = gradients[i] + labelled_terms[1][0] + ridge * model
                step = np.linalg.solve(
                    hessian + labelled_terms[2] + ridge * np.eye(len(model)), gradient
                )
                best_models[view][i], best_losses[view][i], steps[view][i] = (
                    model,
                    loss,
                    step,
                )
                converged &= gradient @ step < _TOLERANCE * max(loss, 1)
            if converged:
                del steps[view]
        if not steps:
            break
    return best_models


def _aggregate_newton_terms(
    pseudo_labelled_df: DataFrame, models: ModelsByView
) -> dict[str, np.ndarray]:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {
            view: _zero_newton_terms(view_models)
            for view, view_models in models.items()
        }
        for batch in batches:
            for view, view_models in models.items():
                rows = batch.filter(pc.equal(batch["student"], view))
                if len(rows):
                    features = utf8_bytes(rows["features"])[0].reshape(
                        -1, VIEW_WIDTHS[view]
                    )
                    totals[view] += _terms(
                        features, rows["label"].to_numpy(), view_models
                    )
        yield pa.record_batch(
            {view: [total.tobytes()] for view, total in totals.items()}
        )

    partial_sums = pseudo_labelled_df.mapInArrow(
        aggregate_partition, ", ".join(f"{view} binary" for view in models)
    ).collect()
    return {
        view: sum(map(np.frombuffer, (row[view] for row in partial_sums)))
        for view in models
    }


def _zero_newton_terms(models: np.ndarray) -> np.ndarray:
    return np.zeros(len(models) + models.size + models.shape[1] ** 2)


def _split(terms: np.ndarray, models: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unpack a flat array of Newton terms into the losses, gradients and Hessian."""
    losses, gradients, hessian = np.split(
        terms, [len(models), len(models) + models.size]
    )
    width = models.shape[1]
    return (
        losses,
        gradients.reshape(-1, width) / _QUANTIZATION_SCALE,
        hessian.reshape(-1, width) / _QUANTIZATION_SCALE**2,
    )


def _terms(features: np.ndarray, labels: np.ndarray, models: np.ndarray) -> np.ndarray:
    total = _zero_newton_terms(models)
    for start in range(0, len(labels), _GRAM_CHUNK_ROWS):
        row_slice = slice(start, start + _GRAM_CHUNK_ROWS)
        chunk_labels = labels[row_slice]
        design = np.column_stack(
            [
                features[row_slice],
                np.full(len(chunk_labels), float(_QUANTIZATION_SCALE)),
            ]
        )
        margins = models @ design.T / _QUANTIZATION_SCALE
        probs = sigmoid(margins)
        residuals = np.rint((probs - chunk_labels) * _RESIDUAL_GRID) / _RESIDUAL_GRID
        sqrt_weights = (
            np.rint(np.sqrt((probs * (1 - probs)).mean(axis=0)) * _ROOT_GRID)
            / _ROOT_GRID
        )
        weighted_design = (
            design[sqrt_weights > 0] * sqrt_weights[sqrt_weights > 0, None]
        )
        losses = (np.logaddexp(0, margins) - chunk_labels * margins).sum(axis=1)
        total += np.concatenate(
            [losses, residuals @ design, weighted_design.T @ weighted_design], axis=None
        )
    return total
