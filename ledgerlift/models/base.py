"""The classifier interface and helpers shared by all classifiers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ledgerlift.functions.literals import array, literal
from ledgerlift.functions.records import predicts_default


class Classifier(Protocol):
    """A fitted model."""

    features: tuple[str, ...]

    def score(self) -> Column:
        """Return the default risk score, from 0 to 1, computed from the unscaled ``features``."""


def require_both_classes(repaid_count: int, default_count: int) -> None:
    """Raise ``ValueError`` unless the training data contains both classes."""
    if not (repaid_count and default_count):
        raise ValueError(
            "the rows to fit must hold both classes, "
            f"but {repaid_count} have target 0 and {default_count} have target 1"
        )


def feature_array(features: Sequence[str]) -> str:
    """Build a SQL array of the features. After cleaning only empty columns are null; they become 0."""
    return array(f"coalesce(double({name}), 0)" for name in features)


def to_feature_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert a non-empty batch of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to at least ``min_rows`` rows; the last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def find_key_runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(np.diff(sorted_keys, prepend=sorted_keys[:1] - 1))
    return starts, np.diff(starts, append=len(sorted_keys))


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 if the score indicates that default is the more likely class."""
    return scored_df.selectExpr("*", f"int({predicts_default('score')}) AS prediction")


def score_with_models(
    df: DataFrame,
    models: Mapping[tuple, Classifier],
    key_cols: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols``, the model key as ``key_cols``, and ``score`` per input row and model."""
    scores = {f"score_{i}": model.score() for i, model in enumerate(models.values())}
    score_structs = array(
        "struct({}, {} AS score)".format(
            ", ".join(
                f"{literal(value)} AS {name}" for value, name in zip(key, key_cols)
            ),
            score_col,
        )
        for key, score_col in zip(models, scores)
    )
    return df.withColumns(scores).selectExpr(*keep_cols, f"inline({score_structs})")
