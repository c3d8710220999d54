"""Class-balanced, L2-regularized logistic regression on standardized features.

Each model minimizes the weighted log loss on its training rows plus
``penalty / 2 * sum(coefficient ** 2)``; the intercept is not regularized. With a few dozen
features, Newton's method converges in about six passes over the data, compared with a hundred for
a quasi-Newton method. All models share each pass.
"""

import logging
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import array, double
from ledgerlift.functions.records import IS_LABELLED
from ledgerlift.models.base import (
    to_feature_matrix,
    feature_array,
    require_both_classes,
)
from ledgerlift.operators.scaling import Standardizer
from ledgerlift.operators.splitting import balanced_weights
from ledgerlift.sources.tables import create_literal_table

logger = logging.getLogger(__name__)

# Terms are divided by this factor before summing so that extreme inputs cannot overflow and
# produce NaN (inf - inf). Scaling by a power of two loses no precision.
_TERM_SCALE = 2.0**256


@dataclass(frozen=True)
class LogisticSpec:
    """Model configuration: features, SQL predicate selecting the training rows, and L2 penalty."""

    features: Sequence[str]
    train_rows: str = "true"
    penalty: float = 1.0


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic model. Coefficients apply to standardized values, (x - center) / scale."""

    features: tuple[str, ...]
    centers: tuple[float | None, ...]
    scales: tuple[float | None, ...]
    coefficients: tuple[float, ...]
    intercept: float
    converged: bool

    def score(self) -> Column:
        """Return the predicted probability of default as a native Spark expression."""
        return expr(self.score_sql())

    def score_sql(self) -> str:
        """Return the score as a SQL expression, omitting features that were all null in training."""
        terms = [double(self.intercept / _TERM_SCALE)] + [
            f"{double(coefficient / scale / _TERM_SCALE)} * ({name} - {double(center)})"
            for name, center, scale, coefficient in self._terms()
            if center is not None
        ]
        return f"1 / (1 + exp({double(-_TERM_SCALE)} * ({' + '.join(terms)})))"

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per feature and one for the intercept."""
        terms = [("intercept", None, None, self.intercept), *self._terms()]
        return create_literal_table(
            spark,
            ((*term, self.converged) for term in terms),
            "term string, center double, scale double, coefficient double, converged boolean",
        )

    @classmethod
    def from_table(cls, df: DataFrame, features: tuple[str, ...]) -> "LogisticModel":
        """Deserialize a model from the output of ``to_table``."""
        rows_by_term = {row.term: row for row in df.collect()}
        intercept, *terms = (rows_by_term[name] for name in ("intercept", *features))
        columns = zip(*((term.center, term.scale, term.coefficient) for term in terms))
        return cls(features, *columns, intercept.coefficient, intercept.converged)

    def _terms(self) -> Iterator[tuple]:
        return zip(self.features, self.centers, self.scales, self.coefficients)


def fit_logistic(
    df: DataFrame,
    specs: Mapping[Hashable, LogisticSpec],
    max_iterations: int = 1000,
    tolerance: float = 1e-9,
) -> dict[Hashable, LogisticModel]:
    """Fit all ``specs`` together, each with scaling and class weights from its own training rows.

    A fit converges when the expected relative decrease in its objective is within ``tolerance``.
    Fits that do not converge within ``max_iterations`` log a warning and have ``converged=False``.
    """
    df = df.filter(IS_LABELLED)
    columns = list(
        dict.fromkeys(name for spec in specs.values() for name in spec.features)
    )
    train_filters = list(dict.fromkeys(spec.train_rows for spec in specs.values()))
    standardizers = Standardizer.fit_each(df, [*columns, "target"], train_filters)
    solvers = {}
    for key, spec in specs.items():
        subset_idx = train_filters.index(spec.train_rows)
        solvers[key] = _NewtonFit(spec, columns, subset_idx, standardizers[subset_idx])

    train_df = df.filter(
        " OR ".join(f"({condition})" for condition in train_filters)
    ).selectExpr(
        f"{feature_array(columns)} AS features",
        f"{array(f'({condition}) IS TRUE' for condition in train_filters)} AS in_subset",
        "target",
    )
    for _ in range(max_iterations):
        active_solvers = [solver for solver in solvers.values() if not solver.converged]
        if not active_solvers:
            break
        for solver, sums in zip(
            active_solvers, _aggregate_newton_terms(train_df, active_solvers)
        ):
            solver.advance(sums, tolerance)

    for key, solver in solvers.items():
        if not solver.converged:
            logger.warning(
                "logistic fit %s did not converge in %d iterations", key, max_iterations
            )
    return {key: solver.model() for key, solver in solvers.items()}


class _NewtonFit:
    """Newton solver state for a single model. The first coefficient is the intercept."""

    def __init__(
        self,
        spec: LogisticSpec,
        columns: list[str],
        subset: int,
        standardizer: Standardizer,
    ):
        label_stats = standardizer.moments["target"]
        default_count = round(label_stats.rows * (label_stats.mean or 0))
        class_counts = label_stats.rows - default_count, default_count
        require_both_classes(*class_counts)
        self.class_weights = np.array(balanced_weights(class_counts))
        self.features = features = tuple(spec.features)
        self.penalties = np.array([0.0] + [spec.penalty] * len(features))
        self.positions = [columns.index(name) for name in features]
        self.subset = subset
        self.moments = [standardizer.moments[name] for name in features]
        self.coefficients = np.zeros(len(features) + 1)
        self.best = self.coefficients
        self.best_objective = np.inf
        self.converged = False

    def sums(
        self, values: np.ndarray, subset_masks: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the loss, gradient and Hessian for one batch, concatenated into a flat array."""
        train_mask = subset_masks[:, self.subset]
        centers = [moments.mean or 0.0 for moments in self.moments]
        scales = [moments.scale or 1.0 for moments in self.moments]
        labels = labels[train_mask]
        design_matrix = np.ones((len(labels), len(self.coefficients)))
        design_matrix[:, 1:] = (
            values[train_mask][:, self.positions] - centers
        ) / scales
        weights = self.class_weights[labels]
        margins = design_matrix @ self.coefficients
        log_normalizers = np.logaddexp(0, margins)
        probs = np.exp(margins - log_normalizers)
        loss = weights @ (log_normalizers - labels * margins)
        gradient = design_matrix.T @ (weights * (probs - labels))
        hessian = (design_matrix.T * (weights * probs * (1 - probs))) @ design_matrix
        return np.concatenate([[loss], gradient, hessian.ravel()])

    def advance(self, sums: np.ndarray, tolerance: float) -> None:
        """Take a Newton step, or halve the previous step if it increased the objective."""
        if not np.isfinite(sums).all():
            raise ValueError(
                f"features must be finite to fit a model: {', '.join(self.features)}"
            )
        dim = len(self.coefficients)
        objective = sums[0] + self.penalties @ self.coefficients**2 / 2
        if objective > self.best_objective:
            self.coefficients = (self.best + self.coefficients) / 2
            return
        gradient = sums[1 : dim + 1] + self.penalties * self.coefficients
        hessian = sums[dim + 1 :].reshape(dim, dim) + np.diag(self.penalties)
        step = np.linalg.solve(hessian, gradient)
        self.converged = bool(gradient @ step / 2 <= tolerance * objective)
        self.best, self.best_objective = self.coefficients, objective
        self.coefficients = self.coefficients - step

    def model(self) -> LogisticModel:
        """Build the model from the final coefficients if converged, otherwise the best so far."""
        intercept, *coefficients = (
            self.coefficients if self.converged else self.best
        ).tolist()
        return LogisticModel(
            self.features,
            tuple(moments.mean for moments in self.moments),
            tuple(moments.scale for moments in self.moments),
            tuple(coefficients),
            intercept,
            self.converged,
        )


def _aggregate_newton_terms(
    df: DataFrame, solvers: Sequence[_NewtonFit]
) -> list[np.ndarray]:
    """Sum each solver's terms in one pass: per partition, then element-wise across partitions."""
    sizes = [
        1 + len(solver.coefficients) + len(solver.coefficients) ** 2
        for solver in solvers
    ]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for batch in batches:
            values, subset_masks = to_feature_matrix(
                batch["features"]
            ), to_feature_matrix(batch["in_subset"])
            labels = batch["target"].to_numpy()
            total += np.concatenate(
                [solver.sums(values, subset_masks, labels) for solver in solvers]
            )
        yield pa.record_batch({"cell": np.arange(len(total)), "amount": total})

    totals = (
        df.mapInArrow(sum_partition, "cell bigint, amount double")
        .groupBy("cell")
        .agg(expr("sum(amount) AS amount"))
        .toArrow()
    )
    return np.split(totals.sort_by("cell")["amount"].to_numpy(), np.cumsum(sizes)[:-1])
