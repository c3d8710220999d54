"""Train/test splits, cross-validation folds and class weights.

Each row gets a seeded hash of its ID. Exact split sizes are enforced by per-class thresholds on
that hash, so assigning rows is a plain expression that needs no sort or shuffle and does not
depend on row order or storage layout.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import array, double, literal
from ledgerlift.functions.numeric import percent
from ledgerlift.functions.records import IS_LABELLED, seeded_row_hash
from ledgerlift.operators.order_statistics import RankedColumns
from ledgerlift.schema import SEED

logger = logging.getLogger(__name__)

CUSTOMER_ID = ("sk_id_curr",)
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"

_CLASSES = (0, 1)


@dataclass(frozen=True)
class SplitAssignment:
    """A fitted SQL rule that assigns labelled rows to splits or folds.

    ``set_aside`` is the number of rows excluded because they have no valid label.
    """

    column: str
    rule: str
    set_aside: int

    def apply(self, df: DataFrame) -> DataFrame:
        """Keep the rows with target 0 or 1, and add their split or fold column."""
        return df.filter(IS_LABELLED).withColumn(self.column, expr(self.rule))


def stratified_split(
    df: DataFrame,
    row_id: Sequence[str] = CUSTOMER_ID,
    test_fraction: float = 0.2,
    seed: int = SEED,
) -> SplitAssignment:
    """Fit a train/test ``split`` with exact class proportions; ``row_id`` must be unique."""

    def allocate_sizes(class_counts: Sequence[int]) -> list[dict[str, int]]:
        train_counts = allocate_train_counts(class_counts, test_fraction)
        return [
            {"train": t, "test": count - t}
            for count, t in zip(class_counts, train_counts)
        ]

    return _fit_stratified_assignment(
        df, "split", "string", seeded_row_hash(row_id, seed, "split"), allocate_sizes
    )


def stratified_folds(
    df: DataFrame, row_id: Sequence[str] = CUSTOMER_ID, folds: int = 5, seed: int = SEED
) -> SplitAssignment:
    """Fit a 1-based ``fold`` assignment; sizes differ by at most one, per class and overall."""

    def allocate_sizes(class_counts: Sequence[int]) -> list[dict[int, int]]:
        offsets = list(accumulate(class_counts, initial=0))
        return [
            {
                fold + 1: len(range(fold, end, folds)) - len(range(fold, start, folds))
                for fold in range(folds)
            }
            for start, end in zip(offsets, offsets[1:])
        ]

    return _fit_stratified_assignment(
        df, "fold", "int", seeded_row_hash(row_id, seed, "fold"), allocate_sizes
    )


def allocate_train_counts(
    class_counts: Sequence[int], test_fraction: float
) -> list[int]:
    """Allocate training rows per class by largest remainder, after rounding the test size up."""
    if not 0 < test_fraction < 1:
        raise ValueError("test_fraction must lie strictly between 0 and 1")
    total = sum(class_counts)
    train_size = total - math.ceil(Fraction(str(test_fraction)) * total)
    quotas = [divmod(count * train_size, total or 1) for count in class_counts]
    unallocated = train_size - sum(quotient for quotient, _ in quotas)
    rounded_up_labels = sorted(range(len(quotas)), key=lambda label: -quotas[label][1])[
        :unallocated
    ]
    return [
        quotient + (label in rounded_up_labels)
        for label, (quotient, _) in enumerate(quotas)
    ]


def _fit_stratified_assignment(
    df: DataFrame,
    column: str,
    data_type: str,
    hash_expr: str,
    allocate_sizes: Callable[[Sequence[int]], Sequence[Mapping[str | int, int]]],
) -> SplitAssignment:
    """Fit hash thresholds; ``allocate_sizes`` maps class counts to per-class split sizes."""
    class_hashes = {
        label: f"IF(target = {label}, {hash_expr}, NULL)" for label in _CLASSES
    }
    ranked = RankedColumns(
        df, {**class_hashes, "unlabelled": f"IF({IS_LABELLED}, NULL, 0L)"}
    )
    sizes_by_class = allocate_sizes([ranked.count(label) for label in _CLASSES])
    split_by_boundary = {
        (label, last_rank): split
        for label, sizes in zip(_CLASSES, sizes_by_class)
        for (split, size), last_rank in zip(sizes.items(), accumulate(sizes.values()))
        if size
    }
    thresholds = ranked.values_at(split_by_boundary)
    when_clauses = " ".join(
        f"WHEN target = {label} AND {hash_expr} <= {literal(thresholds[label, rank])} THEN {literal(split)}"
        for (label, rank), split in split_by_boundary.items()
    )
    unlabelled_count = ranked.count("unlabelled")
    if unlabelled_count:
        logger.warning(
            "%d application(s) without a usable label were set aside", unlabelled_count
        )
    rule = f"CASE {when_clauses} END" if when_clauses else "NULL"
    return SplitAssignment(column, f"CAST({rule} AS {data_type})", unlabelled_count)


def stable_holdout(
    df: DataFrame,
    row_id: Sequence[str] = CUSTOMER_ID,
    test_fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add a hash-based ``split`` to the labelled rows, with about ``test_fraction`` in test.

    A row's assignment does not change when other rows are added or removed.
    """
    threshold = int(test_fraction * 2**64) - 2**63
    is_test = f"{seeded_row_hash(row_id, seed, 'holdout')} < {literal(threshold)}"
    return df.filter(IS_LABELLED).withColumn(
        "split", expr(f"IF({is_test}, 'test', 'train')")
    )


def split_summary(assigned: DataFrame, rows: str = "1") -> DataFrame:
    """Compute each split's size and default rate, weighting rows by the ``rows`` expression."""
    per_split = assigned.groupBy("split").agg(
        expr(f"sum({rows}) AS row_count"),
        expr(f"sum(target * {rows}) AS default_count"),
    )
    return per_split.selectExpr(
        "*", f"{percent('default_count', 'row_count')} AS default_rate_pct"
    )


def balanced_weights(class_counts: Sequence[int]) -> list[float | None]:
    """Compute row weights that give each class equal total weight and sum to the row count."""
    num_classes = sum(count > 0 for count in class_counts)
    return [
        sum(class_counts) / (num_classes * count) if count else None
        for count in class_counts
    ]


def count_classes(df: DataFrame) -> tuple[int, int]:
    """Count the rows with target 0 and with target 1."""
    return tuple(
        df.selectExpr(*(f"count_if(target = {label})" for label in _CLASSES)).first()
    )


def with_class_weights(df: DataFrame) -> DataFrame:
    """Keep the rows with target 0 or 1, and add their balanced ``class_weight``."""
    weights = array(map(double, balanced_weights(count_classes(df))))
    return df.filter(IS_LABELLED).withColumn(
        "class_weight", expr(f"get({weights}, target)")
    )
