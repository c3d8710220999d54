"""Binary classification metrics for default risk scores.

A *scored* table has ``target`` (0 or 1) and a finite ``score``, higher meaning riskier. Operators
take grouping columns ``by``, so one job can evaluate many scores, models or branches.
Metrics are unweighted, and a default is the positive class.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import double, literal
from ledgerlift.functions.numeric import finite_or_null, percent, ratio_or_zero
from ledgerlift.functions.records import DECISION_CUTOFF, IS_LABELLED, predicts_default
from ledgerlift.operators.reshape import melt, sums
from ledgerlift.operators.running_totals import window_clause, aggregate_by_bucket

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
RATE_METRICS = ("accuracy", "precision", "recall", "f1")
CLASS_COUNTS = {
    "positives": "count_if(target = 1)",
    "negatives": "count_if(target = 0)",
}


def build_scored_rows(
    df: DataFrame,
    score_columns: Sequence[str],
    id_columns: Sequence[str] = (),
    name_column: str = "score_name",
) -> DataFrame:
    """Unpivot score columns into a scored table, keeping labelled rows with a finite score."""
    score_exprs = {name: finite_or_null(name) for name in score_columns}
    unpivoted = melt(
        df.filter(IS_LABELLED),
        [*id_columns, "target"],
        score_exprs,
        name_column,
        "score",
    )
    return unpivoted.filter("score IS NOT NULL")


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = (), cutoff: float = DECISION_CUTOFF
) -> DataFrame:
    """Compute the confusion matrix, treating scores above ``cutoff`` as predicted defaults."""
    predicted_positive = predicts_default("score", cutoff)
    return scored.groupBy(*by).agg(
        expr(f"count_if(target = 0 AND NOT {predicted_positive}) AS tn"),
        expr(f"count_if(target = 0 AND {predicted_positive}) AS fp"),
        expr(f"count_if(target = 1 AND NOT {predicted_positive}) AS fn"),
        expr(f"count_if(target = 1 AND {predicted_positive}) AS tp"),
    )


def with_classification_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add sample size, accuracy, precision, recall and F1; the last three are 0 if undefined."""
    return confusion_counts.selectExpr(
        "*",
        "tn + fp + fn + tp AS sample_size",
        "try_divide(tp + tn, tn + fp + fn + tp) AS accuracy",
        f"{ratio_or_zero('tp', 'tp + fp')} AS precision",
        f"{ratio_or_zero('tp', 'tp + fn')} AS recall",
        f"{ratio_or_zero('2 * tp', '2 * tp + fp + fn')} AS f1",
    )


def evaluate_scores(
    scored: DataFrame, by: Sequence[str] = (), cutoff: float = DECISION_CUTOFF
) -> DataFrame:
    """Compute class counts, confusion matrix, classification metrics and exact ``auc`` per group.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting half; it is null if either class is absent. Pairs are counted without a self-join: each
    positive outranks the lower-scored negatives in its own score band and all those in lower bands.
    """
    # Put the band first: sorting is fastest when the leading key has high cardinality.
    band_keys = ["band", *by]
    predicted_positive = predicts_default("score", cutoff)
    sum_aggs = sums([*CLASS_COUNTS, "tp", "fp", "wins"])
    per_band = (
        aggregate_by_bucket(scored, by, "score", CLASS_COUNTS)
        .selectExpr(
            "*",
            f"IF({predicted_positive}, positives, 0) AS tp",
            f"IF({predicted_positive}, negatives, 0) AS fp",
            f"positives * (sum(negatives) {window_clause(band_keys, 'score')} - negatives / 2) AS wins",
        )
        .groupBy(*band_keys)
        .agg(*sum_aggs)
    )
    lower_band_negatives = f"sum(negatives) {window_clause(by, 'band')} - negatives"
    per_group = (
        per_band.withColumn(
            "wins", expr(f"wins + double(positives) * ({lower_band_negatives})")
        )
        .groupBy(*by)
        .agg(*sum_aggs)
        .fillna(0, [*CLASS_COUNTS, "tp", "fp"])
    )
    return with_classification_metrics(
        per_group.selectExpr(
            *by,
            *CLASS_COUNTS,
            "negatives - fp AS tn",
            "fp",
            "positives - tp AS fn",
            "tp",
            "try_divide(wins, double(positives) * negatives) AS auc",
        )
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts and the exact area under the ROC curve; see ``evaluate_scores``."""
    return evaluate_scores(scored, by).select(*by, *CLASS_COUNTS, "auc")


def auc_lift(
    metrics: DataFrame,
    by: Sequence[str],
    variant_column: str = "feature_set",
    base: str = "baseline",
    candidate: str = "enhanced",
) -> DataFrame:
    """Compare the AUCs of two variants evaluated on the same rows by ``evaluate_scores``.

    Returns ``<base>_auc``, ``<candidate>_auc``, their difference ``auc_gain``, that difference as a
    percentage of the base (``lift_pct``) and ``improved``.
    """
    return (
        metrics.groupBy(*by)
        .agg(
            expr("max(sample_size) AS sample_size"),
            expr("max(positives) AS positives"),
            *(
                expr(
                    f"max(auc) FILTER (WHERE {variant_column} = {literal(name)}) AS {name}_auc"
                )
                for name in (base, candidate)
            ),
        )
        .selectExpr("*", f"{candidate}_auc - {base}_auc AS auc_gain")
        .selectExpr(
            "*",
            f"{percent('auc_gain', f'{base}_auc')} AS lift_pct",
            "auc_gain > 0 AS improved",
        )
    )


def calibration(scored: DataFrame, base_rate: float, num_bands: int = 10) -> DataFrame:
    """Predicted against observed default rates, in equally wide bands of a class-balanced score.

    Balanced training multiplies the odds of default by a constant. Dividing it out again, using
    the ``default_share`` of the train rows, turns the score into a probability.
    """
    prior = double(base_rate)
    probability = f"score * {prior} / (score * {prior} + (1 - score) * (1 - {prior}))"
    return scored.groupBy(
        expr(f"least(1 + int({num_bands} * score), {num_bands}) AS score_band")
    ).agg(
        expr("count(*) AS sample_size"),
        expr("avg(score) AS mean_score"),
        expr(f"100 * avg({probability}) AS predicted_rate_pct"),
        expr("100 * avg(target) AS default_rate_pct"),
    )


def challenger_lift(
    df: DataFrame, incumbent: str, challengers: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each challenger's AUC lift over the incumbent, on rows that have both scores."""
    score_exprs = {name: finite_or_null(name) for name in challengers}
    id_exprs = [*by, "target", f"{finite_or_null(incumbent)} AS incumbent_score"]
    pairs = melt(
        df.filter(IS_LABELLED), id_exprs, score_exprs, "challenger", "challenger_score"
    )
    role_columns = {"incumbent": "incumbent_score", "challenger": "challenger_score"}
    group_keys = ["challenger", *by]
    complete_pairs = pairs.dropna(subset=list(role_columns.values()))
    scored = melt(
        complete_pairs, [*group_keys, "target"], role_columns, "role", "score"
    )
    return auc_lift(
        evaluate_scores(scored, [*group_keys, "role"]),
        group_keys,
        "role",
        "incumbent",
        "challenger",
    )
