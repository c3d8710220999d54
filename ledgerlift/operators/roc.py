"""ROC curves, AUC confidence intervals and approximate AUC for scored tables."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import literal
from ledgerlift.functions.numeric import finite_or_null, ratio_or_zero
from ledgerlift.functions.records import IS_LABELLED
from ledgerlift.operators.joins import skew_safe_join
from ledgerlift.operators.metrics import CLASS_COUNTS
from ledgerlift.operators.reshape import to_agg_columns, melt, sums
from ledgerlift.operators.running_totals import (
    bucket_splits,
    window_clause,
    running_totals,
)
from ledgerlift.runtime import materialize

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96

# Placement values from running totals: the fraction of negatives (repaid loans) ranked below this
# score, and the fraction of positives (defaults) ranked above it. Ties count as one half.
_PLACEMENT_EXPRS = (
    "try_divide(running_negatives - negatives / 2, total_negatives) AS beats",
    "1 - try_divide(running_positives - positives / 2, total_positives) AS beaten_by",
)


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one ROC point per distinct score, numbered from the highest cutoff.

    Rows scoring at or above the cutoff are predicted positive (declined).
    """
    totals = running_totals(
        scored, by, "score", {**CLASS_COUNTS, "points": "1"}, descending=True
    )
    return totals.selectExpr(
        *by,
        "running_points AS point_no",
        "score AS cutoff",
        "running_positives AS tp",
        "running_negatives AS fp",
        f"{ratio_or_zero('running_positives', 'total_positives')} AS recall",
        f"{ratio_or_zero('running_negatives', 'total_negatives')} AS false_positive_rate",
        "running_positives / (running_positives + running_negatives) AS precision",
    )


def auc_with_error(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact AUC, its stratified bootstrap standard error and a 95% confidence interval.

    The AUC is a two-sample U-statistic, so its limiting bootstrap variance has a closed form
    (Hoeffding, 1948) and no resampling is needed. With m defaults and n repaid loans::

        variance = (v_pair + (n - 1) * v_default + (m - 1) * v_repaid) / (m * n)

    ``v_pair`` is the variance of one pairwise comparison (1, 1/2 or 0). ``v_default`` and
    ``v_repaid`` are the variances of each class's placement values, where a row's placement value
    is its mean comparison result against all rows of the other class.
    """
    placements = running_totals(scored, by, "score", CLASS_COUNTS).selectExpr(
        *by,
        *CLASS_COUNTS,
        "try_divide(positives, total_positives) AS p",
        "try_divide(negatives, total_negatives) AS q",
        *_PLACEMENT_EXPRS,
    )
    moments = placements.groupBy(*by).agg(
        expr("sum(positives) AS positives"),
        expr("sum(negatives) AS negatives"),
        expr("try_divide(sum(positives * beats), sum(positives)) AS auc"),
        expr("sum(p * q) AS tied"),
        expr("sum(p * beats * beats) AS default_square"),
        expr("sum(q * beaten_by * beaten_by) AS repaid_square"),
    )
    variance = """try_divide(auc - tied / 4 - auc * auc
                             + (negatives - 1) * (default_square - auc * auc)
                             + (positives - 1) * (repaid_square - auc * auc),
                             double(positives) * negatives)"""
    return (
        moments.withColumn("variance", expr(variance))
        .selectExpr(
            *by,
            *CLASS_COUNTS,
            "auc",
            "sqrt(IF(variance < 0, 0, variance)) AS std_error",
        )
        .selectExpr("*", *_confidence_interval_exprs("auc"))
    )


def paired_auc_gain(df: DataFrame, baseline: str, challenger: str) -> DataFrame:
    """Return one row with the AUC gain of ``challenger`` over ``baseline`` and its 95% interval.

    Both score columns must be finite. They rank the same labelled rows, so their errors largely
    cancel. The DeLong test (DeLong et al., 1988) accounts for this using only each row's placement
    value under each score: its mean comparison result against all rows of the other class.
    ``significant`` is true if the confidence interval excludes 0, and null if either class has
    fewer than two rows.
    """
    pairs = materialize(
        df.groupBy("target", baseline, challenger).agg(expr("count(*) AS rows"))
    )
    scored = melt(
        pairs,
        ["target", "rows"],
        {baseline: baseline, challenger: challenger},
        "role",
        "score",
    )
    count_exprs = {
        "positives": "sum(rows * target)",
        "negatives": "sum(rows * (1 - target))",
    }
    totals = running_totals(scored, ["role"], "score", count_exprs)
    placements = materialize(totals.selectExpr("role", "score", *_PLACEMENT_EXPRS))
    for name in (baseline, challenger):
        lookup = placements.filter(f"role = {literal(name)}").selectExpr(
            f"score AS {name}", f"array(beaten_by, beats) AS {name}_placement"
        )
        pairs = skew_safe_join(pairs, lookup, [name], "left")

    gain = f"({challenger}_placement[target] - {baseline}_placement[target])"
    per_class = pairs.groupBy("target").agg(
        expr("sum(rows) AS rows"),
        *(
            expr(f"sum(rows * {n}_placement[target]) / sum(rows) AS {n}")
            for n in (baseline, challenger)
        ),
        expr(f"sum(rows * {gain} * {gain}) / sum(rows) AS gain_square"),
    )
    variance = f"try_divide(greatest(gain_square - pow({challenger} - {baseline}, 2), 0), rows - 1)"
    return (
        per_class.selectExpr(
            *(f"coalesce({count}, 0) AS {name}" for name, count in count_exprs.items()),
            *(
                f"max({name}) FILTER (WHERE target = 1) AS {name}_auc"
                for name in (baseline, challenger)
            ),
            f"max({challenger} - {baseline}) FILTER (WHERE target = 1) AS auc_gain",
            f"IF(count_if(rows > 1) = 2, sqrt(sum({variance})), NULL) AS std_error",
        )
        .selectExpr("*", *_confidence_interval_exprs("auc_gain"))
        .selectExpr("*", "ci_low > 0 OR ci_high < 0 AS significant")
    )


def _confidence_interval_exprs(estimate: str) -> tuple[str, str]:
    margin = f"{Z_95}D * std_error"
    return f"{estimate} - {margin} AS ci_low", f"{estimate} + {margin} AS ci_high"


def approximate_auc(
    df: DataFrame, score_columns: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Estimate each score column's AUC within ``max_error``, shuffling only small histograms.

    Bin edges are quantiles of the defaults' scores, and each edge value gets its own bin, so
    frequent ties are counted exactly. Only pairs within the same intermediate bin can be
    miscounted, each by one half, and no such bin holds more than ``2 * max_error`` of the defaults.
    """
    # Adding 0 normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as distinct.
    labelled_df = df.filter(IS_LABELLED).selectExpr(
        "target", *(f"{finite_or_null(n)} + 0 AS {n}" for n in score_columns)
    )
    num_intervals = math.ceil(1 / (1.5 * max_error))
    quantiles = labelled_df.filter("target = 1").approxQuantile(
        list(score_columns),
        [i / num_intervals for i in range(num_intervals + 1)],
        max_error / 8,
    )
    bin_columns = {name: f"{name}_bin" for name in score_columns}
    binned = Bucketizer(
        splitsArray=[
            bucket_splits([*edges, *(math.nextafter(edge, math.inf) for edge in edges)])
            for edges in quantiles
        ],
        inputCols=list(bin_columns),
        outputCols=list(bin_columns.values()),
    ).transform(labelled_df)
    negatives_below = (
        f"sum(negatives) {window_clause(['score_name'], 'bin')} - negatives / 2"
    )
    return (
        melt(binned, ["target"], bin_columns, "score_name", "bin")
        .filter("bin IS NOT NULL")
        .groupBy("score_name", "bin")
        .agg(*to_agg_columns(CLASS_COUNTS))
        .selectExpr("*", f"positives * ({negatives_below}) AS wins")
        .groupBy("score_name")
        .agg(*sums([*CLASS_COUNTS, "wins"]))
        .selectExpr(
            "score_name",
            *CLASS_COUNTS,
            "try_divide(wins, double(positives) * negatives) AS auc",
        )
    )
