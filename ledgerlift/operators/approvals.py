"""Swap-set analysis of how a better score affects lending decisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerlift.functions.literals import array, double, literal
from ledgerlift.operators.order_statistics import RankedColumns
from ledgerlift.operators.reshape import to_agg_columns


def compute_swap_sets(
    scores_df: DataFrame,
    base_col: str,
    challenger_col: str,
    approval_pcts: Sequence[int] = (50, 60, 70, 80, 90),
) -> DataFrame:
    """Compare two scores' approved defaults and swap sets at each approval rate.

    ``scores_df`` must be materialized and contain a unique ``sk_id_curr``, ``target``,
    ``amt_credit`` and both score columns. The lowest scores are approved, with ties broken by the
    lower ID. Approval is a threshold predicate on score and ID, which avoids sorting the rows.
    """
    row_count = scores_df.count()
    quotas = {pct: row_count * pct // 100 for pct in approval_pcts}
    predicates = _bottom_k_predicates(
        scores_df,
        [
            (score, k)
            for score in (base_col, challenger_col)
            for k in quotas.values()
            if k
        ],
    )
    decisions = array(
        f"struct({pct} AS approval_pct, {predicates.get((base_col, k), 'false')} AS by_base, "
        f"{predicates.get((challenger_col, k), 'false')} AS by_other)"
        for pct, k in quotas.items()
    )
    default_filters = {
        base_col: "by_base AND target = 1",
        challenger_col: "by_other AND target = 1",
    }
    aggregates = {
        "test_rows": "count(*)",
        "approved": "count_if(by_base)",
        **{
            f"{name}_defaults": f"count_if({condition})"
            for name, condition in default_filters.items()
        },
        **{
            f"{name}_defaulted_credit": f"coalesce(sum(amt_credit) FILTER (WHERE {condition}), 0)"
            for name, condition in default_filters.items()
        },
        "swapped": "count_if(by_other AND NOT by_base)",
        "swap_in_defaults": f"count_if({default_filters[challenger_col]} AND NOT by_base)",
        "swap_out_defaults": f"count_if({default_filters[base_col]} AND NOT by_other)",
    }
    decisions_df = scores_df.selectExpr("target", "amt_credit", f"inline({decisions})")
    return decisions_df.groupBy("approval_pct").agg(*to_agg_columns(aggregates))


def _bottom_k_predicates(
    scores_df: DataFrame, score_ranks: Sequence[tuple[str, int]]
) -> dict[tuple[str, int], str]:
    """Build a SQL predicate per (score column, k) that matches exactly the k lowest-scoring rows."""
    if not score_ranks:
        return {}
    cutoffs = RankedColumns(
        scores_df, {score: score for score, _ in score_ranks}
    ).values_at(score_ranks)
    below_cutoff = {
        key: f"{key[0]} < {double(cutoff)}" for key, cutoff in cutoffs.items()
    }
    at_cutoff = {key: f"{key[0]} = {double(cutoff)}" for key, cutoff in cutoffs.items()}
    counts_below = scores_df.selectExpr(
        *(f"count_if({condition})" for condition in below_cutoff.values())
    ).first()
    tied_ids = RankedColumns(
        scores_df,
        {key: f"IF({is_tied}, sk_id_curr, NULL)" for key, is_tied in at_cutoff.items()},
    )
    cutoff_ids = tied_ids.values_at(
        (key, key[1] - num_below) for key, num_below in zip(below_cutoff, counts_below)
    )
    return {
        key: f"({below_cutoff[key]} OR {at_cutoff[key]} AND sk_id_curr <= {literal(cutoff_id)})"
        for (key, _), cutoff_id in cutoff_ids.items()
    }
