"""Why a model scores as it does: for each application, and over a whole test set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerlift.functions.literals import array, double, literal
from ledgerlift.functions.records import seeded_row_hash
from ledgerlift.models.base import Classifier
from ledgerlift.models.trees import TreeEnsemble
from ledgerlift.operators.metrics import roc_auc
from ledgerlift.operators.ordering import with_row_numbers
from ledgerlift.operators.splitting import CUSTOMER_ID
from ledgerlift.runtime import scratch_scope, shuffle_partitions
from ledgerlift.schema import SEED
from ledgerlift.sources.tables import create_literal_table

_LOSS_SCHEMA = """feature string, test_rows bigint, test_defaults bigint, auc double,
                   shuffled_aucs array<double>, importance double"""


def compute_reason_codes(
    rows: DataFrame, model: TreeEnsemble, keep: Sequence[str]
) -> DataFrame:
    """One row per input row and feature, with the feature's ``contribution`` to the ``score``.

    The contributions and the ``base_score`` add up to the score. ``reason_rank`` 1 is the feature
    that raised it most. Each row is ranked within itself, so nothing is shuffled.
    """
    reasons = array(
        f"struct(0 - credits[{slot}] AS place, {literal(name)} AS feature, "
        f"double({name}) AS feature_value, credits[{slot}] AS contribution)"
        for slot, name in enumerate(model.features)
    )
    return (
        rows.withColumns({"score": model.score(), "credits": model.contributions()})
        .selectExpr(
            *keep, "score", f"posexplode(sort_array({reasons})) AS (before, reason)"
        )
        .selectExpr(
            *keep,
            "reason.* EXCEPT (place)",
            "before + 1 AS reason_rank",
            f"{double(model.base_score)} AS base_score",
            "score",
        )
    )


@scratch_scope()
def permutation_importance(
    rows: DataFrame,
    model: Classifier,
    shuffles: int = 5,
    row_id: Sequence[str] = CUSTOMER_ID,
    seed: int = SEED,
) -> DataFrame:
    """Per feature, the AUC that the model loses on labelled ``rows`` when it is shuffled.

    The AUCs and the ``importance``, their mean loss, are null if the rows lack a class.
    """
    scored = permute_features(rows, model.features, shuffles, row_id, seed)
    measured = roc_auc(
        scored.withColumn("score", model.score()), ["slot", "shuffle"]
    ).collect()
    aucs = {(row.slot, row.shuffle): row.auc for row in measured}
    sizes = max(
        ((r.positives + r.negatives, r.positives) for r in measured), default=(0, 0)
    )
    auc, losses = aucs.get((0, 0)), []
    for slot, name in enumerate(model.features):
        after = [aucs.get((slot, shuffle + 1)) for shuffle in range(shuffles)]
        if auc is None:
            losses.append((name, *sizes, None, None, None))
        else:
            losses.append(
                (name, *sizes, auc, after, sum(auc - a for a in after) / shuffles)
            )
    return create_literal_table(rows.sparkSession, losses, _LOSS_SCHEMA)


def permute_features(
    rows: DataFrame,
    features: Sequence[str],
    shuffles: int,
    row_id: Sequence[str],
    seed: int,
) -> DataFrame:
    """The rows as they are (``shuffle`` 0), and per shuffle with each feature (``slot``) permuted.

    The rows are numbered in one random order per shuffle. Those with the same number meet, and the
    one from order 0 borrows the others' values; so one sort serves all features and shuffles.
    """
    drawn = rows.selectExpr(
        *row_id,
        "target",
        f"{array(f'double({name})' for name in features)} AS values",
        f"explode(sequence(0, {shuffles})) AS shuffle",
    ).withColumn(
        "draw", expr(seeded_row_hash(["shuffle", *row_id], seed, "permutation"))
    )
    numbered, count = with_row_numbers(drawn, ["shuffle", "draw", *row_id], "number")
    borrowed = (
        f"met[IF(slot = {slot}, shuffle, 0)].values[{slot}] AS {name}"
        for slot, name in enumerate(features)
    )
    return (
        numbered.withColumn("place", col("number") % max(count // (shuffles + 1), 1))
        .repartition(shuffle_partitions(rows.sparkSession), "place")
        .groupBy("place")
        .agg(expr("sort_array(collect_list(struct(shuffle, target, values))) AS met"))
        .selectExpr("met", f"explode(sequence(0, {shuffles})) AS shuffle")
        .selectExpr(
            "*",
            f"explode(sequence(0, IF(shuffle = 0, 0, {len(features) - 1}))) AS slot",
        )
        .selectExpr("slot", "shuffle", "met[0].target AS target", *borrowed)
    )
