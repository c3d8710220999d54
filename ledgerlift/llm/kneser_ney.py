"""Two class-conditional Kneser-Ney bigram models with shared backoff counts.

With discount ``D``, bigram counts ``c`` and continuation counts ``N``, class ``k`` has::

    P_k(w | u) = max(c_k(u, w) - D, 0) / c_k(u) + backoff_k(u) * Q_k(w)
    Q_k(w)     ~ max(N_k(w) - D, 0) / N_k + D / (N_0 + N_1)     if w has per-class counts
    Q_k(w)     = backoff_k * S(w)                               otherwise
    S(w)       = (N_0(w) + N_1(w)) / (N_0 + N_1)

A word keeps per-class counts only if it is significantly associated with class 1, and a bigram only
if it deviates significantly from what its words predict. All other n-grams, including all rare
ones, back off to the pooled distribution ``S``, so sampling noise in the two long tails does not
affect the comparison. Words that are too rare individually may still be counted jointly by stem.

Probabilities are stored relative to ``S(w)``, a factor common to both classes. Scoring therefore
needs only the retained n-grams, regardless of vocabulary size.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import double
from ledgerlift.llm.bigram_counts import count_bigrams
from ledgerlift.llm.likelihoods import CLASSES, TERM_KEYS, ClassTerms
from ledgerlift.operators.joins import lookup_join, skew_safe_join
from ledgerlift.operators.reshape import to_agg_columns, sums, union_tagged
from ledgerlift.runtime import run_concurrently, materialize, scratch_scope

_CONTINUATIONS = ("continuations_0", "continuations_1")


@dataclass(frozen=True)
class Smoothing:
    """The discount and the significance thresholds for an n-gram to keep per-class counts.

    Its class distribution must differ from the expected one by a G statistic of at least
    ``min_evidence`` and an odds ratio of at least ``min_odds_ratio``. A bigram must also occur in
    ``min_settings`` distinct surrounding contexts. Every qualifying n-gram is retained.
    """

    discount: float = 0.75
    min_evidence: float = 16.0
    min_odds_ratio: float = 16.0
    min_settings: int = 8


def fit_class_terms(
    labeled_texts: DataFrame, smoothing: Smoothing = Smoothing()
) -> ClassTerms:
    """Fit both models on all ``text`` and ``label`` rows; they are equal if a class is missing."""
    with scratch_scope() as retain:
        counts = materialize(count_bigrams(labeled_texts, smoothing.min_settings))
        words = counts.filter("context IS NULL").drop("context")
        totals = np.array(
            [max(n or 0, 1) for n in words.agg(*sums(_CONTINUATIONS)).first()]
        )
        odds = double(totals[1] / totals[0])
        favors_class_1 = f"continuations_1 > {odds} * continuations_0"
        evidence = f"IF({favors_class_1}, {_g_statistic('continuations', odds, smoothing)}, NULL)"
        words = words.withColumn("evidence", expr(evidence))
        stems = (
            words.filter("evidence IS NULL").groupBy("stem").agg(*sums(_CONTINUATIONS))
        )
        scored_by_kind = {
            "words": words,
            "stems": stems.withColumn("evidence", expr(evidence)),
        }
        unigrams, bigrams = run_concurrently(
            labeled_texts.sparkSession,
            lambda: _filter_significant(
                _union_by_kind(scored_by_kind, "evidence", *_CONTINUATIONS)
            ),
            lambda: _filter_significant(_score_bigrams(counts, words, odds, smoothing)),
        )
        backoff, unigram_terms = _compute_unigram_terms(
            unigrams, totals, smoothing.discount
        )
        bigram_terms = _compute_bigram_terms(bigrams, totals, smoothing.discount)
        return ClassTerms(backoff, retain(unigram_terms.unionByName(bigram_terms)))


def _compute_unigram_terms(
    unigrams: DataFrame, totals: np.ndarray, discount: float
) -> tuple[np.ndarray, DataFrame]:
    """Return the ``Q / S`` ratio common to all pooled words, and one per retained word and stem."""
    floor = discount / totals.sum()
    probs = [
        f"(greatest({name} - {double(discount)}, 0) / {double(total)} + {double(floor)})"
        for name, total in zip(_CONTINUATIONS, totals)
    ]
    summed = unigrams.selectExpr(
        *(f"coalesce(sum({x}), 0)" for x in (*_CONTINUATIONS, *probs))
    )
    retained_counts, retained_mass = np.reshape(summed.first(), (2, 2))
    pooled_counts = np.maximum(totals - retained_counts, 1)
    pooled_mass = np.maximum(pooled_counts - discount, 0) / totals + floor
    total_mass = retained_mass + pooled_mass
    terms = (
        f"{probs[k]} / {double(total_mass[k])} / {_pooled_probability(totals)} AS term_{k}"
        for k in CLASSES
    )
    backoff = pooled_mass / total_mass / (pooled_counts.sum() / totals.sum())
    return backoff, unigrams.selectExpr("kind", "key", *terms)


def _compute_bigram_terms(
    bigrams: DataFrame, totals: np.ndarray, discount: float
) -> DataFrame:
    """Return the retained bigrams' terms relative to ``S``, and their contexts' backoff weights."""
    discounted = [f"greatest(count_{k} - {double(discount)}, 0)" for k in CLASSES]
    context_totals = [
        f"greatest(max(context_count_{k}), sum(count_{k}), 1)" for k in CLASSES
    ]
    contexts = bigrams.groupBy("context").agg(
        *to_agg_columns({f"uses_{k}": context_totals[k] for k in CLASSES}),
        *to_agg_columns(
            {
                f"term_{k}": f"1 - sum({discounted[k]}) / {context_totals[k]}"
                for k in CLASSES
            }
        ),
    )
    bigram_terms = lookup_join(bigrams, contexts, ["context"], "inner").withColumns(
        {
            f"term_{k}": expr(
                f"{discounted[k]} / uses_{k} / {_pooled_probability(totals)}"
            )
            for k in CLASSES
        }
    )
    return _union_by_kind(
        {"context_backoffs": contexts, "bigrams": bigram_terms}, "term_0", "term_1"
    )


def _pooled_probability(totals: np.ndarray) -> str:
    return f"((continuations_0 + continuations_1) / {double(totals.sum())})"


def _g_statistic(column_prefix: str, odds: str, smoothing: Smoothing) -> str:
    """Build SQL for the G statistic of per-class counts against the expected ``odds``.

    The expression is null if the statistic or the odds ratio is below its threshold.
    """
    count_0 = f"{column_prefix}_0"
    count_1 = f"{column_prefix}_1"
    share_0, share_1 = (f"({n} / ({count_0} + {count_1}))" for n in (count_0, count_1))
    terms = (
        f"coalesce({share_0} * ln({share_0} * (1 + {odds})), 0)",
        f"coalesce({share_1} * ln({share_1} * (1 + 1 / {odds})), 0)",
    )
    statistic = f"2 * ({count_0} + {count_1}) * ({' + '.join(terms)})"
    min_log_ratio = double(math.log(smoothing.min_odds_ratio))
    meets_odds_ratio = f"coalesce(abs(ln({count_1}) - ln({count_0}) - ln({odds})) >= {min_log_ratio}, true)"
    return f"IF({meets_odds_ratio} AND {statistic} >= {double(smoothing.min_evidence)}, {statistic}, NULL)"


def _score_bigrams(
    counts: DataFrame, words: DataFrame, odds: str, smoothing: Smoothing
) -> DataFrame:
    """Test each bigram's class distribution against the one its two words predict independently."""
    word_odds_ratio = f"(continuations_1 / {odds} + 1) / (continuations_0 + 1)"
    word_stats = words.selectExpr(
        "word",
        *_CONTINUATIONS,
        f"IF(evidence IS NULL, 1, {word_odds_ratio}) AS leaning",
    )
    context_stats = words.selectExpr(
        "word AS context", "count_0 AS context_count_0", "count_1 AS context_count_1"
    )
    is_frequent = f"count_0 + count_1 >= {smoothing.min_settings}"
    bigrams = counts.filter("context IS NOT NULL").drop(*_CONTINUATIONS)
    bigrams = materialize(
        skew_safe_join(bigrams, word_stats.filter(is_frequent), ["word"], "inner")
    )
    bigrams = skew_safe_join(
        bigrams, context_stats.filter(is_frequent), ["context"], "inner"
    )
    expected_odds = f"(leaning * (context_count_1 + {odds}) / (context_count_0 + 1))"
    # Duplicates inflate raw counts and ``settings`` counts saturate, so both must be significant.
    g_count, g_settings = (
        _g_statistic(name, expected_odds, smoothing) for name in ("count", "settings")
    )
    return bigrams.withColumn("evidence", expr(f"nvl2({g_count}, {g_settings}, NULL)"))


def _filter_significant(scored: DataFrame) -> DataFrame:
    return materialize(scored.filter("evidence IS NOT NULL"))


def _union_by_kind(dfs_by_kind: dict[str, DataFrame], *columns: str) -> DataFrame:
    """Union the DataFrames into one table with ``kind``, ``key`` and the given ``columns``."""
    keyed = {
        k: df.selectExpr(f"{TERM_KEYS[k]} AS key", *columns)
        for k, df in dfs_by_kind.items()
    }
    return union_tagged(keyed, "kind")
