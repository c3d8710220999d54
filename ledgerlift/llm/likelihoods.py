"""Text likelihoods under the two ``kneser_ney`` models, for models of any size.

Models that fit in task memory are broadcast, so texts are scored without a shuffle. Larger models
remain a DataFrame that is joined with the texts' bigrams. Both strategies use every term.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from ledgerlift.functions.literals import double, literal
from ledgerlift.llm.batches import map_texts, offsets_to_parent_indices, iter_slices
from ledgerlift.llm.bigram_counts import encode_bigram_keys, tokenize
from ledgerlift.operators.joins import lookup_join, skew_safe_join
from ledgerlift.operators.reshape import melt
from ledgerlift.runtime import materialize, scratch_scope

CLASSES = (0, 1)

# Each term takes 24 bytes in memory: its key and one value per class.
MAX_BROADCAST_TERMS = 2_000_000

# Lookup key for each kind of term. The last is the SQL equivalent of ``encode_bigram_keys``.
TERM_KEYS = {
    "words": "bigint(word)",
    "stems": "bigint(stem)",
    "context_backoffs": "bigint(context)",
    "bigrams": f"shiftleft(bigint(word), 32) | (context & {2**32 - 1}L)",
}

_BIGRAM_COLUMNS = ("context", "word", "stem")

# Sorted keys and their per-class values.
LookupTable = tuple[np.ndarray, np.ndarray]

# Takes a DataFrame with a ``text`` column and returns each row as a ``row`` struct plus a
# ``margin``: the mean log-likelihood of its words and end token under class 1 minus class 0.
MarginScorer = Callable[[DataFrame], DataFrame]


class ClassModels(NamedTuple):
    """In-memory terms of both models, each relative to its word's pooled probability ``S``."""

    backoff: np.ndarray
    words: LookupTable
    stems: LookupTable
    context_backoffs: LookupTable
    bigrams: LookupTable

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the mean ``log(P / S)`` over the words and end token, per text and class."""
        tokens = tokenize(texts)
        stem_terms = _lookup_terms(self.stems, tokens.stems, self.backoff)
        unigram_terms = _lookup_terms(self.words, tokens.words, stem_terms)
        backoffs = _lookup_terms(self.context_backoffs, tokens.words, 1.0)
        probs = unigram_terms[tokens.codes]
        previous = np.roll(tokens.codes, 1)
        indices = np.flatnonzero((backoffs < 1).any(axis=1)[previous])
        keys = encode_bigram_keys(
            tokens.words[previous[indices]], tokens.words[tokens.codes[indices]]
        )
        probs[indices] = (
            _lookup_terms(self.bigrams, keys, 0.0)
            + backoffs[previous[indices]] * probs[indices]
        )
        totals = np.add.reduceat(np.log(probs), tokens.offsets[:-1])
        return totals / np.diff(tokens.offsets)[:, None]


@dataclass(frozen=True)
class ClassTerms:
    """Model terms as a materialized ``table`` of ``kind``, ``key``, ``term_0`` and ``term_1``."""

    backoff: np.ndarray
    table: DataFrame

    def margins(self, max_broadcast: int = MAX_BROADCAST_TERMS) -> MarginScorer:
        """Count the terms and return a broadcast scorer, or a join-based one if over the limit."""
        if self.table.count() > max_broadcast:
            return self._by_join
        broadcast_models = self.table.sparkSession.sparkContext.broadcast(
            tuple(self.collected())
        )

        def compute_margins(texts: pa.Array) -> pa.Array:
            log_lik_0, log_lik_1 = (
                ClassModels(*broadcast_models.value).log_likelihoods(texts).T
            )
            return pa.array(log_lik_1 - log_lik_0)

        margin = map_texts(col("text"), compute_margins, "double").alias("margin")
        return lambda df: df.select(struct("*").alias("row"), margin)

    def collected(self) -> ClassModels:
        """Collect all terms to the driver. Use only when the table is known to be small."""
        terms = self.table.toArrow().sort_by("key")
        tables = {}
        for kind in TERM_KEYS:
            kind_terms = terms.filter(pc.equal(terms["kind"], kind))
            values = np.column_stack(
                [kind_terms[f"term_{k}"].to_numpy() for k in CLASSES]
            )
            tables[kind] = kind_terms["key"].to_numpy(), values
        return ClassModels(self.backoff, **tables)

    def _by_join(self, df: DataFrame) -> DataFrame:
        keyed = materialize(
            df.select(
                struct("*").alias("row"), monotonically_increasing_id().alias("row_id")
            )
        )
        texts = keyed.selectExpr("row_id", "coalesce(string(row.text), '') AS text")
        schema = "row_id bigint, context int, word int, stem int, uses bigint"
        # Decimal sums are order-independent, so identical texts get identical margins.
        default_ratio = double(np.log(self.backoff[1] / self.backoff[0]))
        total = f"double(sum(CAST(uses * coalesce(log_ratio, {default_ratio}) AS decimal(28, 14))))"
        with scratch_scope() as retain:
            counts = materialize(texts.mapInArrow(_count_bigrams_per_text, schema))
            log_ratios = self._log_ratios(
                materialize(counts.select(*_BIGRAM_COLUMNS).distinct())
            )
            scored = skew_safe_join(
                counts, materialize(log_ratios), _BIGRAM_COLUMNS, "left"
            )
            margins = retain(
                scored.groupBy("row_id").agg(expr(f"{total} / sum(uses) AS margin"))
            )
        return lookup_join(keyed, margins, ["row_id"], "inner").select("row", "margin")

    def _log_ratios(self, bigrams: DataFrame) -> DataFrame:
        """Return ``log(P_1 / P_0)`` for each bigram that matches at least one term."""

        def prob_sql(k: int) -> str:
            word, stem, context, bigram = (
                f"max(term_{k}) FILTER (WHERE kind = {literal(kind)})"
                for kind in TERM_KEYS
            )
            unigram = f"coalesce({word}, {stem}, {double(self.backoff[k])})"
            return f"(coalesce({bigram}, 0) + coalesce({context}, 1) * {unigram})"

        lookup_keys = melt(bigrams, _BIGRAM_COLUMNS, TERM_KEYS, "kind", "key")
        matched = skew_safe_join(lookup_keys, self.table, ["kind", "key"], "inner")
        return matched.groupBy(*_BIGRAM_COLUMNS).agg(
            expr(f"ln({prob_sql(1)} / {prob_sql(0)}) AS log_ratio")
        )


def _count_bigrams_per_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each bigram in each text."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            tokens = tokenize(batch["text"][row_slice])
            words = tokens.words[tokens.codes]
            columns = {
                "row_id": batch["row_id"][row_slice].take(
                    offsets_to_parent_indices(tokens.offsets)
                ),
                "context": np.roll(words, 1),
                "word": words,
                "stem": tokens.stems[tokens.codes],
            }
            groups = pa.table(columns).group_by(list(columns), use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "uses"}).to_batches()


def _lookup_terms(
    table: LookupTable, keys: np.ndarray, default: float | np.ndarray
) -> np.ndarray:
    sorted_keys, values = table
    result = np.full((len(keys), 2), default)
    if len(sorted_keys):
        indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
        is_match = sorted_keys[indices] == keys
        result[is_match] = values[indices[is_match]]
    return result
