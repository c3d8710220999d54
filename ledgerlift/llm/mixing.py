"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks of equal word count. The schedule maps the van der Corput sequence through the
sources' cumulative weights, so any contiguous range of it approximates the target proportions.
The n-th slot assigned to a source is then joined with that source's n-th block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    expr,
    isnull,
    struct,
)

from ledgerlift.functions.literals import array, literal
from ledgerlift.llm.batches import sizes_to_offsets
from ledgerlift.llm.corpus import WORD
from ledgerlift.operators.joins import lookup_join, skew_safe_join
from ledgerlift.operators.ordering import with_preceding_total, with_row_numbers
from ledgerlift.runtime import materialize
from ledgerlift.schema import SEED

# The mix plan has one row per source. Up to this limit, it is built on the driver and broadcast.
MAX_COLLECTED_SOURCES = 200_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class Mix:
    """The read schedule and per-document usage of a source mix.

    ``schedule`` has one row per document span within a block: ``step`` and ``offset`` (the sort
    keys; steps are not contiguous), ``source``, ``doc_id``, ``epoch``, and ``start`` and ``length``
    in words. ``usage`` has one row per input row: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken``, the number of words sampled including repeats.
    """

    schedule: DataFrame
    usage: DataFrame


@dataclass(frozen=True)
class _RepeatingWeights:
    pattern: tuple[float, ...]

    def __call__(self, sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle(self.pattern)))


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = SEED,
) -> Mix:
    """Sample ``volume`` times the corpus word count from its sources in proportion to ``weights``.

    ``weights`` is a mapping, where missing sources default to 0, or a callable that builds one
    from the source names in code point order. Each source contributes its target from
    ``compute_source_targets``, rounded to a whole word; only its last block and the last document
    in that block are truncated.

    A null source is treated as a distinct source and sorts last. Null and empty texts have size 0
    and are never sampled, and long texts span multiple blocks. Rows with null or duplicate ids are
    treated as separate documents. Other columns are ignored, and empty input yields an empty mix.
    Above ``MAX_COLLECTED_SOURCES``, the same plan is computed in Spark, and source names are only
    collected for callables other than ``repeating_weights``, since those need the full list.
    """
    doc_sizes = materialize(
        documents.selectExpr(
            "doc_id",
            "string(source) AS source",
            f"bigint(regexp_count(coalesce(text, ''), {WORD})) AS size",
            "monotonically_increasing_id() AS row",
        )
    )
    source_totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    num_sources = source_totals.count()
    if num_sources <= MAX_COLLECTED_SOURCES:
        source_sizes = dict(source_totals.orderBy(asc_nulls_last("source")).collect())
        source_weights = weights(list(source_sizes)) if callable(weights) else weights
        targets = compute_source_targets(
            source_sizes, source_weights, volume, max_epochs
        )
        plan_table = _build_plan(source_sizes, targets, block_words)
        plan = documents.sparkSession.createDataFrame(plan_table)
        num_blocks = sum(plan_table["blocks"].to_pylist())
        docs_with_plan = doc_sizes.join(broadcast(plan), expr("source <=> name"))
    else:
        plan = _materialize_plan(
            _add_source_weights(source_totals, weights), volume, max_epochs, block_words
        )
        (num_blocks,) = plan.agg(F.sum("blocks")).first()
        docs_with_plan = _join_by_source(doc_sizes, plan, "inner")

    slots = _schedule_blocks(plan, num_blocks, num_sources)
    schedule = _build_block_spans(docs_with_plan, block_words, seed).join(
        slots, ["source_no", "block"]
    )
    sampled_words = schedule.groupBy("row").agg(F.sum("length").alias("taken"))
    return Mix(
        schedule.select(
            "step", "offset", "source", "doc_id", "epoch", "start", "length"
        ),
        docs_with_plan.join(sampled_words, "row", "left").selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        ),
    )


def repeat_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each row as many times as the mix samples it, keeping all columns and full texts.

    The one truncated document per source counts if at least half of it is sampled. Rows with the
    same id each use their average repeat count, and rows with a null id are dropped.
    """
    repeat_count = expr("int(round(try_divide(sum(taken), sum(size)))) AS times")
    counts_df = materialize(
        mix.usage.groupBy("doc_id").agg(repeat_count).filter("times > 0")
    )
    keyed_df = documents.select("doc_id", struct("*").alias("row"))
    joined_df = lookup_join(keyed_df, counts_df, ["doc_id"], "inner")
    return joined_df.select("row", expr("explode(sequence(1, times))")).select("row.*")


def repeating_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles through ``pattern`` over the sources in order."""
    return _RepeatingWeights(pattern)


def compute_source_targets(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    volume: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``volume`` times the total word count across sources by weight.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed
    among the other sources by weight.
    """
    if volume < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the volume and the weights of a mix cannot be negative")
    active_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source)
    }
    remaining_words = Fraction(volume) * sum(source_sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(source_sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: source_sizes[source] / active_weights[source]
    ):
        share = remaining_words * active_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_epochs * source_sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def _join_by_source(rows: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join on ``source`` = ``name``, wrapping the join key in an array to make it null-safe."""
    join_inputs = rows.withColumn("key", F.array("source")), lookup_df.withColumn(
        "key", F.array("name")
    )
    return skew_safe_join(*join_inputs, ["key"], how).drop("key")


def _add_source_weights(source_totals: DataFrame, weights: Weights) -> DataFrame:
    """Add ``source_no`` and ``weight``, an exact fraction encoded as a string, to each source."""
    flagged_df = source_totals.withColumn("unnamed", isnull("source"))
    numbered_df, _ = with_row_numbers(flagged_df, ["unnamed", "source"], "source_no")
    if isinstance(weights, _RepeatingWeights):
        pattern = [literal(str(Fraction(weight))) for weight in weights.pattern or [0]]
        return numbered_df.selectExpr(
            "*", f"{array(pattern)}[source_no % {len(pattern)}] AS weight"
        )
    if callable(weights):
        weights = weights(
            numbered_df.sort("source_no").select("source").toArrow()[0].to_pylist()
        )
    weight_strings = pa.array(
        [str(Fraction(weight)) for weight in weights.values()], pa.string()
    )
    weight_table = pa.table(
        {"name": pa.array(list(weights), pa.string()), "weight": weight_strings}
    )
    joined_df = _join_by_source(
        numbered_df, source_totals.sparkSession.createDataFrame(weight_table), "left"
    )
    return materialize(joined_df.drop("name").fillna("0", ["weight"]))


def _words_per_weight(
    weighted_df: DataFrame, volume: float, max_epochs: int
) -> Fraction:
    """Compute the words allocated per unit of weight, matching ``compute_source_targets``.

    Uses water-filling: the rate is raised until no additional source reaches its cap.
    """
    total_words, has_negative_weight = weighted_df.selectExpr(
        "sum(source_size)", "any(weight LIKE '-%')"
    ).first()
    if volume < 0 or has_negative_weight:
        raise ValueError("the volume and the weights of a mix cannot be negative")
    groups_rdd = materialize(weighted_df.groupBy("source_size", "weight").count()).rdd
    rate = Fraction(0)

    def split_by_cap(row: tuple[int, str, int]) -> tuple[int, Fraction]:
        cap = max_epochs * row[0]
        weight = Fraction(row[1])
        count = row[2]
        return (
            (count * cap, Fraction(0)) if cap <= rate * weight else (0, count * weight)
        )

    while True:
        capped_words, uncapped_weight = groups_rdd.map(split_by_cap).reduce(
            lambda a, b: (a[0] + b[0], a[1] + b[1])
        )
        if (
            not uncapped_weight
            or (
                next_rate := (Fraction(volume) * total_words - capped_words)
                / uncapped_weight
            )
            == rate
        ):
            return rate
        rate = next_rate


def _materialize_plan(
    weighted_df: DataFrame, volume: float, max_epochs: int, block_words: int
) -> DataFrame:
    """Compute the same rows as ``_build_plan`` in Spark, for any number of sources."""
    rate = _words_per_weight(weighted_df, volume, max_epochs)

    def compute_shares(sizes: pa.Array, weights: pa.Array) -> pa.Array:
        pairs = zip(sizes.to_pylist(), weights.to_pylist())
        targets = [
            min(rate * Fraction(weight), max_epochs * size) for size, weight in pairs
        ]
        columns = np.array(targets, np.float64), np.array(
            list(map(round, targets)), np.int64
        )
        return pa.StructArray.from_arrays(columns, ["target", "quota"])

    share_col = arrow_udf(compute_shares, "struct<target: double, quota: bigint>")(
        "source_size", "weight"
    )
    plan = materialize(
        weighted_df.withColumn("share", share_col)
        .selectExpr("source AS name", "source_no", "source_size", "share.*")
        .withColumn(
            "epochs", expr("int(IF(quota = 0, 0, (quota - 1) DIV source_size + 1))")
        )
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}"))
    )
    plan = with_preceding_total(
        plan, ["source_no"], "source_size * epochs", "words_before"
    )
    return materialize(
        with_preceding_total(plan, ["source_no"], "blocks", "blocks_before")
    )


def _build_plan(
    source_sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    block_words: int,
) -> pa.Table:
    sizes = np.array(list(source_sizes.values()), np.int64)
    quotas = np.array([round(target) for target in targets.values()], np.int64)
    epochs = -(-quotas // np.maximum(sizes, 1))
    blocks = -(-quotas // block_words)
    return pa.table(
        {
            "name": pa.array(list(source_sizes), pa.string()),
            "source_no": np.arange(len(sizes), dtype=np.int32),
            "source_size": sizes,
            "target": np.array(list(targets.values()), np.float64),
            "quota": quotas,
            "epochs": epochs.astype(np.int32),
            "blocks": blocks,
            "words_before": sizes_to_offsets(sizes * epochs)[:-1],
            "blocks_before": sizes_to_offsets(blocks)[:-1],
        }
    )


def _schedule_blocks(plan: DataFrame, blocks: int, num_sources: int) -> DataFrame:
    """Assign each ``step`` a ``source_no``, and its rank within that source as ``block``.

    Reversing the bits of a step gives its van der Corput point. One period visits every point
    once, so each source gets exactly as many slots as it has blocks.
    """
    num_bits = max(blocks - 1, 1).bit_length()
    point_expr = " | ".join(
        f"shiftleft(bigint(getbit(id, {i})), {num_bits - 1 - i})"
        for i in range(num_bits)
    )
    # Binning by the average source width turns the point-to-source range join into an equi-join.
    bin_width = blocks // max(num_sources, 1) + 1
    steps = plan.sparkSession.range(2**num_bits).selectExpr(
        "id AS step", f"{point_expr} AS point"
    )
    ranges = plan.filter("blocks > 0").selectExpr(
        "source_no", "blocks_before AS low", "blocks_before + blocks - 1 AS high"
    )
    bins = ranges.selectExpr(
        "*", f"explode(sequence(low DIV {bin_width}, high DIV {bin_width})) AS cell"
    )
    join_condition = expr(
        f"point DIV {bin_width} = cell AND point BETWEEN low AND high"
    )
    bins = broadcast(bins) if num_sources <= MAX_COLLECTED_SOURCES else bins
    slots = steps.join(bins, join_condition).select("source_no", "step", "low")
    ranked_df, _ = with_row_numbers(slots, ["source_no", "step"], "rank")
    return ranked_df.selectExpr("source_no", "rank - low AS block", "step")


def _build_block_spans(
    docs_with_plan: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Reshuffle each source per epoch and split its first ``quota`` words into blocks."""
    epoch_docs = (
        docs_with_plan.filter("size > 0 AND epochs > 0")
        .withColumn("epoch", expr("explode(sequence(0, epochs - 1))"))
        .withColumn("draw", expr(f"xxhash64({literal(seed)}, epoch, doc_id)"))
        .drop("name", "source_size", "target", "epochs", "blocks", "blocks_before")
    )
    sort_cols = ["source_no", "epoch", "draw", "doc_id", "size", "row"]
    spanned_blocks = f"sequence(begins DIV {block_words}, (ends - 1) DIV {block_words})"
    return (
        with_preceding_total(epoch_docs, sort_cols, "size", "position")
        .withColumn("begins", expr("position - words_before"))
        .filter("begins < quota")
        .withColumn("ends", expr("least(begins + size, quota)"))
        .withColumn("block", expr(f"explode({spanned_blocks})"))
        .withColumn("cut", expr(f"greatest(begins, block * {block_words})"))
        .selectExpr(
            "*",
            f"cut % {block_words} AS offset",
            "cut - begins AS start",
            f"least(ends, (block + 1) * {block_words}) - cut AS length",
        )
    )
