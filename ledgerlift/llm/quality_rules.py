"""Heuristic quality rules: a table of thresholds, compiled into one pass of built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerlift.functions.literals import array, double, literal, is_in
from ledgerlift.llm.corpus import WORD, select_texts


class Rule(NamedTuple):
    """A quality rule that passes when a document's ``measure`` is within the inclusive bounds."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None


DEFAULT_RULES = (
    Rule("n_words", minimum=50),
    Rule("mean_word_length", minimum=2, maximum=12),
    Rule("symbols_per_word", maximum=0.1),
    Rule("stop_word_ratio", minimum=0.03),
    Rule("repeat_word_ratio", maximum=0.5),
    Rule("dup_line_ratio", maximum=0.6),
    Rule("bullet_line_ratio", maximum=0.9),
    Rule("ellipsis_line_ratio", maximum=0.3),
)

# Common function words of English, German, French and Spanish, one language per line.
STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las los no para por que se su un una y
""".split()

_SYMBOL = literal("[#*$%&|<>]")
_BULLET_LINE = literal(r"^\s*+[-*•]\s")
_ELLIPSIS = literal(r"(\.\.\.|…)$")

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS`` and ``RATIOS``, ``failed_rules`` and ``kept`` per row.

    Lines are split on line feeds and counted only if they contain a word. ``n_dup_lines`` counts
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a trigram
    that occurs more than once. Stop words match as given or capitalized. ``failed_rules`` is a
    comma-separated list of the failed measures.

    Null text is treated as empty, so all its counts and ratios are 0. Each row is evaluated
    independently on its full text, so null and duplicate ids pass through. Other columns are
    ignored, and empty input yields an empty result. No shuffle is required.
    """
    unknown_measures = {rule.measure for rule in rules} - {*COUNTS, *RATIOS}
    if unknown_measures:
        raise ValueError(f"unknown measures: {', '.join(sorted(unknown_measures))}")
    ratio_exprs = {
        name: f"coalesce(try_divide({a}, {b}), 0D)" for name, (a, b) in RATIOS.items()
    }
    failure_exprs = (
        _rule_failure_expr(rule, ratio_exprs.get(rule.measure, rule.measure))
        for rule in rules
    )
    failed_rules = f"array_join({array(['string(NULL)', *failure_exprs])}, ',')"
    # inline blocks predicate pushdown into the count expressions, which would recompute them.
    counts_df = select_texts(documents).selectExpr(
        "doc_id", f"inline(array({_counts_expr(stop_words)}))"
    )
    return counts_df.selectExpr(
        "*",
        *(f"{expr} AS {name}" for name, expr in ratio_exprs.items()),
        f"{failed_rules} AS failed_rules",
        f"{failed_rules} = '' AS kept",
    )


def _rule_failure_expr(rule: Rule, value_expr: str) -> str:
    out_of_bounds = f"{value_expr} < {double(rule.minimum)} OR {value_expr} > {double(rule.maximum)}"
    return f"IF({out_of_bounds}, {literal(rule.measure)}, NULL)"


def _counts_expr(stop_words: Sequence[str]) -> str:
    is_stop_word = is_in(
        "word", sorted({"", *stop_words, *map(str.capitalize, stop_words)})
    )
    line_end = r"right(trim(TRAILING ' \t\r' FROM line), 3)"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(text, {_SYMBOL})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_expr(),
        "n_stop_words": f"size(filter(words, word -> {is_stop_word}))",
        "n_lines": "size(lines)",
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {_BULLET_LINE}))",
        "n_ellipsis_lines": f"size(filter(lines, line -> {line_end} RLIKE {_ELLIPSIS}))",
    }
    fields = ", ".join(f"bigint({count_exprs[name]}) AS {name}" for name in COUNTS)
    lines = rf"filter(split(text, '\n'), line -> line RLIKE {WORD})"
    words = f"regexp_extract_all(text, {WORD}, 0)"
    return _let("words", words, _let("lines", lines, f"struct({fields})"))


def _repeated_words_expr() -> str:
    """Build a SQL expression that counts the words covered by repeated trigrams.

    Trigrams are tagged with their position and sorted so that duplicates are adjacent. A cheap
    sort by hash leaves few candidates, which are then verified by sorting on their words.
    """
    trigram = "words[i], words[i + 1], words[i + 2]"
    candidate_positions = _duplicate_positions_expr(
        f"transform(sequence(0, size(words) - 3), i -> shiftleft(xxhash64({trigram}), 31) | i)",
        same="shiftright(tags[j] ^ tags[j - 1], 31) = 0",
        position=f"tags[j] & {2**31 - 1}",
    )
    start_positions = _duplicate_positions_expr(
        f"transform({candidate_positions}, i -> concat_ws(' ', {trigram}, string(i)))",
        same="startswith(tags[j - 1], substring_index(tags[j], ' ', 3) || ' ')",
        position="substring_index(tags[j], ' ', -1)",
    )
    covered_positions = f"array_distinct(flatten(transform({start_positions}, i -> array(i, i + 1, i + 2))))"
    return f"IF(size(words) < 3, 0, size({covered_positions}))"


def _duplicate_positions_expr(tags: str, same: str, position: str) -> str:
    """Build SQL for the ``position`` of each tag that matches a sorted neighbour under ``same``."""
    duplicate_indices = f"filter(sequence(0, size(tags) - 1), j -> j > 0 AND {same})"
    pair_indices = (
        f"array_distinct(flatten(transform({duplicate_indices}, j -> array(j - 1, j))))"
    )
    return _let(
        "tags",
        f"sort_array({tags})",
        f"transform({pair_indices}, j -> int({position}))",
    )


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
