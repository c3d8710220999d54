"""Read and number CSV lines and records without forcing a whole file into a single task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from ledgerlift.functions.csv_fields import has_unclosed_quote
from ledgerlift.operators.running_totals import window_clause
from ledgerlift.runtime import materialize

# Two stray quotes could merge most of a file into one record, so fail on records above this size.
MAX_RECORD_BYTES = 256 * 2**20

_SPLIT_KEY = ("file_id", "split_start")

# Fits the paths and offsets of about a million splits. Above this, lines are shuffled by split.
_MAX_BROADCAST_BYTES = 128 * 2**20


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a file, folder or glob pattern as input for ``parse_csv_lines``."""
    return number_lines(with_file_position(spark.read.text(path)))


def with_file_position(text: DataFrame) -> DataFrame:
    """Tag each line of a batch or streaming text source with its file path and split offset."""
    return text.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split_start",
        "value AS raw_line",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of ``with_file_position`` without sorting any file.

    A task reads its split sequentially, so a line's number is its position in the split plus the
    line counts of the file's preceding splits. ``file_id`` is the file's path.
    """
    with_offsets = _join_split_offsets(*_materialize_with_split_offsets(lines))
    return with_offsets.selectExpr("file_id", "serial + shift AS line_no", "raw_line")


def read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_numbered_lines``, but keep quoted line breaks within a single ``raw_line``.

    A line with an odd number of quotes opens or closes a multiline record, so a per-file running
    count of these lines identifies the record each line belongs to. Files are still read in
    splits. A quote that is never closed raises an error.
    """
    text = with_file_position(spark.read.text(path, lineSep="\n"))
    indexed_lines, splits = _materialize_with_split_offsets(
        text, f"int({has_unclosed_quote('raw_line')})"
    )
    toggles_per_file = splits.groupBy("file_id").agg(expr("sum(turns) AS turns"))
    summary = toggles_per_file.selectExpr(
        "min(IF(turns % 2 = 1, file_id, NULL))", "sum(turns)"
    )
    unclosed_quote_file, quote_toggle_count = summary.first()
    if unclosed_quote_file:
        raise ValueError(f"a quote is never closed in {unclosed_quote_file}")
    lines = _join_split_offsets(indexed_lines, splits).withColumn(
        "line_no", expr("serial + shift")
    )
    records = _merge_continuation_lines(lines) if quote_toggle_count else lines
    # Lines are split on line feeds only, to preserve carriage returns inside quoted fields.
    text = r"trim(TRAILING '\r' FROM raw_line)"
    return records.selectExpr("file_id", "line_no", f"{text} AS raw_line")


def _materialize_with_split_offsets(
    lines: DataFrame, quote_toggle_expr: str = "0"
) -> tuple[DataFrame, DataFrame]:
    """Return the indexed lines and the cumulative line and quote-toggle offsets of each split.

    Each line gets an increasing ``serial`` ID and a ``turn`` flag from ``quote_toggle_expr``.
    The lines are materialized because a second scan could produce different split boundaries.
    """
    with_ids = lines.selectExpr(
        "*", "monotonically_increasing_id() AS serial", f"{quote_toggle_expr} AS turn"
    )
    indexed_lines = materialize(with_ids)
    running_window = window_clause(["file_id"], "split_start")
    splits = (
        indexed_lines.groupBy(*_SPLIT_KEY)
        .agg(
            expr("count(*) AS lines"),
            expr("max(serial) AS last_serial"),
            expr("sum(turn) AS turns"),
        )
        .selectExpr(
            *_SPLIT_KEY,
            "turns",
            f"sum(lines) {running_window} - last_serial AS shift",
            f"sum(turns) {running_window} - turns AS turns_before",
        )
    )
    return indexed_lines, materialize(splits)


def _join_split_offsets(indexed_lines: DataFrame, splits: DataFrame) -> DataFrame:
    (estimated_bytes,) = splits.selectExpr(
        "coalesce(sum(octet_length(file_id) + 32), 0)"
    ).first()
    lookup_df = broadcast(splits) if estimated_bytes <= _MAX_BROADCAST_BYTES else splits
    return indexed_lines.join(lookup_df, list(_SPLIT_KEY), "left")


def _merge_continuation_lines(lines: DataFrame) -> DataFrame:
    with_toggle_count = lines.selectExpr(
        "*", f"turns_before + sum(turn) {window_clause(_SPLIT_KEY, 'serial')} AS seen"
    )
    record_id_expr = "IF(turn = 1 OR seen % 2 = 1, (seen + 1) DIV 2, NULL) AS record"
    lines = materialize(
        with_toggle_count.selectExpr("file_id", "line_no", "raw_line", record_id_expr)
    )
    multiline_groups = lines.filter("record IS NOT NULL").groupBy("file_id", "record")
    first_line_no = expr("min(line_no) AS line_no")
    record_sizes = multiline_groups.agg(
        first_line_no, expr("sum(octet_length(raw_line) + 1) AS size")
    )
    if oversized := record_sizes.filter(f"size > {MAX_RECORD_BYTES}").first():
        raise ValueError(
            f"the quote in line {oversized.line_no} of {oversized.file_id} stays open too long"
        )
    concat_expr = r"array_join(sort_array(collect_list(struct(line_no, raw_line))).raw_line, '\n')"
    merged_records = multiline_groups.agg(
        first_line_no, expr(f"{concat_expr} AS raw_line")
    )
    return lines.filter("record IS NULL").unionByName(merged_records)
