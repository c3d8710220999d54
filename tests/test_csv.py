"""Tests for CSV parsing. All malformed lines are synthetic."""

import csv
import gzip
import logging
from math import inf

import pytest
from pyspark.errors import PySparkException

from ledgerlift.functions.csv_fields import parse_number
from ledgerlift.operators.profiling import column_profile
from ledgerlift.schema import APPLICATION_COLUMNS, LEDGER_COLUMNS
from ledgerlift.sources import csv_files
from ledgerlift.sources.csv_exports import scan_applications, scan_csv, scan_pos_ledger
from ledgerlift.sources.csv_files import read_numbered_lines
from ledgerlift.sources.csv_lines import parse_csv_lines
from ledgerlift.sources.tables import read_table, create_literal_table
from tests import brute_force

INVALID_NUMBERS = ("30d", "1f", "Infinity", "0x1", "1 2", "1\n", ".", "e1")

# Input text, followed by its expected value as a bigint, an int and a double.
NUMERIC_CASES = [
    ("3", 3, 3, 3.0),
    ("-3.000", -3, -3, -3.0),
    ("+3.", 3, 3, 3.0),
    ("0.5", None, None, 0.5),
    ("2.5", None, None, 2.5),
    (".0", 0, 0, 0.0),
    ("1.5e1", 15, 15, 15.0),
    ("1500E-2", 15, 15, 15.0),
    ("1501e-2", None, None, 15.01),
    ("2147483648", 2**31, None, 2.0**31),
    ("9007199254740993.0", 2**53 + 1, None, 2.0**53),
    ("9.223372036854775807e18", 2**63 - 1, None, 2.0**63),
    ("-9223372036854775808", -(2**63), None, -(2.0**63)),
    ("9223372036854775808", None, None, 2.0**63),
    ("1." + "0" * 50 + "1", None, None, 1.0),
    ("0" * 50 + "7e0", 7, 7, 7.0),
    ("1e-999999999", None, None, 0.0),
    ("1e999999999", None, None, inf),
    ("0e99999999999", 0, 0, 0.0),
    ("inf", None, None, inf),
    ("-inf", None, None, -inf),
    *((text, None, None, None) for text in INVALID_NUMBERS),
]

COLUMN_TYPES = {"id": "bigint", "amount": "double"}


def make_raw_lines_df(spark, **files: list[str]):
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return create_literal_table(
        spark, rows, "file_id string, line_no bigint, raw_line string"
    )


def test_number_parsing_is_strict_and_lossless(spark):
    texts_df = create_literal_table(
        spark, (case[:1] for case in NUMERIC_CASES), "text string"
    )
    parse_exprs = (
        parse_number("text", data_type) for data_type in ("bigint", "int", "double")
    )
    assert texts_df.selectExpr("text", *parse_exprs).collect() == NUMERIC_CASES


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_each_file_is_parsed_with_its_own_header(spark, max_broadcast):
    lines_df = make_raw_lines_df(
        spark,
        a=["ID,AMOUNT", "1,2.5", "", "2", "3,4,5", '4,"5', "ID,AMOUNT"],
        b=['"NOTE"," AMOUNT ",ID', '"x, ""y"", z"," 7 ",5.0', "x,NA,"],
    )
    parsed = parse_csv_lines(lines_df, COLUMN_TYPES, max_broadcast)
    assert sorted(parsed.rows.collect()) == [
        ("a", 2, 1, 2.5),
        ("a", 4, 2, None),
        ("b", 2, 5, 7.0),
        ("b", 3, None, None),
    ]
    assert sorted(parsed.rejected.collect()) == [
        ("a", 5, "shape", "3,4,5"),
        ("a", 6, "shape", '4,"5'),
        ("a", 7, "value", "ID,AMOUNT"),
    ]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("name", "columns"),
    [("application_lines", APPLICATION_COLUMNS), ("ledger_lines", LEDGER_COLUMNS)],
)
def test_parsing_matches_python_csv_module(spark, request, tables, name, columns):
    lines_df = read_table(spark, request.getfixturevalue(tables), name)
    raw_lines = {
        (file_id, line_no): text for file_id, line_no, text in lines_df.collect()
    }
    expected = {
        (file_id, line_no): brute_force.read_csv_line(
            raw_lines.get((file_id, 1), ""), text, columns
        )
        for (file_id, line_no), text in raw_lines.items()
        if line_no != 1 and text
    }
    parsed = parse_csv_lines(lines_df, columns)
    valid_rows = {row[:2]: list(row[2:]) for row in parsed.rows.collect()}
    assert (
        valid_rows | {row[:2]: row.reason for row in parsed.rejected.collect()}
        == expected
    )


def test_invalid_headers_report_missing_and_duplicate_columns(spark, caplog):
    lines_df = make_raw_lines_df(
        spark, lacks=["ID,amount", "1,2"], repeats=["ID,AMOUNT,ID", '1,"2']
    )
    with caplog.at_level(logging.WARNING):
        parsed = parse_csv_lines(lines_df, COLUMN_TYPES)
    assert "lacks ['AMOUNT']" in caplog.text
    header_errors = sorted(parsed.header_faults.collect())
    assert header_errors == [("lacks", "AMOUNT", ""), ("repeats", "", "ID")]
    assert [row.reason for row in parsed.rejected.collect()] == ["header", "header"]


def test_long_fields_are_not_truncated(spark):
    note = 'word, ""quoted"" ' * 20_000
    lines_df = make_raw_lines_df(
        spark, a=["NOTE,ID,AMOUNT", f'"{note}",1,2', f'"{note},3,4']
    )
    parsed = parse_csv_lines(lines_df, COLUMN_TYPES)
    assert parsed.rows.collect() == [("a", 2, 1, 2.0)]
    assert parsed.rejected.collect() == [("a", 3, "shape", f'"{note},3,4')]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["" if n % 7 == 0 else f"line {n}" for n in range(1, 3000)]
    (tmp_path / "split.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "whole.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    numbered_lines = sorted(read_numbered_lines(session, str(tmp_path)).collect())
    assert [row[1:] for row in numbered_lines] == list(enumerate(lines, 1)) * 2


def test_strict_scan_resolves_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    path = tmp_path / "ledger.csv"
    path.write_text(
        "Loan.Note,SK_DPD_DEF,SK_DPD,MONTHS_BALANCE,SK_ID_CURR,SK_ID_PREV\n"
        '"a, ""b""",NA,3.0, -2 ,9007199254740993,\nn/a,1,2,3,4,5\n'
    )
    result_df = scan_pos_ledger(spark, str(path))
    assert result_df.columns[:2] == ["loan.note", "sk_dpd_def"]
    assert result_df.collect() == [
        ('a, "b"', None, 3, -2, 2**53 + 1, None),
        (None, 1, 2, 3, 4, 5),
    ]


def test_strict_scan_accepts_alternate_null_and_infinity_literals(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("ID,AMOUNT\n-nan,-Infinity\n#NA,Inf\n1,-1.#IND\n")
    result_df = scan_csv(spark, str(path), COLUMN_TYPES, "export")
    assert result_df.collect() == [(None, -inf), (None, inf), (1, None)]


def test_strict_scan_raises_on_invalid_values_and_missing_columns_or_files(
    spark, tmp_path
):
    path = tmp_path / "ledger.csv"
    with pytest.raises(FileNotFoundError, match="pos_ledger"):
        scan_pos_ledger(spark, str(path))
    path.write_text(
        "SK_ID_PREV,SK_ID_CURR,MONTHS_BALANCE,SK_DPD,SK_DPD_DEF\n1,2,-3,30d,0\n"
    )
    with pytest.raises(PySparkException, match="sk_dpd is not a valid bigint: 30d"):
        scan_pos_ledger(spark, str(path)).collect()
    with pytest.raises(
        ValueError, match="lacks required columns: target, amt_income_total"
    ):
        scan_applications(spark, str(path))


def write_and_scan_csv(spark, directory, *file_contents: str, **options):
    for index, text in enumerate(file_contents):
        (directory / f"{index}.csv").write_bytes(text.encode())
    return scan_csv(spark, str(directory), COLUMN_TYPES, "export", **options)


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("a,1,2,b,c", "more fields than its header"),
        ('"a,1,2,b', "quote is (not|never) closed"),
        ('a,1,2,"b', "quote is (not|never) closed"),
    ],
)
def test_malformed_record_raises_despite_column_pruning(
    spark, tmp_path, line, complaint, multiline
):
    with pytest.raises((PySparkException, ValueError), match=complaint):
        text = f"FIRST,ID,AMOUNT,LAST\na,0,0,b\n{line}\n"
        write_and_scan_csv(spark, tmp_path, text, multiline=multiline).select(
            "id"
        ).collect()


@pytest.mark.parametrize("multiline", [False, True])
def test_short_record_is_padded_with_nulls(spark, tmp_path, multiline):
    result_df = write_and_scan_csv(
        spark, tmp_path, "ID,AMOUNT,NOTE\r\n1\r\n\r\n2,3, x \r\n", multiline=multiline
    )
    assert sorted(result_df.collect()) == [(1, None, None), (2, 3, " x ")]


def test_single_pass_scan_rejects_multiline_records_and_mismatched_headers(
    spark, tmp_path
):
    with pytest.raises(PySparkException, match="see multiline"):
        write_and_scan_csv(
            spark, tmp_path, 'NOTE,ID,AMOUNT\n"two\nlines",1,2\n'
        ).count()
    with pytest.raises(PySparkException, match="do not share one header"):
        write_and_scan_csv(
            spark, tmp_path, "ID,AMOUNT\n1,2\n", "AMOUNT,ID\n3,4\n"
        ).count()


def test_multiline_records_spanning_splits_use_per_file_headers(spark, tmp_path):
    notes = [
        "plain",
        "a\n\nb",
        "\nID,NOTE,AMOUNT\n1,2,3\n",
        'say "x"\r\n"y"',
        "long\n" * 900,
    ]
    rows = [
        {"ID": n, "NOTE": notes[n % len(notes)], "AMOUNT": n / 2} for n in range(40)
    ]
    for file_index, fieldnames in enumerate(
        [["ID", "NOTE", "AMOUNT"], ["AMOUNT", "ID", "NOTE"]]
    ):
        with open(tmp_path / f"{file_index}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, fieldnames)
            writer.writeheader()
            writer.writerows(rows[file_index::2])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    result_df = write_and_scan_csv(session, tmp_path, multiline=True).select(
        "id", "note", "amount"
    )
    assert sorted(result_df.collect()) == [tuple(row.values()) for row in rows]


def test_stray_quotes_raise_when_record_exceeds_max_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 100)
    with pytest.raises(
        ValueError, match="the quote in line 2 of .* stays open too long"
    ):
        write_and_scan_csv(
            spark,
            tmp_path,
            'ID,AMOUNT\n1,"2\n' + "3,4\n" * 50 + '5,"6\n',
            multiline=True,
        )


def test_column_profile_matches_hand_computed_values(spark):
    lines_df = make_raw_lines_df(
        spark,
        a=["ID,AMOUNT,NOTE,NOTE", '1,inf," NA ",x', "2", "3,junk", ""],
        b=['"note ",AMOUNT,ID', "x,,4"],
        header_only=["ID,AMOUNT,UNUSED"],
        faulty=["ID,OTHER", "5,6"],
    )
    parsed = parse_csv_lines(lines_df, COLUMN_TYPES)
    assert sorted(column_profile(parsed.lines, parsed.headers).collect()) == [
        ("AMOUNT", 3, 3, 2, 0, 5, 4),
        ("ID", 3, 3, 0, 0, 5, 4),
        ("NOTE", 1, 2, 2, 1, 5, 4),
        ("UNUSED", 1, 0, 0, 3, 5, 4),
        ("note ", 1, 1, 0, 2, 5, 4),
    ]
