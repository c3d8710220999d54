"""Small input tables covering the edge cases and data quality issues the jobs must handle.

All test data is synthetic, including the malformed CSV text.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlift import schema
from ledgerlift.sources.tables import REQUIRED_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

TABLE_COLUMNS = REQUIRED_COLUMNS | {
    "applications": schema.APPLICATION_RECORD_COLUMNS,
    "new_applications": {**schema.REQUEST_COLUMNS, "submitted_at": "timestamp_ntz"},
    "pos_ledger": schema.LEDGER_RECORD_COLUMNS,
}

# Consecutive IDs this large collide when cast to double.
FIRST_ID = 2**60
SKEWED_CUSTOMER_ID = FIRST_ID - 1
_NUM_APPLICANTS = 330

_EDGE_CASE_TOKENS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "NaN",
        "nan",
        "NULL",
        "null",
        "None",
        "#N/A",
        "<NA>",
        '""',
        " NA ",
    ),
    *(
        "3.0",
        "3.",
        "+3",
        "-0",
        "1e1",
        "1.5E1",
        "150e-1",
        "0e9",
        " 7 ",
        '"7"',
        '" 7.00 "',
        "007",
    ),
    *("0.5", ".5", "1e-2", "inf", "-inf", "3000000000", "9223372036854775808", "1e30"),
    *(
        "30d",
        "1f",
        "0x10",
        "1 200",
        '"12,5"',
        "Infinity",
        "na",
        "--",
        ".",
        "1e",
        "\t1",
        "٣",
    ),
)


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns are null."""
    fields = [
        (column, _ARROW_TYPES[data_type])
        for column, data_type in TABLE_COLUMNS[name].items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(table(name, rows.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    applications = [
        _make_application(rng, FIRST_ID + offset) for offset in range(_NUM_APPLICANTS)
    ]
    ledger = _ledger(rng)
    with_duplicates = (
        applications
        + rng.choices(applications, k=30)
        + [_make_application(rng, None)] * 3
    )
    return {
        "applications": applications,
        "pos_ledger": ledger,
        "new_applications": _make_requests(rng),
        "ledger_updates": _make_updates(rng, ledger),
        "application_lines": _make_csv_lines(
            rng, with_duplicates, list(schema.APPLICATION_COLUMNS)
        ),
        "ledger_lines": _make_csv_lines(rng, ledger, list(schema.LEDGER_COLUMNS)),
    }


def make_skewed_rows(num_copies: int = 5000) -> dict[str, list[dict]]:
    """Generate edge-case rows skewed by a hot customer key, null keys and duplicate rows."""
    rows = make_edge_case_rows()
    update = next(row for row in rows["ledger_updates"] if None not in row.values())
    rows["ledger_updates"] += [update] * num_copies
    rows["pos_ledger"] += [update, {}] * num_copies
    for row_id in range(10**6, 10**6 + 2 * num_copies):
        customer_id = SKEWED_CUSTOMER_ID if row_id % 2 else None
        line = f"{customer_id or ''},{int(row_id % 7 == 0)},{row_id}"
        rows["new_applications"].append(_make_request(row_id, customer_id))
        rows["application_lines"].append(
            {"file_id": 1, "line_no": row_id, "raw_line": line}
        )
    return rows


def make_sparse_rows() -> dict[str, list[dict]]:
    """Generate a few rows in which most features are entirely missing or invalid."""
    invalid_values = {"amt_credit": inf, "amt_annuity": nan, "days_employed": 365243.0}
    return {
        "applications": [
            {"sk_id_curr": n, "target": n % 2, "cnt_children": n / 1, **invalid_values}
            for n in range(6)
        ],
        "pos_ledger": [
            {"sk_id_curr": 0},
            {"sk_id_curr": 9, "sk_id_prev": 1, "sk_dpd": 4},
        ],
        "new_applications": [
            {
                "request_id": 1,
                "sk_id_curr": 9,
                "amt_credit": 5.0,
                "cnt_children": 1e308,
            },
            {"request_id": 2, **invalid_values},
        ],
    }


def _maybe_edge_case(rng: random.Random, default, *edge_cases, share: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < share else default


def _make_baseline_features(rng: random.Random) -> dict:
    values = {
        "amt_income_total": _maybe_edge_case(
            rng, rng.randrange(4, 40) * 2500.0, 1e12, share=0.01
        ),
        "amt_credit": rng.uniform(1e4, 1e6),
        "amt_annuity": round(rng.uniform(1e3, 5e4), 2),
        "days_birth": -float(rng.randrange(7000, 25000)),
        "days_employed": _maybe_edge_case(
            rng, -float(rng.randrange(9000)), 365243.0, share=0.2
        ),
        "cnt_children": rng.choice([0.0, -0.0, 0.0, 1.0, 2.0]),
        "cnt_fam_members": 2.0,
    }
    return {
        name: _maybe_edge_case(rng, value, None, nan, inf, -inf)
        for name, value in values.items()
    }


def _make_application(rng: random.Random, customer_id: int | None) -> dict:
    target = int(rng.random() < 0.25)
    return {
        "sk_id_curr": customer_id,
        "target": _maybe_edge_case(rng, target, None, 2, -1),
        **_make_baseline_features(rng),
        "branch_id": _maybe_edge_case(
            rng, rng.choice([1, 1, 1, 2, rng.randrange(40)]), None
        ),
        "contract_type": rng.choice(["cash", "Cash", "cash ", "", None]),
        "income_type": rng.choice(["café", "café", "NA", None]),
        "bureau_score_a": _maybe_edge_case(
            rng, rng.random() / 2 + target / 4, None, nan, inf, -inf
        ),
        "bureau_score_b": _maybe_edge_case(
            rng, rng.choice([0.0, 0.25, 0.5, 0.75]), None, nan
        ),
        "bureau_score_c": _maybe_edge_case(
            rng, 0.5 + rng.randrange(-9, 9 + 9 * target) * 1e-15, None
        ),
        "officer_note": _maybe_edge_case(rng, None, 'said "yes", twice', "", "nan"),
    }


def _make_ledger_record(
    rng: random.Random, loan_id: int, customer_id: int, month: int
) -> dict:
    days_past_due = _maybe_edge_case(rng, 0, -3, 1, 30, 31, 75, 2000, share=0.3)
    record = {
        "sk_id_prev": loan_id,
        "sk_id_curr": customer_id,
        "months_balance": month,
        "term_months": 12,
        "instalments_left": rng.randrange(12),
        "contract_status": rng.choice(["running", "settled", ""]),
        "sk_dpd": days_past_due,
        "sk_dpd_def": days_past_due // 2,
    }
    return {
        name: _maybe_edge_case(rng, value, None, share=0.05)
        for name, value in record.items()
    }


def _random_customer_id(rng: random.Random) -> int:
    return _maybe_edge_case(
        rng,
        FIRST_ID + rng.randrange(_NUM_APPLICANTS + 40),
        SKEWED_CUSTOMER_ID,
        share=0.3,
    )


def _ledger(rng: random.Random) -> list[dict]:
    records = []
    for loan_id in range(FIRST_ID, FIRST_ID + 450):
        owner_id = _random_customer_id(rng)
        start_month = rng.choice([-131, -67, -40, -26, -14, -8, -3, 62])
        for month in range(start_month, start_month + rng.randrange(1, 8)):
            customer_id = _maybe_edge_case(
                rng, owner_id, _random_customer_id(rng), share=0.03
            )
            records.append(
                _make_ledger_record(
                    rng, loan_id, customer_id, _maybe_edge_case(rng, month, start_month)
                )
            )
    records += rng.choices(records, k=100) + [{"sk_id_curr": FIRST_ID}, {}]
    rng.shuffle(records)
    return records


def _make_request(request_id: int, customer_id: int | None) -> dict:
    """Build a request whose ``submitted_at`` is null or falls within the update feed's time range.

    The timestamp often ties exactly with that of an update.
    """
    submitted_at = (
        datetime(2025, 3, 1) + timedelta(hours=4 * (request_id % 71))
        if request_id % 9
        else None
    )
    return {
        "request_id": request_id,
        "sk_id_curr": customer_id,
        "submitted_at": submitted_at,
    }


def _make_requests(rng: random.Random) -> list[dict]:
    requests = [
        _make_request(request_id, _maybe_edge_case(rng, _random_customer_id(rng), None))
        | _make_baseline_features(rng)
        for request_id in range(80)
    ]
    return requests + rng.choices(requests, k=20) + requests[:1] * 40


def _make_updates(rng: random.Random, ledger: list[dict]) -> list[dict]:
    updates = []
    for update_id, record in enumerate(rng.choices(ledger[:250], k=400)):
        customer_id = _maybe_edge_case(
            rng,
            record.get("sk_id_curr"),
            _random_customer_id(rng),
            update_id,
            share=0.4,
        )
        month = _maybe_edge_case(rng, record.get("months_balance"), 0)
        posted_at = datetime(2025, 3, 1) + timedelta(hours=12 * rng.randrange(6))
        delay = timedelta(
            hours=rng.choice([0, 24, 24, 200]), microseconds=rng.randrange(2)
        )
        updates.append(
            {
                "update_id": update_id,
                **_make_ledger_record(
                    rng, record.get("sk_id_prev"), customer_id, month
                ),
                "posted_at": _maybe_edge_case(rng, posted_at, None),
                "received_at": posted_at + delay,
            }
        )
    updates += rng.choices(updates, k=60)
    rng.shuffle(updates)
    return updates


def _make_csv_lines(
    rng: random.Random, rows: list[dict], columns: list[str]
) -> list[dict]:
    upper_names = [name.upper() for name in columns]
    headers = {
        1: upper_names,
        2: ["NOTE", *reversed(upper_names)],
        3: [*upper_names, "NOTE", "NOTE"],
        4: upper_names[1:],
        5: [*upper_names, upper_names[0]],
        6: columns,
        7: upper_names,
    }
    lines_by_file = {file_id: [",".join(header)] for file_id, header in headers.items()}
    lines_by_file[2] = [",".join(f'"{name}"' for name in headers[2])]
    for row in rows:
        file_id = _maybe_edge_case(
            rng, rng.choice([1, 1, 2, 3]), 4, 5, 6, 7, share=0.05
        )
        lines_by_file[file_id].append(_make_csv_line(rng, row, headers[file_id]))
    lines_by_file[8] = lines_by_file[1][:1]
    return [
        {"file_id": file_id, "line_no": line_no, "raw_line": line}
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
        if (file_id, line_no) != (7, 1)
    ]


def _make_csv_line(rng: random.Random, row: dict, header: list[str]) -> str:
    fields = []
    for name in header:
        value = row.get(name.lower())
        if name == "NOTE":
            fields.append(
                rng.choice(["plain", '"a, b"', '"say ""hi"", then go"', '","', ""])
            )
        else:
            text = "" if value is None else str(value)
            fields.append(_maybe_edge_case(rng, text, *_EDGE_CASE_TOKENS, share=0.04))
    line = ",".join(fields)
    malformed_lines = (
        "",
        " ",
        line + ",",
        line + '"',
        ",".join(fields[:2]),
        ",".join(header),
    )
    return _maybe_edge_case(rng, line, *malformed_lines, share=0.06)
