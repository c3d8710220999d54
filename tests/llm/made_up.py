"""Synthetic documents and shared helpers for the corpus tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_STOP_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya".split()
_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_COLUMN_NAMES = """
    row size label score kept words lines length piece shard slot position number key_0 node digest
    set component views name target taken times host path rule verdict key pool _range stays
""".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words, about a quarter of which are stop words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choices(("", ",", ".", ".\n"), (40, 3, 3, 1))[0] for word in words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "two words",
    "a a a a",
    "A b C a B c\na b c\na b c\n\n \n- item ...\n",
    "no\u00a0break\u2003space \x1c\x85 stays",
    "ÄÖÜ İstanbul ΟΔΟΣ J\u030c e\u0301 \u0301alone 漢字 🙂🙂 \U000e0001\U000e0001 nul\x00byte",
    "it's 12,345 <|endoftext|> x<|startoftext|>y <s> <0x41> ▁marked▁ #*$%&|<>",
    "x" * 5_000,
    "again " * 3_000,
    generate_text(1, 30_000),
    generate_text(2),
    generate_text(2),
]

# The edge-case texts, plus nulls in every column, boundary IDs and a duplicate row.
EDGE_CASE_ROWS = [
    *((i, text, "en", f"source {i % 2}") for i, text in enumerate(EDGE_CASE_TEXTS)),
    (None, generate_text(3), None, None),
    (2**63 - 1, generate_text(4), "de", None),
    (-(2**63), generate_text(5), None, ""),
    (100, generate_text(6), "en", "source 1"),
    (100, generate_text(6), "en", "source 1"),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    return pa.Table.from_pylist(
        [dict(zip(_COLUMNS, row)) for row in rows], pa.schema(_COLUMNS)
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def labels(spark: SparkSession, pairs: list[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    rows = [dict(zip(schema.names, pair)) for pair in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
