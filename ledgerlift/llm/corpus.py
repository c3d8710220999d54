"""Corpus table readers and SQL expressions shared by the corpus operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.literals import literal
from ledgerlift.sources.tables import table_path

# A word is a sequence of characters other than ASCII whitespace.
WORD = literal(r"[^\x20\x09-\x0D]+")

# Hold out a third of the documents for evaluation; their labels are never used for training.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read ``doc_id`` and one column of ``labels`` as ``label``, excluding held-out documents."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return labels_df.filter(f"NOT {IS_HELD_OUT}").selectExpr(
        "doc_id", f"{label_column} AS label"
    )


def deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    """Return one 0/1 label per ``doc_id``, dropping invalid values and ids with both labels."""
    return (
        labels_df.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
