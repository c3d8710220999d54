"""End-to-end pipeline tests on a synthetic corpus with low-quality, toxic and duplicate texts."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerlift.llm.corpus import IS_HELD_OUT, read_corpus_table, read_training_labels
from ledgerlift.runtime import materialize
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_table,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_quality_classifier import make_low_quality_text
from tests.llm.test_toxicity import TOXIC_WORDS, make_text_with_terms

CLEAN, JUNK = range(1000, 1300), range(2000, 2060)
TOXIC = range(3000, 3060)
COPIES = range(4000, 4020)


def write_corpus(output_dir, rows, labelled_ids):
    pq.write_table(make_documents_table(rows), output_dir / "documents.parquet")
    labels = {
        "doc_id": pa.array(labelled_ids, pa.int64()),
        "quality": pa.array([int(i not in JUNK) for i in labelled_ids], pa.int32()),
        "toxic": pa.array([int(i in TOXIC) for i in labelled_ids], pa.int32()),
    }
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    texts = {i: generate_text(i) for i in CLEAN}
    texts |= {i: make_low_quality_text(i, "symbols") for i in JUNK}
    texts |= {i: make_text_with_terms(i, TOXIC_WORDS) for i in TOXIC}
    texts |= {i: generate_text(i - 3000) + " more" * (i % 3) for i in COPIES}
    rows = EDGE_CASE_ROWS + [
        (i, text, "en", f"source {i % 4}") for i, text in texts.items()
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows, list(texts)[::2])


def test_each_stage_processes_output_of_previous_stage(spark, corpus_dir):
    docs_df = with_clashing_columns(read_corpus_table(spark, corpus_dir))
    input_dtypes = docs_df.dtypes
    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        doc_level_df = docs_df.filter("piece = 0") if name == "packing" else docs_df
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in doc_level_df.select("doc_id").collect()
        )

    generated_ids = {*CLEAN, *JUNK, *TOXIC, *COPIES}
    assert generated_ids & set(id_counts_by_stage["quality_classifier"]) == {
        *CLEAN,
        *TOXIC,
        *COPIES,
    }
    assert set(
        id_counts_by_stage["quality_classifier"] - id_counts_by_stage["toxicity"]
    ) == set(TOXIC)
    assert generated_ids & set(id_counts_by_stage["near_duplicates"]) == set(CLEAN)
    assert set(id_counts_by_stage["near_duplicates"].values()) == {1}
    assert set(id_counts_by_stage["source_mix"]) < set(
        id_counts_by_stage["near_duplicates"]
    )
    assert 1 < max(id_counts_by_stage["source_mix"].values()) <= 3
    assert id_counts_by_stage["packing"] == id_counts_by_stage["source_mix"]


def test_training_labels_exclude_held_out_rows(spark, corpus_dir):
    labels_df = read_training_labels(spark, corpus_dir, "toxic")
    assert not labels_df.isEmpty() and labels_df.filter(IS_HELD_OUT).isEmpty()


def test_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
