"""Tests for the corpus jobs on sample data, using reference SQL, held-out labels and invariants."""

import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from ledgerlift.llm import jobs, jobs_sql
from ledgerlift.llm.__main__ import main
from ledgerlift.llm.batches import limit_arrow_batch_size
from ledgerlift.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from ledgerlift.sources.publishing import read_published
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_table, words_of

SQL_BY_JOB = {
    jobs.quality_verdicts: jobs_sql.QUALITY_VERDICTS,
    jobs.similarity_components: jobs_sql.SIMILARITY_COMPONENTS,
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
}


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def join_with_input_table(result_df, data_dir, table_name):
    return result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, medium_dir, job):
    assert_same_rows(
        job(spark, medium_dir), run_corpus_sql(SQL_BY_JOB[job], medium_dir)
    )


def test_toxicity_on_held_out_labels(spark, large_dir):
    scores_pdf = join_with_input_table(
        jobs.toxicity_scores(spark, large_dir), large_dir, "labels"
    )
    assert scores_pdf["held_out"].tolist() == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in scores_pdf["doc_id"]
    ]
    flag_rates = scores_pdf.query("held_out").groupby("toxic")["predicted"].mean()
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.005


def test_quality_on_held_out_labels(spark, medium_dir):
    scores_pdf = join_with_input_table(
        jobs.quality_scores(spark, medium_dir), medium_dir, "labels"
    )
    keep_rates = scores_pdf.query("held_out").groupby("quality")["kept"].mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_shards_are_balanced_and_include_text_checksums(spark, small_dir):
    shards_pdf = join_with_input_table(
        jobs.shard_assignments(spark, small_dir), small_dir, "documents"
    )
    encoded = shards_pdf["text"].str.encode("utf-8")
    assert shards_pdf["size"].equals(encoded.map(len) + 1)
    assert shards_pdf["text_crc32"].equals(encoded.map(zlib.crc32))
    assert sorted(shards_pdf["slot"] * 8 + shards_pdf["shard"]) == list(
        range(len(shards_pdf))
    )


def test_shard_checksums_are_computed_from_files_containing_all_texts(spark, tmp_path):
    pq.write_table(make_documents_table(EDGE_CASE_ROWS), tmp_path / "documents.parquet")
    files = jobs.shard_assignments(spark, str(tmp_path)).inputFiles()
    assert {Path(file).parent.name for file in files} == {
        f"shard={i}" for i in range(8)
    }
    stored_rows = spark.read.parquet(*files).select("doc_id", "text").collect()
    assert Counter(map(tuple, stored_rows)) == Counter(
        (i, text or "") for i, text, *_ in EDGE_CASE_ROWS
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    assert jobs.shard_assignments(spark, str(tmp_path)).collect() == []


def test_packed_sequences_store_token_ids_at_piece_offsets(odd_documents):
    pieces_df = tokenize_into_pieces(
        odd_documents, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 4096, 1
    )
    packed_rows = jobs.build_packed_pieces(odd_documents).collect()
    actual = Counter(
        tuple(row[name] for name in pieces_df.columns) for row in packed_rows
    )
    assert actual == Counter(map(tuple, pieces_df.collect()))
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in packed_rows)


def test_source_mix_assigns_weights_in_code_point_order(spark, small_dir):
    usage_pdf = join_with_input_table(
        jobs.source_mix(spark, small_dir), small_dir, "documents"
    )
    assert usage_pdf["size"].equals(usage_pdf["text"].map(words_of).map(len))
    source_totals = usage_pdf.groupby("source").agg(
        {"taken": "sum", "size": "sum", "target": "max"}
    )
    assert (source_totals["taken"] - source_totals["target"]).abs().max() <= 0.5
    assert source_totals["target"].sum() == pytest.approx(source_totals["size"].sum())
    target_per_weight = source_totals["target"] / [
        i % 3 + 1 for i in range(len(source_totals))
    ]
    assert (
        target_per_weight[source_totals["target"] < 3 * source_totals["size"]]
        .round(6)
        .nunique()
        == 1
    )


def test_packing_wastes_at_most_one_sequence(spark, small_dir):
    pieces_pdf = jobs.packed_sequences(spark, small_dir).toPandas()
    sequence_lengths = pieces_pdf.groupby("sequence_id")["length"].sum()
    assert (
        sequence_lengths.max() <= 4096
        and len(sequence_lengths) < sequence_lengths.sum() / 4096 + 2
    )


def test_token_count_is_at_least_word_count(spark, small_dir):
    counts_pdf = join_with_input_table(
        jobs.unigram_token_counts(spark, small_dir), small_dir, "documents"
    )
    assert (counts_pdf["n_tokens"] >= counts_pdf["text"].map(words_of).map(len)).all()


def test_cli_publishes_job_output(spark, small_dir, tmp_path):
    job_name = "document_fingerprints"
    main([job_name, "--data", small_dir, "--output", str(tmp_path)])
    output_pdf = join_with_input_table(
        read_published(spark, f"{tmp_path}/{job_name}", job_name),
        small_dir,
        "documents",
    )
    assert (
        output_pdf["fingerprint"].nunique()
        == output_pdf["text"].nunique()
        < len(output_pdf)
    )


def test_explicit_arrow_batch_size_is_not_overridden(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    limit_arrow_batch_size(session)
    assert int(session.conf.get(config_key)) < 2**22
    session.conf.set(config_key, "1g")
    limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == "1g"
