"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlift.llm.batches import limit_arrow_batch_size
from ledgerlift.llm.corpus import IS_HELD_OUT, read_corpus_table, read_training_labels
from ledgerlift.llm.fingerprints import Syncmers
from ledgerlift.llm.jaccard_join import JaccardJoin
from ledgerlift.llm.mixing import Mix, mix_sources, repeating_weights
from ledgerlift.llm.packing import Capacity, assemble_sequences, pack_pieces
from ledgerlift.llm.quality_classifier import co_train, featurize_documents
from ledgerlift.llm.quality_rules import RATIOS, apply_quality_rules
from ledgerlift.llm.sharding import assign_shards, write_shards
from ledgerlift.llm.token_counts import count_tokens
from ledgerlift.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from ledgerlift.llm.toxicity import fit_toxicity
from ledgerlift.llm.url_filter import apply_url_rules
from ledgerlift.operators.joins import lookup_join
from ledgerlift.runtime import materialize, scratch_folder, scratch_scope
from ledgerlift.sources.tables import create_literal_table

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_CAPACITY = Capacity(tokens=4096)
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Each rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_TEXT_DIGESTS = ("octet_length(text) + 1L AS size", "crc32(text) AS text_crc32")


def read_documents_for_udfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, limiting the session's Arrow batch size for Python UDFs."""
    limit_arrow_batch_size(spark)
    return read_corpus_table(spark, data_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and apply the default rules.

    ``base_failed`` flags documents that are too short or mostly repetitive; these are never kept.
    """
    return apply_quality_rules(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "kept",
        "failed_rules",
        *RATIOS,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, training on labels that are not ``held_out``."""
    features = featurize_documents(read_documents_for_udfs(spark, data_dir))
    classifier = co_train(features, read_training_labels(spark, data_dir, "quality"))
    return features.withColumn("scores", classifier.scores(col("views"))).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "scores.score",
        f"int(scores.score >= {QUALITY_THRESHOLD}D) AS predicted",
        f"scores.score >= {QUALITY_THRESHOLD}D AS kept",
        "scores.content_score",
        "scores.metadata_score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on labels that are not ``held_out``."""
    documents = read_documents_for_udfs(spark, data_dir)
    model = fit_toxicity(documents, read_training_labels(spark, data_dir, "toxic"))
    return model.scores(documents).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "margin",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document so that its versions can be compared without the full text."""
    fingerprint = Syncmers().fingerprint(col("text")).alias("fingerprint")
    return read_documents_for_udfs(spark, data_dir).select("doc_id", fingerprint)


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return JaccardJoin(width=4, threshold=0.85).components(
        read_documents_for_udfs(spark, data_dir)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packed_pieces`` on all documents, dropping the token ids but keeping their CRC."""
    return build_packed_pieces(
        read_documents_for_udfs(spark, data_dir), tokenizer_dir
    ).drop("ids")


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack training sequences and return each piece's position, token ``ids`` and their CRC."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_CAPACITY.tokens, END_OF_DOCUMENT_ID
    )
    sequences = assemble_sequences(
        pack_pieces(pieces, SEQUENCE_CAPACITY),
        ("piece", "start", "offset"),
        full_length=SEQUENCE_CAPACITY.tokens,
    )
    piece_ids = "zip_with(offset, lengths, (o, n) -> substring(ids, int(4 * o + 1), int(4 * n)))"
    return sequences.selectExpr(
        "sequence_id",
        f"inline(arrays_zip(doc_ids, piece, start, lengths, offset, {piece_ids}))"
        " AS (doc_id, piece, start, length, offset, ids)",
    ).selectExpr(
        *pieces.drop("ids").columns,
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    vocabulary_path = resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    return count_tokens(read_documents_for_udfs(spark, data_dir), vocabulary_path)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``; unmatched pages are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_literal_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and return the size and CRC of each stored text.

    ``law`` names the quantity balanced across shards. ``grown_shard`` is null because adding a
    shard redistributes all rows.
    """
    sharded = shard_documents(spark, data_dir, scratch_folder(spark))
    return sharded.selectExpr(
        "doc_id",
        *_TEXT_DIGESTS,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def shard_documents(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Shuffle the texts into shards of equal row count in a new directory, and read them back."""
    # Ids may be null or duplicated, so use the source file and row index as the join key.
    join_keys = ["file", "line"]
    texts = read_corpus_table(spark, data_dir).selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(string(text), '') AS text",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.row_index AS line",
    )
    with scratch_scope():
        row_keys = materialize(texts.selectExpr("doc_id", *_TEXT_DIGESTS, *join_keys))
        assignments = assign_shards(row_keys, NUM_SHARDS, row_keys.columns).select(
            *join_keys, "slot", "shard"
        )
        sharded = lookup_join(texts, materialize(assignments), join_keys, "inner").drop(
            *join_keys
        )
        write_shards(sharded, path)
    return spark.read.schema(sharded.schema).parquet(path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``build_weighted_mix`` takes from each document."""
    usage = build_weighted_mix(read_corpus_table(spark, data_dir)).usage
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def build_weighted_mix(documents: DataFrame) -> Mix:
    """Build a corpus-sized mix, cycling through ``SOURCE_WEIGHTS``, capped at three epochs."""
    return mix_sources(
        documents, repeating_weights(*SOURCE_WEIGHTS), volume=1.0, max_epochs=3
    )
