"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory, which contains
the ``labels`` used to train the two filters. All stages but the last preserve their input columns,
including extra ones, and every stage returns an empty DataFrame for empty input.
Texts are never truncated. Identical texts get identical scores, and ties go to the smaller id.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.llm import jobs
from ledgerlift.llm.batches import limit_arrow_batch_size
from ledgerlift.llm.corpus import read_corpus_table, read_training_labels
from ledgerlift.llm.jaccard_join import JaccardJoin
from ledgerlift.llm.mixing import repeat_documents
from ledgerlift.llm.quality_classifier import (
    METADATA_FIELDS,
    co_train,
    featurize_documents,
)
from ledgerlift.llm.quality_views import extract_views
from ledgerlift.llm.toxicity import fit_toxicity
from ledgerlift.runtime import scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by the co-trained classifier. Keep all rows if there are no labels.

    Rows are scored independently, and null text is treated as empty.
    """
    limit_arrow_batch_size(spark)
    with scratch_scope():
        classifier = co_train(
            featurize_documents(docs), read_training_labels(spark, sf_dir, "quality")
        )
    return docs.filter(
        classifier.scores(extract_views(METADATA_FIELDS))["score"]
        >= jobs.QUALITY_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows the language models classify as toxic. Keep all rows if there are no labels.

    Rows are scored independently, and null text is treated as empty.
    """
    limit_arrow_batch_size(spark)
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return model.keep_below(docs, jobs.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Duplicate rows are kept once. Rows with no words or a null id are not clustered and are kept.
    """
    limit_arrow_batch_size(spark)
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source mix weight, emitting each up to three times with the same id.

    A null source is treated as a separate source. Rows with no words or a null id are dropped.
    """
    return repeat_documents(docs, jobs.build_weighted_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the pieces of every row, including duplicates, into 4096-token sequences.

    Each piece includes its token ``ids``. Null or empty text yields one end-of-document token.
    """
    limit_arrow_batch_size(spark)
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_scope() as persist_result:
        docs = read_corpus_table(spark, sf_dir)
        for _, stage in intermediate_stages:
            with scratch_scope() as persist_stage_output:
                docs = persist_stage_output(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
