"""Run one corpus job on a folder of Parquet tables, and publish its result."""

import argparse
from collections.abc import Sequence

from ledgerlift.llm import jobs
from ledgerlift.runtime import scratch_scope, session_builder
from ledgerlift.sources.publishing import job_folder, publish

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_verdicts,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.url_verdicts,
        jobs.document_fingerprints,
        jobs.similarity_components,
        jobs.unigram_token_counts,
        jobs.source_mix,
        jobs.packed_sequences,
        jobs.shard_assignments,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and publish its result."""
    parser = argparse.ArgumentParser(
        prog="python -m ledgerlift.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and pages"
    )
    parser.add_argument(
        "--output", required=True, help="folder under which to publish the result"
    )
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    with scratch_scope():
        result_df = JOBS[args.job](spark, args.data)
        publish({args.job: result_df}, job_folder(spark, args.output, args.job))


if __name__ == "__main__":
    main()
