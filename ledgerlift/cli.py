"""Command-line interface: run the study on CSV files, or any job on a folder of Parquet tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerlift.plans import (
    evaluation,
    features,
    ingest,
    profiles,
    risk,
    samples,
    scoring,
    study,
    training,
    updates,
)
from ledgerlift.runtime import materialize, session_builder
from ledgerlift.sources.csv_exports import scan_applications, scan_pos_ledger
from ledgerlift.sources.portfolio import Portfolio
from ledgerlift.sources.publishing import (
    job_folder,
    publish,
    list_published_tables,
    read_published,
)
from ledgerlift.streaming import jobs as streams

_FORMATS = ("parquet", "csv", "json", "orc")
_CELL_WIDTH = 40

_JOB_MODULES = (
    study,
    ingest,
    profiles,
    features,
    risk,
    samples,
    training,
    evaluation,
    scoring,
    updates,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take a ``spark`` parameter, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(job).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On missing or invalid input, exit with a message and no traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerlift").setLevel(logging.INFO)
    try:
        args.handler(args)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"error: {exc}") from exc


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:35}{inspect.getdoc(job).splitlines()[0]}")


def _study(args: argparse.Namespace) -> None:
    spark = session_builder().getOrCreate()
    if args.strict or args.multiline:
        applications_df = materialize(
            scan_applications(spark, args.applications, args.multiline)
        )
        ledger_df = materialize(scan_pos_ledger(spark, args.ledger, args.multiline))
        lift_df = study.run_study(applications_df, ledger_df, args.output, args.format)
    else:
        portfolio = Portfolio.from_files(spark, args.applications, args.ledger)
        lift_df = study.study_portfolio(portfolio, args.output, args.format)
    lift_df.show()


def _run(args: argparse.Namespace) -> None:
    spark = session_builder().getOrCreate()
    job = discover_jobs()[args.job]
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.data, output_dir=args.output)
    elif args.output:
        job_dir = job_folder(spark, args.output, args.job)
        result_df = publish({args.job: job(spark, args.data)}, job_dir)[args.job]
    else:
        result_df = job(spark, args.data)
    result_df.show(truncate=_CELL_WIDTH)


def _show(args: argparse.Namespace) -> None:
    spark = session_builder().getOrCreate()
    for name in args.tables or list_published_tables(spark, args.path):
        print(name)
        read_published(spark, args.path, name, args.format).show(truncate=_CELL_WIDTH)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlift", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(handler=_list)

    study_parser = subparsers.add_parser(
        "study", help="run the whole study on CSV files"
    )
    study_parser.set_defaults(handler=_study)
    study_parser.add_argument(
        "--applications", required=True, help="CSV file, folder or pattern"
    )
    study_parser.add_argument(
        "--ledger", required=True, help="CSV file, folder or pattern"
    )
    study_parser.add_argument("--output", required=True, help="folder for the reports")
    study_parser.add_argument("--format", default="parquet", choices=_FORMATS)
    study_parser.add_argument(
        "--strict",
        action="store_true",
        help="for clean exports with one application per customer: fail on corrupt text instead "
        "of setting it aside",
    )
    study_parser.add_argument(
        "--multiline",
        action="store_true",
        help="as --strict, but quoted text may span lines",
    )

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.set_defaults(handler=_run)
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name from the list command",
    )
    run_parser.add_argument("--data", required=True, help="folder of the job's inputs")
    run_parser.add_argument(
        "--output", help="folder under which the result is published"
    )

    show_parser = subparsers.add_parser(
        "show", help="print the first rows of published tables"
    )
    show_parser.set_defaults(handler=_show)
    show_parser.add_argument(
        "path", help="the output folder of a study, or <output>/<job>"
    )
    show_parser.add_argument("tables", nargs="*", help="all tables if none is named")
    show_parser.add_argument("--format", default="parquet", choices=_FORMATS)
    return parser
