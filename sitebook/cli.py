"""CLI entry point. Run ``python -m sitebook`` or pass ``sitebook/__main__.py`` to spark-submit."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from sitebook.catalog import jobs
from sitebook.layout import DEFAULT_DEPARTMENT
from sitebook.plans import jobs as extract_jobs
from sitebook.plans.labels import publish_atlas_labels
from sitebook.plans.sourcing import SourcingRun
from sitebook.sinks.csv_files import write_spreadsheet_csv
from sitebook.sources.snapshots import Snapshots
from sitebook.sources.staging import StagingArea, describe_copies
from sitebook.storage import Folder, atomic_publish


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sitebook").setLevel(logging.INFO)
    # Capturing the Python call site of every column expression slows down plan construction.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    args.command(builder.appName("sitebook").getOrCreate(), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "sitebook", description="Spark jobs over the French business register."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    extract_parser = add_command("extract", _extract)
    _add_snapshot_options(extract_parser)
    extract_parser.add_argument(
        "--output-dir", required=True, help="folder for the two exports"
    )
    extract_parser.add_argument(
        "--labels", help="comma-separated lookup of district labels"
    )
    extract_parser.add_argument(
        "--department",
        default=DEFAULT_DEPARTMENT,
        help="postal prefix; empty for the whole country",
    )
    extract_parser.add_argument(
        "--mainland-only",
        action=BooleanOptionalAction,
        default=True,
        help="use only Lambert-93 geolocation",
    )
    extract_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="day for ages; default today"
    )
    extract_parser.add_argument(
        "--repair", action="store_true", help="mend damaged identifiers first"
    )
    extract_parser.add_argument(
        "--restartable", action="store_true", help="work from staged copies"
    )
    extract_parser.add_argument(
        "--resume",
        type=datetime.fromisoformat,
        metavar="STARTED_AT",
        help="continue the restartable run with these options that started at this time",
    )

    stage_parser = add_command("stage", _stage_command)
    _add_snapshot_options(stage_parser)
    stage_parser.add_argument("--staging-dir", required=True)

    labels_parser = add_command("labels", _labels_command)
    labels_parser.add_argument(
        "--atlas", required=True, help="GeoJSON file, folder or pattern"
    )
    labels_parser.add_argument(
        "--output", required=True, help="new folder for the lookup"
    )

    job_subparsers = add_command("run", _run_command).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in jobs().items():
        job_parser = job_subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        _add_job_options(job_parser, job)
    return parser


def _add_snapshot_options(parser: ArgumentParser) -> None:
    for name in Snapshots._fields:
        parser.add_argument(_to_cli_flag(name), required=True, metavar="PARQUET")


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    """Add an option for each keyword-only job parameter, inferring its type from the default."""
    parser.set_defaults(job=job)
    parser.add_argument(
        "--data-dir", required=True, help="folder with one <table>.parquet per table"
    )
    parser.add_argument(
        "--result", help="new folder for the result; without it a few rows are shown"
    )
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    for name, default in _job_defaults(job).items():
        is_multi_value = isinstance(default, tuple)
        value_type = type(default[0] if is_multi_value else default)
        parser.add_argument(
            _to_cli_flag(name),
            type={date: date.fromisoformat, type(None): str}.get(
                value_type, value_type
            ),
            nargs="+" if is_multi_value else None,
            default=default,
            help="default: %(default)s",
        )


def _job_defaults(job: Callable) -> dict:
    defaults = dict(inspect.getfullargspec(job).kwonlydefaults or {})
    # Extract jobs compute ages as of today, like the extract command. Reports use the snapshot date.
    if inspect.getmodule(job) is extract_jobs and "as_of" in defaults:
        defaults["as_of"] = date.today()
    return defaults


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _snapshots_from_args(args: Namespace) -> Snapshots:
    return Snapshots(*(getattr(args, name) for name in Snapshots._fields))


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Export sites for one department or the whole country as CSV and Parquet."""
    run = SourcingRun(
        _snapshots_from_args(args),
        args.output_dir,
        args.labels,
        department=args.department,
        mainland_only=args.mainland_only,
        as_of=args.as_of,
        repair=args.repair,
        started_at=args.resume or datetime.now(),
    )
    if args.restartable or args.resume:
        print(
            f"To continue after a stop, add --resume {run.started_at.isoformat()}",
            flush=True,
        )
        export = run.execute_restartably(spark)
    else:
        export = run.execute(spark)
    print(export.csv.path, export.parquet.path, sep="\n")


def _stage_command(spark: SparkSession, args: Namespace) -> None:
    """Copy unstaged snapshots to the staging area and print a summary of the staged copies."""
    copies = StagingArea(Folder(spark, args.staging_dir)).stage(
        _snapshots_from_args(args)
    )
    describe_copies(spark, copies).show(truncate=False)
    print(*(copy.path for copy in copies), sep="\n")


def _labels_command(spark: SparkSession, args: Namespace) -> None:
    """Build the district label lookup table from the GeoJSON atlas."""
    publish_atlas_labels(spark, args.atlas, args.output)


def _run_command(spark: SparkSession, args: Namespace) -> None:
    """Run a report, validation, model or maintenance job on a directory of register tables."""
    options = {name: getattr(args, name) for name in _job_defaults(args.job)}
    if args.result is None:
        args.job(spark, args.data_dir, **options).show(truncate=40)
        return
    with atomic_publish(Folder(spark, args.result)) as path:
        result_df = args.job(spark, args.data_dir, **options)
        if args.format == "csv":
            write_spreadsheet_csv(result_df, path)
        else:
            result_df.write.parquet(path)
