"""Command-line interface. See ``python -m pubweave --help``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from itertools import groupby
from pathlib import Path

from pyspark.sql import SparkSession

from pubweave.catalog import discover_jobs, get_job_settings, parse_settings
from pubweave.plans.intake.reading import QUARANTINE
from pubweave.plans.intake.whole_run import merge_exports
from pubweave.plans.merge.deliveries import read_report
from pubweave.plans.upkeep.store import PublicationStore
from pubweave.rules import DEFAULT_RULES, MergeRules
from pubweave.session import build_session
from pubweave.sources.csv_output import write_csv
from pubweave.sources.layouts import DIMENSIONS, WOS
from pubweave.sources.tables import get_table_path, write_table
from pubweave.streaming.intake import ingest_landing_folders
from pubweave.streaming.jobs import STREAMING_TABLES, follow
from pubweave.workspace import join_path, cleanup_scratch_dir

_QUARANTINE_INTERVAL_SECONDS = 600


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session."""
    options = parse_arguments(argv)
    if options.command == "jobs":
        _list_jobs()
        return
    spark = build_session(f"pubweave {options.command}")
    try:
        options.action(spark, options)
    finally:
        cleanup_scratch_dir(spark)
        spark.stop()


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate arguments. Call ``options.action(spark, options)`` to run the command."""
    parser = argparse.ArgumentParser(
        prog="pubweave", description="Merge publication exports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--output", required=True, help="folder for the results")
    rules_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    rules_parser.add_argument(
        "--rules", type=_read_rules, default=DEFAULT_RULES, help="a JSON file"
    )
    polling_parser = argparse.ArgumentParser(add_help=False)
    polling_parser.add_argument(
        "--every", help="poll at this interval, as in '5 minutes'; default: once"
    )

    merge_parser = subparsers.add_parser(
        "merge", parents=[rules_parser], help="merge folders of raw exports"
    )
    merge_parser.add_argument("--wos", help="folder of WoS workbooks")
    merge_parser.add_argument("--dimensions", help="folder of Dimensions exports")
    merge_parser.add_argument(
        "--dimensions-format", choices=["xlsx", "csv"], default="xlsx"
    )
    for source in ("wos", "dimensions"):
        merge_parser.add_argument(
            f"--{source}-sheets", nargs="+", help="sheet names to try in turn"
        )
        merge_parser.add_argument(
            f"--{source}-header-rows", nargs="+", type=int, help="rows to try"
        )
    merge_parser.add_argument(
        "--rows-per-file", type=int, help="write lists in load order, cut like this"
    )
    merge_parser.set_defaults(action=_merge)

    run_parser = subparsers.add_parser(
        "run", parents=[rules_parser], help="run one job on a folder of tables"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a setting"
    )
    run_parser.set_defaults(action=_run)

    load_parser = subparsers.add_parser(
        "load", parents=[rules_parser], help="add new records to a stored list"
    )
    load_parser.add_argument(
        "number", type=int, help="the load's number; higher than any before"
    )
    load_parser.add_argument("--wos", help="Parquet table of new WoS records")
    load_parser.add_argument(
        "--dimensions", help="Parquet table of new Dimensions records"
    )
    load_parser.set_defaults(action=_load)

    follow_parser = subparsers.add_parser(
        "follow", parents=[rules_parser, polling_parser], help="keep a table current"
    )
    follow_parser.add_argument("table", choices=STREAMING_TABLES)
    follow_parser.add_argument(
        "--feeds", required=True, help="folder with a landing folder per feed"
    )
    follow_parser.set_defaults(action=_follow)

    watch_parser = subparsers.add_parser(
        "watch", parents=[common_parser, polling_parser], help="take in new workbooks"
    )
    watch_parser.add_argument(
        "--wos", required=True, help="folder in which WoS workbooks land"
    )
    watch_parser.add_argument(
        "--dimensions", required=True, help="the same for Dimensions"
    )
    watch_parser.set_defaults(action=_watch)

    options = parser.parse_args(argv)
    if options.command in ("merge", "load") and not (options.wos or options.dimensions):
        parser.error("give --wos, --dimensions or both")
    if options.command == "run":
        if options.job not in discover_jobs():
            run_parser.error(f"unknown job {options.job!r}; 'pubweave jobs' lists them")
        try:
            options.settings = parse_settings(discover_jobs()[options.job], options.set)
        except ValueError as error:
            run_parser.error(str(error))
    return options


def _read_rules(path: str) -> MergeRules:
    try:
        return MergeRules.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _list_jobs() -> None:
    for category, jobs in groupby(
        discover_jobs().values(), lambda job: job.__module__.split(".")[2]
    ):
        print(category)
        for job in jobs:
            settings = "".join(
                f" [{name}={value}]" for name, value in get_job_settings(job).items()
            )
            print(f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}{settings}")


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    merge_exports(
        spark,
        options.wos,
        options.dimensions,
        options.output,
        options.rules,
        options.dimensions_format,
        WOS.placed(options.wos_sheets, options.wos_header_rows),
        DIMENSIONS.placed(options.dimensions_sheets, options.dimensions_header_rows),
        options.rows_per_file,
    )
    for name, count in read_report(spark, options.output).first().asDict().items():
        print(f"{name:16}{count:>14,}")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    available_kwargs = {"output_dir": options.output}
    if options.rules is not DEFAULT_RULES:
        available_kwargs["rules"] = options.rules
    job_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    results_dir = join_path(options.output, "results")
    result_df = job(spark, options.data, **job_kwargs, **options.settings)
    written_df = write_table(result_df, results_dir, options.job)
    print(f"{written_df.count():,} rows in {get_table_path(results_dir, options.job)}")


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    wos_df, dimensions_df = (
        spark.read.parquet(path) if path else None
        for path in (options.wos, options.dimensions)
    )
    store = PublicationStore(spark, options.output, options.rules)
    if options.number in store.loads():
        print(f"Load {options.number} was applied earlier and is skipped")
    store.apply_load(options.number, wos_df, dimensions_df)
    print(f"{store.publications().count():,} publications listed")


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    stream = follow(
        spark,
        options.table,
        options.feeds,
        options.output,
        options.rules,
        options.every,
    )
    print(f"{stream.wait().count():,} rows in {options.table}")


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    stream = ingest_landing_folders(
        spark, options.wos, options.dimensions, options.output, options.every
    )
    terminated = False
    while not terminated:
        terminated = stream.query.awaitTermination(_QUARANTINE_INTERVAL_SECONDS)
        write_csv(stream.quarantined().hint("rebalance"), options.output, QUARANTINE)
    print(f"{stream.read().count():,} records taken in so far")
