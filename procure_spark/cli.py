"""Command-line interface, callable from any scheduler: ``python -m procure_spark COMMAND``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from procure_spark.domains import DOMAINS, Domain, configured_domains, domain_named
from procure_spark.gold.reconciliation import VALUE_GROUPS
from procure_spark.gold.views import (
    VERSION_MODES,
    publish_aliases,
    publish_gold,
    store_gold,
)
from procure_spark.plans.extract import DEFAULT_ROW_LIMIT, extract
from procure_spark.plans.increment import SCHEDULED_ROW_LIMIT, run_increment
from procure_spark.plans.maintenance import compact
from procure_spark.plans.requests import run_request
from procure_spark.session import build_session
from procure_spark.sources.changes import ChangeSource
from procure_spark.sources.database import Database
from procure_spark.sources.dataset import Dataset
from procure_spark.sources.lake import Lake
from procure_spark.streaming.bookmark import load_new_files

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "plans",
    "gold",
    "rules",
    "history",
    "audits",
    "reports",
    "streaming",
    "matching",
    "models",
)
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        _resolve_feeds(args)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("procure_spark").setLevel(logging.INFO)
    return args.command(args) or 0


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of each package's ``jobs`` module, keyed by name."""
    modules = [
        import_module(f"procure_spark.{package}.jobs") for package in JOB_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _resolve_feeds(args: Namespace) -> None:
    """Replace the feed names in ``args`` with built-in or configured ``Domain`` objects."""
    if "domain" in args:
        args.domain = domain_named(args.domain, args.feeds)
    if "domains" in args:
        selected_feeds = args.domains or args.feeds
        args.domains = [domain_named(name, args.feeds) for name in selected_feeds]


def _run(args: Namespace) -> int:
    """Extract and load the next batch of each feed; exit with status 1 if any feed fails."""
    lake = _open_lake(args)
    source = _build_source(lake.spark, args)
    if args.request is None:
        report = run_increment(lake, source, args.domains, args.row_limit)
    else:
        report = run_request(lake, source, args.request, args.feeds, args.row_limit)
    _show_all_rows(report)
    return 0 if report.filter("status = 'failed'").isEmpty() else 1


def _extract(args: Namespace) -> None:
    """Extract a feed's next batch to CSV and advance its cursor, without loading the batch."""
    lake = _open_lake(args)
    print(extract(lake, _build_source(lake.spark, args), args.domain, args.row_limit))


def _load(args: Namespace) -> None:
    """Load a feed's unprocessed bronze files into silver, regardless of their producer."""
    for report in load_new_files(_open_lake(args), args.domain):
        print(report)


def _compact(args: Namespace) -> None:
    """Compact a feed's silver table, dropping superseded versions and merging small files."""
    _show_all_rows(compact(_open_lake(args), args.domain).orderBy("year", "month"))


def _publish(args: Namespace) -> None:
    """Create the aliases and business views in the catalog, and optionally write snapshots."""
    lake = _open_lake_with_views(args)
    if args.snapshots:
        store_gold(lake, args.versions, args.attribute_by)
    _show_all_rows(
        lake.spark.sql(f"SHOW TABLES IN `{lake.database}`").filter("NOT isTemporary")
    )


def _sql(args: Namespace) -> None:
    """Run a SQL statement over the aliases and business views."""
    _write_or_show(_open_lake_with_views(args).spark.sql(args.statement), args)


def _job(args: Namespace) -> None:
    """Run a named job on a folder of Parquet tables."""
    _write_or_show(discover_jobs()[args.name](build_session(), args.dataset), args)


def _jobs(_: Namespace) -> None:
    """List the available jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _open_lake(args: Namespace) -> Lake:
    return Lake(build_session(), args.lake, args.database)


def _open_lake_with_views(args: Namespace) -> Lake:
    lake = _open_lake(args)
    publish_aliases(lake, args.versions, args.feeds[len(DOMAINS) :])
    publish_gold(lake, args.versions, args.attribute_by)
    return lake


def _build_source(spark: SparkSession, args: Namespace) -> ChangeSource:
    if args.dataset:
        return Dataset(spark, args.dataset)
    properties = json.loads(args.jdbc.read_text(encoding="utf-8"))
    return Database(spark, properties.pop("url"), properties)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_all_rows(report: DataFrame) -> None:
    report.show(report.count(), truncate=False)


def _feeds(path: str) -> tuple[Domain, ...]:
    return configured_domains(json.loads(Path(path).read_text(encoding="utf-8")))


def _row_limit(text: str) -> int | None:
    if text == "all":
        return None
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"expected a positive number or 'all', not {text!r}")
    return int(text)


def _build_parser() -> ArgumentParser:
    lake_args, source_args, feed_args, view_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    lake_args.add_argument("--lake", required=True, help="the lake's root folder")
    lake_args.add_argument(
        "--database", default="silver", help="its database in the catalog"
    )
    lake_args.add_argument(
        "--feeds", type=_feeds, default=DOMAINS, help="a JSON list of further feeds"
    )
    source_group = source_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--jdbc", type=Path, help="a JSON file with the url and other JDBC options"
    )
    source_group.add_argument(
        "--dataset", help="a folder with Parquet copies of the source tables"
    )
    feed_args.add_argument("domain", help="a feed's name, such as GRN")
    view_args.add_argument("--versions", choices=VERSION_MODES, default="all")
    view_args.add_argument("--attribute-by", choices=VALUE_GROUPS, default="order_item")
    output_args.add_argument(
        "--output", help="a new Parquet folder; without it, rows are printed"
    )

    parser = ArgumentParser(prog="procure_spark")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run, lake_args, source_args)
    extract_parser = add_command("extract", _extract, lake_args, source_args, feed_args)
    feed_group = run_parser.add_mutually_exclusive_group()
    feed_group.add_argument("--domains", nargs="+", help="by default all feeds")
    feed_group.add_argument(
        "--request", help='JSON such as {"processes": [{"process": "GRN"}]}'
    )
    for command_parser, default in (
        (run_parser, SCHEDULED_ROW_LIMIT),
        (extract_parser, DEFAULT_ROW_LIMIT),
    ):
        command_parser.add_argument(
            "--row-limit", type=_row_limit, default=default, help="rows, or 'all'"
        )
    add_command("load", _load, lake_args, feed_args)
    add_command("compact", _compact, lake_args, feed_args)
    add_command("publish", _publish, lake_args, view_args).add_argument(
        "--snapshots", action="store_true"
    )
    add_command("sql", _sql, lake_args, view_args, output_args).add_argument(
        "statement"
    )
    job_parser = add_command("job", _job, output_args)
    job_parser.add_argument("name", choices=discover_jobs(), metavar="NAME")
    job_parser.add_argument("--dataset", required=True)
    add_command("jobs", _jobs)
    return parser
