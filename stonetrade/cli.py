"""Command-line interface: `python -m stonetrade <command>`."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stonetrade.errors import (
    ChangedInputError,
    MissingDataError,
    NonReadOnlyStatementError,
)
from stonetrade.jobs import adhoc, incremental, ingest, refresh, update, versions
from stonetrade.operators.quality import batch_summary
from stonetrade.operators.selection import Selection
from stonetrade.plans.catalog import named_queries
from stonetrade.session import build_session
from stonetrade.sources import SOURCES, DEFAULT_PERIOD, LoadPeriod
from stonetrade.sources.base import read_markets
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.lake import Lake
from stonetrade.storage.tables import TableStore

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_LOCATION_HELP = {
    "data": "folder of input tables, each named <table>.parquet",
    "landed": "folder of landed response tables",
    "lake": "folder that holds the bronze, silver and gold layers",
    "bronze": "folder of the bronze layer",
    "silver": "folder of the silver layer",
    "gold": "folder of the gold layer",
    "markets": "Parquet table or CSV file of target markets",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or save its result, and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if args.command == "query":
        _check_options(parser, args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stonetrade").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except (ChangedInputError, MissingDataError, NonReadOnlyStatementError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
    if args.command == "ingest" and result.where("status = 'OK'").isEmpty():
        print("error: no source could be loaded", file=sys.stderr)
        return 1
    if (
        args.command == "verify"
        and not result.where("inserted + deleted + updated > 0").isEmpty()
    ):
        print("error: the published tables differ from a rebuild", file=sys.stderr)
        return 1
    return 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the five landed sources into bronze as one batch."""
    return ingest.ingest_sources(
        spark,
        args.landed,
        args.bronze,
        args.batch_id,
        args.ingested_at,
        _period_from_args(args),
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill bronze with the missing trade records and quotes for a period."""
    bronze = BronzeStore(spark, args.bronze)
    ingest.backfill(
        spark,
        args.landed,
        bronze,
        _period_from_args(args),
        ingest.Batch.start(args.batch_id, args.ingested_at),
    )
    return batch_summary(bronze.lineage())


def _import_bronze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import batches from flat bronze tables into a bronze layer."""
    return batch_summary(
        ingest.import_bronze_tables(spark, args.data, args.bronze).lineage()
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild all silver, gold and metric tables from bronze."""
    markets = read_markets(spark, args.markets)
    return refresh.refresh_tables(
        spark,
        args.bronze,
        args.silver,
        args.gold,
        markets,
        args.batches,
        args.keep_versions,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest and then refresh."""
    markets = read_markets(spark, args.markets)
    ingest_args = args.batch_id, args.ingested_at, _period_from_args(args)
    return refresh.ingest_and_refresh(
        spark, args.landed, args.lake, markets, *ingest_args, args.keep_versions
    )


def _refresh_fact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally refresh the export fact table from new bronze batches."""
    return incremental.refresh_lake_fact(
        TableStore(spark, args.gold), BronzeStore(spark, args.bronze)
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update all published tables to reflect data added to or removed from bronze."""
    lake = _open_lake(spark, args)
    markets = args.markets and read_markets(spark, args.markets)
    release = update.update_lake(
        BronzeStore(spark, args.bronze), lake, markets, args.keep_versions
    )
    return refresh.audit_version(lake, release.version)


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove batches from all published tables, keeping their rows in bronze."""
    lake = _open_lake(spark, args)
    bronze = BronzeStore(spark, args.bronze)
    batches = {
        source: [batch_id for name, batch_id in args.batches if name == source]
        for source in SOURCES
    }
    release = update.withdraw_batches(
        bronze, lake, batches, keep_versions=args.keep_versions
    )
    return refresh.audit_version(lake, release.version)


def _expire(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Expire old versions, making them unreadable, and list their paths for storage retention tools to delete."""
    return spark.createDataFrame(
        [(path,) for path in _open_lake(spark, args).expire(args.keep_versions)],
        "path string",
    )


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count changed rows per table between two versions, or list the changed rows of one table."""
    lake = _open_lake(spark, args)
    version_range = (args.since, args.version)
    return (
        versions.table_changes(lake, args.table, *version_range)
        if args.table
        else versions.change_summary(lake, *version_range)
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore a retained version as the current one, without copying data."""
    lake = _open_lake(spark, args)
    return refresh.audit_version(
        lake, versions.restore_version(lake, args.version, args.keep_versions).version
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare every published row with a rebuild from bronze, and fail on any mismatch."""
    return versions.verify_lake(
        BronzeStore(spark, args.bronze), _open_lake(spark, args)
    ).orderBy("table_name")


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a read-only SQL statement over the published tables."""
    parameters = {name: _parse_literal(text) for name, text in args.values}
    return adhoc.query_gold(
        TableStore(spark, args.gold), args.statement, parameters, args.version
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of tables."""
    query = named_queries()[args.name]
    parameters = inspect.signature(query).parameters
    return query(
        spark,
        args.data,
        **{name: _parse_option(parameters[name], text) for name, text in args.values},
    )


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(TableStore(spark, args.silver), TableStore(spark, args.gold))


def _parse_source_batch(text: str) -> tuple[str, str]:
    source, batch_id = _parse_assignment(text)
    if source not in SOURCES:
        raise argparse.ArgumentTypeError(
            f"{source!r} is not one of the sources: {', '.join(SOURCES)}"
        )
    return source, batch_id


def _parse_retention(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("at least 1 version must be kept")
    return int(text)


def _period_from_args(args: argparse.Namespace) -> LoadPeriod:
    return LoadPeriod(args.first_year, args.last_year, args.first_day)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_literal(text: str) -> Any:
    """Parse `text` as JSON, falling back to the raw string."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def _parse_option(parameter: inspect.Parameter, text: str) -> Any:
    if parameter.annotation is datetime:
        return datetime.fromisoformat(text)
    if parameter.annotation is LoadPeriod:
        fields = json.loads(text)
        return LoadPeriod(
            **fields
            | {
                "first_day": date.fromisoformat(
                    fields.get("first_day", str(LoadPeriod.first_day))
                )
            }
        )
    if issubclass(Selection, parameter.annotation):
        return Selection(**json.loads(text))
    return text if issubclass(str, parameter.annotation) else _parse_literal(text)


def _check_options(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    valid_options = list(inspect.signature(named_queries()[args.name]).parameters)[2:]
    for name, _ in args.values:
        if name not in valid_options:
            parser.error(
                f"{args.name} has no option {name}; it has: {', '.join(valid_options) or 'none'}"
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stonetrade", description="Export-trade analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *locations: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for location in locations:
            command.add_argument(
                f"--{location}",
                required=True,
                metavar="PATH",
                help=_LOCATION_HELP[location],
            )
        command.add_argument(
            "--master",
            help="Spark master; by default that of spark-submit, or local[*]",
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        return command

    load_parsers = add_command("ingest", _ingest, "landed", "bronze"), add_command(
        "backfill", _backfill, "landed", "bronze"
    )
    run_parser = add_command("run", _run, "landed", "lake", "markets")
    for command in (*load_parsers, run_parser):
        command.add_argument(
            "--first-year",
            type=int,
            default=DEFAULT_PERIOD.first_year,
            help="of trade records",
        )
        command.add_argument(
            "--last-year",
            type=int,
            default=DEFAULT_PERIOD.last_year,
            help="of trade records",
        )
        command.add_argument(
            "--first-day",
            type=date.fromisoformat,
            default=DEFAULT_PERIOD.first_day,
            help="of quotes",
        )
        command.add_argument(
            "--batch-id", help="give a retry the same id, and nothing is loaded twice"
        )
        command.add_argument(
            "--ingested-at",
            type=datetime.fromisoformat,
            help="by default the current UTC time",
        )
    add_command("import-bronze", _import_bronze, "data", "bronze")
    refresh_parser = add_command(
        "refresh", _refresh, "bronze", "silver", "gold", "markets"
    )
    refresh_parser.add_argument(
        "--batches",
        choices=("all", "latest"),
        default="all",
        help="'latest' if each batch holds the whole history",
    )
    add_command("refresh-fact", _refresh_fact, "bronze", "gold")
    update_parser = add_command("update", _update, "bronze", "silver", "gold")
    update_parser.add_argument(
        "--markets",
        metavar="PATH",
        help=f"{_LOCATION_HELP['markets']}; by default the radar's own",
    )
    withdraw_parser = add_command("withdraw", _withdraw, "bronze", "silver", "gold")
    withdraw_parser.add_argument(
        "batches", type=_parse_source_batch, nargs="+", metavar="SOURCE=BATCH_ID"
    )
    expire_parser = add_command("expire", _expire, "silver", "gold")
    changes_parser = add_command("changes", _changes, "silver", "gold")
    changes_parser.add_argument(
        "--version", type=int, help="of the lake; by default the newest"
    )
    changes_parser.add_argument(
        "--since",
        type=int,
        metavar="VERSION",
        help="by default the one before; 0 is the empty lake",
    )
    changes_parser.add_argument(
        "--table",
        choices=versions.TABLE_KEYS,
        metavar="NAME",
        help="list this table's changed rows",
    )
    add_command("verify", _verify, "bronze", "silver", "gold")
    restore_parser = add_command("restore", _restore, "silver", "gold")
    restore_parser.add_argument("version", type=int)
    for command in (
        run_parser,
        refresh_parser,
        update_parser,
        withdraw_parser,
        restore_parser,
        expire_parser,
    ):
        command.add_argument(
            "--keep-versions",
            type=_parse_retention,
            required=command is expire_parser,
            metavar="N",
            help="expire older versions",
        )

    sql_parser = add_command("sql", _sql, "gold")
    query_parser = add_command("query", _query, "data")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--version", type=int, help="of the lake; by default the tables as they are now"
    )
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see the list command"
    )
    for command, help_text in (
        (sql_parser, "value of a :NAME marker"),
        (query_parser, "option of the query, such as output_dir"),
    ):
        command.add_argument(
            "--set",
            dest="values",
            type=_parse_assignment,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=help_text,
        )
    subparsers.add_parser("list", help="List the named queries.")
    return parser
