"""Load, update and report on a warehouse of startup, investor and stock-market data."""

from __future__ import annotations

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from venturelake.functions.numbers import SEED
from venturelake.jobs.dashboard import build_dashboard
from venturelake.jobs.export import export_warehouse
from venturelake.jobs.extract import extract_operational_tables
from venturelake.jobs.increments import extend_warehouse
from venturelake.jobs.market import MARKET_FACT, bootstrap_quote_cache, refresh_market
from venturelake.jobs.refresh import LoadOptions, full_refresh
from venturelake.jobs.sql import run_sql
from venturelake.jobs.training import train_models
from venturelake.jobs.updates import (
    update_and_reload,
    update_sources,
    ensure_writable_copy,
)
from venturelake.ml.funding import COMPACT_FUNDING_SETTINGS, FundingSettings
from venturelake.ml.segments import SegmentSettings
from venturelake.ml.success import SuccessSettings
from venturelake.ml.trees import Boosting, Forest
from venturelake.operators.cleansing import row_counts
from venturelake.plans.updates import PAYLOAD_COLUMNS
from venturelake.queries import (
    analyses,
    dashboard,
    features,
    market,
    models,
    quality,
    streams,
    updates,
    warehouse,
)
from venturelake.schemas import WAREHOUSE_SCHEMAS
from venturelake.sources.catalog import Location, Sources
from venturelake.sources.jdbc import Database
from venturelake.sources.store import TableStore
from venturelake.streaming.funding import stream_quarterly_funding
from venturelake.streaming.ingest import read_stream
from venturelake.streaming.market import stream_market_refresh
from venturelake.streaming.revenue import stream_fact_revenue, stream_latest_metrics
from venturelake.streaming.updates import stream_updates

QUERIES = {
    name: function
    for module in (
        quality,
        warehouse,
        dashboard,
        analyses,
        market,
        updates,
        features,
        models,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_MAX_DISPLAY_ROWS = 50

_FOLDER_OPTION_HELP = {
    "arrivals": "the folder whose <table>.parquet receives new files",
    "cache": "the folder of the quote cache",
    "copy": "the folder of the writable copy of the sources",
    "folder": "the folder with the source tables",
    "output": "the folder for the result tables",
    "staging": "the folder for the extracted tables",
    "store": "the folder of the tables",
    "warehouse": "the folder of the warehouse",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Configure the master, memory and partition counts through `spark-submit` or `--conf`."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("venturelake").setLevel(logging.INFO)
    spark_conf = {
        "spark.app.name": f"venturelake {options.command}",
        "spark.ui.enabled": "false",
    } | dict(options.conf)
    options.run(SparkSession.builder.config(map=spark_conf).getOrCreate(), options)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = ArgumentParser(prog="venturelake", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            if path_arg == "sources":
                sources_help = "folders, SQLite files or JDBC URLs; the first that holds a table supplies it"
                subparser.add_argument(
                    "--sources",
                    type=_location,
                    nargs="+",
                    required=True,
                    help=sources_help,
                )
                subparser.add_argument(
                    "--split-csv",
                    action="store_true",
                    help="allowed if no value holds a line break",
                )
            else:
                subparser.add_argument(
                    f"--{path_arg}", required=True, help=_FOLDER_OPTION_HELP[path_arg]
                )
        return subparser

    extract_parser = add_command("extract", _extract, "staging")
    for system_flag in ("--startup-system", "--investor-system"):
        extract_parser.add_argument(
            system_flag,
            type=_location,
            required=True,
            help="a SQLite file or a JDBC URL",
        )

    refresh_parser = add_command("refresh", _refresh, "sources", "warehouse")
    refresh_parser.add_argument(
        "--run-id", help="a name under which a stopped load can be continued"
    )
    add_command("extend", _extend, "sources", "warehouse")
    add_command("unused", _unused, "store")
    add_command("update", _update, "sources", "copy").add_argument(
        "--warehouse", help="a warehouse to reload afterwards"
    )

    for subparser in (
        add_command("bootstrap-quotes", _bootstrap_quotes, "sources", "cache"),
        add_command("market", _market, "sources", "cache", "warehouse"),
    ):
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="by default the time of the newest bar",
        )

    add_command("dashboard", _dashboard, "warehouse", "output")
    train_parser = add_command("train", _train, "warehouse", "output")
    train_parser.add_argument("--seed", type=int, default=SEED)
    train_parser.add_argument(
        "--partitions",
        type=int,
        help="the tasks of each pass over the rows; by default one per core",
    )
    train_parser.add_argument(
        "--compact",
        action="store_true",
        help="start from the small sizes of the funding models",
    )
    for model_flag in ("--success-forest", "--funding-forest", "--funding-boosting"):
        train_parser.add_argument(
            model_flag, type=int, nargs=2, metavar=("TREES", "DEPTH")
        )

    export_parser = add_command("export", _export, "warehouse")
    export_parser.add_argument(
        "--database", type=_database, required=True, help="a JDBC URL"
    )
    export_parser.add_argument(
        "--market-only", action="store_true", help="replace only the market facts"
    )

    sql_parser = add_command("sql", _sql, "store")
    sql_parser.add_argument(
        "text", help="Spark SQL, with a :name marker for each parameter"
    )
    sql_parser.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="their values, as a JSON object",
    )
    query_parser = add_command("query", _query, "folder")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:<30}{function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    for subparser in (sql_parser, query_parser):
        subparser.add_argument(
            "--output",
            help="a new Parquet folder for all rows; without it the first are shown",
        )

    stream_updates_parser = add_command(
        "stream-updates", _stream_updates, "arrivals", "sources", "copy"
    )
    stream_updates_parser.add_argument("table", choices=PAYLOAD_COLUMNS)
    for subparser in (
        stream_updates_parser,
        add_command("stream-market", _stream_market, "arrivals", "warehouse"),
        add_command("stream-revenue", _stream_revenue, "arrivals", "warehouse"),
        add_command("stream-latest", _stream_latest, "arrivals", "store"),
        add_command("stream-funding", _stream_funding, "arrivals", "sources", "store"),
    ):
        subparser.add_argument(
            "--every",
            help='an interval such as "5 minutes"; without it, stop when caught up',
        )
    return parser


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Extract the six operational tables from their source databases into staging tables."""
    staged_tables = extract_operational_tables(
        spark, options.startup_system, options.investor_system, options.staging
    )
    _print_report(row_counts(staged_tables))


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild, validate and publish the whole warehouse."""
    _print_report(
        full_refresh(
            _build_sources(spark, options),
            options.warehouse,
            LoadOptions(run_id=options.run_id),
        )
    )


def _extend(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load new rows into the warehouse, preserving existing keys."""
    _print_report(extend_warehouse(_build_sources(spark, options), options.warehouse))


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List folders not referenced by the current tables. They are safe to delete when no job or reader is running."""
    _print_report(TableStore(spark, options.store).unused_folders())


def _update(spark: SparkSession, options: Namespace) -> None:
    """Apply the source_updates feed to a writable copy of the sources."""
    sources = _build_sources(spark, options)
    if options.warehouse:
        _print_report(
            update_and_reload(
                sources, sources["source_updates"], options.copy, options.warehouse
            )
        )
    else:
        _print_report(update_sources(sources, sources["source_updates"], options.copy))


def _bootstrap_quotes(spark: SparkSession, options: Namespace) -> None:
    """Initialize the quote cache and its manifest from the price bars."""
    bootstrap_quote_cache(_build_sources(spark, options), options.cache, options.as_of)


def _market(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the quote cache and the market fact table from the last month of price bars."""
    _print_report(
        refresh_market(
            _build_sources(spark, options),
            options.cache,
            options.warehouse,
            options.as_of,
        )
    )


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write the dashboard's KPI and panel tables."""
    _print_report(
        build_dashboard(spark, options.warehouse, options.output)["kpi"]
        .first()
        .asDict()
    )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train and evaluate the success classifier, the funding ensemble and the investor segmentation model."""

    def resolve_params(
        default: Forest | Boosting, overrides: list[int] | None
    ) -> Forest | Boosting:
        return type(default)(*overrides) if overrides else default

    defaults = COMPACT_FUNDING_SETTINGS if options.compact else FundingSettings()
    forest = resolve_params(defaults.forest, options.funding_forest)
    boosting = resolve_params(defaults.boosting, options.funding_boosting)
    common_kwargs = {"seed": options.seed, "partitions": options.partitions}
    results = train_models(
        spark,
        options.warehouse,
        options.output,
        SuccessSettings(
            resolve_params(SuccessSettings().forest, options.success_forest),
            **common_kwargs,
        ),
        FundingSettings(forest, boosting, **common_kwargs),
        SegmentSettings(**common_kwargs),
    )
    _print_report([row.asDict() for row in results["model_summary"].collect()])


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the warehouse to a relational database, overwriting the target tables."""
    tables = [MARKET_FACT] if options.market_only else list(WAREHOUSE_SCHEMAS)
    _print_report(export_warehouse(spark, options.warehouse, options.database, tables))


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query against a warehouse or any other table store written by a job."""
    _write_or_show(
        run_sql(TableStore(spark, options.store), options.text, options.parameters),
        options.output,
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query against a folder of source tables."""
    _write_or_show(QUERIES[options.name](spark, options.folder), options.output)


def _stream_updates(spark: SparkSession, options: Namespace) -> None:
    """Stream updates for one table into a writable copy of the sources."""
    writable_copy = ensure_writable_copy(
        _build_sources(spark, options), options.copy, {options.table, "startups"}
    )
    feed = read_stream(spark, options.arrivals, "source_updates")
    stream_updates(feed, writable_copy, options.table, options.every).awaitTermination()


def _stream_market(spark: SparkSession, options: Namespace) -> None:
    """Update the market fact table from a stream of price bars."""
    bars = read_stream(spark, options.arrivals, "price_bars")
    stream_market_refresh(
        bars, TableStore(spark, options.warehouse), options.every
    ).awaitTermination()


def _stream_revenue(spark: SparkSession, options: Namespace) -> None:
    """Stream revenue reports into the revenue fact table."""
    reports = read_stream(spark, options.arrivals, "revenue_metrics")
    store = TableStore(spark, options.warehouse)
    stream_fact_revenue(reports, store, options.every).awaitTermination()


def _stream_latest(spark: SparkSession, options: Namespace) -> None:
    """Update each startup's latest metrics from a stream of revenue reports."""
    reports = read_stream(spark, options.arrivals, "revenue_metrics")
    stream_latest_metrics(
        reports, TableStore(spark, options.store), options.every
    ).awaitTermination()


def _stream_funding(spark: SparkSession, options: Namespace) -> None:
    """Update funding totals by quarter and industry from a stream of funding rounds."""
    sources = _build_sources(spark, options)
    store = TableStore(spark, options.store)
    rounds = read_stream(spark, options.arrivals, "funding_rounds")
    stream_quarterly_funding(
        rounds, sources["startups"], sources["investors"], store, options.every
    ).awaitTermination()


def _build_sources(spark: SparkSession, options: Namespace) -> Sources:
    return Sources(spark, *options.sources, multiline_csv=not options.split_csv)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _location(text: str) -> Location:
    return _database(text) if text.startswith("jdbc:") else text


def _database(url: str) -> Database:
    """Build a `Database`, reading credentials from environment variables so other local users cannot see them."""
    env_vars = {"user": "VENTURELAKE_DB_USER", "password": "VENTURELAKE_DB_PASSWORD"}
    return Database(
        url,
        {
            name: os.environ[env_var]
            for name, env_var in env_vars.items()
            if env_var in os.environ
        },
    )


def _print_report(report: object) -> None:
    print(json.dumps(report, indent=2, default=asdict))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
