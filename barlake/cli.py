"""CLI for running the daily pipeline stages on a lake and queries on a folder of input tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

import barlake
from barlake.plans.bronze import run_bronze
from barlake.plans.daily import run_daily
from barlake.plans.gold import run_gold
from barlake.plans.history import attach_tables, import_tables, summarise_partitions
from barlake.plans.publishing import refresh_catalog
from barlake.plans.silver import run_silver
from barlake.plans.views import register_views
from barlake.queries import Query, table_queries
from barlake.session import get_or_create_session
from barlake.sources.downloads import read_landing_folder
from barlake.sources.lake import BRONZE, DATASETS, PARTITION_COLUMN, SILVER, Lake
from barlake.sources.tables import Tables, write_table

Options = argparse.Namespace

_ARGUMENTS = {
    "dataset": {"choices": [dataset.name for dataset in DATASETS]},
    "statement": {"help": "for example: SELECT * FROM asset_ranking"},
    "--lake": {"required": True, "help": "the lake's folder"},
    "--tables": {"required": True, "help": "the folder of the input tables"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "identifies the run; ISO 8601, UTC unless it has an offset (default: %(default)s)",
    },
    "--landing": {
        "help": "read CSV files under symbol=<ticker>/, not the download table"
    },
    "--header-lines": {
        "type": int,
        "default": 1,
        "help": "header lines per landing file",
    },
    "--latest-only": {
        "action": "store_true",
        "help": "use only the newest day's snapshots",
    },
    "--database": {"default": "barlake", "help": "the database of the gold tables"},
    "--lake-dir": {
        "help": "the lake to run on, instead of a new one in the shared folder"
    },
    "--target": {
        "help": "where to keep the stored tables, instead of in the shared folder"
    },
    "--new-from": {
        "type": date.fromisoformat,
        "help": "the first ingestion date to merge",
    },
    "--known-before": {
        "type": date.fromisoformat,
        "help": "the first day that the catalog lacks",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "learn before this date and score from it on",
    },
    "--output": {"help": "store the whole result in this new folder, as Parquet"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
    "--master": {"help": "the Spark master, unless spark-submit sets it"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. A failed stage raises an error after its report is written."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    options.command(options)


def _import(options: Options) -> None:
    """Copy historical data from the input tables into the bronze and silver layers."""
    import_tables(_open_lake(options), _open_tables(options), BRONZE, SILVER)


def _attach(options: Options) -> None:
    """Attach the input tables so the lake reads historical data in place, without copying it."""
    attach_tables(_open_lake(options), _open_tables(options), BRONZE, SILVER)


def _bronze(options: Options) -> None:
    """Ingest the nightly downloads into bronze."""
    run_bronze(
        _open_lake(options),
        options.run_time,
        _load_downloads(options),
        _open_tables(options).watchlist,
    )


def _silver(options: Options) -> None:
    """Append each symbol's latest features to silver."""
    run_silver(_open_lake(options), options.run_time)


def _gold(options: Options) -> None:
    """Append the ranking and the alerts to gold."""
    run_gold(_open_lake(options), options.run_time, latest_only=options.latest_only)


def _refresh(options: Options) -> None:
    """Register all gold partitions in the catalog."""
    refresh_catalog(_open_lake(options), options.database)


def _daily(options: Options) -> None:
    """Run bronze, silver, gold and the catalog refresh; reuse a run time to resume that run."""
    inputs = _load_downloads(options), _open_tables(options).watchlist
    run_daily(_open_lake(options), options.run_time, *inputs, options.database)


def _preview(options: Options) -> None:
    """Print the schema and the first rows of one of the lake's datasets."""
    df = _open_lake(options).read(
        next(d for d in DATASETS if d.name == options.dataset)
    )
    df.printSchema()
    df.show(options.rows, truncate=False)


def _inventory(options: Options) -> None:
    """Count the lake's rows and assets per dataset and ingestion date, newest first."""
    inventory_df = summarise_partitions(_open_lake(options))
    _write_or_show(
        inventory_df.orderBy(PARTITION_COLUMN, "dataset", ascending=[False, True]),
        options,
    )


def _sql(options: Options) -> None:
    """Run a Spark SQL statement over views of the lake."""
    lake = _open_lake(options)
    register_views(lake)
    _write_or_show(lake.spark.sql(options.statement), options)


def _query(options: Options) -> None:
    """Run a query on the input tables."""
    query_kwargs = {
        name: getattr(options, name) for name in _get_query_parameters(options.query)
    }
    _write_or_show(
        options.query(
            get_or_create_session(options.master), options.tables, **query_kwargs
        ),
        options,
    )


def _list(options: Options) -> None:
    """List the available queries."""
    for name, query in sorted(table_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        write_table(df, options.output)
    else:
        df.show(options.rows, truncate=False)


def _open_lake(options: Options) -> Lake:
    return Lake(get_or_create_session(options.master), options.lake)


def _open_tables(options: Options) -> Tables:
    return Tables(get_or_create_session(options.master), options.tables)


def _load_downloads(options: Options) -> DataFrame:
    tables = _open_tables(options)
    if options.landing:
        return read_landing_folder(tables.spark, options.landing, options.header_lines)
    return tables.downloads


def _get_query_parameters(query: Query) -> dict[str, object]:
    """Return a query's parameters and their defaults, excluding the session and tables folder."""
    _, _, *extra_parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in extra_parameters}


def _build_parser() -> argparse.ArgumentParser:
    run_args = ["--lake", "--run-time"]
    source_args = ["--tables", "--landing", "--header-lines"]
    output_args = ["--output", "--rows"]
    commands = {
        _import: ["--lake", "--tables"],
        _attach: ["--lake", "--tables"],
        _bronze: [*run_args, *source_args],
        _silver: run_args,
        _gold: [*run_args, "--latest-only"],
        _refresh: ["--lake", "--database"],
        _daily: [*run_args, *source_args, "--database"],
        _preview: ["dataset", "--lake", "--rows"],
        _inventory: ["--lake", *output_args],
        _sql: ["statement", "--lake", *output_args],
        _list: [],
    }
    parser = argparse.ArgumentParser(prog="barlake", description=barlake.__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, arg_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        _add_arguments(
            subparser, arg_names, command=command, run_time=datetime.now(UTC)
        )

    query_parser = subparsers.add_parser("query", help=_query.__doc__)
    query_subparsers = query_parser.add_subparsers(
        required=True, metavar="name", help="see: barlake list"
    )
    for name, query in table_queries().items():
        defaults = _get_query_parameters(query)
        query_args = [f"--{parameter.replace('_', '-')}" for parameter in defaults]
        subparser = query_subparsers.add_parser(name, description=query.__doc__)
        _add_arguments(
            subparser,
            ["--tables", *query_args, *output_args],
            command=_query,
            query=query,
            **defaults,
        )
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, arg_names: Sequence[str], **defaults: object
) -> None:
    for name in (*arg_names, "--master"):
        parser.add_argument(name, **_ARGUMENTS[name])
    parser.set_defaults(**defaults)
