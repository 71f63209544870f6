"""Load, check and query a sales star schema with Spark."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import StarloomError
from starloom.plans.loads.full import build_warehouse
from starloom.plans.loads.incremental import load_batch, load_snapshot
from starloom.plans.model import TABLES, VERSIONED
from starloom.plans.registry import jobs
from starloom.session import build_session
from starloom.sinks.database import URL_VARIABLE, database_from_environment, deliver
from starloom.sources.databases import source_database
from starloom.sources.extracts import Extracts
from starloom.sources.systems import SYSTEM_TABLES, take_extract
from starloom.streaming.jobs import STREAMING_JOBS, Landing
from starloom.warehouse.dictionary import ColumnDictionary
from starloom.warehouse.store import Warehouse

_SYSTEMS = list(dict.fromkeys(table.system for table in SYSTEM_TABLES))
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or a new one."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(spark or build_session(), options)
    except StarloomError as error:
        raise SystemExit(f"starloom: {error}") from error


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Take an extract from the source databases and planning files."""
    databases = {
        system: source_database(system, getattr(options, system)) for system in _SYSTEMS
    }
    take_extract(spark, databases, options.planning, options.extracts, options.time)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load all warehouse tables, replacing any earlier load."""
    modes = {"strict": options.strict, "resumable": options.resumable}
    _write_or_show(
        build_warehouse(
            spark,
            options.extracts,
            options.warehouse,
            options.dictionary,
            options.time,
            **modes,
        )
    )


def _append(spark: SparkSession, options: Namespace) -> None:
    """Add a batch of extracts as new versions, and repair the links that waited for it."""
    specs = [TABLES[name] for name in options.tables]
    extracts = Extracts(spark, options.extracts)
    warehouse = Warehouse(spark, options.warehouse)
    load_batch(
        extracts,
        warehouse,
        specs,
        options.batch,
        options.time,
        ColumnDictionary.from_file(options.dictionary),
    )


def _update(spark: SparkSession, options: Namespace) -> None:
    """Take in a full snapshot, storing only its new and changed rows, and repair the links that waited for it."""
    extracts = Extracts(spark, options.extracts)
    warehouse = Warehouse(spark, options.warehouse)
    load_snapshot(
        extracts,
        warehouse,
        VERSIONED,
        options.time,
        ColumnDictionary.from_file(options.dictionary),
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Deliver warehouse tables to a relational database, all of them or none."""
    database = database_from_environment(options.url)
    if database is None:
        raise SystemExit(f"name the database with --url or {URL_VARIABLE}")
    stored = Warehouse(spark, options.warehouse).snapshot()
    dictionary = ColumnDictionary.from_file(options.dictionary)
    deliver({name: stored.read(name) for name in options.tables}, database, dictionary)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query on the warehouse. A side table such as rejected/Orders is rejected_Orders here."""
    Warehouse(spark, options.warehouse).snapshot().register_views()
    _write_or_show(spark.sql(options.query), options.output)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run one audit, report, model or load by name."""
    job = jobs()[options.job]
    if options.warehouse and "target" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} uses no warehouse")
    target = {"target": options.warehouse} if options.warehouse else {}
    _write_or_show(job(spark, options.extracts, **target), options.output)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table up to date from the files that arrive in a landing folder."""
    writer = STREAMING_JOBS[options.job](
        Landing(spark, options.landing), Warehouse(spark, options.warehouse)
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Gather a table's small files into few, while nothing else writes to the warehouse."""
    with Warehouse(spark, options.warehouse).draft() as draft:
        draft.compact(options.table)


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders of replaced or unfinished writes, for a retention job to remove."""
    for folder in Warehouse(spark, options.warehouse).snapshot().unused_folders():
        print(folder)


def _write_or_show(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    shared = {
        "extracts": {"help": "folder of extract tables"},
        "warehouse": {"help": "folder of the warehouse"},
        "--dictionary": {
            "help": "JSON file to use instead of the packaged column dictionary"
        },
        "--time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "default: now, in UTC",
        },
        "--tables": {
            "nargs": "+",
            "choices": TABLES,
            "default": list(TABLES),
            "metavar": "TABLE",
        },
        "--output": {
            "help": "new folder for the whole result as Parquet; without it the first rows are shown"
        },
    }
    parser = ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *arguments: str, job_names: Sequence[str] = ()
    ) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        if job_names:
            own.add_argument(
                "job", choices=job_names, metavar="JOB", help="one of %(choices)s"
            )
        for name in arguments:
            own.add_argument(name, **shared.get(name, {}))
        return own

    extract = add(_extract, "extracts", "--time")
    for system in _SYSTEMS:
        extract.add_argument(
            f"--{system}",
            nargs="+",
            required=True,
            metavar="DB",
            help="SQLite files or a JDBC URL",
        )
    extract.add_argument(
        "--planning",
        required=True,
        help="folder with the subfolders forecast and inventory",
    )

    load = add(_load, "extracts", "warehouse", "--dictionary", "--time")
    load.add_argument(
        "--strict", action="store_true", help="stop on any rejected row or conflict"
    )
    load.add_argument(
        "--resumable",
        action="store_true",
        help="let a rerun with the same --time finish a stopped load",
    )

    append = add(_append, "extracts", "warehouse", "--dictionary", "--time", "--tables")
    append.add_argument(
        "--batch",
        required=True,
        help="name by which a second delivery of the batch is known",
    )
    # Every extract has the other tables whole, so appending them would only repeat their rows.
    append.set_defaults(tables=[spec.name for spec in VERSIONED])

    add(_update, "extracts", "warehouse", "--dictionary", "--time")

    export = add(_export, "warehouse", "--dictionary", "--tables")
    export.add_argument(
        "--url", help=f"sqlite:FOLDER or a JDBC URL; default: ${URL_VARIABLE}"
    )

    add(_sql, "warehouse", "query", "--output")

    run = add(_run, "extracts", "--output", job_names=sorted(jobs()))
    run.add_argument(
        "--warehouse", help="where the job keeps its tables; default: a scratch folder"
    )

    stream = add(_stream, "landing", "warehouse", job_names=list(STREAMING_JOBS))
    stream.add_argument(
        "--every", help="interval such as '1 minute'; default: catch up once and stop"
    )

    add(_compact, "warehouse", "table")
    add(_unused, "warehouse")
    return parser
