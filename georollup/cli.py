"""Price places from their hotels and neighbours, and run the jobs around that."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession

from georollup.catalog import BATCH_JOBS, STREAM_JOBS, Job
from georollup.operators.pricing import FILL_RADIUS_KM
from georollup.plans.enrich import enrich_places, extract_inputs
from georollup.session import build_session
from georollup.sources.database import SERVER_ENGINES, Database
from georollup.sources.database_table import DatabaseTable
from georollup.sources.stored import StoredTable
from georollup.sources.targets import WRITE_MODES, Target, write
from georollup.streaming.runner import read_feed


class UsageError(Exception):
    """Arguments that are each valid but do not go together."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("georollup").setLevel(logging.INFO)
    try:
        args.command(args)
    except UsageError as error:
        parser.error(str(error))


def _enrich(args: argparse.Namespace) -> None:
    """Run the main job: price every place and write the prices."""
    source = args.source
    database = _database(args, "source")
    target = _target(args)
    if database:
        tables = {"places": args.places_table, "hotels": args.hotels_table}
        source = extract_inputs(_session(), database, **tables)
    enrich_places(_session(), source, target, mode=args.mode, radius_km=args.radius_km)


def _copy(args: argparse.Namespace) -> None:
    """Copy, append or upsert any table into a database table or a stored table."""
    if args.mode == "upsert" and not args.keys:
        raise UsageError("an upsert needs --keys")
    database = _database(args, "source")
    if database and not args.source_table:
        raise UsageError("a database source needs --source-table")
    if database:
        table = DatabaseTable(_session(), database, args.source_table)
        rows = table.read(args.split_by, args.spread_by)
    else:
        rows = _session().read.parquet(args.source)
    write(rows, _target(args), args.mode, args.keys)


def _run(args: argparse.Namespace) -> None:
    """Run a batch job."""
    job = BATCH_JOBS[args.job]
    arguments = _arguments(job, args)
    result = job(_session(), **arguments)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job, feed = STREAM_JOBS[args.job]
    arguments = _arguments(job, args)
    stream = read_feed(_session(), args.inbox, feed, args.files_per_batch)
    job(stream, every=args.every, **arguments)


def _export(args: argparse.Namespace) -> None:
    """Write the current rows of a stored table as plain Parquet."""
    StoredTable(_session(), args.table).read().write.parquet(args.result)


def _obsolete(args: argparse.Namespace) -> None:
    """List the folders that a stored table no longer needs, to be removed between runs."""
    for folder in StoredTable(_session(), args.table).obsolete_folders():
        print(folder)


def _list(_args: argparse.Namespace) -> None:
    """List the jobs."""
    streams = {name: job for name, (job, _) in STREAM_JOBS.items()}
    for command, jobs in (("run", BATCH_JOBS), ("stream", streams)):
        for name, job in jobs.items():
            print(f"{command} {name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("georollup")


def _arguments(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """The folders that the job takes, and the options given with ``--set``."""
    parameters = inspect.signature(job).parameters
    arguments = dict(args.set)
    unknown = [name for name in arguments if name not in parameters]
    if unknown:
        raise UsageError(f"{job.__name__} has no option {', '.join(unknown)}")
    for folder in ("source", "output"):
        given = getattr(args, folder)
        if bool(given) != (folder in parameters):
            raise UsageError(
                f"{job.__name__} {'takes no' if given else 'needs'} --{folder}"
            )
        if given:
            arguments[folder] = given
    return arguments


def _option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _database(args: argparse.Namespace, side: str) -> Database | None:
    def given(setting: str) -> Any:
        return getattr(args, f"{side}_{setting}")

    variable = given("password_env")
    if variable and variable not in os.environ:
        raise UsageError(f"the environment variable {variable} is not set")
    access = {
        "user": given("user"),
        "password": os.environ[variable] if variable else None,
        "connections": given("connections"),
    }
    if given("url"):
        return Database(given("url"), **access)
    if not given("engine"):
        return None
    if not (given("host") and given("database")):
        raise UsageError(f"--{side}-engine needs --{side}-host and --{side}-database")
    return Database.on_server(
        given("engine"), given("host"), given("database"), port=given("port"), **access
    )


def _target(args: argparse.Namespace) -> Target:
    database = _database(args, "target")
    if args.load_folder and not (database and database.engine.load_statement):
        raise UsageError(
            "--load-folder needs a target that can load files, such as redshift"
        )
    if database:
        database = replace(
            database, load_folder=args.load_folder, load_role=args.load_role
        )
        return DatabaseTable(_session(), database, args.target_table)
    return StoredTable(_session(), args.target)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="georollup", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(handler: Any) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        summary = handler.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=handler)
        return added

    enrich = command(_enrich)
    _add_source_and_target(enrich, "folder with places.parquet and hotels.parquet")
    enrich.add_argument("--places-table", default="places")
    enrich.add_argument("--hotels-table", default="hotels")
    enrich.add_argument("--radius-km", type=float, default=FILL_RADIUS_KM)

    copy = command(_copy)
    _add_source_and_target(copy, "Parquet file or folder")
    copy.add_argument("--source-table")
    copy.add_argument(
        "--split-by", help="integer column that divides the database read"
    )
    copy.add_argument(
        "--spread-by", help="integer column that divides a frequent value"
    )
    copy.add_argument("--keys", nargs="+", default=[], help="key columns of an upsert")

    run = command(_run)
    _add_job(run, BATCH_JOBS)
    run.add_argument(
        "--result", help="new folder for the result as Parquet; else a preview"
    )

    stream = command(_stream)
    _add_job(stream, STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the feed's files arrive"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)

    export = command(_export)
    export.add_argument("table", help="folder of the stored table")
    export.add_argument("result", help="new folder for the Parquet files")

    command(_obsolete).add_argument("table", help="folder of the stored table")
    command(_list)
    return parser


def _add_job(parser: argparse.ArgumentParser, jobs: Sequence[str]) -> None:
    parser.add_argument("job", choices=jobs, metavar="JOB", help="see the list command")
    parser.add_argument("--source", help="folder with the input tables")
    parser.add_argument("--output", help="folder for the tables that the job keeps")
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="an option of the job, such as radius_km=25",
    )


def _add_source_and_target(parser: argparse.ArgumentParser, source_help: str) -> None:
    for side, folder_help in (
        ("source", source_help),
        ("target", "folder of a stored table"),
    ):
        group = parser.add_argument_group(side)
        location = group.add_mutually_exclusive_group(required=True)
        location.add_argument(f"--{side}", metavar="FOLDER", help=folder_help)
        location.add_argument(f"--{side}-engine", choices=SERVER_ENGINES)
        location.add_argument(f"--{side}-url", metavar="JDBC_URL")
        group.add_argument(f"--{side}-host", metavar="HOST")
        group.add_argument(f"--{side}-port", metavar="PORT", type=int)
        group.add_argument(f"--{side}-database", metavar="NAME")
        group.add_argument(f"--{side}-user", metavar="USER")
        group.add_argument(
            f"--{side}-password-env",
            metavar="VARIABLE",
            help="variable that holds the password",
        )
        group.add_argument(
            f"--{side}-connections", metavar="COUNT", type=int, default=8
        )
    parser.add_argument("--target-table", default="place_prices")
    parser.add_argument(
        "--load-folder", help="folder from which a warehouse loads by itself"
    )
    parser.add_argument(
        "--load-role", help="role as which the warehouse reads that folder"
    )
    parser.add_argument("--mode", choices=WRITE_MODES, default="create")
