"""The command line: run a job, and look at what it has published."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date
from itertools import groupby
from pathlib import Path
from typing import Any, get_type_hints

from pyspark.sql import SparkSession

from duebook.catalog import Job, jobs
from duebook.errors import Refusal
from duebook.parameters import BadParameter, defaults, read_parameters
from duebook.session import build_session
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse
from duebook.sources.yearly import YearlySources


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 on success, 1 if the job refused its input, 2 for a bad command."""
    parser = _parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    try:
        options.command(options)
    except BadParameter as fault:
        parser.error(str(fault))
    except Refusal as refusal:
        print(f"{parser.prog}: {refusal}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duebook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    listing = commands.add_parser("list", help="list the jobs and reports")
    listing.set_defaults(command=_list)

    describe = commands.add_parser(
        "describe", help="say what a job does and which parameters it takes"
    )
    describe.add_argument("job", type=_job)
    describe.set_defaults(command=_describe)

    run = commands.add_parser(
        "run", help="run a job and print the first rows of its result"
    )
    run.add_argument("job", type=_job)
    origin = run.add_mutually_exclusive_group(required=True)
    origin.add_argument("--source", help="the folder of extracts")
    origin.add_argument(
        "--database", help="a catalog database that holds the source tables"
    )
    run.add_argument(
        "--facts",
        metavar="FOLDER",
        help="take loans, visits and payments from a yearly_fact_store",
    )
    run.add_argument(
        "--output",
        help="the folder of stored tables; required by the jobs that store any",
    )
    run.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="DATE",
        help="the process date, as 2024-06-15",
    )
    run.add_argument(
        "--parameters",
        type=Path,
        metavar="FILE",
        help="a TOML file of the job's parameters",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one parameter, as a TOML line",
    )
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to print")
    run.set_defaults(command=_run)

    status = commands.add_parser(
        "status", help="print an output folder's tables, journal and superseded data"
    )
    status.add_argument("output")
    status.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many of the latest releases count as needed",
    )
    status.set_defaults(command=_status)

    show = commands.add_parser("show", help="print the first rows of a stored table")
    show.add_argument("output")
    show.add_argument("table")
    show.add_argument("--release", type=int, help="an earlier release to read")
    show.add_argument("--rows", type=int, default=20, help="how many rows to print")
    show.set_defaults(command=_show)

    expose = commands.add_parser(
        "expose",
        help="give the stored tables catalog views that later runs keep current",
    )
    expose.add_argument("output")
    expose.add_argument("database")
    expose.set_defaults(command=_expose)
    return parser


def _job(name: str) -> Job:
    if name not in jobs():
        raise argparse.ArgumentTypeError(
            f"there is no job {name}; `duebook list` names them"
        )
    return jobs()[name]


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _list(options: argparse.Namespace) -> None:
    lines = []
    for module, members in groupby(jobs().values(), key=lambda job: job.__module__):
        lines += [
            module,
            *(
                f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}"
                for job in members
            ),
        ]
    sys.stdout.write("\n".join(lines) + "\n")


def _describe(options: argparse.Namespace) -> None:
    print(inspect.getdoc(options.job), end="\n\n")
    for name, value in defaults(options.job).items():
        print(f"  {name} = {value}")


def _run(options: argparse.Namespace) -> None:
    arguments = _parameters(options) | _output(options)
    result = options.job(_session(), _source(options), **arguments)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)


def _parameters(options: argparse.Namespace) -> dict[str, Any]:
    documents = (
        [options.parameters.read_text(encoding="utf-8")] if options.parameters else []
    )
    if options.as_of:
        by_year = "accreditation_year" in defaults(options.job)
        documents.append(
            f"accreditation_year = {options.as_of.year}"
            if by_year
            else f"as_of = {options.as_of}"
        )
    return read_parameters(options.job, documents + options.set)


def _output(options: argparse.Namespace) -> dict[str, str]:
    stores_tables = "output" in inspect.signature(options.job).parameters
    if stores_tables and not options.output:
        raise BadParameter(f"{options.job.__name__} stores tables and needs --output")
    if options.output and not stores_tables:
        raise BadParameter(
            f"{options.job.__name__} stores no table; use --save to keep its result"
        )
    return {"output": options.output} if stores_tables else {}


def _source(options: argparse.Namespace) -> Source:
    if get_type_hints(options.job)["source"] != Source:
        if options.database or options.facts:
            raise BadParameter(
                f"{options.job.__name__} reads files and needs --source alone"
            )
        return options.source
    if options.database:
        sources = Sources.from_catalog(_session(), options.database)
    else:
        # Unverified, a column that an extract lacks would be read as null.
        sources = Sources.of(_session(), options.source, verify=True)
    return (
        YearlySources(Warehouse(_session(), options.facts).snapshot(), sources)
        if options.facts
        else sources
    )


def _status(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_session(), options.output)
    stored = warehouse.snapshot()
    report = {
        "release": stored.version,
        "tables": {
            name: stored.locations(table) for name, table in stored.tables.items()
        },
        "journal": stored.journal,
        "superseded": warehouse.superseded(options.keep),
    }
    print(json.dumps(report, indent=2, ensure_ascii=False))


def _show(options: argparse.Namespace) -> None:
    stored = Warehouse(_session(), options.output).snapshot(options.release)
    if options.table not in stored.tables:
        raise BadParameter(
            f"there is no table {options.table}; the folder has {', '.join(stored.tables) or 'none'}"
        )
    stored.read(stored.tables[options.table]).show(options.rows, truncate=60)


def _expose(options: argparse.Namespace) -> None:
    Warehouse(_session(), options.output).expose(options.database)
