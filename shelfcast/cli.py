"""The command line: its arguments, and starting Spark for the chosen command."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shelfcast import commands
from shelfcast.functions.text import DEFAULT_PHRASE
from shelfcast.operators.rollups import ROLLUPS
from shelfcast.schemas import SchemaMismatchError
from shelfcast.session import build_session
from shelfcast.sources.tables import MissingTableError

PATH_OPTIONS = {
    "settings": "a TOML file with the folders and table names",
    "source": "the folder in which the input appears",
    "landing": "the landing folder",
    "staging": "the staging folder of the CSV files",
    "tables": "the folder for the tables and reports",
    "data": "the folder of the input tables",
}
EXPECTED_FILES_HELP = "a Parquet table of delivery_id, input_name and object_path"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in a new session unless one is given, and return its exit status."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return (
            arguments.command(
                spark or build_session(arguments.master, dict(arguments.conf)),
                arguments,
            )
            or 0
        )
    except commands.UsageError as error:
        parser.error(str(error))
    except (MissingTableError, SchemaMismatchError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """The arguments of all commands."""
    parser = argparse.ArgumentParser(
        prog="shelfcast",
        description="Retail sales and podcast catalogue jobs on Apache Spark.",
        epilog=f"The exit status is {commands.MERGE_REFUSED} if a merge was refused.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="add or override a Spark setting",
    )
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )

    def add(command: Callable, *paths: str, **options) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **options
        )
        subparser.set_defaults(command=command)
        for path in paths:
            subparser.add_argument(
                f"--{path}", required=True, metavar="PATH", help=PATH_OPTIONS[path]
            )
        return subparser

    add(commands.land, "source", "landing").add_argument(
        "kind", choices=commands.FILE_KINDS
    )

    expected = add(commands.sales_job, "settings").add_mutually_exclusive_group(
        required=True
    )
    expected.add_argument(
        "--expect", nargs="+", metavar="PATH", help="the workbooks of a single delivery"
    )
    expected.add_argument("--expected-files", metavar="PATH", help=EXPECTED_FILES_HELP)

    add(commands.call, "settings").add_argument(
        "procedures", nargs="+", choices=[rollup.name for rollup in ROLLUPS]
    )
    add(commands.convert, "landing", "staging", "tables")
    add(commands.load_csv, "staging", "tables").add_argument(
        "kind", choices=["sales", *commands.CATALOG_FIELDS]
    )

    fetch = add(commands.fetch, "settings")
    fetch.add_argument(
        "--crawl-id",
        type=int,
        required=True,
        help="a new number starts a crawl, an old one resumes it",
    )
    fetch.add_argument("--search", nargs="+", metavar="TEXT", help="what to search for")
    fetch.add_argument(
        "--show",
        nargs="+",
        metavar="ID",
        help="crawl these shows instead of all that searches found",
    )

    add(commands.catalog_job, "settings")

    stream = add(commands.stream, "source", "tables")
    stream.add_argument("name", choices=commands.STREAMS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch this often, as in '1 minute'",
    )
    stream.add_argument(
        "--max-files",
        type=int,
        metavar="N",
        help="further files of rows or receipts wait",
    )
    stream.add_argument(
        "--expected-files",
        metavar="PATH",
        help=f"for deliveries: {EXPECTED_FILES_HELP}",
    )
    stream.add_argument(
        "--phrase",
        default=DEFAULT_PHRASE,
        help="for phrase: the text to look for in episode names",
    )

    queries = commands.named_queries()
    summaries = (
        f"  {name}\n      {function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )
    listing = "\n".join(["queries:", *summaries])
    query = add(
        commands.query,
        "data",
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "--out",
        metavar="PATH",
        help="write the result as Parquet instead of showing its first rows",
    )
    return parser
