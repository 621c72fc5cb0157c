"""Run the film jobs from a shell or from spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from filmloom.jobs import (
    csv_loads,
    film_database,
    folder_loads,
    history,
    rating_loads,
    record_tables,
    safe_loads,
)
from filmloom.operators.checked import BadInputError
from filmloom.plans.deliveries import delivered_metadata
from filmloom.queries.index import all_queries
from filmloom.schemas import SchemaError
from filmloom.session import build_session
from filmloom.sinks.loading import NoSuchTableError, TableExistsError, log_progress
from filmloom.sinks.targets import open_target
from filmloom.sinks.warehouse import Warehouse
from filmloom.sources.folders import stream_folder
from filmloom.sources.metadata_csv import MetadataFolderReader
from filmloom.streaming.ratings import load_rating_files
from filmloom.workspace import scratch_scope

# Problems with the arguments or the data, for which a message helps more than a traceback.
INPUT_ERRORS = (
    AnalysisException,
    BadInputError,
    NoSuchTableError,
    SchemaError,
    TableExistsError,
)


def refresh(args: argparse.Namespace) -> None:
    """Replace the rows of movies, ratings and movies_with_ratings from three source files."""
    target = open_target(build_session(), args.target)
    paths = args.wiki, args.metadata, args.ratings
    audit = (
        None
        if args.max_loss is None
        else safe_loads.make_row_loss_audit(target, args.max_loss)
    )
    on_progress = log_progress if args.progress else None
    film_database.refresh(
        *paths,
        target,
        audit,
        on_progress,
        json_lines=args.json_lines,
        strict=args.strict,
    )


def first_load(args: argparse.Namespace) -> None:
    """Create movies and append the ratings from three source files; fail if movies exists."""
    target = open_target(build_session(), args.target)
    paths = args.wiki, args.metadata, args.ratings
    with scratch_scope(target.spark):
        files = film_database.SourceFiles(
            target.spark, *paths, json_lines=args.json_lines, strict=args.strict
        )
        reports = film_database.run_initial_load(
            files.movies(), files.ratings(), target, files.rejects()
        )
    film_database.verify_load(target, reports).show()


def build_deliveries(args: argparse.Namespace) -> None:
    """Build movies_with_ratings from three folders of deliveries, quarantining bad files."""
    target = open_target(build_session(), args.target)
    film_database.build_from_folders(args.wiki, args.metadata, args.ratings, target)


def load_wiki(args: argparse.Namespace) -> None:
    """Replace wiki_records by the objects of one JSON array file of any size."""
    record_tables.load_record_array(args.file, Warehouse(build_session(), args.target))


def load_ratings(args: argparse.Namespace) -> None:
    """Load a folder's new rating files into rating_lines, once or continuously."""
    target = open_target(build_session(), args.target)
    if not args.every:
        rating_loads.bulk_load(args.folder, target, on_progress=log_progress)
    elif isinstance(target, Warehouse):
        files = stream_folder(target.spark, args.folder)
        load_rating_files(files, target, processingTime=args.every).awaitTermination()
    else:
        raise BadInputError(
            "--every needs a warehouse folder, which also keeps the stream's place"
        )


def load_folder(args: argparse.Namespace) -> None:
    """Load a folder's new wiki or metadata files in batches, each file exactly once."""
    feed = folder_loads.FEEDS[args.kind]
    target = open_target(build_session(), args.target)
    folder_loads.load_folder(args.folder, feed, target, on_progress=log_progress)


def audit_folder(args: argparse.Namespace) -> None:
    """Show or write the files of a loaded folder that need attention."""
    feed = folder_loads.FEEDS[args.kind]
    target = open_target(build_session(), args.target)
    files = folder_loads.audit_folder(args.folder, feed, target)
    _write_or_show(files.filter("state != 'loaded'"), args.output)


def load_rating_file(args: argparse.Namespace) -> None:
    """Append one ratings file of any size with its row numbers, logging the progress."""
    csv_loads.load_rating_file(
        args.file, open_target(build_session(), args.target), args.table
    )


def load_csv(args: argparse.Namespace) -> None:
    """Create a table from any CSV source, with the types that its values turn out to have."""
    target = open_target(build_session(), args.target)
    csv_loads.load_inferred_table(args.file, target, args.table)
    target.read(args.table).printSchema()


def record_history(args: argparse.Namespace) -> None:
    """Add a folder of numbered metadata files to metadata_history, which may start with them."""
    warehouse = Warehouse(build_session(), args.target)
    with scratch_scope(warehouse.spark):
        rows = MetadataFolderReader(warehouse.spark, args.folder).parse()
        typed = delivered_metadata(rows.rows)
        history.initialize_history(typed.rows.limit(0), warehouse)
        rejects = film_database.quarantine(metadata_files=rows, metadata_types=typed)
        history.upsert_history(typed.rows, warehouse, rejects)


def catalogue_as_of(args: argparse.Namespace) -> None:
    """Show or write the metadata as it stood after a delivered file."""
    warehouse = Warehouse(build_session(), args.target)
    _write_or_show(history.read_metadata_as_of(warehouse, args.file_no), args.output)


def query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder, and show its first rows or write them all."""
    _write_or_show(all_queries()[args.name](build_session(), args.data), args.output)


def table(args: argparse.Namespace) -> None:
    """Show the first rows of a stored table, or write them all as plain Parquet."""
    _write_or_show(
        open_target(build_session(), args.target).read(args.name), args.output
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def list_queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(function) -> argparse.ArgumentParser:
        command = commands.add_parser(
            function.__name__.replace("_", "-"), help=function.__doc__
        )
        command.set_defaults(run=function)
        return command

    for job in (refresh, first_load, build_deliveries):
        command = add(job)
        command.add_argument("--wiki", required=True, help="infobox records as JSON")
        command.add_argument("--metadata", required=True, help="film catalogue as CSV")
        command.add_argument("--ratings", required=True, help="ratings as CSV")
        command.add_argument(
            "--target", required=True, help="warehouse folder or JDBC address"
        )
        if job is not build_deliveries:
            command.add_argument(
                "--json-lines", action="store_true", help="one record per line"
            )
            command.add_argument(
                "--strict", action="store_true", help="stop at a bad value"
            )
        if job is refresh:
            command.add_argument(
                "--progress", action="store_true", help="log the rows so far"
            )
            command.add_argument(
                "--max-loss", type=float, help="share of rows a table may lose"
            )

    command = add(load_wiki)
    command.add_argument(
        "--file", required=True, help="one JSON array of infobox records"
    )
    command.add_argument("--target", required=True, help="warehouse folder")

    command = add(load_ratings)
    command.add_argument(
        "--folder", required=True, help="where rating files are delivered"
    )
    command.add_argument(
        "--target", required=True, help="warehouse folder or JDBC address"
    )
    command.add_argument(
        "--every", help='keep watching at this interval, such as "1 minute"'
    )

    for job in (load_folder, audit_folder):
        command = add(job)
        command.add_argument("kind", choices=folder_loads.FEEDS)
        command.add_argument(
            "--folder", required=True, help="where these files are delivered"
        )
        command.add_argument(
            "--target", required=True, help="warehouse folder or JDBC address"
        )
        if job is audit_folder:
            command.add_argument(
                "--output", help="new folder for the result as Parquet"
            )

    for job in (load_rating_file, load_csv):
        command = add(job)
        command.add_argument("--file", required=True, help="CSV with a header")
        command.add_argument("--table", required=True, help="name of the table")
        command.add_argument(
            "--target", required=True, help="warehouse folder or JDBC address"
        )

    command = add(record_history)
    command.add_argument(
        "--folder", required=True, help="where metadata files are delivered"
    )
    command.add_argument("--target", required=True, help="warehouse folder")

    command = add(catalogue_as_of)
    command.add_argument("file_no", type=int)
    command.add_argument("--target", required=True, help="warehouse folder")
    command.add_argument("--output", help="new folder for the rows as Parquet")

    command = add(query)
    command.add_argument("name", choices=all_queries(), metavar="name")
    command.add_argument("--data", required=True, help="folder of the source tables")
    command.add_argument("--output", help="new folder for the result as Parquet")

    command = add(table)
    command.add_argument("name")
    command.add_argument(
        "--target", required=True, help="warehouse folder or JDBC address"
    )
    command.add_argument("--output", help="new folder for the rows as Parquet")

    add(list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("filmloom").setLevel(logging.INFO)
    try:
        args.run(args)
    except INPUT_ERRORS as error:
        raise SystemExit(f"filmloom: {error}") from None
