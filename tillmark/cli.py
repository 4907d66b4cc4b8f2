"""The command line: run a job, keep a table current, or extract one from a database."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans.catalog import JOBS
from tillmark.plans.ingest import ingest_csv_folders
from tillmark.plans.retail.incremental import IncrementalVisits, get_business_days
from tillmark.plans.retail.outlook import rank_customers
from tillmark.plans.retail.scope import Scope
from tillmark.plans.retail.traffic import merge_hourly_counts, get_merged_counts_table
from tillmark.session import build_session
from tillmark.sources.database import Database, extract_csv, extract_table
from tillmark.sources.published import Output, store
from tillmark.sources.tables import Tables, read_table, stream_table, table_path
from tillmark.streaming import retail

# The streams that read a single table, with the name of that table.
STREAMS = {
    "hourly_counts": (retail.keep_hourly_counts, "tickets"),
    "basket_totals": (retail.keep_basket_totals, "ticket_lines"),
    "return_labels": (retail.keep_return_labels, "card_payments"),
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
    else:
        options.action(build_session(options.master), options).show(
            options.show, truncate=40
        )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job. With --output, its result is stored under results/JOB there, beside whatever the job stores."""
    job = JOBS[options.job]
    given = {
        "output_dir": options.output,
        "scope": _build_scope(options),
        "csv_path": options.csv,
    }
    accepted = {
        name: value
        for name, value in given.items()
        if name in inspect.signature(job).parameters
    }
    if (options.csv and "csv_path" not in accepted) or (
        given["scope"] != Scope() and "scope" not in accepted
    ):
        raise SystemExit(f"{options.job} does not take all of these options")
    result = job(spark, options.data, **accepted)
    return (
        store(result, f"{options.output}/results/{options.job}")
        if options.output
        else result
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the business days of --delivery, or all days, of the history in --data into the incremental visit table."""
    visits = IncrementalVisits(spark, options.output, _build_scope(options))
    visits.merge(
        Tables(spark, options.data),
        get_business_days(Tables(spark, options.delivery or options.data)),
    )
    return visits.read()


def _rank(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank the customers seen on the --analysed days by a stored return model."""
    scope = _build_scope(options)
    return rank_customers(
        spark,
        options.data,
        Output(spark, options.model),
        scope.analysed,
        options.output,
        scope,
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load folders of passenger and patient CSV files, store the survival report, and account for every file."""
    return ingest_csv_folders(
        spark, options.passengers, options.patients, options.output
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add the delivery of tickets in --data to the stored hourly counts, unless its number was merged before."""
    counts = get_merged_counts_table(spark, options.output)
    if not merge_hourly_counts(
        counts, read_table(spark, options.data, "tickets"), options.batch
    ):
        print(f"batch {options.batch} was merged before")
    return counts.read()


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep a table current from the files that arrive in the folders TABLE.parquet under --data."""

    def arriving(table: str) -> DataFrame:
        return stream_table(
            spark, table_path(options.data, table), table, options.files_per_batch
        )

    if options.table in STREAMS:
        keep, source = STREAMS[options.table]
        return keep(arriving(source), options.output, every=options.every).caught_up()
    tables = Tables(
        spark,
        options.data,
        card_payments=arriving("card_payments"),
        tickets=arriving("tickets"),
    )
    return retail.start_ticket_header_stream(
        tables, options.output, _build_scope(options), options.every
    ).caught_up()


def _extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy a database table, or the result of the query in a .sql file, to --output."""
    database = Database(
        options.url,
        json.loads(options.settings.read_text()) if options.settings else {},
    )
    extract = extract_csv if options.format == "csv" else extract_table
    return extract(
        spark,
        database,
        options.source,
        options.output,
        options.split_by,
        options.readers,
    )


def _build_scope(options: argparse.Namespace) -> Scope:
    return Scope(
        options.db_key, options.store, tuple(options.loaded), tuple(options.analysed)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillmark", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs.")

    def command(
        action, reads_tables: bool = True, scoped: bool = True
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        own.add_argument(
            "--output", required=action is not _run, help="folder to store in"
        )
        own.add_argument("--master", help="Spark master, if not set by spark-submit")
        own.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        if reads_tables:
            own.add_argument("--data", required=True, help="folder of the input tables")
        if scoped:
            own.add_argument(
                "--db-key",
                type=int,
                default=Scope.db_key,
                help="source database of the store",
            )
            own.add_argument("--store", default=Scope.store, help="store to study")
            for window in ("loaded", "analysed"):
                days = {
                    "nargs": 2,
                    "type": date.fromisoformat,
                    "metavar": ("FIRST", "LAST"),
                }
                own.add_argument(
                    f"--{window}",
                    default=getattr(Scope, window),
                    help=f"days {window}",
                    **days,
                )
        return own

    run = command(_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--csv", help="read the passengers or patients from the CSV files at this path"
    )
    command(_refresh).add_argument(
        "--delivery", help="folder with just the rows that were added to --data"
    )
    command(_rank).add_argument(
        "--model", required=True, help="folder of the stored return model"
    )
    ingest = command(_ingest, reads_tables=False, scoped=False)
    for feed in ("passengers", "patients"):
        ingest.add_argument(
            f"--{feed}", required=True, help=f"folder of CSV files of {feed}"
        )
    command(_merge, scoped=False).add_argument(
        "batch", type=int, help="number of the delivery"
    )
    stream = command(_stream)
    stream.add_argument("table", choices=[*STREAMS, "ticket_header"])
    stream.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    extract = command(_extract, reads_tables=False, scoped=False)
    extract.add_argument("source", help="table name or .sql file")
    extract.add_argument("--url", required=True, help="JDBC URL")
    extract.add_argument(
        "--settings",
        type=Path,
        help="JSON file with further JDBC options, such as the login",
    )
    extract.add_argument(
        "--split-by", help="number or date column whose ranges the readers share"
    )
    extract.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    extract.add_argument("--readers", type=int, default=8)
    return parser
