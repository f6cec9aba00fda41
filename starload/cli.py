"""Command-line interface: `python -m starload COMMAND`. Can be run from any job scheduler."""

import argparse
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit

from starload.plans import repairs
from starload.plans.backfill import Backlog, run_backfill
from starload.plans.daily import LoadOptions, run_daily_load
from starload.plans.on_demand import load_changed_files
from starload.plans.publishing import publish_wide
from starload.plans.quarantine import run_quarantine
from starload.plans.retraction import retract_files
from starload.postings.dataset import read_tables, table_path
from starload.postings.export import read_export
from starload.postings.schema import STORED_TABLES
from starload.postings.star import StarLoad
from starload.postings.warehouse import Warehouse
from starload.session import build_session
from starload.streaming.batches import Schedule
from starload.streaming.loads import start_load_on_arrival

_OPTION_HELP = {
    "audit": "record how many rows pass each stage",
    "blank_is_missing": "reject rows in which a required cell holds only white space",
    "prefix_only_boards": "remove only a leading 'via' from board names; changes their ids",
    "raw_responses": "the responses are .json files as received, one response each",
    "strict": "fail before the star is touched if a row cannot be typed",
}


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(**{name: getattr(args, name) for name in LoadOptions._fields})


def _format_summary(result: StarLoad | None) -> str:
    if result is None:
        return "No watched file has changed."
    return (
        f"Appended {result.facts.count()} facts and {result.members.count()} members."
    )


def init(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Create the tables that are missing, empty or from a dataset."""
    warehouse.create(
        {name: table_path(args.dataset, name) for name in STORED_TABLES}
        if args.dataset
        else None
    )
    return f"The warehouse at {warehouse.root} is ready."


def daily(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Load CSV exports and search responses."""
    return _format_summary(
        run_daily_load(
            warehouse.spark,
            args.export,
            args.responses,
            warehouse.root,
            _build_load_options(args),
        )
    )


def changed(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Load the watched export files that are new or have been overwritten."""
    paths = args.landing, args.responses, warehouse.root
    return _format_summary(
        load_changed_files(
            warehouse.spark, *paths, args.since, _build_load_options(args)
        )
    )


def watch(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Load watched export files as they land."""
    paths = (args.landing, args.responses, warehouse.root)
    schedule = Schedule(args.checkpoint, args.interval)
    start_load_on_arrival(
        warehouse.spark, *paths, schedule, _build_load_options(args)
    ).awaitTermination()
    return "Caught up with the landing folder."


def screen(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Sort doubtful export files into valid, rejected and quarantined records, without loading them."""
    counts = (
        run_quarantine(warehouse.spark, args.export, f"{warehouse.root}/screened")
        .groupBy("status")
        .count()
    )
    return (
        ", ".join(f"{count} {status}" for status, count in sorted(counts.collect()))
        or "There are no records."
    )


def retract(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Replace or remove the facts that came from some files of an export with delivery ids."""
    retracted_file_ids = warehouse.spark.range(1).select(
        explode(lit(args.file_id)).alias("file_id")
    )
    changes = retract_files(
        warehouse, read_export(warehouse.spark, args.export), retracted_file_ids
    )
    return f"Replaced or removed {changes.count()} facts."


def backfill(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Load a dataset's deliveries as if month by month."""
    tables = read_tables(
        warehouse.spark,
        args.dataset,
        "posting_export",
        "landing_files",
        "search_responses",
    )
    return f"Appended {run_backfill(Backlog(*tables), warehouse, args.run_id).count()} facts."


def repair(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Restore lost members, merge duplicate ones and, given an export, fill in missing pay."""
    restored = repairs.restore_missing_members(warehouse).count()
    repointed = repairs.merge_members(warehouse).count()
    summary = f"Restored {restored} members and repointed {repointed} facts."
    if args.export:
        updated_facts = repairs.fill_missing_pay(
            warehouse.facts, read_export(warehouse.spark, args.export)
        )
        summary += f" Filled in {updated_facts.count()} facts."
    return summary


def publish(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Publish the star as one wide table with a folder per month."""
    published = publish_wide(
        warehouse.facts.read(), warehouse.members(), args.output, args.month
    )
    return f"{args.output} holds {published.count()} postings."


def compact(warehouse: Warehouse, args: argparse.Namespace) -> str:
    """Fold each table's writes into one, and list the folders that are no longer read."""
    for table in warehouse.tables:
        table.compact()
    return "\n".join(
        folder for table in warehouse.tables for folder in table.superseded_folders()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starload", description="Load job postings into a star schema."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for command in (
        init,
        daily,
        changed,
        watch,
        screen,
        retract,
        backfill,
        repair,
        publish,
        compact,
    ):
        commands[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        commands[command].add_argument("warehouse", help="root folder of the warehouse")
        commands[command].set_defaults(command=command)

    for load_command in (daily, changed, watch):
        commands[load_command].add_argument(
            "--responses", help="landed search responses"
        )
        for name, help_text in _OPTION_HELP.items():
            commands[load_command].add_argument(
                f"--{name.replace('_', '-')}", action="store_true", help=help_text
            )
    for load_command in (changed, watch):
        commands[load_command].add_argument(
            "--landing", required=True, help="folder that holds exports/postings*.csv"
        )
    commands[init].add_argument(
        "--dataset",
        help="folder of Parquet tables to start from; they are never changed",
    )
    for command in (daily, screen, retract):
        commands[command].add_argument(
            "--export", required=True, help="CSV file, folder or pattern"
        )
    commands[retract].add_argument(
        "--file-id", required=True, action="append", type=int, help="a file to withdraw"
    )
    commands[changed].add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="ignore files up to this time, in UTC",
    )
    commands[watch].add_argument(
        "--checkpoint", required=True, help="folder that remembers the loaded files"
    )
    commands[watch].add_argument(
        "--interval", help="such as '5 minutes'; without it, stop once caught up"
    )
    commands[backfill].add_argument(
        "--dataset", required=True, help="folder of Parquet tables with the deliveries"
    )
    commands[backfill].add_argument(
        "--run-id", required=True, help="repeat it to continue a stopped backfill"
    )
    commands[repair].add_argument(
        "--export", help="CSV files from which to fill in salaries and skills"
    )
    commands[publish].add_argument(
        "--output", required=True, help="folder of the wide table"
    )
    commands[publish].add_argument(
        "--month", action="append", type=date.fromisoformat, help="its first day"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    print(args.command(Warehouse(spark, args.warehouse), args))
