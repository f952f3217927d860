"""The command line: `python -m tiffin <command> ...`. A command prints its outcome as JSON and logs to stderr."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tiffin.entities.current import Landed
from tiffin.jobs import closing, courier_fact, pulls
from tiffin.jobs.registry import JOB_GROUPS, JOBS, Run
from tiffin.jobs.runner import create_tables, rebuild, run_jobs
from tiffin.plans import Query, all_queries
from tiffin.quality.drift import diff_snapshots
from tiffin.session import build_session
from tiffin.sources.landed import Sources
from tiffin.sources.live import Connector, PagedService, http_transport, jdbc
from tiffin.streaming.registry import STREAMS
from tiffin.warehouse import catalog, compaction, constraints, views
from tiffin.warehouse.cursors import import_state
from tiffin.warehouse.store import Transaction, Warehouse

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str: str,
}


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tiffin").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )
    outcome = args.command(args)
    if outcome is not None:
        print(json.dumps(outcome, indent=2, default=str))


def init(args: Namespace) -> list[str]:
    """Create the missing tables, and optionally adopt the cursors of an earlier installation."""
    warehouse = _open_warehouse(args)
    if args.state_from:
        warehouse.transact(
            import_state,
            Sources(warehouse.spark, args.state_from).table("workflow_state"),
        )
    return warehouse.transact(create_tables)


def run(args: Namespace) -> dict[str, int]:
    """Run jobs in dependency order; by default everything from the landed tables to both marts."""
    warehouse = Warehouse(_spark(), args.warehouse, strict=args.strict)
    settings = Run(
        _open_sources(args).as_of(args.as_of),
        args.job_date,
        args.source_cursors,
        batch_rows=args.batch_rows,
    )
    counts = run_jobs(warehouse, settings, args.jobs)
    if args.validate:
        validate(args)
    return counts


def pull(args: Namespace) -> dict[str, int]:
    """Stage what is new in the live systems that a JSON file describes."""
    systems = json.loads(Path(args.systems).read_text())
    service = systems.get("courier_service")
    return pulls.pull_all(
        _open_warehouse(args),
        datetime.now(UTC).replace(tzinfo=None),
        database=(
            jdbc(**systems["bonus_database"]) if "bonus_database" in systems else None
        ),
        store=(
            Connector(**systems["document_store"])
            if "document_store" in systems
            else None
        ),
        service=(
            PagedService(http_transport(**service), args.page_size) if service else None
        ),
        restaurant_id=args.restaurant,
        from_date=args.delivered_from,
        to_date=args.delivered_before,
    )


def backfill(args: Namespace) -> int:
    """Rebuild the courier fact for a range of job dates, resuming an interrupted backfill of the same range."""
    sources = _open_sources(args)
    responses = sources.spread("delivery_feed")
    return courier_fact.backfill(
        _open_warehouse(args), responses, Landed(sources), args.first, args.last
    )


def close(args: Namespace) -> int:
    """Journal the transfers that the marts owe for everything before a date; a closed date writes nothing."""

    def close_books(tx: Transaction) -> int:
        return closing.close_books(
            tx,
            tx.read(catalog.SETTLEMENT_REPORT),
            tx.read(catalog.COURIER_LEDGER),
            args.date,
        )

    return _open_warehouse(args).transact(close_books)


def drift(args: Namespace) -> None:
    """List the rows in which the warehouse differs from one that is rebuilt from the landed tables."""
    stored = _open_warehouse(args).snapshot()
    rebuilt = Warehouse.scratch(_spark())
    rebuild(rebuilt, _open_sources(args))
    _write_or_show(diff_snapshots(stored, rebuilt.snapshot()), args.output)


def stream(args: Namespace) -> None:
    """Run a stream over the files of the landed tables, until they are exhausted or for good."""
    sources = _open_sources(args)
    chosen = STREAMS[args.name](Landed(sources))
    inputs = {
        name: sources.watch(name, args.files_per_batch) for name in chosen.sources
    }
    chosen.start(_open_warehouse(args), inputs, args.every).awaitTermination()


def status(args: Namespace) -> dict:
    """Show the latest commit, each table's number of rows and each workflow's cursors."""
    snapshot = _open_warehouse(args).snapshot()
    tables = [
        table for name, table in catalog.TABLES.items() if name in snapshot.tables
    ]
    summary = views.summarize_tables(snapshot, tables).collect() if tables else []
    rows = {row.table_name: row.row_count for row in sorted(summary)}
    return {"commit": snapshot.version, "rows": rows, "workflows": snapshot.workflows}


def validate(args: Namespace) -> None:
    """Audit the staging, detail and mart tables against all declared constraints, and fail if any is broken."""
    constraints.validate(_open_warehouse(args).snapshot(), catalog.LAYER_TABLES)


def compact(args: Namespace) -> dict[str, int]:
    """Merge the folders of tables that have gathered many, or many superseded rows."""
    warehouse = _open_warehouse(args)
    rewritten = {
        name: compaction.compact(warehouse.snapshot(), table)
        for name, table in catalog.TABLES.items()
    }
    return {name: rows for name, rows in rewritten.items() if rows}


def sql(args: Namespace) -> None:
    """Run Spark SQL over the warehouse, in which the table dds.dm_orders is called dds_dm_orders and so on."""
    snapshot = _open_warehouse(args).snapshot(args.at_commit)
    views.register_temp_views(snapshot)
    _write_or_show(snapshot.spark.sql(args.statement), args.output)


def query(args: Namespace) -> None:
    """Run a ready-made query over the landed tables."""
    chosen = all_queries()[args.name]
    options = _parse_query_options(chosen, args.set)
    _write_or_show(chosen(_spark(), args.sources, **options), args.output)


def describe(args: Namespace) -> dict:
    """List the jobs, their groups and the ready-made queries, each with what it is for."""
    return {
        "jobs": {name: job.purpose for name, job in JOBS.items()},
        "groups": {name: " ".join(jobs) for name, jobs in JOB_GROUPS.items()},
        "queries": {
            name: " ".join(inspect.getdoc(function).split())
            for name, function in all_queries().items()
        },
    }


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_spark(), args.warehouse)


def _open_sources(args: Namespace) -> Sources:
    return Sources(_spark(), args.sources)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _parse_query_options(
    chosen: Query, assignments: Sequence[str]
) -> dict[str, object]:
    """Read `name=value` texts as the query's optional arguments, by their annotations."""
    accepted = dict(list(inspect.signature(chosen).parameters.items())[2:])
    options = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in accepted:
            raise SystemExit(
                f"{chosen.__name__} has no argument {name}; it has {', '.join(accepted) or 'none'}"
            )
        annotation = accepted[name].annotation
        options[name] = _PARSERS[(get_args(annotation) or [annotation])[0]](text)
    return options


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tiffin", description="A layered food-delivery warehouse on Spark."
    )
    parser.add_argument("--verbose", action="store_true", help="also log every commit")
    commands = parser.add_subparsers(required=True, metavar="command")
    folders = {
        "sources": "folder of the landed tables",
        "warehouse": "folder of the warehouse",
    }

    def command(function: Callable, *needs: str) -> Callable:
        added = commands.add_parser(
            function.__name__, help=function.__doc__, description=function.__doc__
        )
        added.set_defaults(command=function)
        for folder in needs:
            added.add_argument(f"--{folder}", required=True, help=folders[folder])
        return added.add_argument

    day = {"type": date.fromisoformat, "metavar": "DATE"}
    moment = {"type": datetime.fromisoformat, "metavar": "TIME"}
    output = {
        "metavar": "FOLDER",
        "help": "write all rows as Parquet to this new folder instead of showing the first",
    }
    jobs = [*JOB_GROUPS, *JOBS]

    option = command(init, "warehouse")
    option(
        "--state-from",
        metavar="FOLDER",
        help="folder that holds workflow_state.parquet",
    )

    option = command(run, "sources", "warehouse")
    option(
        "--jobs",
        nargs="+",
        default=list(JOB_GROUPS),
        choices=jobs,
        metavar="JOB",
        help="any of: " + ", ".join(jobs),
    )
    option("--as-of", **day, help="read only what landed before this day")
    option(
        "--job-date", **day, help="replace only this date's window of the courier fact"
    )
    option(
        "--source-cursors",
        action="store_true",
        help="follow source ids and update times, missing late rows",
    )
    option(
        "--batch-rows",
        type=int,
        metavar="ROWS",
        help="stage the backlog in batches, each committed by itself",
    )
    option(
        "--strict",
        action="store_true",
        help="fail a load on its first faulty row instead of quarantining it",
    )
    option(
        "--validate",
        action="store_true",
        help="audit all declared constraints afterwards",
    )

    option = command(pull, "warehouse")
    option(
        "--systems",
        required=True,
        metavar="FILE",
        help="JSON file with the connection settings",
    )
    option(
        "--page-size",
        type=int,
        default=50,
        help="entries per request to the courier service",
    )
    option("--restaurant", help="pull only this restaurant's deliveries")
    option(
        "--delivered-from",
        **moment,
        help="pull only deliveries made at or after this time",
    )
    option(
        "--delivered-before",
        **moment,
        help="pull only deliveries made before this time",
    )

    option = command(backfill, "sources", "warehouse")
    option("--first", required=True, **day, help="first job date")
    option("--last", required=True, **day, help="last job date")

    option = command(close, "warehouse")
    option("--date", required=True, **day, help="the first day that stays open")

    option = command(drift, "sources", "warehouse")
    option("--output", **output)

    option = command(stream, "sources", "warehouse")
    option("name", choices=STREAMS)
    option(
        "--every",
        metavar="INTERVAL",
        help='keep running and look for files this often, such as "1 minute"',
    )
    option(
        "--files-per-batch",
        type=int,
        help="the most files of each source in one micro-batch",
    )

    for maintenance in (status, validate, compact):
        command(maintenance, "warehouse")

    option = command(sql, "warehouse")
    option("statement")
    option(
        "--at-commit",
        type=int,
        metavar="NUMBER",
        help="read the warehouse as it was after this commit",
    )
    option("--output", **output)

    option = command(query, "sources")
    option(
        "name",
        choices=all_queries(),
        metavar="NAME",
        help="one of the queries that `describe` lists",
    )
    option(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument, such as cutoff=2024-02-01",
    )
    option("--output", **output)

    command(describe)
    return parser
