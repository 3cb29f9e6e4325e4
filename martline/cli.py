"""Command-line interface to run streaming loads and built-in jobs, and to query or maintain a store."""

from __future__ import annotations

import inspect
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from martline.accounts.loads import AccountsLoad, account_flow, compact_history
from martline.orders.corrections import correct_raw_orders
from martline.orders.loads import OrdersLoad, order_flow
from martline.orders.marts import MART_TABLES
from martline.orders.replay import load_recovered_orders, replay_rejects
from martline.plans.catalog import Job, discover_jobs
from martline.session import build_session
from martline.sources.inputs import open_store, stream_table
from martline.sources.landing import LandingZone
from martline.sources.runlog import read_runs
from martline.sources.store import Store
from martline.sources.tables import (
    ACCOUNT_VERSIONS,
    ACCOUNTS_RAW,
    MART_CUSTOMERS,
    ORDER_CHANGES,
    TASK_RUNS,
)
from martline.sources.upkeep import compact, tables_with_edits, unused_folders
from martline.streaming.ingest import (
    ACCOUNTS_TARGET,
    CATCH_UP,
    ORDERS_TARGET,
    Ingest,
    ingest_files,
)
from martline.streaming.load import EVERY_MINUTE, StreamLoad
from martline.streaming.status import flow_status

_TARGETS = {target.name: target for target in (ORDERS_TARGET, ACCOUNTS_TARGET)}
_FLOWS = {ORDERS_TARGET.name: order_flow, ACCOUNTS_TARGET.name: account_flow}
_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _cmd_flow(spark: SparkSession, options: Namespace) -> None:
    """Ingest landed files and load them into the marts or the account history."""
    flow = _FLOWS[options.subject](Store(spark, options.store), options.strict)
    _run_streaming_load(flow, flow.lines(_landing(options), options.max_bytes), options)


def _cmd_catch_up(spark: SparkSession, options: Namespace) -> None:
    """Run a one-time backfill of existing landed files into the raw table."""
    store = Store(spark, options.store)
    ingest_files(
        store, _landing(options), _TARGETS[options.subject], CATCH_UP, options.max_bytes
    )


def _files(spark: SparkSession, options: Namespace) -> None:
    """List the landed files that are not loaded yet."""
    ingest = Ingest(Store(spark, options.store), _TARGETS[options.subject])
    _write_or_show(ingest.pending(_landing(options).files(spark)), options)


def _cmd_status(spark: SparkSession, options: Namespace) -> None:
    """Show a flow's ingest and load progress, whether or not it is running."""
    _write_or_show(
        flow_status(
            [_FLOWS[options.subject](Store(spark, options.store))], _landing(options)
        ),
        options,
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Stream the order change feed or raw account snapshots from a data folder into the store."""
    if options.subject == "orders":
        store = open_store(spark, options.store, options.data, MART_TABLES)
        load = OrdersLoad(store, strict=options.strict)
        source_table = ORDER_CHANGES
    else:
        store = open_store(spark, options.store, options.data, [ACCOUNT_VERSIONS])
        load = AccountsLoad(store, daily=True, strict=options.strict)
        source_table = ACCOUNTS_RAW
    _run_streaming_load(load, stream_table(spark, options.data, source_table), options)


def _cmd_replay(spark: SparkSession, options: Namespace) -> None:
    """Apply simple repairs to dead-lettered orders and load those that become valid."""
    store = Store(spark, options.store)
    replay_rejects(store, store.read(MART_CUSTOMERS))
    load_recovered_orders(store)


def _cmd_correct(spark: SparkSession, options: Namespace) -> None:
    """Update or delete raw orders using a query that returns row_id and raw_data, then refresh the marts."""
    store = Store(spark, options.store)
    store.create_views()
    correct_raw_orders(store, spark.sql(options.query))


def _cmd_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the tables that have edits and print the folders no longer referenced by any table."""
    store = Store(spark, options.store)
    for table in tables_with_edits(store):
        if table.name == ACCOUNT_VERSIONS.name:
            compact_history(store)
        else:
            compact(store, table)
    for folder in unused_folders(store):
        print(folder)


def _cmd_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query over the tables of a store and its run log, task_runs."""
    store = Store(spark, options.store)
    store.create_views()
    read_runs(store).createOrReplaceTempView(TASK_RUNS.name)
    _write_or_show(spark.sql(options.query), options)


def _cmd_run(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in job or report."""
    job_kwargs = {
        name: getattr(options, name)
        for name in _get_job_parameters(options.job)
        if name in options
    }
    _write_or_show(options.job(spark, options.data, **job_kwargs), options)


def _landing(options: Namespace) -> LandingZone:
    return LandingZone(options.landing, options.partitioned)


def _parse_interval(text: str) -> timedelta:
    """Parse an interval such as "30 seconds" or "1 minute"."""
    number, unit = text.split()
    return timedelta(**{unit.removesuffix("s") + "s": float(number)})


def _run_streaming_load(
    load: StreamLoad, stream_df: DataFrame, options: Namespace
) -> None:
    if options.once:
        load.drain(stream_df)
    else:
        load.keep_following(stream_df, options.every)


def _write_or_show(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session and data folder."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def _add_store_options(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="the folder of the store")


def _add_subject_options(parser: ArgumentParser) -> None:
    parser.add_argument("subject", choices=_TARGETS)
    _add_store_options(parser)


def _add_landing_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing",
        required=True,
        help="the folder that producers drop their files into",
    )
    parser.add_argument(
        "--partitioned",
        action="store_true",
        help="its layout is landed_at=.../file_path=.../part-...",
    )


def _add_backlog_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-bytes",
        type=int,
        help="work off a backlog in batches of about this many bytes",
    )


def _add_schedule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail a batch that has an unconvertible value",
    )
    parser.add_argument(
        "--every",
        type=_parse_interval,
        default=EVERY_MINUTE,
        help='the schedule (default: "1 minute")',
    )
    parser.add_argument(
        "--once", action="store_true", help="load what is there now, and exit"
    )


def _add_data_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new folder, as Parquet"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to print otherwise (default: %(default)s)",
    )


def _add_job_subcommands(parser: ArgumentParser) -> None:
    """Add one subcommand per job, with an option for each of its parameters."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        job_parser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        job_parser.set_defaults(job=job)
        _add_data_options(job_parser)
        _add_result_options(job_parser)
        hints = get_type_hints(job)
        for parameter in _get_job_parameters(job).values():
            value_type, *_ = get_args(hints[parameter.name]) or [hints[parameter.name]]
            flag = f"--{parameter.name.replace('_', '-')}"
            job_parser.add_argument(
                flag,
                type=_PARSERS[value_type],
                default=SUPPRESS,
                help=f"default: {parameter.default}",
            )


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``action`` to its handler."""
    parser = ArgumentParser(prog="martline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        command_parser.set_defaults(action=action)
        for add_options in option_sets:
            add_options(command_parser)
        return command_parser

    add_command(
        "flow",
        _cmd_flow,
        _add_subject_options,
        _add_landing_options,
        _add_backlog_options,
        _add_schedule_options,
    )
    add_command(
        "catch-up",
        _cmd_catch_up,
        _add_subject_options,
        _add_landing_options,
        _add_backlog_options,
    )
    add_command(
        "files", _files, _add_subject_options, _add_landing_options, _add_result_options
    )
    add_command(
        "status",
        _cmd_status,
        _add_subject_options,
        _add_landing_options,
        _add_result_options,
    )
    add_command(
        "load", _load, _add_subject_options, _add_data_options, _add_schedule_options
    )
    add_command("replay", _cmd_replay, _add_store_options)
    add_command("correct", _cmd_correct, _add_store_options).add_argument(
        "query", help="a null raw_data removes the row"
    )
    add_command("compact", _cmd_compact, _add_store_options)
    add_command("sql", _cmd_sql, _add_store_options, _add_result_options).add_argument(
        "query"
    )
    add_command("run", _cmd_run, _add_job_subcommands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    options.action(build_session("martline"), options)
