"""Command-line interface: ``tokenmeter report``, ``job``, ``stream``, ``table`` and ``tidy``.

A command's options and help text are generated from its function's signature and docstring.
"""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal, InvalidOperation
from functools import cache
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tokenmeter.plans import (
    admin,
    billing,
    cycles,
    decisions,
    exports,
    landing,
    parts,
    rollups,
)
from tokenmeter.queries import (
    audit,
    estimates,
    limits,
    logs,
    maintenance,
    metrics,
    replays,
    spend,
    traffic,
)
from tokenmeter.session import build_session
from tokenmeter.sources.schemas import (
    CHANGE_REQUESTS,
    GATEWAY_USAGE,
    OTEL_METRICS,
    STATE_TABLES,
)
from tokenmeter.sources.sinks import write_new_table
from tokenmeter.sources.state import DEFAULT_BUCKETS, StateStore
from tokenmeter.sources.streams import read_stream
from tokenmeter.sources.tables import Tables
from tokenmeter.streaming import changes, enforcement, request_log, telemetry, totals

REPORTS = {
    name: function
    for module in (
        spend,
        traffic,
        limits,
        audit,
        logs,
        metrics,
        estimates,
        maintenance,
        replays,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

JOBS = {
    "cycle": admin.run_decision_cycle,
    "evaluate": cycles.run_evaluation,
    "sync-users": cycles.run_user_sync,
    "schedule": cycles.run_schedule,
    "refresh-snapshots": cycles.refresh_snapshots,
    "publish-decisions": decisions.publish_decisions,
    "save-budgets": admin.apply_budget_saves,
    "delete-budgets": admin.apply_budget_deletions,
    "set-defaults": admin.apply_default_budgets,
    "resolve-warnings": admin.apply_warning_resolutions,
    "register-sessions": admin.apply_session_registrations,
    "ingest": landing.ingest_usage_log,
    "load-rollup": rollups.load_daily_rollup,
    "backfill": exports.backfill_costs,
    "statements": exports.publish_statements,
    "close-books": billing.close_books,
}

STREAMS = {
    "enforce": enforcement.enforce_live,
    "sync-users": enforcement.sync_users,
    "daily-usage": totals.track_daily_usage,
    "endpoint-load": totals.track_endpoint_load,
    "alerts": totals.alert_on_thresholds,
    "deduplicate": request_log.drop_redeliveries,
    "bursts": request_log.track_activity_bursts,
    "sessions": changes.follow_registrations,
    "budget-changes": changes.follow_budget_changes,
    "metrics": telemetry.attribute_metrics,
}

# Tables that batch and streaming jobs publish to the state store.
PUBLISHED_TABLES = {
    table.name: table
    for table in (
        *STATE_TABLES,
        decisions.BUDGET_DECISIONS,
        billing.BILLING_LEDGER,
        billing.UNBILLABLE_USAGE,
        exports.COST_HISTORY,
        exports.MONTHLY_STATEMENTS,
        admin.APPLIED_REQUESTS,
        admin.REJECTED_REQUESTS,
        rollups.DAILY_ROLLUP,
        totals.DAILY_USAGE,
        totals.ENDPOINT_LOAD,
        totals.THRESHOLD_ALERTS,
        request_log.CLEAN_USAGE,
        request_log.ACTIVITY_BURSTS,
        telemetry.USER_METRIC_TOTALS,
    )
}

# Source table for each streaming input parameter.
_STREAM_INPUTS = {
    "usage": GATEWAY_USAGE,
    "changes": CHANGE_REQUESTS,
    "metrics": OTEL_METRICS,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tokenmeter").setLevel(logging.INFO)
    arguments.run(build_session(), arguments)


def _run_report(spark: SparkSession, arguments: Namespace) -> None:
    _write_or_show(_call(spark, arguments), arguments)


def _run_table(spark: SparkSession, arguments: Namespace) -> None:
    store = _open_published_store(spark, arguments.state)
    table = PUBLISHED_TABLES[arguments.name]
    _write_or_show(store.read(table).select(*table.required.names), arguments)


def _run_tidy(spark: SparkSession, arguments: Namespace) -> None:
    store = _open_published_store(spark, arguments.state)
    for table in (
        *PUBLISHED_TABLES.values(),
        telemetry.PROCESSED_READINGS,
        rollups.LOADED_FILES,
    ):
        parts.compact(store, table)
    for path in store.unused_paths():
        print(path)


def _open_published_store(spark: SparkSession, folder: str) -> StateStore:
    store = StateStore.open(spark, folder)
    if store.is_new:
        raise SystemExit(f"no job has published anything in {folder}")
    return store


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.where:
        df = df.filter(arguments.where)
    if arguments.output:
        write_new_table(df, arguments.output)
    else:
        df.show(arguments.show, truncate=False)


def _run_stream(spark: SparkSession, arguments: Namespace) -> None:
    _call(spark, arguments).awaitTermination()


def _call(spark: SparkSession, arguments: Namespace) -> object:
    """Call the selected function, injecting the tables, store and streams in its signature."""

    def build_inputs() -> Tables:
        location_overrides = dict(arguments.table)
        if arguments.data_dir:
            return Tables.in_folder(spark, arguments.data_dir, **location_overrides)
        return Tables(spark, location_overrides)

    @cache
    def get_store() -> StateStore:
        return StateStore(build_inputs(), arguments.state, arguments.buckets)

    def resolve_argument(name: str) -> object:
        if name == "spark":
            return spark
        if name == "inputs":
            return build_inputs()
        if name == "store":
            return get_store()
        if name in _STREAM_INPUTS:
            table = _STREAM_INPUTS[name]
            folder = get_store().inputs.location(table)
            return read_stream(spark, table, folder, arguments.files_per_batch)
        return getattr(arguments, name)

    parameters = inspect.signature(arguments.function).parameters
    return arguments.function(**{name: resolve_argument(name) for name in parameters})


def _build_parser() -> ArgumentParser:
    report_options = ArgumentParser(add_help=False)
    report_options.add_argument(
        "--where", help="a SQL condition on the result, such as one user's name"
    )
    report_options.add_argument(
        "--output", help="a new Parquet folder or table:<name> for the result"
    )
    report_options.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    report_options.set_defaults(run=_run_report)

    job_options = ArgumentParser(add_help=False)
    job_options.add_argument(
        "--data-dir", help="the folder that holds <table>.parquet for each table"
    )
    job_options.add_argument(
        "--table",
        action="append",
        default=[],
        nargs=2,
        metavar=("NAME", "LOCATION"),
        help="where one table is, if not in --data-dir; may be repeated",
    )
    job_options.set_defaults(run=_call)

    stream_options = ArgumentParser(add_help=False, parents=[job_options])
    stream_options.add_argument(
        "--files-per-batch", type=int, help="the most input files in one batch"
    )
    stream_options.set_defaults(run=_run_stream)

    parser = ArgumentParser(
        prog="tokenmeter", description="Meter token usage and enforce budgets."
    )
    subparsers = parser.add_subparsers(required=True)
    _add_commands(
        subparsers.add_parser("report", help="answer a question"),
        REPORTS,
        report_options,
    )
    _add_commands(
        subparsers.add_parser("job", help="run a batch job once"), JOBS, job_options
    )
    _add_commands(
        subparsers.add_parser("stream", help="follow folders of new files"),
        STREAMS,
        stream_options,
    )

    table_parser = subparsers.add_parser(
        "table", parents=[report_options], help="show or export a state table"
    )
    table_parser.add_argument("name", choices=PUBLISHED_TABLES)
    table_parser.add_argument(
        "--state", required=True, help="the folder of the state tables"
    )
    table_parser.set_defaults(run=_run_table)

    cleanup_parser = subparsers.add_parser(
        "tidy", help="merge small appends, and list what can be deleted"
    )
    cleanup_parser.add_argument(
        "--state", required=True, help="the folder of the state tables"
    )
    cleanup_parser.set_defaults(run=_run_tidy)
    return parser


def _add_commands(
    parser: ArgumentParser, functions: Mapping[str, Callable], common: ArgumentParser
) -> None:
    """Add a subcommand per function, using its docstring as help and its parameters as options."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        command_parser = subparsers.add_parser(
            name,
            parents=[common],
            help=docstring.partition("\n")[0],
            description=docstring,
        )
        command_parser.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            _add_option(command_parser, parameter)


def _add_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add the CLI option for a function parameter.

    Date and datetime defaults in the signature are only examples and are ignored: ``as_of``
    defaults to the current time, and the others become required.
    """
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    nargs = "+" if get_origin(param_type) is Sequence else None
    param_type = get_args(param_type)[0] if nargs else param_type
    default = parameter.default
    if param_type in (date, datetime) and default is not None:
        default = datetime.now(UTC) if parameter.name == "as_of" else parameter.empty
    if param_type is StateStore:
        parser.add_argument(
            "--state", required=True, help="the folder of the state tables"
        )
        help_text = "the parts into which a new state folder splits keyed tables"
        parser.add_argument(
            "--buckets", type=int, default=DEFAULT_BUCKETS, help=help_text
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in _OPTION_TYPES:
        metavar, parse = _OPTION_TYPES[param_type]
        default_kwargs = {"default": default, "help": f"default: {default}"}
        option_kwargs = (
            {"required": True} if default is parameter.empty else default_kwargs
        )
        parser.add_argument(
            flag, type=parse, metavar=metavar, nargs=nargs, **option_kwargs
        )


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ArgumentTypeError(f"{text!r} is not a number") from None


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_OPTION_TYPES = {
    str: ("TEXT", str),
    int: ("NUMBER", int),
    Decimal: ("AMOUNT", _amount),
    date: ("DATE", date.fromisoformat),
    datetime: ("TIME", datetime.fromisoformat),
    timedelta: ("MINUTES", _minutes),
}
