"""Command-line interface. Each function in `commands` is a subcommand, with its keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from haulbook import Catalog, Snapshot, Warehouse, build_session, scratch_scope
from haulbook.commands import JOBS, MIGRATIONS, REPORTS, REQUEST_JOBS, STREAMS
from haulbook.functions.columns import build_sort_order
from haulbook.plans.runs import JobResult, Verdict
from haulbook.sources.stored import MissingTable
from haulbook.streaming import consumer


def decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation as exc:
        raise ValueError(text) from exc


_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Decimal: decimal,
    int: int,
    str: str,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 for a failed cutover check and 2 for invalid input."""
    parser = build_parser()
    args = parser.parse_args(argv)
    options = {
        name: getattr(args, name)
        for name in _get_keyword_parameters(args.function)
        if name in args
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("haulbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        try:
            result = args.run(spark, args, options)
            _output_result(result, args)
        except (ValueError, MissingTable) as exc:
            parser.exit(2, f"{parser.prog}: error: {exc}\n")
    return int(isinstance(result, Verdict) and not result.passed)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="haulbook", description=__doc__)
    groups = parser.add_subparsers(required=True)
    for name, help_text, functions, handler, required_inputs in [
        ("run", "run a job on the warehouse", JOBS, _run_job, ["warehouse"]),
        (
            "apply",
            "apply write requests to the warehouse",
            REQUEST_JOBS,
            _apply_requests,
            ["warehouse", "requests"],
        ),
        (
            "migrate",
            "fill the warehouse from a snapshot",
            MIGRATIONS,
            _migrate,
            ["warehouse", "snapshot"],
        ),
        (
            "report",
            "read from a warehouse, a snapshot or a database",
            REPORTS,
            _report,
            ["catalog"],
        ),
        (
            "stream",
            "keep the warehouse current from a feed",
            STREAMS,
            _stream,
            ["warehouse", "feed"],
        ),
    ]:
        commands = groups.add_parser(name, help=help_text).add_subparsers(
            required=True, metavar="COMMAND"
        )
        for function in functions:
            docstring = inspect.getdoc(function)
            summary = docstring.splitlines()[0].replace("%", "%%")
            command = commands.add_parser(
                function.__name__.replace("_", "-"), help=summary, description=docstring
            )
            command.set_defaults(function=function, run=handler)
            _add_location_arguments(command, required_inputs)
            for parameter in _get_keyword_parameters(function).values():
                _add_option(command, parameter)
    return parser


def _add_location_arguments(
    command: argparse.ArgumentParser, required_inputs: list[str]
) -> None:
    io_group = command.add_argument_group("input and output")
    io_group.add_argument(
        "--warehouse",
        required="warehouse" in required_inputs,
        help="folder in which jobs keep their tables",
    )
    io_group.add_argument(
        "--snapshot",
        required="snapshot" in required_inputs,
        help="folder of Parquet tables to start from",
    )
    io_group.add_argument(
        "--output",
        help="new folder for the resulting rows; without it, the first are shown",
    )
    io_group.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "csv", "json"],
        help="format of --output",
    )
    io_group.add_argument(
        "--order-by",
        nargs="+",
        default=[],
        metavar="COLUMN[:desc]",
        help="sort the resulting rows",
    )
    if "catalog" in required_inputs:
        io_group.add_argument(
            "--database", help="database in Spark's catalog to read instead"
        )
    if "requests" in required_inputs:
        io_group.add_argument(
            "--requests",
            default="write_requests",
            help="warehouse table or Parquet path to apply",
        )
    if "requests" in required_inputs or "feed" in required_inputs:
        io_group.add_argument(
            "--feed",
            required="feed" in required_inputs,
            help="folder whose tables gain files to follow",
        )
        io_group.add_argument(
            "--every", help="keep running at this interval, such as '5 seconds'"
        )
        io_group.add_argument(
            "--files-per-batch",
            type=int,
            help="the most files to take into one micro-batch",
        )


def _get_keyword_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(function).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if param_type is bool:
        argparse_kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        argparse_kwargs = (
            {"nargs": "+"}
            if get_origin(param_type) is Sequence
            else {"type": _PARSERS[param_type]}
        )
    required = parameter.default is parameter.empty
    help_text = (
        None
        if required or parameter.default is None
        else f"default: {parameter.default}"
    )
    flag = "--" + parameter.name.replace("_", "-")
    command.add_argument(
        flag,
        required=required,
        default=argparse.SUPPRESS,
        help=help_text,
        **argparse_kwargs,
    )


def _run_job(spark: SparkSession, args: argparse.Namespace, options: dict) -> object:
    return args.function(Warehouse(spark, args.warehouse, args.snapshot), **options)


def _apply_requests(
    spark: SparkSession, args: argparse.Namespace, options: dict
) -> object:
    warehouse = Warehouse(spark, args.warehouse, args.snapshot)
    if args.feed:
        request_stream = Snapshot(spark, args.feed).stream(
            "write_requests", args.files_per_batch
        )
        return consumer.start_job(
            warehouse, args.function, request_stream, args.every, **options
        ).awaitTermination()
    requests = (
        warehouse[args.requests]
        if args.requests in warehouse
        else spark.read.parquet(args.requests)
    )
    return args.function(warehouse, requests, **options)


def _migrate(spark: SparkSession, args: argparse.Namespace, options: dict) -> object:
    return args.function(
        Snapshot(spark, args.snapshot), Warehouse(spark, args.warehouse), **options
    )


def _report(spark: SparkSession, args: argparse.Namespace, options: dict) -> object:
    if args.database:
        tables = Catalog(spark, args.database)
    elif args.warehouse:
        tables = Warehouse(spark, args.warehouse, args.snapshot)
    elif args.snapshot:
        tables = Snapshot(spark, args.snapshot)
    else:
        raise ValueError("give --warehouse, --snapshot or --database")
    return args.function(tables, **options)


def _stream(spark: SparkSession, args: argparse.Namespace, options: dict) -> None:
    source_tables, transform = STREAMS[args.function]
    streams = [
        Snapshot(spark, args.feed).stream(table, args.files_per_batch)
        for table in source_tables
    ]
    warehouse = Warehouse(spark, args.warehouse, args.snapshot)
    query = consumer.start(
        warehouse,
        args.function,
        transform(*streams) if transform else streams[0],
        args.every,
        **options,
    )
    query.awaitTermination()


def _output_result(result: object, args: argparse.Namespace) -> None:
    if isinstance(result, DataFrame):
        _write_or_show(result, args.output, args)
    elif isinstance(result, JobResult | Verdict):
        print(result)
        _write_or_show(result.rows, args.output, args)
    elif isinstance(result, dict):
        for name, df in result.items():
            print(name)
            _write_or_show(df, args.output and f"{args.output}/{name}", args)
    else:
        print("done" if result is None else result)


def _write_or_show(
    df: DataFrame, output_dir: str | None, args: argparse.Namespace
) -> None:
    if output_dir:
        _sort_by_keys(df, args.order_by).write.save(
            output_dir, format=args.format, header=True
        )
    else:
        default_order = ["position"] if "position" in df.columns else []
        _sort_by_keys(df, args.order_by or default_order).show(truncate=40)


def _sort_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    parsed_keys = (key.partition(":") for key in keys)
    sort_exprs = [
        build_sort_order(df, name, direction or "asc", df.columns)
        for name, _, direction in parsed_keys
    ]
    return df.orderBy(*sort_exprs) if sort_exprs else df
