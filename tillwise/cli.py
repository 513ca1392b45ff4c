"""Command-line interface: `python -m tillwise <job> --source ... [--target ...]`.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillwise.jobs.registry import JOBS
from tillwise.session import build_session
from tillwise.sources.database import DatabaseStore
from tillwise.sources.marketplace import FILES_PER_BATCH, Marketplace, open_store
from tillwise.sources.schemas import InputError
from tillwise.sources.stores import SAVE_MODES, FolderStore, Store, TableExistsError


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise",
        description="Shop, payment and page-view analytics.",
        epilog="An argument @FILE stands for the lines of that file, which keeps passwords out of process lists.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_common_options(subparser, _writes_tables(job))
        for parameter in _options(job):
            _add_job_option(subparser, parameter)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and show the first rows of its result."""
    job = JOBS[args.job]
    event_store = _open(spark, args.source, args, delivered=True)
    shop_store = _open(spark, args.shops, args, delivered=True) if args.shops else None
    data = Marketplace(
        event_store, shop_store, dict(args.table), args.parse_text, args.files_per_batch
    )
    target = _open(spark, args.target, args) if args.target else None
    options = {
        parameter.name: getattr(args, parameter.name) for parameter in _options(job)
    }
    if _writes_tables(job):
        result = job(spark, data, target, **options)
    else:
        result = job(spark, data, **options)
        if target is not None:
            result = target.publish(args.job, result, args.mode)
    if args.show:
        result.show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    addresses = (args.source, args.shops, args.target)
    uses_catalog = any(
        address.startswith("catalog:") for address in addresses if address
    )
    spark = build_session(f"tillwise {args.job}", hive=uses_catalog, **dict(args.conf))
    try:
        run(spark, args)
    except (InputError, TableExistsError) as error:
        print(f"tillwise: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


def _writes_tables(job: Callable) -> bool:
    return "target" in inspect.signature(job).parameters


def _options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_common_options(parser: argparse.ArgumentParser, writes_tables: bool) -> None:
    group = parser.add_argument_group(
        "common options", "An address is a folder, catalog:<database> or jdbc:<url>."
    )
    add = group.add_argument
    add_settings = partial(
        add, type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    add("--source", required=True, metavar="ADDRESS", help="where the event tables lie")
    add(
        "--shops",
        metavar="ADDRESS",
        help="where the shop list lies, if not in the source",
    )
    add(
        "--target",
        required=writes_tables,
        metavar="ADDRESS",
        help="where to store the results",
    )
    if not writes_tables:
        add(
            "--mode",
            choices=SAVE_MODES,
            default="overwrite",
            help="what to do if the result table exists",
        )
    add_settings(
        "--table", help="read an input from another table, as in user_pay=kept_payments"
    )
    add(
        "--format",
        default="parquet",
        help="format of delivered files: parquet, orc, csv or json",
    )
    add_settings("--file-option", help="for Spark's file reader")
    add(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="the most files in one batch of a stream",
    )
    add(
        "--parse-text",
        action="store_true",
        help="accept text columns; what does not parse is null",
    )
    add("--db-user", help="user for JDBC addresses")
    add("--db-password", help="password for JDBC addresses")
    add("--target-db-user", help="user for a JDBC target, if different")
    add("--target-db-password", help="password for a JDBC target, if different")
    add_settings("--db-option", help="for Spark's JDBC source")
    add_settings("--conf", help="a Spark setting, in place of the library's own")
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )


def _add_job_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job parameter annotated as `T`, `T | None` or `Sequence[T]`."""
    value_type, *_ = typing.get_args(parameter.annotation) or (parameter.annotation,)
    is_sequence = typing.get_origin(parameter.annotation) is Sequence
    display_default = (
        " ".join(map(str, parameter.default)) if is_sequence else parameter.default
    )
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=date.fromisoformat if value_type is date else value_type,
        nargs="+" if is_sequence else None,
        default=parameter.default,
        help=None if display_default is None else f"default: {display_default}",
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _open(
    spark: SparkSession, address: str, args: argparse.Namespace, delivered: bool = False
) -> Store:
    if address.startswith("jdbc:"):
        credentials = (args.db_user, args.db_password)
        if not delivered and args.target_db_user:
            credentials = (args.target_db_user, args.target_db_password)
        return DatabaseStore(spark, address, *credentials, **dict(args.db_option))
    if delivered and not address.startswith("catalog:"):
        return FolderStore(spark, address, args.format, **dict(args.file_option))
    return open_store(spark, address)
