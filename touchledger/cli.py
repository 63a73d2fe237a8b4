"""Command-line interface: one subcommand per plan, with the plan's parameters as its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from touchledger.plans import (
    attribution,
    checks,
    dashboards,
    estimates,
    journeys,
    loading,
    marts,
    streams,
    updates,
)
from touchledger.runtime import build_session
from touchledger.sources.csv_files import CSV_OPTIONS
from touchledger.sources.files import Folder
from touchledger.sources.warehouse import Warehouse

Plan = Callable[..., DataFrame]

_PLAN_MODULES = (
    loading,
    marts,
    dashboards,
    attribution,
    journeys,
    checks,
    updates,
    streams,
    estimates,
)
_PREVIEW_ROWS = 20

log = logging.getLogger(__name__)


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run the plan selected on the command line and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchledger").setLevel(logging.INFO)
    spark = build_session(f"touchledger {args.plan.__name__}", dict(args.conf))
    options = {
        param.name: getattr(args, param.name) for param in _get_plan_options(args.plan)
    }
    if "warehouse" in options:
        options["warehouse"] = Warehouse(spark, args.warehouse, args.database_prefix)
    try:
        if args.output and Folder(spark, args.output).exists():
            raise FileExistsError(
                f"{args.output} exists already, and is never overwritten"
            )
        _output_result(args.plan(spark, args.data, **options), args)
    except (FileNotFoundError, FileExistsError) as error:
        log.error("%s failed: %s", args.plan.__name__, error)
        return 1
    return 0


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output is None and not args.output_option:
        result.show(_PREVIEW_ROWS, truncate=False)
        return
    defaults = CSV_OPTIONS if args.format == "csv" else {}
    result.write.save(
        args.output, args.format, **{**defaults, **dict(args.output_option)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "touchledger",
        description="Multi-touch attribution and marketing ROI on Apache Spark.",
    )
    subparsers = parser.add_subparsers(title="plans", metavar="PLAN", required=True)
    for name, plan in get_all_plans().items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument(
            "data", help="the dataset folder, or a warehouse with raw tables"
        )
        for param in _get_plan_options(plan):
            _add_option(subparser, param)
        _add_common_options(subparser)
    return parser


def _get_plan_options(plan: Plan) -> list[inspect.Parameter]:
    """Return a plan's parameters, excluding the leading Spark session and data path."""
    return list(inspect.signature(plan).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    annotation = param.annotation
    if param.name == "warehouse":
        parser.add_argument(
            flag, required=True, help="the folder in which tables are stored"
        )
        parser.add_argument(
            "--database-prefix", default="", help="goes before raw and mart"
        )
        return
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    is_optional = NoneType in get_args(annotation)
    parse = _reader(get_args(annotation)[0] if is_optional else annotation)
    default = param.default
    display_default = (
        ",".join(map(str, default)) if isinstance(default, tuple) else default
    )
    parser.add_argument(
        flag,
        type=(
            (lambda text: None if text == "None" else parse(text))
            if is_optional
            else parse
        ),
        default=default,
        help=f"default: {display_default}",
    )


def _reader(value_type: type) -> Callable[[str], object]:
    """Return a function that parses a string as ``value_type``; sequences are comma-separated."""
    if get_origin(value_type) is Sequence:
        return lambda text: [
            _reader(get_args(value_type)[0])(item) for item in text.split(",")
        ]
    return value_type.fromisoformat if value_type in (date, datetime) else value_type


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("for every plan")
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _key_and_value,
        "metavar": "KEY=VALUE",
    }
    group.add_argument(
        "--output", help="a new folder for the whole result, else some is shown"
    )
    group.add_argument(
        "--format", default="parquet", help="of the output: any that Spark writes"
    )
    group.add_argument(
        "--output-option", help="an option of Spark's writer", **key_value_kwargs
    )
    group.add_argument("--conf", help="a Spark setting", **key_value_kwargs)


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value
