"""Run jobs from the command line.

    python -m patronage --help
    python -m patronage tier_scorecard /data/warehouse --as-of 2023-01-15
    python -m patronage retention_food retail --catalog --out /reports/food --format csv
    python -m patronage cohort_counts /data/warehouse --scope "food stores=0003 category=22/34"

Each keyword-only parameter of a job is exposed as an option of its subcommand. A scope is a preset,
a list of ``field=value`` pairs, or a preset followed by field overrides.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, replace
from datetime import date

from pyspark.sql import DataFrame

from patronage.functions.periods import DateRange, MonthRange
from patronage.operators.benefits import BenefitRules
from patronage.operators.rfm import Thresholds
from patronage.operators.scope import Category, Scope
from patronage.plans.common import SCOPES
from patronage.plans.directory import Job, all_jobs
from patronage.session import build_session
from patronage.sources.csv_files import write_csv
from patronage.sources.warehouse import qualify_table_names


def _make_list_parser(convert: Callable[[str], object]) -> Callable[[str], tuple]:
    return lambda text: tuple(convert(part) for part in text.split(","))


def _parse_date_range(text: str) -> DateRange:
    return DateRange(*map(date.fromisoformat, text.split("..")))


def _parse_month_range(text: str) -> MonthRange:
    return MonthRange(*text.split(".."))


def _parse_category(text: str) -> Category:
    fields, teams, sections = [*text.split("/", 2), "", ""][:3]
    parse_pairs = _make_list_parser(lambda pair: pair.partition(":")[::2])
    parts = (
        (fields, _make_list_parser(str)),
        (teams, _make_list_parser(str)),
        (sections, parse_pairs),
    )
    return Category(*(parse(part) if part else () for part, parse in parts))


_SCOPE_FIELD_PARSERS: dict[str, Callable[[str], object]] = {
    "months": _parse_month_range,
    "window": lambda text: tuple(map(int, text.split(".."))),
    "dates": _parse_date_range,
    "stores": _make_list_parser(str),
    "channel": str,
    "business_type": str,
    "tiered_only": lambda text: bool(("no", "yes").index(text)),
    "category": _parse_category,
    "entry": _parse_category,
}


def _parse_scope(text: str) -> Scope:
    scope = Scope()
    for part in text.split():
        name, _, value = part.partition("=")
        if part in SCOPES:
            scope = SCOPES[part]
        elif name in _SCOPE_FIELD_PARSERS and value:
            scope = replace(scope, window=None) if name == "months" else scope
            scope = replace(
                scope,
                **{
                    name: None if value == "none" else _SCOPE_FIELD_PARSERS[name](value)
                },
            )
        else:
            raise ValueError(
                f"presets are {', '.join(SCOPES)}; parts are {', '.join(_SCOPE_FIELD_PARSERS)}"
            )
    return scope


def _parse_thresholds(text: str) -> Thresholds:
    return Thresholds(*map(_make_list_parser(int), text.split("/")))


# Maps a job parameter's type annotation to its parser and the metavar shown in the help.
_OPTION_TYPES: dict[str, tuple[Callable[[str], object], str]] = {
    "str": (str, "TEXT"),
    "int": (int, "N"),
    "float": (float, "X"),
    "date": (date.fromisoformat, "YYYY-MM-DD"),
    "Sequence[str]": (_make_list_parser(str), "A,B"),
    "Sequence[int]": (_make_list_parser(int), "N,N"),
    "Sequence[float]": (_make_list_parser(float), "X,X"),
    "DateRange": (_parse_date_range, "DATE..DATE"),
    "MonthRange": (_parse_month_range, "YYYYMM..YYYYMM"),
    "Scope": (_parse_scope, "'PRESET PART=VALUE ...'"),
    "Category": (_parse_category, "FIELDS/TEAMS/TEAM:SECTION"),
    "Thresholds": (_parse_thresholds, "R,R,R/F,F,F/M,M,M"),
    "BenefitRules": (lambda text: BenefitRules(**json.loads(text)), "JSON"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="patronage", description="Run a customer analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        command.add_argument(
            "source", help="the folder that holds the NAME.parquet tables"
        )
        command.add_argument(
            "--catalog", action="store_true", help="source names a database"
        )
        command.add_argument(
            "--out", help="write the result here instead of showing its top"
        )
        command.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        for option in _get_job_options(job):
            _add_option(command, option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)

    job = all_jobs()[args["job"]]
    source = qualify_table_names(args["source"]) if args["catalog"] else args["source"]
    job_kwargs = {o.name: args[o.name] for o in _get_job_options(job) if o.name in args}
    result = job(build_session(f"patronage {args['job']}"), source, **job_kwargs)
    _output_result(result, args["out"], args["format"])


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_option(command: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    if option.annotation == "bool":
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=argparse.SUPPRESS
        )
        return
    type_name = option.annotation.removesuffix(" | None")
    is_optional = type_name != option.annotation
    convert, expected_format = _OPTION_TYPES[type_name]

    def parse_value(text: str) -> object:
        try:
            return None if is_optional and text == "none" else convert(text)
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(
                f"{text!r} is not {expected_format}: {error}"
            ) from error

    metavar = f"{expected_format}|none" if is_optional else expected_format
    help_text = f"default: {_format_option_value(option.default)}"
    command.add_argument(
        flag,
        type=parse_value,
        metavar=metavar,
        default=argparse.SUPPRESS,
        help=help_text,
    )


def _format_option_value(value: object) -> str:
    """Format a value as it would be written on the command line."""
    if isinstance(value, Scope):
        return next(name for name, scope in SCOPES.items() if scope == value)
    if isinstance(value, BenefitRules):
        return json.dumps(asdict(value))
    if isinstance(value, Category | Thresholds):
        return "/".join(_format_option_value(part) for part in astuple(value) if part)
    if isinstance(value, tuple | range):
        return ",".join(map(str, value))
    return "none" if value is None else str(value)


def _output_result(
    result: DataFrame, output_path: str | None, file_format: str
) -> None:
    if output_path is None:
        result.show(truncate=40)
    elif file_format == "csv":
        write_csv(result, output_path)
    else:
        result.write.parquet(output_path)
