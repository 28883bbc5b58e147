"""Command-line interface: run a job by name, query the views with SQL, or maintain a lake."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from itertools import chain
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from weirhouse.jobs import JOBS_BY_CATEGORY, Job
from weirhouse.maintenance import compact
from weirhouse.plans.syncs.chat import resume_tenant
from weirhouse.plans.syncs.marks import stored_marks
from weirhouse.plans.views.catalog import register_views_for_query
from weirhouse.session import build_session
from weirhouse.sources.raw import open_tables

# Command-line arguments are visible to all local users, so the key comes from the environment only.
_EXCLUDED_OPTIONS = {"signing_key"}


def sql(spark: SparkSession, data_dir: str, *, query: str) -> DataFrame:
    """Run Spark SQL over the curated views and the tables' latest views."""
    register_views_for_query(open_tables(spark, data_dir), query)
    return spark.sql(query)


COMMANDS = {**JOBS_BY_CATEGORY, "Tools": (sql, stored_marks, resume_tenant, compact)}


def _summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _overview() -> str:
    lines = []
    for category, jobs in COMMANDS.items():
        lines += [
            "",
            f"{category}:",
            *(f"  {job.__name__:28}{_summary(job)}" for job in jobs),
        ]
    return "\n".join(lines)


def _option_settings(type_hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter of this type."""
    if get_origin(type_hint) is UnionType:
        return _option_settings(get_args(type_hint)[0])
    if get_origin(type_hint) is Sequence:
        return {"nargs": "+", "type": get_args(type_hint)[0]}
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": type_hint.fromisoformat if type_hint in (date, datetime) else type_hint
    }


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the common arguments and expose the job's keyword-only parameters as options."""
    parser.add_argument(
        "data_dir", help="a folder of raw logs or, for most reports, a lake"
    )
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY and name not in _EXCLUDED_OPTIONS:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **_option_settings(type_hints[name]),
            )
    parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    parser.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "weirhouse", epilog=_overview(), formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        metavar="JOB", required=True, help="one of the jobs below"
    )
    for job in chain.from_iterable(COMMANDS.values()):
        subparser = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job), formatter_class=formatter
        )
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, output_dir, num_rows = (
        options.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("weirhouse").setLevel(logging.INFO)

    result = job(spark or build_session(), **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=60)
