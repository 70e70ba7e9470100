"""Run one of the study's jobs from the command line."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from cohortcast.errors import FitError, InputError
from cohortcast.plans import (
    features,
    fits,
    ingest,
    late_scores,
    penalty_search,
    predictions,
    runs,
    stored_models,
    tables,
    tuning,
)
from cohortcast.session import build_session

_JOB_MODULES = (
    runs,
    predictions,
    penalty_search,
    tuning,
    fits,
    stored_models,
    late_scores,
    features,
    tables,
    ingest,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public ``plans`` functions that take ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    job_help = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    ]
    parser = argparse.ArgumentParser(
        prog="cohortcast",
        description=__doc__,
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--output", help="the folder in which the job publishes its files"
    )
    parser.add_argument(
        "--result", help="save the job's rows here as Parquet, instead of showing"
    )
    parser.add_argument("--master", help="a Spark master URL, such as 'local[8]'")
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as penalty=0.5",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, run the job, and show or save the resulting DataFrame."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    options = dict(args.set)
    if args.output:
        options["output_dir"] = args.output
    job_params = list(inspect.signature(job).parameters)[2:]
    if not set(options) <= set(job_params):
        parser.error(f"{args.job} takes {', '.join(job_params) or 'no parameters'}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortcast").setLevel(logging.INFO)
    try:
        result_df = job(build_session(args.master), args.data_dir, **options)
    except (InputError, FitError) as error:
        parser.exit(1, f"{args.job}: {error}\n")
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=24)
