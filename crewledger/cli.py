"""Command-line interface for listing jobs, running a job and executing SQL queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from crewledger.plans.catalog import Catalog
from crewledger.plans.jobs import discover_jobs
from crewledger.plans.nightly import INHERITED_TABLES
from crewledger.session import build_session
from crewledger.sources.warehouse import Warehouse

API_TOKEN_ENV_VAR = "CREWLEDGER_API_TOKEN"


def _parse_if_date(value: Any) -> Any:
    if isinstance(value, list):
        return [_parse_if_date(item) for item in value]
    return (
        date.fromisoformat(value)
        if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value)
        else value
    )


def parse_option(option: str) -> tuple[str, Any]:
    """Parse a `name=value` option, reading the value as JSON or a date and falling back to a plain string."""
    name, _, raw_value = option.partition("=")
    try:
        return name, _parse_if_date(json.loads(raw_value))
    except json.JSONDecodeError:
        return name, _parse_if_date(raw_value)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crewledger", description="Workforce data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "--set",
        type=parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job option",
    )
    sql_parser = subparsers.add_parser(
        "sql", help="run one SQL statement over the tables and views"
    )
    sql_parser.add_argument("statement")
    for subparser in (run_parser, sql_parser):
        add_arg = subparser.add_argument
        add_arg("--input", help="folder of <table>.parquet; it is only read")
        add_arg(
            "--output", help="folder of the written tables; without it nothing is kept"
        )
        add_arg(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="YYYY-MM-DD; default today",
        )
        add_arg(
            "--export",
            metavar="FOLDER",
            help="write the result to this new folder instead of showing it",
        )
        add_arg("--format", default="parquet", help="file format of --export")
    return parser


def _execute_job(
    job: Callable[..., DataFrame],
    options: Mapping[str, Any],
    is_kept: bool,
    store: Warehouse,
) -> DataFrame:
    """Run a job. If output is persisted, complete partially written tables so they no longer depend on the input."""
    result_df = job(store.spark, store, **options)
    for table in INHERITED_TABLES:
        if is_kept and store.parts(table):
            store.take_over(table)
    return result_df


def _run_sql(statement: str, run_date: date, store: Warehouse) -> DataFrame:
    return Catalog(store, run_date).sql(statement)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the process's command-line arguments."""
    jobs = discover_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    if args.command == "sql":
        command = partial(_run_sql, args.statement, args.run_date)
    else:
        signature = inspect.signature(jobs[args.job])
        defaults = {
            "run_date": args.run_date,
            "token": os.environ.get(API_TOKEN_ENV_VAR),
        }
        options = {
            name: value
            for name, value in defaults.items()
            if name in signature.parameters
        } | dict(args.set)
        try:
            signature.bind(None, None, **options)
        except TypeError as exc:
            parser.error(f"{args.job}: {exc}")
        command = partial(_execute_job, jobs[args.job], options, bool(args.output))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crewledger").setLevel(logging.INFO)
    result_df = command(Warehouse(build_session(), args.input, args.output))
    if args.export:
        result_df.write.save(args.export, args.format, header=True)
    else:
        result_df.show()
