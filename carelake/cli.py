"""Land, clean, publish, grade and analyse customer-care data with Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from carelake.jobs import all_jobs
from carelake.plans.daily import STAGES, DailyRun
from carelake.plans.publish import open_serving_tables
from carelake.session import build_session, scratch_space
from carelake.sinks.stored_table import StoredTable
from carelake.sources.synthetic import SyntheticSources

EXIT_CHECKS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carelake").setLevel(logging.INFO)
    return options.command(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)

    as_of_parser = argparse.ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, default=now, help="UTC; default now"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=25, help="rows to print otherwise"
    )

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    daily = add_command("daily", _daily, as_of_parser)
    daily.add_argument("delivery_dir")
    daily.add_argument("warehouse_dir")
    daily.add_argument("--stage", choices=STAGES, help="run only this stage")
    daily.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")
    daily.add_argument(
        "--strict",
        action="store_true",
        help=f"exit with {EXIT_CHECKS_FAILED} if a quality check fails",
    )

    run = add_command("run", _run, output_parser)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--out-dir", help="where a job that stores tables keeps them")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    sql = add_command("sql", _sql, output_parser)
    sql.add_argument("warehouse_dir")
    sql.add_argument("statement")

    generate = add_command("generate", _generate, as_of_parser)
    generate.add_argument("delivery_dir")
    generate.add_argument("--scale", type=float, default=1, help="1 is 430,000 rows")
    generate.add_argument("--seed", type=int, default=42)

    add_command("superseded", _superseded).add_argument("table_dirs", nargs="+")
    add_command("list", _list)
    return parser


def _daily(options: argparse.Namespace) -> int:
    """run the nightly job, or one of its stages"""
    run = DailyRun(
        build_session(),
        options.delivery_dir,
        options.warehouse_dir,
        options.as_of,
        retry_delay_seconds=options.retry_delay,
    )
    result = run.run_stage(options.stage) if options.stage else run.run()
    result.show(100, truncate=False)
    was_validated = options.stage in (None, "validate", "summarise")
    return (
        EXIT_CHECKS_FAILED
        if options.strict and was_validated and not run.succeeded()
        else 0
    )


def _run(options: argparse.Namespace) -> None:
    """run any job on a folder of landed tables"""
    job = all_jobs()[options.job]
    overrides = dict(setting.partition("=")[::2] for setting in options.set)
    if options.out_dir:
        overrides["out_dir"] = options.out_dir
    parameters = inspect.signature(job).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    if unknown := overrides.keys() - defaults.keys():
        known = ", ".join(defaults) or "none"
        raise SystemExit(
            f"{options.job} has no parameter {min(unknown)}; it has {known}"
        )
    job_kwargs = {
        name: _parse_parameter(defaults[name], text) for name, text in overrides.items()
    }

    spark = build_session()
    with scratch_space(spark):
        _save_or_show(job(spark, options.data_dir, **job_kwargs), options)


def _parse_parameter(default: object, text: str) -> object:
    """Parse a parameter by its default's type: string, ISO date, comma-separated tuple or JSON."""
    match default:
        case str() | None:
            return text
        case date():
            return type(default).fromisoformat(text)
        case tuple():
            return tuple(map(_parse_parameter, default, text.split(",")))
    return json.loads(text)


def _sql(options: argparse.Namespace) -> None:
    """query the serving tables by name"""
    spark = build_session()
    open_serving_tables(spark, f"{options.warehouse_dir}/serving")
    _save_or_show(spark.sql(options.statement), options)


def _generate(options: argparse.Namespace) -> None:
    """write a made-up delivery of source files"""
    sources = SyntheticSources(build_session(), seed=options.seed, as_of=options.as_of)
    sources.scaled(options.scale).write_delivery(options.delivery_dir)


def _superseded(options: argparse.Namespace) -> None:
    """list the folders that stored tables no longer use, for a retention policy to expire"""
    spark = build_session()
    for table_dir in options.table_dirs:
        for folder in StoredTable(spark, table_dir).superseded_folders():
            print(folder)


def _list(options: argparse.Namespace) -> None:
    """list the jobs"""
    for name, job in all_jobs().items():
        print(f"{name:35}{inspect.getdoc(job).splitlines()[0]}")


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=60)
