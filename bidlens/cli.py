"""The CLI: ``bidlens <job> <data_dir> [settings]`` and ``bidlens sql <output> <query>``.

Options are generated from each job's keyword arguments, so the two stay in sync. Arguments can
also be listed in a file, one per line, and passed as ``@file``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from bidlens.plans.outputs import find_stored_tables
from bidlens.plans.registry import Job, all_jobs
from bidlens.session import build_session
from bidlens.sources.scratch import scratch_scope
from bidlens.sources.tables import publish_view


def query_output(spark: SparkSession, output: str, query: str) -> DataFrame:
    """Run Spark SQL over the tables that earlier jobs wrote to an output directory.

    Collector sinks are available as csv_bids, archive_bids and archive_auctions.
    """
    for name, table in find_stored_tables(spark, output).items():
        if name in query.lower():
            publish_view(table.read(), name)
    return spark.sql(query)


def _get_argument_type(default: object) -> Callable[[str], object]:
    if isinstance(default, Mapping):
        return json.loads
    return str if default is None else type(default)


def _add_command(subparsers: argparse._SubParsersAction, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            command.add_argument(parameter.name)
        elif isinstance(default, bool):
            command.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            command.add_argument(
                flag,
                type=_get_argument_type(default),
                default=default,
                help="default: %(default)s",
            )
    group = command.add_argument_group("result")
    group.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    group.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    group.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the auction jobs."""
    parser = argparse.ArgumentParser(
        prog="bidlens",
        description="Analyse pay-per-bid auctions.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or {**all_jobs(), "sql": query_output}).items():
        _add_command(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, then save or print its result."""
    settings = vars(build_parser(jobs).parse_args(argv))
    job, save, file_format, show = (
        settings.pop(key) for key in ("job", "save", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("bidlens").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result_df = job(spark, **settings)
        if save:
            result_df.write.save(save, file_format, header=True)
        else:
            result_df.show(show, truncate=False)
