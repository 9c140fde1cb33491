"""Command-line interface: ``staymix <job> --data-dir ...``. Options are derived from each job's function signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType

from staymix.jobs import Job, get_all_jobs
from staymix.session import build_session
from staymix.sources.files import write_csv

_OPTION_HELP = {
    "data_dir": "folder of the input tables",
    "output_dir": "folder for the files that the job keeps; scratch space if left out",
    "years": "discharge years; all if left out",
    "states": "prescribers' states; all if left out",
    "hospitals": "facility names; all if left out",
    "probe_npis": "prescribers to start from; each state's busiest psychiatrist if left out",
    "refresh": "fetch stays again even if they are stored",
    "portal": "base URL of the portal, or the folder of a mirror",
    "feed_dir": "folder in which Parquet files arrive; the table in the data folder if left out",
    "files_per_batch": "most files to take in at once",
    "every_seconds": "keep running, and look for new files at this interval",
    "state_partitions": "number of parts of the stream's state, which the first run fixes",
}


def _get_cli_parameters(func: Callable) -> list[tuple[inspect.Parameter, type]]:
    """Return the user-configurable parameters and their types, with ``| None`` stripped."""
    hints = typing.get_type_hints(func)
    parameters = [
        parameter
        for name, parameter in inspect.signature(func).parameters.items()
        if name != "spark"
    ]
    param_types = (hints[parameter.name] for parameter in parameters)
    param_types = (
        typing.get_args(hint)[0] if isinstance(hint, types.UnionType) else hint
        for hint in param_types
    )
    return list(zip(parameters, param_types))


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for parameter, hint in _get_cli_parameters(func):
        flag = "--" + parameter.name.replace("_", "-")
        help_text = _OPTION_HELP.get(parameter.name)
        if dataclasses.is_dataclass(hint):
            _add_options(parser, hint)
        elif hint is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=hint, required=True, help=help_text)
        else:
            is_list = typing.get_origin(hint) is Sequence
            type_kwargs = (
                {"type": typing.get_args(hint)[0], "nargs": "+"}
                if is_list
                else {"type": hint}
            )
            help_text = (
                help_text if parameter.default is None else "default: %(default)s"
            )
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **type_kwargs
            )


def _build_kwargs(func: Callable, args: argparse.Namespace) -> dict:
    kwargs = {}
    for parameter, hint in _get_cli_parameters(func):
        is_group = dataclasses.is_dataclass(hint)
        kwargs[parameter.name] = (
            hint(**_build_kwargs(hint, args))
            if is_group
            else getattr(args, parameter.name)
        )
    return kwargs


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="staymix", description="Run a Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        common = subparser.add_argument_group("for every job")
        common.add_argument(
            "--result",
            help="write the resulting table to this new folder instead of showing its head",
        )
        common.add_argument(
            "--result-format", choices=["parquet", "csv", "json"], default="parquet"
        )
        common.add_argument(
            "--master", help="Spark master, if the job is not started by spark-submit"
        )
    return parser


def _write_result(result: DataFrame, path: str, file_format: str) -> None:
    if file_format == "csv":
        nested_columns = [
            field.name
            for field in result.schema
            if not isinstance(field.dataType, AtomicType)
        ]
        write_csv(
            result.withColumns({name: to_json(name) for name in nested_columns}), path
        )
    else:
        result.write.format(file_format).save(path)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line. ``jobs`` defaults to the health data jobs."""
    args = build_parser(jobs or get_all_jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("staymix").setLevel(logging.INFO)
    spark = build_session(f"staymix {args.job.__name__}", args.master)
    result = args.job(spark, **_build_kwargs(args.job, args))
    if args.result:
        _write_result(result, args.result, args.result_format)
    else:
        result.show(truncate=40)
