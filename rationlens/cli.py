"""Command-line interface with one subcommand per job and one option per keyword-only job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rationlens.plans import (
    dashboard,
    detectors,
    districts,
    end_to_end,
    evaluation,
    exchange,
    forecasts,
    leakage,
    loading,
    panel,
    retraining,
    returns,
    scoring,
    training,
    uploads,
)
from rationlens.session import get_session
from rationlens.sources.sinks import replace_table
from rationlens.streaming import reports as report_streams
from rationlens.streaming import totals as totals_stream
from rationlens.streaming import uploads as upload_stream

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    loading,
    returns,
    districts,
    panel,
    uploads,
    leakage,
    training,
    detectors,
    forecasts,
    exchange,
    scoring,
    evaluation,
    dashboard,
    end_to_end,
    retraining,
    upload_stream,
    report_streams,
    totals_stream,
)


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions in the job modules that take ``spark`` and ``data_dir`` first."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rationlens", description="Run a job on a folder of ration tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="store the returned table there as Parquet"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rationlens").setLevel(logging.INFO)
    result_df = discover_jobs()[job_name](
        get_session(f"rationlens {job_name}"), **options
    )
    if output_path:
        result_df = replace_table(result_df, output_path)
    if num_rows:
        result_df.show(num_rows, truncate=40)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    value_type, *_ = typing.get_args(annotation) or [annotation]
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=value_type,
        nargs="+" if typing.get_origin(annotation) is Sequence else None,
        required=required,
        default=parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )
