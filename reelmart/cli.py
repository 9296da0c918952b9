"""Command-line interface that exposes each entry point as a subcommand and its parameters as arguments."""

import argparse
import inspect
import logging
import warnings
from collections.abc import Callable, Mapping, Sequence
from types import NoneType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from reelmart.dropfolder import queries as dropfolder
from reelmart.errors import DataProblem, PipelineError, first_line
from reelmart.exports import queries as exports
from reelmart.exports.csv_files import write_csv
from reelmart.marts import queries as marts
from reelmart.models import queries as models
from reelmart.network import queries as network
from reelmart.plans import queries as plans
from reelmart.quality import queries as quality
from reelmart.reports import queries as reports
from reelmart.session import get_session
from reelmart.staging import queries as staging
from reelmart.streaming import queries as streaming

log = logging.getLogger("reelmart")

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        plans,
        staging,
        marts,
        exports,
        quality,
        reports,
        dropfolder,
        streaming,
        network,
        models,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


class _NamedNumbers(argparse.Action):
    """Parse NAME=NUMBER arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        pairs = [value.partition("=") for value in values]
        try:
            setattr(
                namespace, self.dest, {name: int(number) for name, _, number in pairs}
            )
        except ValueError:
            parser.error(f"{option_string} takes NAME=NUMBER")


def _argparse_options(annotation) -> dict:
    """Return the ``add_argument`` options for a type annotation. Optional types parse '' as None."""
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    if get_origin(annotation) is Mapping:
        return {"nargs": "*", "action": _NamedNumbers, "metavar": "NAME=NUMBER"}
    if NoneType not in get_args(annotation):
        return {"type": annotation}

    def optional(text: str):
        return get_args(annotation)[0](text) if text else None

    return {"type": optional}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmart", description="A film, TV and watch-diary warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            options = _argparse_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **options,
                )
        subparser.add_argument(
            "--show", type=int, default=40, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result here as CSV instead",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status: 0 on success, 1 on failure, 2 if it found a data quality problem."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    show_rows = args.pop("show")
    output_path = args.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with warnings.catch_warnings(record=True) as caught_warnings:
            warnings.simplefilter("always", DataProblem)
            result_df = job(get_session(), **args)
        if output_path:
            write_csv(result_df, output_path)
        else:
            result_df.show(show_rows, truncate=120)
    except (PipelineError, AnalysisException, ValueError) as error:
        log.error("%s", first_line(error))
        return 1
    for warning in caught_warnings:
        log.warning("%s", warning.message)
    return (
        2 if any(warning.category is DataProblem for warning in caught_warnings) else 0
    )
