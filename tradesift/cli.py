"""Command-line interface: ``tradesift JOB SOURCE [OUTPUT] [options]``.

Options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tradesift.catalog import Job, discover_jobs
from tradesift.plans.files import AuditError
from tradesift.session import build_session
from tradesift.sources.folders import require_absent
from tradesift.sources.tables import create_table
from tradesift.sources.versions import resolve_current_path, list_superseded_folders
from tradesift.streaming.runner import Pace

log = logging.getLogger(__name__)

# Exit codes. Usage errors exit with 2 and any other failure with 1.
EXIT_INPUT_MISSING = 3
EXIT_AUDIT_FAILED = 4
EXIT_OUTPUT_EXISTS = 5

_PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tradesift").setLevel(logging.INFO)
    try:
        _run_job(spark or build_session(f"tradesift {job.__name__}"), job, options)
    except FileExistsError as error:
        log.error(error)
        return EXIT_OUTPUT_EXISTS
    except FileNotFoundError as error:
        log.error(error)
        return EXIT_INPUT_MISSING
    except AuditError as error:
        log.error(error)
        return EXIT_AUDIT_FAILED
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tradesift",
        description="Clean, audit and report on trade records with Spark.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="input file or folder, or a data folder")
        subparser.add_argument(
            "output", nargs="?", help="output folder; without it, rows are shown"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    subparsers.choices["audit_width"].set_defaults(strict=True)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is Pace:
        for config_parameter in inspect.signature(Pace).parameters.values():
            _add_option(subparser, config_parameter)
        return
    option_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if option_type is bool
        else {"type": option_type}
    )
    if typing.get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(default=parameter.default, help="default: %(default)s")
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _run_job(spark: SparkSession, job: Job, options: dict) -> None:
    """Run the job, saving its result as Parquet if it does not write the requested output itself."""
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("batch_files"), options.pop("every"))
    output = options.pop("output")
    if output is None:
        job(spark, **options).show(_PREVIEW_ROWS, truncate=False)
        return
    if "output" in parameters:
        job(spark, output=output, **options)
    else:
        require_absent(spark, output)
        create_table(job(spark, **options), output)
    log.info("wrote %s", resolve_current_path(spark, output))
    for folder in list_superseded_folders(spark, output):
        log.info("no longer needed: %s", folder)
