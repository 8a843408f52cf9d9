"""Run any job from the command line: `python -m peerloom JOB SOURCE [options]`."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from peerloom.plans.catalog import JOBS, options, get_job_summary
from peerloom.plans.reports import REPORTS
from peerloom.session import build_session

_CONVERTERS = {
    int: int,
    float: float,
    dt.date: dt.date.fromisoformat,
    dt.time: dt.time.fromisoformat,
}


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for option in options(job):
        flag = "--" + option.name.replace("_", "-")
        if option.annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            converter = _CONVERTERS.get(option.annotation, str)
            parser.add_argument(
                flag,
                type=converter,
                default=option.default,
                help="default: %(default)s",
            )


def parse_arguments(argv: Sequence[str] | None) -> dict:
    parser = argparse.ArgumentParser(prog="peerloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=get_job_summary(job), description=job.__doc__, allow_abbrev=False
        )
        job_parser.add_argument("source", help="the folder to read")
        job_parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        job_parser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
        _add_options(job_parser, job)
    args, remaining_args = parser.parse_known_args(argv)

    # When publishing a single report, also accept that report's options.
    report_parser = argparse.ArgumentParser(prog=f"peerloom {args.job}", add_help=False)
    if getattr(args, "report", None) in REPORTS:
        _add_options(report_parser, REPORTS[args.report])
    return vars(report_parser.parse_args(remaining_args, args))


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    job = JOBS[args.pop("job")]
    output_path = args.pop("output")
    num_rows = args.pop("rows")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("peerloom").setLevel(logging.INFO)
    result = job(build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
