"""Run a job from the command line: `python -m tripmart JOB INPUT_FOLDER [options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tripmart.jobs import ALL_JOBS
from tripmart.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

_DIR_DESCRIPTIONS = {
    "data_dir": "the input tables",
    "landing_dir": "the published files",
    "lake_dir": "the stored tables",
}


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job function's signature."""
    parser = argparse.ArgumentParser(
        "tripmart", description="A lakehouse for taxi trip records."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        _, dir_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument("folder", help=_DIR_DESCRIPTIONS[dir_param.name])
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        for param in option_params:
            param_types = (param.annotation, *typing.get_args(param.annotation))
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=int if int in param_types else str,
                nargs="*" if Sequence[str] in param_types else None,
                default=param.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = ALL_JOBS) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    input_dir = options.pop("folder")
    output_dir = options.pop("save")
    spark_conf = dict(entry.split("=", 1) for entry in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    result_df = job(build_session(settings=spark_conf), input_dir, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
