"""Command-line interface: `python -m forecourt JOB DATA_DIR [options]`.

Each job's options are generated from its function's keyword arguments.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime

from forecourt.jobs import JOB_GROUPS, JOBS, Job
from forecourt.plans.load import RejectedRowsError
from forecourt.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

_HELP = {
    "output_dir": "the warehouse to write to (default: a new one under spark.checkpoint.dir)",
    "loaded_at": "the created_at of new rows (default: now)",
    "strict": "fail, and store nothing, if any row is rejected",
    "inbox": "stream the new Parquet files in this folder instead of replaying the stored feed",
    "portions": "how many deliveries a replay cuts the stored feed into (default: %(default)s)",
    "catalog_prefix": "goes before the namespace names (default: the output folder's name)",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    job = JOBS[options.pop("job")]
    save_to = options.pop("save_to")
    num_rows = options.pop("show")
    try:
        result = job(build_session(options.pop("master")), **options)
    except RejectedRowsError as error:
        raise SystemExit(f"nothing was loaded: {error}") from error
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    overview = "\n\n".join(
        "\n".join(
            [
                f"{title}:",
                *(f"  {job.__name__:29}{_get_job_summary(job)}" for job in jobs),
            ]
        )
        for title, jobs in JOB_GROUPS.items()
    )
    parser = argparse.ArgumentParser(
        "forecourt",
        epilog=overview,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of those below"
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, description=inspect.getdoc(job))
        subparser.add_argument(
            "data_dir", help="a warehouse root, or a folder of <table>.parquet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for param in list(inspect.signature(job, eval_str=True).parameters.values())[2:]:
        flag = "--" + param.name.replace("_", "-")
        param_type = (typing.get_args(param.annotation) or (param.annotation,))[0]
        help_text = _HELP.get(param.name, "default: %(default)s")
        if param_type is bool:
            subparser.add_argument(flag, action="store_true", help=help_text)
        else:
            subparser.add_argument(
                flag,
                type=_PARSERS.get(param_type, param_type),
                default=param.default,
                help=help_text,
            )


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
