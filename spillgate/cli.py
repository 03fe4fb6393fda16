"""Command-line interface: `python -m spillgate JOB DATA_DIR [options]`. Job parameters are exposed as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from spillgate import jobs
from spillgate.session import build_session
from spillgate.streaming.application import ApplicationStopped

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str] | None: {"nargs": "+"},
}

# The CLI reports a stopped application to its scheduler with a nonzero exit code; Python callers get the result.
_DEFAULTS = {"raise_on_stop": True}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, show or save its result, and return the exit code."""
    job_kwargs = vars(build_parser().parse_args(argv))
    job_name = job_kwargs.pop("job")
    save_path = job_kwargs.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spillgate").setLevel(logging.INFO)
    try:
        result = getattr(jobs, job_name)(
            build_session(f"spillgate {job_name}"), **job_kwargs
        )
    except ApplicationStopped as exc:
        print(exc, file=sys.stderr)
        return 1
    if result is not None and save_path:
        result.write.parquet(save_path)
    elif result is not None:
        result.show(truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "spillgate", description="Record processing on Spark that survives bad data."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name in jobs.__all__:
        job = getattr(jobs, job_name)
        summary = inspect.getdoc(job).partition("\n")[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(
                job_name, help=summary, description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a job's parameters as CLI arguments. Session and callable parameters can only be set from Python."""
    for parameter in inspect.signature(job).parameters.values():
        argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
        if argparse_kwargs is None:
            continue
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **argparse_kwargs)
        else:
            option = "--" + parameter.name.replace("_", "-")
            default = _DEFAULTS.get(parameter.name, parameter.default)
            subparser.add_argument(
                option, default=default, help="default: %(default)s", **argparse_kwargs
            )
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
