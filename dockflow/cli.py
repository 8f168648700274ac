"""Run any job from the command line. Options are generated from the job's parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType
from typing import get_args, get_origin

from dockflow.catalog import JOBS
from dockflow.session import build_session
from dockflow.streaming.runner import AVAILABLE_NOW, Pace


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    save_path = options.pop("save")
    show_rows = options.pop("show")
    if tables := options.pop("table", None):
        options["data"] = dict(tables)
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    try:
        result = job(build_session(), **options)
    except ValueError as error:
        parser.exit(2, f"{job.__name__}: {error}\n")
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(show_rows, truncate=80)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dockflow", description="Bike-share demand analysis and van rebalancing."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=job_doc.splitlines()[0],
            description=job_doc,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        _add_parameters(command, job)
        command.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet to a new folder"
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if it isn't saved",
        )
    return parser


def _add_parameters(command: argparse.ArgumentParser, job: Callable) -> None:
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.name == "data":
            source = command.add_mutually_exclusive_group(required=True)
            source.add_argument(
                "--data",
                metavar="FOLDER",
                help="holds NAME.parquet or NAME.csv for each table",
            )
            source.add_argument(
                "--table",
                metavar=("NAME", "PATH"),
                nargs=2,
                action="append",
                help="one input",
            )
        elif parameter.name == "pace":
            command.add_argument(
                "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
            )
            command.add_argument(
                "--every",
                metavar="INTERVAL",
                help='keep running, such as every "1 minute"',
            )
        elif parameter.name in ("folder", "output"):
            command.add_argument(f"--{parameter.name}", metavar="FOLDER", required=True)
        else:
            required = parameter.default is parameter.empty
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_arg_converter(parameter.annotation),
                nargs="+" if get_origin(parameter.annotation) is Sequence else None,
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
            )


def _get_arg_converter(annotation: object) -> Callable[[str], object]:
    """Return the argparse type converter for a scalar, optional or sequence annotation."""
    value_type = next(
        (arg for arg in get_args(annotation) if arg is not NoneType), annotation
    )
    return date.fromisoformat if value_type is date else value_type
