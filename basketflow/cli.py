"""Command-line interface with one subcommand per job and one flag per job parameter."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from pkgutil import resolve_name
from types import UnionType
from typing import get_args, get_origin

from basketflow.plans.catalog import JOBS
from basketflow.session import build_session, build_local_session
from basketflow.sources.sinks import write_table
from basketflow.sources.tables import InputError

IMPORT_PREFIX = "import:"


def _import_object(text: str):
    """Resolve an ``import:package.module:name`` reference to a Python object."""
    return resolve_name(text.removeprefix(IMPORT_PREFIX))


def _get_flag_parser(annotation: object) -> Callable[[str], object]:
    """Return the parser for a flag's value, based on the parameter's type annotation."""
    param_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    parsers = {
        int: int,
        float: float,
        date: date.fromisoformat,
        Mapping: json.loads,
        Callable: _import_object,
    }
    return parsers.get(get_origin(param_type) or param_type, str)


def _get_optional_params(job) -> dict[str, object]:
    """Map a job's optional parameter names to their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _add_flag(
    parser: argparse.ArgumentParser, name: str, default: object, annotation: object
) -> None:
    if isinstance(default, bool):
        flag_kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        flag_kwargs = {"nargs": "+"}
    else:
        flag_kwargs = {"type": _get_flag_parser(annotation), "metavar": "VALUE"}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **flag_kwargs,
    )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser. A dataclass parameter, such as ``sampling``, expands to one flag per field."""
    parser = argparse.ArgumentParser(
        prog="basketflow", description="Run one basketflow job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--output-dir", help="where to publish; without it the result is only shown"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for option, default in _get_optional_params(job).items():
            if is_dataclass(default):
                for field in fields(default):
                    _add_flag(
                        subparser,
                        f"{option}_{field.name}",
                        getattr(default, field.name),
                        field.type,
                    )
            elif option != "output_dir":
                _add_flag(subparser, option, default, job.__annotations__[option])
    return parser


def get_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments from the parsed command line."""

    def get_value(option: str, default: object) -> object:
        if is_dataclass(default):
            return replace(
                default,
                **{
                    field.name: getattr(args, f"{option}_{field.name}")
                    for field in fields(default)
                },
            )
        return getattr(args, option)

    return {
        option: get_value(option, default)
        for option, default in _get_optional_params(args.run).items()
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job and preview its result. Jobs that don't write their own output are saved to ``<output_dir>/<job>``."""
    args = build_parser(jobs).parse_args(argv)
    spark = (
        build_local_session(args.local)
        if args.local
        else build_session(f"basketflow {args.job}")
    )
    job_kwargs = get_job_kwargs(args)
    try:
        result_df = args.run(spark, args.data_dir, **job_kwargs)
    except (InputError, FileExistsError) as error:
        raise SystemExit(f"basketflow: {error}") from error
    if args.output_dir and "output_dir" not in job_kwargs:
        result_df = write_table(result_df, f"{args.output_dir}/{args.job}")
    result_df.show()
