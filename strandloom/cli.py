"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from enum import Enum
from typing import get_args

from strandloom import catalog
from strandloom.operators.aligners import ExternalAligner
from strandloom.operators.folding import RegionAggregator
from strandloom.operators.rewriting import RegionRewrite
from strandloom.session import build_session
from strandloom.sources.inputs import Paths

_PREVIEW_ROWS = 20
_ALIGNER_PREFIX = "aligner_"


def _add_flag(
    group: argparse.ArgumentParser,
    name: str,
    annotation: type,
    default: object,
    help_text: str = "",
) -> None:
    arg_type = (get_args(annotation) or [annotation])[0]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction if default else "store_true"}
    else:
        kwargs = {
            "type": arg_type,
            "choices": list(arg_type) if issubclass(arg_type, Enum) else None,
        }
    help_text = f"{help_text} (default: %(default)s)" if default else help_text
    group.add_argument(
        "--" + name.replace("_", "-"), default=default, help=help_text, **kwargs
    )


def _add_dataclass_flags(
    parser: argparse.ArgumentParser, title: str, defaults: object, prefix: str = ""
) -> None:
    """Add an argument group with one flag per dataclass field."""
    group = parser.add_argument_group(title)
    for field in fields(defaults):
        _add_flag(
            group,
            prefix + field.name,
            field.type,
            getattr(defaults, field.name),
            field.metadata["help"],
        )


def _dataclass_from_args(cls: type, args: dict, prefix: str = "") -> object:
    return cls(**{field.name: args[prefix + field.name] for field in fields(cls)})


def _options(job: Callable) -> list[inspect.Parameter]:
    """Return the job parameters that can be set from the command line."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [
        parameter
        for parameter in parameters
        if parameter.annotation not in (RegionAggregator, RegionRewrite)
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="strandloom", description="Process sequencing reads on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in catalog.jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _options(job):
            if parameter.name == "output":
                subparser.add_argument(
                    "--output", required=True, help="folder to write into"
                )
            elif parameter.name == "aligner":
                _add_dataclass_flags(
                    subparser,
                    "external aligner (used if its index is given)",
                    ExternalAligner(),
                    _ALIGNER_PREFIX,
                )
            elif is_dataclass(parameter.default):
                _add_dataclass_flags(subparser, parameter.name, parameter.default)
            else:
                _add_flag(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--result",
            help="write the job's result there as Parquet instead of showing its start",
        )
        _add_dataclass_flags(
            subparser, "inputs (a job opens only those it needs)", Paths()
        )
    return parser


def _resolve_argument(parameter: inspect.Parameter, args: dict) -> object:
    if parameter.name != "aligner":
        return (
            _dataclass_from_args(parameter.annotation, args)
            if is_dataclass(parameter.default)
            else args[parameter.name]
        )
    aligner = _dataclass_from_args(ExternalAligner, args, _ALIGNER_PREFIX)
    if not aligner.index and aligner != ExternalAligner():
        raise ValueError("an external aligner needs --aligner-index")
    return aligner if aligner.index else None


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return the exit code, which is 1 for invalid paths or options."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("strandloom").setLevel(logging.INFO)
    job = catalog.jobs()[args["job"]]
    try:
        options = {
            parameter.name: _resolve_argument(parameter, args)
            for parameter in _options(job)
        }
        result_df = job(build_session(), _dataclass_from_args(Paths, args), **options)
    except (OSError, ValueError) as error:
        print(f"strandloom: {error}", file=sys.stderr)
        return 1
    if args["result"]:
        result_df.write.parquet(args["result"])
    else:
        result_df.show(_PREVIEW_ROWS)
    return 0
