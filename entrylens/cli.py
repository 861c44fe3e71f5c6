"""Command-line interface: ``python -m entrylens <job> <archive folder> [options]``.

Every public function in the job modules whose signature starts with ``(spark, input_dir)`` becomes a subcommand, and
its remaining parameters become that subcommand's options.
"""

from __future__ import annotations

import argparse
import hashlib
import inspect
from collections.abc import Callable, Sequence

from entrylens.checkpoints import get_warehouse_dir
from entrylens.plans import (
    audits,
    browsing,
    cuts,
    emotions,
    ingestion,
    learning,
    matches,
    recommendations,
    staged,
    terms,
    updates,
    viewer,
)
from entrylens.session import build_session
from entrylens.sources import versions
from entrylens.streaming import deliveries, revisions

_JOB_MODULES = (
    recommendations,
    staged,
    cuts,
    matches,
    terms,
    emotions,
    viewer,
    ingestion,
    audits,
    updates,
    browsing,
    learning,
    deliveries,
    revisions,
)


def get_jobs() -> dict[str, Callable]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and list(inspect.signature(job).parameters)[:2] == ["spark", "input_dir"]
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if annotation == "bool":
        subparser.add_argument(flag, action="store_true")
        return
    required = parameter.default is parameter.empty
    subparser.add_argument(
        flag,
        type=int if "int" in annotation else float if "float" in annotation else str,
        nargs="*" if annotation.startswith(("Sequence", "Collection")) else None,
        required=required,
        default=parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="entrylens")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input_dir", help="the folder with the archive's tables")
        subparser.add_argument(
            "--result",
            help="publish the returned rows as this table instead of showing a few",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = get_jobs()[args.pop("job")]
    result_table = args.pop("result")
    spark = build_session()
    if "output_dir" in args:
        # Derive the default output directory from the input path, so that a rerun overwrites the same tables.
        path_hash = hashlib.sha256(args["input_dir"].rstrip("/").encode()).hexdigest()[
            :16
        ]
        args["output_dir"] = args["output_dir"] or get_warehouse_dir(
            spark, f"output/{path_hash}"
        )
        print(f"Tables are stored in {args['output_dir']}")
    result_df = job(spark, **args)
    if result_table:
        versions.publish(result_df, result_table)
    else:
        result_df.show()
