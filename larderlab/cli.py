"""Run any job from the command line: ``python -m larderlab JOB DATA_DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from larderlab.plans import (
    analysis,
    calorie_models,
    clusters,
    curation,
    group_models,
    ingest,
    profile,
    quality,
    revisions,
    samples,
    similarity,
)
from larderlab.runtime import build_session
from larderlab.sources.store import StoredTable
from larderlab.streaming import measurements as measurement_streams
from larderlab.streaming import products as product_streams
from larderlab.streaming import revisions as revision_streams

JOB_MODULES = (
    analysis,
    ingest,
    curation,
    quality,
    profile,
    samples,
    similarity,
    calorie_models,
    group_models,
    clusters,
    revisions,
    measurement_streams,
    product_streams,
    revision_streams,
)

# Type and help text of each job parameter other than the session and the data directory.
OPTIONS = {
    "output_dir": (
        str,
        "folder for the tables that the job stores (default: scratch space)",
    ),
    "seed": (int, "seed of all random draws"),
    "files_per_batch": (int, "most input files in one micro-batch"),
    "fraction": (
        float,
        "share of the catalogue to draw for a quick look (default: all of it)",
    ),
    "k": (int, "neighbours per product"),
    "effort": (float, "share of the search radius that is searched; 1 is exact"),
    "tokenizer_dir": (str, "folder of the tokenizer files (default: TOKENIZER_DIR)"),
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions that take ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larderlab", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type, help_text = OPTIONS[parameter.name]
            flag = f"--{parameter.name.replace('_', '-')}"
            command.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )
        command.add_argument(
            "--save", metavar="PATH", help="also store the returned rows here"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(_build_parser(modules).parse_args(argv))
    job, save_path, num_rows, conf = (
        options.pop(name) for name in ("job", "save", "show", "conf")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("larderlab").setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in conf))
    result = job(spark, **options)
    if save_path:
        result = StoredTable(spark, save_path).replace(result)
    result.show(num_rows, truncate=40)
