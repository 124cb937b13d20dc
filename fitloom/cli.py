"""Command-line interface: `python -m fitloom <job> --input <folder> --output <folder>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fitloom import storage, streaming
from fitloom.operators.descent import Tuning
from fitloom.plans import concrete, heart, ingest, overview, passengers, pulsar
from fitloom.plans.pulsar.publishing import Run
from fitloom.session import build_session
from fitloom.streaming.runner import Pace

JobRegistry = dict[str, Callable[..., DataFrame]]

JOB_MODULES = (concrete, passengers, heart, pulsar, overview, ingest, streaming)


def jobs() -> JobRegistry:
    """Return all jobs keyed by qualified name, such as 'concrete.strength_study'."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": getattr(module, name)
        for module in JOB_MODULES
        for name in module.__all__
    }


def build_parser(available: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving help from its docstring and options from its signature."""
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Run a profiling, preparation or modelling job."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (available or jobs()).items():
        doc = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.set_defaults(job=job, name=name)
        command.add_argument(
            "--input", required=True, help="the folder that holds the input tables"
        )
        command.add_argument(
            "--output",
            required=True,
            help="the folder to write to; nothing in it is replaced",
        )
        if "pace" in parameters:
            command.add_argument(
                "--every",
                help="keep running and look for new files this often, as in '1 minute'",
            )
            command.add_argument(
                "--files-per-batch",
                type=int,
                help="read at most this many files per batch",
            )
        if "tuning" in parameters:
            command.add_argument(
                "--steps", type=int, help="the number of descent steps"
            )
            command.add_argument(
                "--step-size", type=float, help="the size of a descent step"
            )
            command.add_argument(
                "--penalty",
                type=float,
                help="the L2 penalty, where the job does not compare several",
            )
        if "runs" in parameters:
            metavar = "MODEL,LOSS,PENALTY,STEP_SIZE,STEPS"
            command.add_argument(
                "--run",
                action="append",
                type=Run.parse,
                metavar=metavar,
                help="one model to train",
            )
        if "model_dir" in parameters:
            command.add_argument(
                "--models",
                help="a folder of stored models to use instead of the job's own",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, available: JobRegistry | None = None
) -> None:
    """Run a job and show its first rows. If the job takes no `output_dir`, save its result to `<output>/result`."""
    args = build_parser(available).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    spark = build_session(f"fitloom {args.name}")

    builders = {
        "output_dir": lambda: args.output,
        "pace": lambda: Pace(args.every, args.files_per_batch),
        "tuning": lambda: Tuning(args.steps, args.step_size, args.penalty),
        "runs": lambda: args.run or (),
        "model_dir": lambda: args.models,
    }
    job_kwargs = {
        name: build()
        for name, build in builders.items()
        if name in inspect.signature(args.job).parameters
    }
    result = args.job(spark, args.input, **job_kwargs)
    if "output_dir" not in job_kwargs:
        result = storage.save(result, f"{args.output}/result")
    result.show(truncate=40)
