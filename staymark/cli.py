"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import tempfile
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from staymark.plans import (
    cleaning,
    cohorts,
    diagnostics,
    estimates,
    evaluation,
    explanations,
    families,
    features,
    ingest,
    insights,
    outreach,
    retraining,
    sweeps,
    timelines,
    training,
)
from staymark.session import build_session, local_settings
from staymark.sources.tables import MULTI_LINE_SETTING
from staymark.streaming import (
    closing,
    deliveries,
    engagement,
    journeys,
    members,
    rescoring,
)

JOB_MODULES = (
    training,
    retraining,
    families,
    ingest,
    cleaning,
    features,
    evaluation,
    sweeps,
    outreach,
    explanations,
    insights,
    diagnostics,
    cohorts,
    timelines,
    estimates,
    deliveries,
    closing,
    members,
    engagement,
    journeys,
    rescoring,
)

# Help text for shared options. Job-specific options are documented in each job's description.
OPTION_HELP = {
    "data_dir": "the folder with the input tables",
    "output_dir": "where to write; by default a new folder below spark.checkpoint.dir",
    "model_dir": "the folder of a stored model, or the output folder of the job that stored it",
    "search_dir": "the output folder of hyperparameter_search, to use its winner",
    "scores_dir": "the output folder of score_members, to use in place of member_scores",
    "vocabulary_dir": "a stored vocabulary, feature table or model, to spare the training logs",
    "patience": "how many trees without a better held-out precision end a fit",
    "candidates": "the candidates to try, or how many to draw from the default grid",
    "grid": "your own settings to try, each like max_depth=3,learning_rate=0.1",
    "min_recall": "the share of all churners that a list has to reach",
    "threshold": "the lowest score that counts as predicted churn",
    "folds": "the number of cross-validation folds",
    "trees": "the most trees that a model may have",
    "poll_interval": "keep running and look for new files this often, such as '5 minutes'",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, as_text: bool = False
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``as_text`` skips job argument type conversion."""
    parser = argparse.ArgumentParser(
        "staymark", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_options = _build_argument_options(parameter)
            if as_text:
                arg_options.pop("type", None)
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **arg_options
            )
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subparser.add_argument(
            "--multi-line",
            action=argparse.BooleanOptionalAction,
            help="whether quoted CSV fields may hold line breaks; if not, large files are split",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job and either show its first rows or write the full result as Parquet."""
    cores = build_parser(modules, as_text=True).parse_args(argv).local
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("staymark").setLevel(logging.INFO)
    local_conf = (
        local_settings(cores, tempfile.mkdtemp(prefix="staymark-")) if cores else None
    )
    spark = build_session(local_conf)
    # Parse again with type conversion: some values, such as Spark ML candidates, need a session.
    options = vars(build_parser(modules).parse_args(argv))
    job_name, save_to, _ = (
        options.pop(option) for option in ("job", "save_to", "local")
    )
    if (multi_line := options.pop("multi_line")) is not None:
        spark.conf.set(MULTI_LINE_SETTING, multi_line)
    result = discover_jobs(modules)[job_name](spark, **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=False)


def _build_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    help_text = OPTION_HELP.get(parameter.name, "")
    if parameter.default is parameter.empty:
        return {"required": True, "help": help_text}
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        [arg_type] = [member for member in get_args(arg_type) if member is not NoneType]
    if arg_type is bool:
        return {"action": "store_true", "help": help_text}
    default_suffix = " (default: %(default)s)" if parameter.default else ""
    options = {"default": parameter.default, "help": help_text + default_suffix}
    if get_origin(arg_type) is Sequence:
        [arg_type] = get_args(arg_type)
        options["nargs"] = "+"
    return {
        **options,
        "type": (
            date.fromisoformat
            if arg_type is date
            else getattr(arg_type, "parse", arg_type)
        ),
    }
