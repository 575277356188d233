"""Command-line interface with one subcommand per job, plus ``query`` for the built-in analyses."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.features.engineering import SCALERS
from holdfast.models.mllib import FOREST_DEPTH
from holdfast.plans import ingestion, monitoring
from holdfast.plans.baseline import run_all_in_one, run_quick
from holdfast.plans.explanation import run_explanation
from holdfast.plans.exploration import run_churn_factors, run_exploration
from holdfast.plans.from_exports import run_from_exports
from holdfast.plans.preparation import FeatureSets, engineer_features, prepare_data
from holdfast.plans.scoring import score_table
from holdfast.plans.training import run_ensembles, run_training
from holdfast.queries import (
    evaluation,
    explanations,
    features,
    ingest,
    profiling,
    runs,
    streams,
    training,
)
from holdfast.session import build_session
from holdfast.sources.mixed import folder_churn_rates

# A job's required parameters become its positional command-line arguments.
JOBS: dict[str, Callable] = {
    "all-in-one": run_all_in_one,
    "quick": run_quick,
    "explore": run_exploration,
    "factors": run_churn_factors,
    "prepare": prepare_data,
    "features": engineer_features,
    "train": run_training,
    "ensemble": run_ensembles,
    "explain": run_explanation,
    "from-exports": run_from_exports,
    "score": score_table,
    "ingest-arff": ingestion.ingest_arff,
    "ingest-arff-leniently": ingestion.ingest_arff_leniently,
    "ingest-csv": ingestion.ingest_csv,
    "export-rates": folder_churn_rates,
    "read-metrics": ingestion.read_metrics,
    "conclude": ingestion.conclude_runs,
    "merge-feed": ingestion.merge_feed,
    "score-feed": monitoring.score_feed,
    "scale-feed": monitoring.scale_feed,
    "watch-tariffs": monitoring.watch_tariffs,
    "watch-models": monitoring.watch_models,
}

# Optional job parameters that are exposed as command-line options.
_COLUMN_LIST = {"nargs": "+", "metavar": "COLUMN"}
_OPTIONS = {
    "features": _COLUMN_LIST,
    "exclude": _COLUMN_LIST,
    "keep": _COLUMN_LIST,
    "label": {"metavar": "COLUMN"},
    "schema": {"metavar": "DDL"},
    "interval": {},
    "seed": {"type": int},
    "test_share": {
        "type": float,
        "help": "the share of the labelled rows that is held out",
    },
    "scaler": {"choices": list(SCALERS)},
    "trials": {"type": int, "help": "how many settings the search tries"},
    "time_limit": {
        "type": float,
        "metavar": "SECONDS",
        "help": "when the search stops starting trials; may be inf",
    },
    "forest_depth": {
        "type": int,
        "help": f"the depth of untuned forests, {FOREST_DEPTH} by default and at most 30",
    },
    "files_per_batch": {
        "type": int,
        "help": "how many files a stream reads before it saves its progress",
    },
    "state_buckets": {
        "type": int,
        "help": "how many state entries share the lines; fixed at the first start",
    },
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        evaluation,
        explanations,
        features,
        ingest,
        profiling,
        runs,
        streams,
        training,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer-retention analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--output",
        help="a new folder to write the result to as Parquet, instead of showing it",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                job_parser.add_argument(parameter.name)
            elif parameter.name in _OPTIONS:
                option = f"--{parameter.name.replace('_', '-')}"
                job_parser.add_argument(
                    option, default=parameter.default, **_OPTIONS[parameter.name]
                )
    query_parser = subparsers.add_parser(
        "query", help="Run one ready-made analysis on a data folder."
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(sorted(QUERIES))
    )
    query_parser.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand and show its result or write it as Parquet."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    spark = build_session(options.pop("master"))

    if command == "query":
        result = QUERIES[options["name"]](spark, options["data_dir"])
    else:
        result = JOBS[command](spark, **options)
    result_df = result.rows if isinstance(result, FeatureSets) else result
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(50, truncate=40)
