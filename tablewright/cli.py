"""The command line: train a model, score or load files, clean a claims export, copy a database, or run any job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import Row, SparkSession
from pyspark.sql.types import StructType

from tablewright.errors import InputError
from tablewright.plans.claims.preparation import clean_claims
from tablewright.runtime.session import build_session
from tablewright.service.reduction import FULL, REDUCED
from tablewright.service.registry import MODEL_TYPES
from tablewright.service.scoring import score_files
from tablewright.service.training import (
    Contest,
    TrainingRequest,
    better_on_valid_rows,
    train,
)
from tablewright.sources import schemas
from tablewright.sources.database import snapshot_database
from tablewright.sources.delimited import AUTO_DETECT_DIALECT, read_csv
from tablewright.sources.ingest import ingest_csv
from tablewright.sources.store import save_table


def _run_train(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Tune, save and register a neural network."""
    request = TrainingRequest(
        name=args.name,
        key=args.key,
        label=args.label,
        model_type=args.model_type,
        n_trials=args.trials,
        ignore=args.ignore,
        categorical=args.categorical,
        skewed=args.skewed,
        n_features=args.features,
        reduce_features=args.reduce_features,
        levels_as_table=args.levels_as_table,
        new_name=args.new_name,
        data_source=args.csv,
    )
    test_metrics = {}

    def select_model(comparison: Contest) -> str | None:
        for metrics in map(Row.asDict, comparison.test_sets.collect()):
            test_metrics.setdefault(metrics.pop("model"), {})[
                metrics.pop("dataset")
            ] = metrics
        return {"better": better_on_valid_rows(comparison), "neither": None}.get(
            args.keep, args.keep
        )

    result = train(spark, args.csv, request, args.home, args.test_csv, select_model)
    summary = (
        {"model": result.name, "choice": result.choice, **result.measures}
        if result
        else {"model": None}
    )
    return summary | {"test_sets": test_metrics}


def _run_score(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Score a folder of CSV files with a registered model."""
    return {
        "records": score_files(
            spark, args.folder, args.name, args.home, args.output
        ).count()
    }


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load one CSV file of any size into a typed table."""
    schema = StructType.fromDDL(args.schema) if args.schema else None
    df, encoding = ingest_csv(spark, args.csv, args.key, args.output, schema)
    return {"rows": df.count(), "encoding": encoding}


def _run_clean_claims(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean a raw claims export."""
    raw_df = read_csv(
        spark, args.csv, AUTO_DETECT_DIALECT, StructType.fromDDL(schemas.CLAIMS_SCHEMA)
    )
    return {"claims": clean_claims(raw_df, args.output).count()}


def _run_snapshot(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Export every table of a SQL database."""
    return {
        name: df.count()
        for name, df in snapshot_database(spark, args.url, args.output).items()
    }


def _run_job(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a job by name and save its result."""
    module_name, _, job_name = args.job.rpartition(".")
    try:
        job = getattr(
            importlib.import_module(f"tablewright.plans.{module_name}"), job_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise InputError(f"there is no job {args.job}") from error
    job_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    return {
        "rows": save_table(
            job(spark, args.data_dir, **job_kwargs), f"{args.output}/result"
        ).count()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    model_options = argparse.ArgumentParser(add_help=False)
    model_options.add_argument(
        "--name", required=True, help="the model's name in the registry"
    )
    model_options.add_argument(
        "--home", required=True, help="the folder of the registry and the models"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", required=True, help="the folder to write to"
    )

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    train_cmd = add_command("train", _run_train, model_options)
    train_cmd.add_argument("csv", help="a CSV file or a folder of them")
    train_cmd.add_argument(
        "--key", required=True, help="the column that identifies a row"
    )
    train_cmd.add_argument("--label", required=True, help="the column to predict")
    train_cmd.add_argument("--model-type", required=True, choices=MODEL_TYPES)
    train_cmd.add_argument(
        "--trials", type=int, default=2, help="how many networks to try"
    )
    train_cmd.add_argument(
        "--ignore", nargs="*", default=[], help="columns that are no features"
    )
    train_cmd.add_argument(
        "--categorical", nargs="*", default=[], help="columns of numbers that are codes"
    )
    train_cmd.add_argument(
        "--skewed",
        nargs="*",
        default=[],
        help="long-tailed columns to read on a logarithmic scale",
    )
    train_cmd.add_argument(
        "--features",
        type=int,
        help="how many encoded features forests leave for the network",
    )
    train_cmd.add_argument(
        "--keep",
        default="better",
        choices=["better", FULL, REDUCED, "neither"],
        help="which model",
    )
    train_cmd.add_argument(
        "--reduce-features",
        action="store_true",
        help="explain the model and drop weak features",
    )
    train_cmd.add_argument(
        "--levels-as-table",
        action="store_true",
        help="for more levels than one process holds",
    )
    train_cmd.add_argument(
        "--new-name",
        help="the name to use if --name is taken; without it the old model is replaced",
    )
    train_cmd.add_argument(
        "--test-csv", nargs="+", help="further labelled files to evaluate on"
    )

    add_command("score", _run_score, model_options, output_options).add_argument(
        "folder", help="the files to score"
    )
    add_command("clean-claims", _run_clean_claims, output_options).add_argument(
        "csv", help="the raw export"
    )
    add_command("snapshot", _run_snapshot, output_options).add_argument(
        "url", help="the database's JDBC address"
    )

    ingest_cmd = add_command("ingest", _run_ingest, output_options)
    ingest_cmd.add_argument("csv", help="the file")
    ingest_cmd.add_argument(
        "--key", required=True, help="the column that identifies a row"
    )
    ingest_cmd.add_argument(
        "--schema", help="the columns and their types, such as 'id long, zip string'"
    )

    run_cmd = add_command("run", _run_job, output_options)
    run_cmd.add_argument("job", help="for example claims.profiles.claims_null_profile")
    run_cmd.add_argument("data_dir", help="the folder of the job's Parquet tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result as JSON."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        print(
            json.dumps(
                args.action(SparkSession.getActiveSession() or build_session(), args)
            )
        )
    except InputError as error:
        parser.error(str(error))
