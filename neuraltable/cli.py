"""Run a job from the command line, preview its result tables, and print the output path."""

import argparse
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from neuraltable.errors import MissingInputError
from neuraltable.jobs.bundles import merge_bundles
from neuraltable.jobs.compare import compare_models
from neuraltable.jobs.diagnose import diagnose_runs, summarize_diagnosis
from neuraltable.jobs.explore import explore
from neuraltable.jobs.predict import (
    SCALINGS,
    explain_dataset,
    predict_dataset,
    predict_with_runs,
)
from neuraltable.jobs.predict_batches import backfill_predictions, predict_batches
from neuraltable.jobs.retrain import DEFAULT_SERIES, retrain_monthly
from neuraltable.jobs.split import split_dataset
from neuraltable.jobs.train import read_training_splits, train_model, train_resumably
from neuraltable.jobs.workflow import split_train_predict
from neuraltable.operators.diagnostics import peak_metrics
from neuraltable.operators.inspection import EpochProbe
from neuraltable.operators.run_catalog import model_summary
from neuraltable.operators.sampling import DEFAULT_SEED
from neuraltable.operators.tuning import ranking_table
from neuraltable.session import build_session
from neuraltable.settings import DEFAULT_MODEL, MOMENTUM, Settings
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.reports import publish_report
from neuraltable.sources.scratch import new_scratch_path
from neuraltable.sources.tables import read_table

MAX_DISPLAY_ROWS = 100

# Tables with more columns than this are displayed vertically.
_MAX_GRID_WIDTH = 36

_Tables = Mapping[str, DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. On an input error, print a one-line message and return exit code 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("neuraltable").setLevel(logging.INFO)
    if spark is None:
        spark = build_session(args.master)
        spark.sparkContext.setLogLevel(args.spark_log_level)
    try:
        args.output = args.output or new_scratch_path(spark, "output")
        tables = args.job(spark, args)
    except (MissingInputError, ValueError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    max_rows = max(MAX_DISPLAY_ROWS, getattr(args, "preview", None) or 0)
    for title, df in tables.items():
        print(title)
        df.show(max_rows, truncate=100, vertical=len(df.columns) > _MAX_GRID_WIDTH)
    print(f"The whole output is in {args.output}")
    return 0


def _run_explore(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Preview a sample file and correlate its features with the diagnosis."""
    return explore(spark, args.data, args.output).tables


def _run_split(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Write stratified training and validation files."""
    split = split_dataset(
        spark, args.data, args.output, args.train_size, args.val_size, args.seed
    )
    return {"summary": split.summary, "classes": split.classes}


def _run_train(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Train and save a model from a folder of training and validation splits."""
    store = ModelStore(spark, args.store)
    settings = _build_settings(args)
    train_df, val_df = read_training_splits(spark, args.splits, in_order=args.probe)
    probe = (
        EpochProbe(train_df, "row_id", settings.epochs, keep_weights=True)
        if args.probe
        else None
    )
    if args.state:
        run = train_resumably(
            store, args.state, train_df, val_df, settings, args.model, watcher=probe
        )
    else:
        run = train_model(store, args.splits, settings, args.model, watcher=probe)
    tables = (
        {"activations": probe.table(), "lit_edges": probe.lit_edges()} if probe else {}
    )
    tables["saved"] = ranking_table(spark, [run]).drop("place")
    return publish_report(tables, args.output).tables


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Score a sample file with a saved model."""
    store = ModelStore(spark, args.store)
    run_ids = [args.model]
    result = predict_dataset(
        store, args.model, args.data, args.output, args.preview, args.scaling
    )
    history_df = store.table("run_history", run_ids)
    best_acc_df = peak_metrics(history_df).select("run_id", "best_val_acc")
    model_df = model_summary(store.table("runs", run_ids), history_df).join(
        best_acc_df, "run_id", "left"
    )
    return {"model": model_df} | {
        name: result[name] for name in result.tables if name != "report"
    }


def _run_explain(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Compute feature attributions for each sample's malignant probability."""
    return explain_dataset(
        ModelStore(spark, args.store), args.model, args.data, args.output
    ).tables


def _run_retrain(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Score each month of a samples table with a model trained on all earlier months."""
    store = ModelStore(spark, args.store)
    samples_df = read_table(spark, args.tables, "samples")
    result = retrain_monthly(
        store, samples_df, args.output, _build_settings(args), args.series
    )
    return {name: result[name].orderBy("month_start") for name in ("months", "metrics")}


def _run_predict_runs(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Score a samples table with several saved runs."""
    store = ModelStore(spark, args.store)
    samples_df = read_table(spark, args.tables, "samples")
    return predict_with_runs(store, args.runs or None, samples_df, args.output).tables


def _run_predict_batches(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Score the new or changed batches of a samples table."""
    store = ModelStore(spark, args.store)
    samples_df = read_table(spark, args.tables, "samples")
    return {
        "batches": predict_batches(store, args.model, samples_df, args.output)[
            "batches"
        ]
    }


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Score each batch of a samples table with the bundle that was current when it arrived."""
    model_files_df, samples_df = (
        read_table(spark, args.tables, name) for name in ("model_files", "samples")
    )
    return backfill_predictions(
        args.model, model_files_df, samples_df, args.output
    ).tables


def _run_diagnose(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Report training diagnostics and recommendations for saved runs."""
    result = diagnose_runs(
        ModelStore(spark, args.store), args.output, args.runs or None
    )
    return (
        result.tables
        if args.runs
        else {**result.tables, "report": summarize_diagnosis(result["report"])}
    )


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Compare two saved runs."""
    result = compare_models(
        ModelStore(spark, args.store), (args.run_1, args.run_2), args.output
    )
    return {**result.tables, "curves": result["curves"].orderBy("epoch")}


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Merge a model_files table into a store."""
    model_files_df = read_table(spark, args.tables, "model_files")
    result = merge_bundles(model_files_df, ModelStore(spark, args.store))
    return publish_report(result.tables, args.output).tables


def _run_workflow(spark: SparkSession, args: argparse.Namespace) -> _Tables:
    """Split a sample file, train on it, score it and diagnose the run."""
    options = {"name": args.model, "train_size": args.train_size, "seed": args.seed}
    result = split_train_predict(
        spark, args.data, args.output, _build_settings(args), **options
    )
    return {
        "summary": result.split.summary,
        "metrics": result.prediction["metrics"],
        "confusion": result.prediction["confusion"],
        "report": result.diagnosis["report"],
    }


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        args.layers, args.learning_rate, args.epochs, args.optimizer, args.patience
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="neuraltable", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument("--spark-log-level", default="ERROR", metavar="LEVEL")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    model_opts, split_opts, train_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    model_opts.add_argument(
        "--model", default=DEFAULT_MODEL, help="the model's name in the store"
    )
    split_opts.add_argument(
        "--train-size", type=float, default=0.8, help="share for training"
    )
    split_opts.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of the split"
    )
    defaults = Settings()
    train_opts.add_argument(
        "--layers", type=int, nargs="*", default=defaults.layers, metavar="SIZE"
    )
    train_opts.add_argument(
        "--learning-rate", type=float, default=defaults.learning_rate
    )
    train_opts.add_argument("--epochs", type=int, default=defaults.epochs)
    train_opts.add_argument(
        "--optimizer", choices=list(MOMENTUM), default=defaults.optimizer
    )
    train_opts.add_argument(
        "--patience", type=int, default=defaults.patience, help="0 never stops"
    )

    def add_command(
        name: str, job: Callable, *positionals: str, parents=()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.set_defaults(job=job)
        if "output" not in positionals:
            subparser.add_argument(
                "--output", help="folder for the results; by default a new one"
            )
        for arg_name in positionals:
            subparser.add_argument(arg_name)
        return subparser

    add_command("explore", _run_explore, "data")
    split = add_command("split", _run_split, "data", "output", parents=[split_opts])
    split.add_argument(
        "--val-size", type=float, help="share for validation; by default the rest"
    )
    train = add_command(
        "train", _run_train, "splits", "store", parents=[model_opts, train_opts]
    )
    train.add_argument(
        "--state", help="folder in which to save progress, and to resume from"
    )
    train.add_argument(
        "--probe", action="store_true", help="follow one random row per epoch"
    )
    predict = add_command(
        "predict", _run_predict, "store", "data", parents=[model_opts]
    )
    predict.add_argument(
        "--preview", type=int, help="predictions to print; by default 10"
    )
    predict.add_argument(
        "--scaling", choices=SCALINGS, help="by default saved, if there is any"
    )
    add_command("explain", _run_explain, "store", "data", parents=[model_opts])
    retrain = add_command(
        "retrain", _run_retrain, "tables", "store", "output", parents=[train_opts]
    )
    retrain.add_argument(
        "--series", default=DEFAULT_SERIES, help="how the models' names start"
    )
    predict_runs = add_command(
        "predict-runs", _run_predict_runs, "store", "tables", "output"
    )
    predict_runs.add_argument("runs", nargs="*", help="by default all")
    add_command("backfill", _run_backfill, "tables", "output", parents=[model_opts])
    add_command(
        "predict-batches",
        _run_predict_batches,
        "store",
        "tables",
        "output",
        parents=[model_opts],
    )
    add_command("diagnose", _run_diagnose, "store").add_argument(
        "runs", nargs="*", help="by default all"
    )
    add_command("compare", _run_compare, "store", "run_1", "run_2")
    add_command("merge", _run_merge, "tables", "store")
    add_command(
        "workflow",
        _run_workflow,
        "data",
        "output",
        parents=[model_opts, split_opts, train_opts],
    )
    return parser
