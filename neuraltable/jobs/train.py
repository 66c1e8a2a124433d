"""Jobs that train models on split files or typed samples and save them to a model store."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from neuraltable.model import Network
from neuraltable.operators.prepare import select_features, labelled_rows, training_rows
from neuraltable.operators.profiling import feature_profile, most_correlated
from neuraltable.operators.training import EpochCallback, fit, fit_many, train_runs
from neuraltable.operators.training_set import union_train_val, training_set
from neuraltable.operators.tuning import rank_runs, ranking_table
from neuraltable.run import VAL, Run
from neuraltable.schema import FEATURES
from neuraltable.settings import DEFAULT_MODEL, Settings
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.sample_files import read_split
from neuraltable.sources.training_state import load_state, save_state

log = logging.getLogger(__name__)


def read_training_splits(
    spark: SparkSession, data_folder: str, in_order: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the valid rows of the training and validation splits.

    ``in_order`` numbers the training rows for reproducible sampling.
    """
    return (
        training_rows(read_split(spark, data_folder, "train", in_order)),
        training_rows(read_split(spark, data_folder, "val")),
    )


def train_model(
    store: ModelStore,
    data_folder: str,
    settings: Settings = Settings(),
    name: str = DEFAULT_MODEL,
    *,
    features: Sequence[str] = FEATURES,
    start: Network | None = None,
    watcher: EpochCallback | None = None,
) -> Run:
    """Train on the splits in ``data_folder`` and save the model, scaler, history and settings.

    Logs all four metrics every epoch. Raises before training if a split is missing or empty.
    """
    splits = read_training_splits(store.spark, data_folder)
    train, val = (select_features(rows, features) for rows in splits)
    run = fit(
        train, val, settings, name=name, features=features, start=start, watcher=watcher
    )
    store.save([run])
    log.info("Saved %s; final validation accuracy %.3f", name, run.metrics.val_acc)
    return run


def train_on_top_features(
    store: ModelStore,
    data_folder: str,
    n_features: int,
    settings: Settings = Settings(),
    name: str = "top_features",
    *,
    start: Network | None = None,
) -> Run:
    """Train on the features most correlated with the label in the training split.

    The selected feature names are saved in the model's scaler.
    """
    train, _ = read_training_splits(store.spark, data_folder)
    features = most_correlated(feature_profile(train), n_features)
    return train_model(
        store, data_folder, settings, name, features=features, start=start
    )


def train_resumably(
    store: ModelStore,
    state_folder: str,
    train: DataFrame,
    val: DataFrame | None = None,
    settings: Settings = Settings(),
    name: str = DEFAULT_MODEL,
    *,
    save_every: int = 20,
    start: Network | None = None,
    watcher: EpochCallback | None = None,
) -> Run:
    """Train like ``fit``, resuming from the latest checkpoint in ``state_folder`` if one exists.

    A checkpoint is saved every ``save_every`` epochs and when ``watcher`` stops the run. Only
    finished runs are saved to the store. A resumed run is identical to an uninterrupted one.
    """
    run = load_state(store.spark, state_folder)
    val_parts = () if val is None else (VAL,)
    if run and (run.name, run.settings, run.val_parts) != (name, settings, val_parts):
        raise ValueError(
            f"Cannot resume under other settings: {state_folder} holds run {run.name!r} "
            f"{'with' if run.val_parts else 'without'} validation and {run.settings}"
        )

    def checkpoint_callback(current_run: Run) -> bool:
        should_stop = bool(watcher and watcher(current_run))
        if should_stop or current_run.epoch % save_every == 0:
            save_state(store.spark, state_folder, current_run)
        return should_stop

    with training_set(union_train_val(train, val), FEATURES) as data:
        run = run or Run.begin(
            name, settings, data.scaler(), start, val_parts=val_parts
        )
        train_runs(data, [run], checkpoint_callback)
    if run.finished:
        store.save([run])
    return run


def continue_training(
    source_store: ModelStore,
    name: str,
    samples: DataFrame,
    target_store: ModelStore,
    new_name: str,
    settings: Settings = Settings(),
) -> Run:
    """Fine-tune a saved model on typed samples, reusing its scaler, and save it as a new run.

    The saved model's architecture overrides ``settings.layers``.
    """
    if new_name == name:
        raise ValueError(f"The continued model needs another name than {name!r}")
    model = source_store.model(name)
    features = model.scaler.features
    settings = replace(settings, layers=model.network.sizes[1:-1])
    rows = labelled_rows(samples, features)
    run = fit(rows, None, settings, name=new_name, features=features, start=model)
    target_store.save([run])
    return run


def sweep(
    store: ModelStore,
    data_folder: str,
    candidates: Mapping[str, Settings],
    sweep_name: str,
    initial_networks: Iterable[Network] = (),
) -> DataFrame:
    """Train and save every named candidate, and return their ranking by validation metrics."""
    runs = fit_many(
        *read_training_splits(store.spark, data_folder), candidates, initial_networks
    )
    store.save(runs, sweep_name)
    return ranking_table(store.spark, runs)


def select_model(
    store: ModelStore, data_folder: str, candidates: Mapping[str, Settings], name: str
) -> DataFrame:
    """Train the candidates, save only the best as ``name``, and return the full ranking."""
    runs = fit_many(*read_training_splits(store.spark, data_folder), candidates)
    for run in runs:
        log.info("Candidate %s with %s: %s", run.name, run.settings, run.metrics)
    store.save([replace(rank_runs(runs)[0], name=name)])
    return ranking_table(store.spark, runs)
