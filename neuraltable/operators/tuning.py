"""Model selection: hyperparameter grids, ranking by validation metrics and cross-validation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from neuraltable.errors import UnusableDataError
from neuraltable.functions.network import class_probabilities_for_selected_model
from neuraltable.model import Network
from neuraltable.operators.sampling import DEFAULT_SEED, stratified_folds
from neuraltable.operators.scoring import with_prediction
from neuraltable.operators.training import train_runs
from neuraltable.operators.training_set import training_set
from neuraltable.run import Run
from neuraltable.schema import CLASSES, FEATURES
from neuraltable.settings import Settings
from neuraltable.sources.tables import create_local_df


@dataclass(frozen=True)
class CrossValidation:
    """Out-of-fold predictions, tagged with their ``fold``, and per-fold validation metrics."""

    predictions: DataFrame
    folds: DataFrame


def grid(
    layers: Iterable[tuple[int, ...]],
    learning_rates: Iterable[float],
    optimizers: Iterable[str],
    base_settings: Settings = Settings(),
) -> dict[str, Settings]:
    """Build every hyperparameter combination, keyed by a name such as ``nesterov_24x24_0.01``."""
    return {
        f"{optimizer}_{'x'.join(map(str, hidden_sizes))}_{learning_rate}": replace(
            base_settings,
            layers=hidden_sizes,
            learning_rate=learning_rate,
            optimizer=optimizer,
        )
        for hidden_sizes, learning_rate, optimizer in product(
            layers, learning_rates, optimizers
        )
    }


def rank_runs(runs: Iterable[Run]) -> list[Run]:
    """Finished runs by descending validation accuracy, then ascending validation loss."""
    return sorted(runs, key=lambda run: (-run.metrics.val_acc, run.metrics.val_loss))


def ranking_table(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    """Return each run's settings, validation metrics and rank."""
    rows = [
        (
            run.name,
            "-".join(map(str, run.model.network.sizes)),
            run.settings.learning_rate,
            run.settings.optimizer,
            run.settings.epochs,
            run.settings.patience,
            run.metrics.val_loss,
            run.metrics.val_acc,
            rank,
        )
        for rank, run in enumerate(rank_runs(runs), start=1)
    ]
    return create_local_df(
        spark,
        rows,
        "run_id string, shape string, learning_rate double, optimizer string, epochs int, "
        "patience int, val_loss double, val_acc double, place int",
    )


def cross_validate(
    df: DataFrame,
    key_col: str,
    settings: Settings = Settings(),
    *,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
    start: Network | None = None,
    features: Sequence[str] = FEATURES,
    n_classes: int = len(CLASSES),
) -> CrossValidation:
    """Score every labelled row with a model and a scaler fitted only on the other folds.

    The models for all folds train in the same Spark jobs and share one cached copy of the data.
    """
    df_with_folds = stratified_folds(df, key_col, n_folds, seed)
    with training_set(
        df_with_folds.withColumn("part", col("fold")), features, n_classes
    ) as data:
        if len(data.parts) < 2:
            raise UnusableDataError("There are too few labelled rows to fill two folds")
        runs = {}
        for fold in data.parts:
            train_folds = tuple(part for part in data.parts if part != fold)
            scaler = data.scaler(train_folds)
            runs[fold] = Run.begin(
                f"fold_{fold}",
                settings,
                scaler,
                start,
                n_classes,
                train_folds,
                val_parts=(fold,),
            )
        train_runs(data, list(runs.values()), history=False)
    models = {fold: run.model for fold, run in runs.items()}
    fold_metrics = [
        (fold, data.n_rows([fold]), run.metrics.val_loss, run.metrics.val_acc)
        for fold, run in runs.items()
    ]
    return CrossValidation(
        predictions=with_prediction(
            df_with_folds, class_probabilities_for_selected_model(models, "fold")
        ),
        folds=create_local_df(
            df.sparkSession,
            fold_metrics,
            "fold int, n_rows bigint, val_loss double, val_acc double",
        ),
    )
