"""Job that trains and saves one model per data file (batch)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, get, lit, posexplode

from neuraltable.functions.columns import name_at
from neuraltable.model import Network
from neuraltable.operators.group_training import fit_per_group
from neuraltable.operators.prepare import labelled_rows
from neuraltable.schema import CLASSES, FEATURES
from neuraltable.settings import Settings
from neuraltable.sources.model_store import ModelStore, utc_now
from neuraltable.sources.scratch import staging
from neuraltable.sources.tables import create_local_df


def train_per_batch(
    store: ModelStore,
    samples: DataFrame,
    settings: Settings,
    start: Network | None = None,
    sweep_name: str = "batch",
) -> DataFrame:
    """Train a model per ``batch_id`` on its labelled rows, and return the losses and accuracy.

    Each batch's weights and scaler are saved as run ``<sweep_name>_<batch_id>``. There may be
    millions of models, so the executors write them directly to the store.
    """
    start = start or Network.random(
        settings.sizes(len(FEATURES), len(CLASSES)), settings.seed
    )
    with staging(store.spark, "batch-models") as stage:
        trained = stage(
            fit_per_group(labelled_rows(samples), "batch_id", settings, start)
        )
        results = trained.drop("parameters", "mean", "std")
        tables = _build_store_tables(trained, settings, start, sweep_name)
        return store.save_tables({**tables, "results": results})["results"]


def _build_store_tables(
    trained: DataFrame, settings: Settings, start: Network, sweep_name: str
) -> dict[str, DataFrame]:
    models = trained.withColumn("run_id", concat_ws("_", lit(sweep_name), "batch_id"))
    positions = create_local_df(
        trained.sparkSession,
        zip(range(start.parameters.size), *start.positions().values()),
        "at int, layer int, dst int, src int",
    )
    runs = models.select(
        "run_id",
        lit(sweep_name).alias("sweep"),
        lit(list(settings.layers)).cast("array<int>").alias("architecture"),
        lit(float(settings.learning_rate)).alias("learning_rate"),
        lit(settings.epochs).alias("epochs"),
        lit(settings.optimizer).alias("optimizer"),
        lit(utc_now().isoformat()).cast("timestamp_ntz").alias("saved_at"),
    )
    weights = (
        models.select("run_id", posexplode("parameters").alias("at", "weight"))
        .join(positions, "at")
        .select("run_id", "layer", "dst", "src", "weight")
    )
    scalers = models.select(
        "run_id", "std", posexplode("mean").alias("pos", "mean")
    ).select(
        "run_id",
        "pos",
        name_at(FEATURES, "pos").alias("feature"),
        "mean",
        get("std", "pos").alias("std"),
    )
    return {"runs": runs, "weights": weights, "scalers": scalers}
