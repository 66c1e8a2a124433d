"""Queries that train networks, by default with 100 gradient descent epochs at learning rate 0.01."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, size

from neuraltable.functions.labels import class_code
from neuraltable.functions.losses import categorical_loss
from neuraltable.functions.numbers import is_finite_vector
from neuraltable.jobs import retrain, train, workflow
from neuraltable.jobs.train_batches import train_per_batch
from neuraltable.model import Network
from neuraltable.operators import training, tuning
from neuraltable.operators.inspection import EpochProbe
from neuraltable.operators.prepare import labelled_rows, scorable_rows, training_rows
from neuraltable.operators.scoring import probability_of, score
from neuraltable.schema import CLASSES, FEATURES, MALIGNANT, METRICS
from neuraltable.settings import DEFAULT_MODEL, GRADIENT_DESCENT, NESTEROV, Settings
from neuraltable.sources.model_store import (
    ModelStore,
    build_parameter_table,
    read_start_weights,
)
from neuraltable.sources.reports import publish_report
from neuraltable.sources.sample_files import read_split
from neuraltable.sources.scratch import new_scratch_path
from neuraltable.sources.tables import create_local_df, read_table, table_path

SELECTION_CANDIDATES = {
    "narrow": Settings(
        (8,), learning_rate=0.5, epochs=60, optimizer=NESTEROV, patience=15
    ),
    "wide": Settings(
        (32,), learning_rate=0.5, epochs=60, optimizer=NESTEROV, patience=15
    ),
    "deep": Settings(
        (16, 16), learning_rate=0.5, epochs=60, optimizer=NESTEROV, patience=15
    ),
}


def loss_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gradient of the default model's mean cross-entropy over all labelled samples."""
    model = ModelStore(spark, folder).model()
    labelled_df = labelled_rows(
        read_table(spark, folder, "samples"), model.scaler.features
    )
    return training.loss_gradient(labelled_df, model)


def train_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job with default settings and return the saved history."""
    return _train_and_load_history(spark, folder, Settings())


def fit_nesterov(spark: SparkSession, folder: str) -> DataFrame:
    """Train with Nesterov momentum and return the saved history."""
    return _train_and_load_history(spark, folder, Settings(optimizer=NESTEROV))


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Train with early stopping (patience 5, learning rate 1) and return the saved history."""
    return _train_and_load_history(
        spark, folder, Settings(learning_rate=1.0, patience=5)
    )


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Train from seeded random weights and return the history.

    Uses one hidden layer of eight units and a learning rate of 0.1.
    """
    settings = Settings(layers=(8,), learning_rate=0.1)
    run = training.fit(*train.read_training_splits(spark, folder), settings)
    schema = "epoch int, " + ", ".join(f"{name} double" for name in METRICS)
    return create_local_df(
        spark, [(epoch, *metrics) for epoch, metrics in run.history().items()], schema
    )


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job from seeded random weights and return the saved weights."""
    store = _create_model_store(spark)
    train.train_model(store, folder)
    return store.table("weights")


def fit_gradient_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Train three 16-unit hidden layers and return the weights and their change since initialization."""
    settings = Settings(layers=(16, 16, 16))
    initial_network = _load_initial_network(spark, folder, settings)
    trained_network = training.fit(
        _read_training_rows(spark, folder), None, settings, start=initial_network
    ).model.network
    return build_parameter_table(
        spark,
        trained_network,
        moved=trained_network.parameters - initial_network.parameters,
    )


def fit_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Train with early stopping, restore the best weights and return a run summary.

    Uses Nesterov momentum, a learning rate of 1 and a patience of three epochs.
    """
    settings = Settings(learning_rate=1.0, optimizer=NESTEROV, patience=3)
    initial_network = _load_initial_network(spark, folder, settings)
    run = train.train_model(
        _create_model_store(spark),
        folder,
        settings,
        "early_stopping",
        start=initial_network,
    )
    metrics = run.metrics
    return create_local_df(
        spark,
        [
            (
                run.stopped_epoch,
                run.best_epoch,
                len(run.history()),
                metrics.val_loss,
                metrics.val_acc,
            )
        ],
        "stopped_epoch int, best_epoch int, history_rows int, val_loss double, val_acc double",
    )


def fit_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """Train a ten-class classifier on 64-dimensional embeddings and score the training rows."""
    settings = Settings()
    embedding_dim = 64
    n_classes = 10
    train_df = (
        read_table(spark, folder, "embeddings")
        .where(
            col("label").between(0, n_classes - 1)
            & (size("embedding") == embedding_dim)
        )
        .where(is_finite_vector("embedding"))
        .withColumn("features", col("embedding").cast("array<double>"))
    )
    run = training.fit(
        train_df,
        settings=settings,
        features=[f"embedding_{i}" for i in range(embedding_dim)],
        n_classes=n_classes,
        start=read_start_weights(
            spark, folder, settings.sizes(embedding_dim, n_classes)
        ),
    )
    return score(train_df, run.model).select(
        "vec_id",
        "label",
        col("predicted_label").alias("predicted"),
        array_max("probabilities").alias("predicted_probability"),
        categorical_loss("probabilities", "label").alias("loss"),
    )


def epoch_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activations for one random training row after each epoch's weight update."""
    return _run_epoch_probe(spark, folder, keep_weights=False).table()


def epoch_lit_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active neurons and edges for one random training row after each epoch."""
    return _run_epoch_probe(spark, folder, keep_weights=True).lit_edges()


def resume_training(spark: SparkSession, folder: str) -> DataFrame:
    """Stop Nesterov training after epoch 40, resume from the checkpoint and return the final state."""
    settings = Settings(optimizer=NESTEROV)
    train_df = _read_training_rows(spark, folder)
    job_args = (
        _create_model_store(spark),
        new_scratch_path(spark, "training-state"),
        train_df,
        None,
        settings,
        NESTEROV,
    )
    initial_network = _load_initial_network(spark, folder, settings)
    train.train_resumably(
        *job_args, start=initial_network, watcher=lambda run: run.epoch == 40
    )
    resumed_run = train.train_resumably(*job_args)
    return build_parameter_table(
        spark, resumed_run.model.network, velocity=resumed_run.velocity
    )


def continue_training(spark: SparkSession, folder: str) -> DataFrame:
    """Continue training the default model on all labelled samples; epoch 0 is the saved model."""
    samples_df = read_table(spark, folder, "samples")
    source_store = ModelStore(spark, folder)
    run = train.continue_training(
        source_store, DEFAULT_MODEL, samples_df, _create_model_store(spark), "continued"
    )
    rows = [
        (epoch, metrics.train_loss, metrics.train_acc)
        for epoch, metrics in run.measured.items()
    ]
    return create_local_df(spark, rows, "epoch int, loss double, accuracy double")


def retrain_monthly(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score each month's samples with a Nesterov model trained on all earlier months."""
    settings = Settings(optimizer=NESTEROV)
    samples_df = read_table(spark, folder, "samples")
    output = output or new_scratch_path(spark, "monthly")
    initial_network = _load_initial_network(spark, folder, settings)
    results = retrain.retrain_monthly(
        _create_model_store(spark), samples_df, output, settings, start=initial_network
    )
    columns = (
        "row_id",
        "month_start",
        "n_train",
        "malignant_probability",
        "predicted_class",
    )
    return results["predictions"].select(*columns)


def fit_top_features(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the ten features most correlated with the diagnosis."""
    settings, n_features = Settings(), 10
    initial_network = read_start_weights(
        spark, folder, settings.sizes(n_features, len(CLASSES))
    )
    run = train.train_on_top_features(
        _create_model_store(spark), folder, n_features, settings, start=initial_network
    )
    schema = "features array<string>, " + ", ".join(
        f"{name} double" for name in METRICS
    )
    return create_local_df(spark, [(run.model.scaler.features, *run.metrics)], schema)


def fit_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a network with one eight-unit hidden layer for each data file."""
    settings = Settings(layers=(8,))
    samples_df = read_table(spark, folder, "samples")
    return train_per_batch(
        _create_model_store(spark),
        samples_df,
        settings,
        _load_initial_network(spark, folder, settings),
    )


def sweep_hyperparameters(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search three architectures, two learning rates and both optimizers, and rank the models."""
    architectures = [(8,), (24, 24), (16, 16, 16)]
    candidates = tuning.grid(architectures, (0.01, 0.1), (GRADIENT_DESCENT, NESTEROV))
    initial_networks = [
        _load_initial_network(spark, folder, Settings(layers))
        for layers in architectures
    ]
    ranking_df = train.sweep(
        _create_model_store(spark), folder, candidates, "grid", initial_networks
    )
    return ranking_df.select(
        "shape", "learning_rate", "optimizer", "val_loss", "val_acc", "place"
    )


def cross_validate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation with Nesterov momentum and return out-of-fold predictions.

    Only labelled samples are used. Each fold's validation loss and accuracy are written to the
    table ``folds`` in ``output``.
    """
    settings = Settings(optimizer=NESTEROV)
    samples_df = read_table(spark, folder, "samples")
    initial_network = _load_initial_network(spark, folder, settings)
    cv_result = tuning.cross_validate(
        labelled_rows(samples_df), "row_id", settings, start=initial_network
    )
    publish_report(
        {"folds": cv_result.folds.coalesce(1)},
        output or new_scratch_path(spark, "folds"),
    )
    return _select_predictions(cv_result.predictions, "row_id", "diagnosis", "fold")


def select_and_test_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Select a model using the training and validation splits, then score held-out samples.

    Candidate settings and validation metrics are written to the table ``candidates`` in ``output``.
    """
    store = _create_model_store(spark)
    ranking_df = train.select_model(store, folder, SELECTION_CANDIDATES, "selected")
    publish_report(
        {"candidates": ranking_df.coalesce(1)},
        output or new_scratch_path(spark, "candidates"),
    )
    test_df = scorable_rows(read_table(spark, folder, "samples"))
    return _select_predictions(
        score(test_df, store.model("selected")), "row_id", "diagnosis"
    )


def split_train_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full workflow with Nesterov momentum and return each CSV line's split and prediction."""
    settings = Settings(optimizer=NESTEROV)
    lines_path = table_path(folder, "sample_lines")
    output = new_scratch_path(spark, "workflow")
    initial_network = _load_initial_network(spark, folder, settings)
    result = workflow.split_train_predict(
        spark, lines_path, output, settings, NESTEROV, start=initial_network
    )
    return result.outcomes()


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_scratch_path(spark, "models"))


def _load_initial_network(
    spark: SparkSession, folder: str, settings: Settings
) -> Network:
    return read_start_weights(
        spark, folder, settings.sizes(len(FEATURES), len(CLASSES))
    )


def _read_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return training_rows(read_split(spark, folder, "train"))


def _run_epoch_probe(
    spark: SparkSession, folder: str, keep_weights: bool
) -> EpochProbe:
    settings = Settings()
    train_df = _read_training_rows(spark, folder)
    probe = EpochProbe(train_df, "row_id", settings.epochs, keep_weights=keep_weights)
    training.fit(
        train_df,
        None,
        settings,
        start=_load_initial_network(spark, folder, settings),
        watcher=probe,
    )
    return probe


def _train_and_load_history(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    store = _create_model_store(spark)
    run_id = settings.optimizer
    train.train_model(
        store,
        folder,
        settings,
        run_id,
        start=_load_initial_network(spark, folder, settings),
    )
    return store.table("run_history", [run_id]).select("epoch", *METRICS)


def _select_predictions(scored_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    return scored_df.select(
        *passthrough_cols,
        probability_of(MALIGNANT).alias("malignant_probability"),
        class_code("predicted_label").alias("predicted"),
    )
