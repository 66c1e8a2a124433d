"""Distributed full-batch training.

An epoch is one Spark job over the cached blocks. Each task sums the loss, correct predictions and
gradient over its rows for every active model. Sums are divided by the row count only at the end,
so the result doesn't depend on how the rows are partitioned.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from neuraltable.errors import UnusableDataError
from neuraltable.functions.arrow import to_matrix
from neuraltable.model import (
    Model,
    Network,
    check_broadcast_size,
    batch_by_parameter_count,
    row_blocks,
)
from neuraltable.operators.epoch_sums import SumRequest, sum_blocks
from neuraltable.operators.reduction import KeyedVectors, collect_vectors, sum_per_cell
from neuraltable.operators.training_set import (
    TrainingSet,
    union_train_val,
    training_set,
    unpack_blocks,
)
from neuraltable.run import VAL, Metrics, Run
from neuraltable.schema import CLASSES, FEATURES
from neuraltable.settings import DEFAULT_MODEL, Settings

log = logging.getLogger(__name__)

# Called with the run after each logged epoch. Returning True stops the run in its current state.
EpochCallback = Callable[[Run], bool | None]


def fit(
    train_df: DataFrame,
    val_df: DataFrame | None = None,
    settings: Settings = Settings(),
    *,
    name: str = DEFAULT_MODEL,
    features: Sequence[str] = FEATURES,
    n_classes: int = len(CLASSES),
    start: Network | Model | None = None,
    watcher: EpochCallback | None = None,
) -> Run:
    """Train one model on rows with a ``label`` and finite, unscaled ``features``.

    The scaler is fitted on ``train_df`` only. If ``start`` is a ``Model``, its scaler is reused.
    """
    with training_set(
        union_train_val(train_df, val_df), features, n_classes
    ) as dataset:
        scaler, network = dataset.scaler(), start
        if isinstance(start, Model):
            scaler, network = start.scaler, start.network
        val_parts = () if val_df is None else (VAL,)
        run = Run.begin(name, settings, scaler, network, n_classes, val_parts=val_parts)
        train_runs(dataset, [run], watcher)
    return run


def fit_many(
    train_df: DataFrame,
    val_df: DataFrame,
    candidates: Mapping[str, Settings],
    initial_networks: Iterable[Network] = (),
    features: Sequence[str] = FEATURES,
    n_classes: int = len(CLASSES),
) -> list[Run]:
    """Train the named candidates together, sharing one scan of the data per epoch.

    A candidate is initialized from the network in ``initial_networks`` with matching hidden layer
    sizes, if there is one.
    """
    network_by_layers = {network.sizes[1:-1]: network for network in initial_networks}
    with training_set(
        union_train_val(train_df, val_df), features, n_classes
    ) as dataset:
        scaler = dataset.scaler()
        runs = [
            Run.begin(
                name,
                settings,
                scaler,
                network_by_layers.get(settings.layers),
                n_classes,
                val_parts=(VAL,),
            )
            for name, settings in candidates.items()
        ]
        train_runs(dataset, runs)
    return runs


def train_runs(
    dataset: TrainingSet,
    runs: Sequence[Run],
    watcher: EpochCallback | None = None,
    history: bool = True,
) -> None:
    """Train the runs together until each finishes or is stopped by the ``watcher`` callback.

    Runs that don't all fit in one pass are trained in batches. If ``history`` is false, metrics are
    computed only when they add no cost, when early stopping needs them, and at the last epoch.
    """
    check_broadcast_size(max((run.velocity.size for run in runs), default=0))
    if not all(dataset.n_rows(run.train_parts) for run in runs):
        raise UnusableDataError("There are no usable training rows")
    if any(run.val_parts and not dataset.n_rows(run.val_parts) for run in runs):
        raise UnusableDataError("There are no usable validation rows")
    for active_runs in batch_by_parameter_count(
        (run for run in runs if not run.finished), lambda run: run.velocity.size
    ):
        while active_runs:
            results = _run_pass(
                dataset, [_build_requests(run, history) for run in active_runs]
            )
            active_runs = [
                run
                for run, means in zip(active_runs, results)
                if _advance_run(run, means, watcher)
            ]


def loss_gradient(df: DataFrame, model: Model) -> DataFrame:
    """Compute the gradient of the mean cross-entropy over labelled rows, one row per parameter."""
    check_broadcast_size(model.network.parameters.size)

    def compute_gradient_sums(batch: pa.RecordBatch) -> Iterable[dict]:
        matrix = to_matrix(batch["features"], model.width)
        labels = batch["label"].to_numpy()
        for block in row_blocks(len(labels)):
            _, activations = model.forward(matrix[block])
            gradient_sum = model.network.gradient_sum(activations, labels[block])
            yield {"total": gradient_sum, "n": len(labels[block])}

    positions = model.network.positions()
    totals_df = sum_per_cell(
        df.select("label", "features"),
        positions,
        {"total": np.float64, "n": np.int64},
        compute_gradient_sums,
    )
    return totals_df.select(*positions, try_divide("total", "n").alias("gradient"))


def _build_requests(run: Run, history: bool) -> dict[str, SumRequest]:
    """Build the requests for a run's latest epoch metrics and its next gradient."""
    requests = {}
    is_last_epoch = run.epoch == run.settings.epochs
    no_momentum = not run.settings.momentum
    if not is_last_epoch:
        lookahead_model = Model(run.look_ahead(), run.model.scaler)
        requests["gradient"] = SumRequest(
            lookahead_model, run.train_parts, with_gradient=True, with_loss=no_momentum
        )
    if run.epoch not in run.measured and (
        history or is_last_epoch or no_momentum or run.settings.patience
    ):
        # Without momentum, the gradient's forward pass also yields the training metrics.
        shared_request = requests.get("gradient") if no_momentum else None
        requests["train"] = shared_request or SumRequest(
            run.model, run.train_parts, with_gradient=False
        )
        if run.val_parts:
            requests["val"] = SumRequest(run.model, run.val_parts, with_gradient=False)
    return requests


def _run_pass(
    dataset: TrainingSet, requests_per_run: Sequence[dict[str, SumRequest]]
) -> list[dict[str, np.ndarray]]:
    """Compute each request's mean loss, accuracy and optional gradient, in that order."""
    unique_requests = dict.fromkeys(
        request for requests in requests_per_run for request in requests.values()
    )
    request_ids = {request: i for i, request in enumerate(unique_requests)}

    def compute_partial_sums(batches: Iterable[pa.RecordBatch]) -> KeyedVectors:
        return sum_blocks(unpack_blocks(batches), request_ids)

    totals = collect_vectors(dataset.blocks, dataset.n_partitions, compute_partial_sums)
    return [
        {
            name: totals[request_ids[request]] / dataset.n_rows(request.parts)
            for name, request in requests.items()
        }
        for requests in requests_per_run
    ]


def _advance_run(
    run: Run, means: dict[str, np.ndarray], watcher: EpochCallback | None
) -> bool:
    """Record a pass's metrics and take an optimizer step. Return whether to continue the run."""
    if "train" in means:
        run.record(Metrics(*map(float, [*means["train"][:2], *means.get("val", ())])))
        if run.stopped_epoch:
            log.info(
                "%s: stopped at epoch %d, restored %d",
                run.name,
                run.epoch,
                run.best_epoch,
            )
        elif run.epoch:
            log.info("%s: epoch %d, %s", run.name, run.epoch, run.logged(run.epoch))
            if watcher and watcher(run):
                return False
    if run.finished:
        return False
    run.step(means["gradient"][2:])
    return True
