"""Train a separate model for each group in a table, handling skewed group sizes.

Each small group is trained entirely within one task, with many groups running in parallel. A large
group would make its task a straggler or run it out of memory, so large groups use distributed
training with one job per epoch.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, pmod, when, xxhash64

from neuraltable.errors import UnusableDataError
from neuraltable.functions.arrow import to_matrix
from neuraltable.functions.columns import global_row_number
from neuraltable.functions.losses import compute_loss_and_correct_count
from neuraltable.functions.numbers import is_finite_vector
from neuraltable.model import (
    MAX_PARAMETERS,
    Model,
    Network,
    Scaler,
    check_broadcast_size,
    row_blocks,
)
from neuraltable.operators.skew import join_group_table
from neuraltable.operators.training import train_runs
from neuraltable.operators.training_set import MAX_PARTS, training_set
from neuraltable.run import Run
from neuraltable.schema import FEATURES
from neuraltable.settings import Settings
from neuraltable.sources.scratch import checkpointed, temporary_folder

# A group is large if it exceeds the average row count per core, clamped to these bounds.
MIN_LARGE_ROWS = 50_000
MAX_TASK_BYTES = 128 * 2**20

# Small groups are hashed into buckets, and a task processes one bucket at a time.
ROWS_PER_TASK = 1_000_000
BUCKETS_PER_TASK = 4

# Maximum number of rows, including padding, when stacking groups for vectorized training.
STACK_ROWS = 2048

_RESULT = (
    "part bigint, n_rows bigint, start_loss double, final_loss double, final_acc double, "
    "parameters array<double>, mean array<double>, std array<double>"
)


class _Group(NamedTuple):
    part: int
    rows: np.ndarray
    labels: np.ndarray


def fit_per_group(
    rows: DataFrame,
    group_col: str,
    settings: Settings,
    start: Network,
    features: Sequence[str] = FEATURES,
    max_task_rows: int | None = None,
) -> DataFrame:
    """Train one model per value of the integer column ``group_col`` and return a row for each.

    The output columns are ``n_rows``, ``start_loss``, ``final_loss``, ``final_acc``, the flattened
    ``parameters`` and the scaler's ``mean`` and ``std``. ``max_task_rows`` overrides the size above
    which a group counts as large. Raises ``UnusableDataError`` before training if any row lacks a
    group, a known label or a finite value for every feature.
    """
    check_broadcast_size(start.parameters.size)
    rows = rows.select(col(group_col).cast("bigint").alias("part"), "label", "features")
    total_rows, max_group_rows = _validate_and_count_rows(
        rows, len(features), start.sizes[-1]
    )
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    max_rows_in_memory = MAX_TASK_BYTES // (8 * len(features))
    row_limit = max_task_rows or min(
        max(total_rows // n_cores, MIN_LARGE_ROWS), max_rows_in_memory
    )
    results, small_rows_df = [], rows
    if max_group_rows > row_limit:
        group_sizes_df = rows.groupBy("part").agg(count("*").alias("n"))
        large_groups_df = checkpointed(group_sizes_df.where(col("n") > row_limit))
        wave_size = min(MAX_PARTS, MAX_PARAMETERS // start.parameters.size)
        wave_ids_df = large_groups_df.withColumn(
            "wave", ceil(global_row_number("part") / wave_size)
        )
        joined_df = join_group_table(
            rows, wave_ids_df, "part", "features", bytes_per_group=32, how="left"
        )
        small_rows_df = joined_df.where("wave IS NULL").drop("wave")
        n_waves = math.ceil(large_groups_df.count() / wave_size)
        with _split_into_waves(joined_df.where("wave IS NOT NULL"), n_waves) as waves:
            results += [
                _fit_distributed(wave_df, settings, start, features)
                for wave_df in waves
            ]

    def fit_bucket(table: pa.Table) -> pa.Table:
        batches = _bucket_groups_by_size(table, len(features))
        records = (_fit_in_task(batch, settings, start, features) for batch in batches)
        return pa.Table.from_pylist(list(chain.from_iterable(records)))

    # Training takes far longer than reading, so set the partition count explicitly, not by bytes.
    n_tasks = max(2 * n_cores, total_rows // ROWS_PER_TASK)
    bucketed_df = small_rows_df.withColumn(
        "bucket", pmod(xxhash64("part"), n_tasks * BUCKETS_PER_TASK)
    )
    buckets = bucketed_df.repartition(n_tasks, "bucket").groupBy("bucket")
    results.append(buckets.applyInArrow(fit_bucket, _RESULT))
    return reduce(DataFrame.unionByName, results).withColumnRenamed("part", group_col)


def _validate_and_count_rows(
    rows: DataFrame, n_features: int, n_classes: int
) -> tuple[int, int]:
    """Validate the training rows and return the total row count and the largest group's size."""
    has_valid_features = is_finite_vector("features") & (
        F.size("features") == n_features
    )
    checks = {
        "a group": col("part").isNotNull(),
        f"a label from 0 to {n_classes - 1}": col("label").between(0, n_classes - 1),
        "a finite value for every feature": has_valid_features,
    }
    first_failure = coalesce(
        *(when(~check.eqNullSafe(True), i) for i, check in enumerate(checks.values()))
    )
    stats_df = rows.groupBy("part").agg(
        count("*").alias("n"), F.min(first_failure).alias("lack")
    )
    total_rows, max_group_rows, failed_index = stats_df.agg(
        F.sum("n"), F.max("n"), F.min("lack")
    ).first()
    if failed_index is not None:
        raise UnusableDataError(
            f"Every training row needs {list(checks)[failed_index]}"
        )
    return total_rows or 0, max_group_rows or 0


@contextmanager
def _split_into_waves(rows: DataFrame, n_waves: int) -> Iterator[list[DataFrame]]:
    """Yield a list with one DataFrame per ``wave`` (a batch of large groups, numbered from 1).

    Multiple waves are written once as partitioned Parquet, so each scans only its own partition.
    """
    if n_waves == 1:
        yield [rows]
        return
    with temporary_folder(rows.sparkSession, "large-groups") as temp_dir:
        rows.write.partitionBy("wave").parquet(f"{temp_dir}/rows")
        reader = rows.sparkSession.read.schema(rows.drop("wave").schema)
        yield [
            reader.parquet(f"{temp_dir}/rows/wave={wave + 1}")
            for wave in range(n_waves)
        ]


def _fit_distributed(
    rows: DataFrame, settings: Settings, start: Network, features: Sequence[str]
) -> DataFrame:
    n_classes = start.sizes[-1]
    # Sort within partitions so that blocks stay full even if many groups are interleaved.
    with training_set(
        rows.sortWithinPartitions("part"), features, n_classes
    ) as dataset:
        runs = {
            part: Run.begin(
                str(part), settings, dataset.scaler([part]), start, n_classes, (part,)
            )
            for part in dataset.parts
        }
        train_runs(dataset, list(runs.values()))
    records = [
        _build_result_record(
            part,
            dataset.n_rows([part]),
            run.model,
            run.measured[0].train_loss,
            *run.metrics[:2],
        )
        for part, run in runs.items()
    ]
    return checkpointed(
        rows.sparkSession.createDataFrame(pa.Table.from_pylist(records))
    )


def _bucket_groups_by_size(table: pa.Table, n_features: int) -> Iterator[list[_Group]]:
    """Yield batches of similarly sized groups, so that padding at most doubles a group's size."""
    table = table.sort_by("part")
    parts, offsets = np.unique(table["part"].to_numpy(), return_index=True)
    rows = to_matrix(table["features"], n_features)
    labels = table["label"].to_numpy()
    groups = map(
        _Group,
        parts.tolist(),
        np.split(rows, offsets[1:]),
        np.split(labels, offsets[1:]),
    )
    batch: list[_Group] = []
    for group in sorted(groups, key=lambda group: len(group.rows)):
        size = len(group.rows)
        if batch and (
            size > 2 * len(batch[0].rows) or size * (len(batch) + 1) > STACK_ROWS
        ):
            yield batch
            batch = []
        batch.append(group)
    yield batch


def _fit_in_task(
    groups: list[_Group], settings: Settings, start: Network, features: Sequence[str]
) -> Iterator[dict]:
    """Train groups as one vectorized batch, since NumPy call overhead dominates for tiny groups."""
    sizes = np.array([[len(group.rows)] for group in groups])
    scalers = [
        Scaler.fitted(features, x.mean(0), x.std(0), x.min(0), x.max(0))
        for _, x, _ in groups
    ]
    inputs = np.zeros((len(groups), sizes.max(), len(features))).mT
    labels = np.full((len(groups), sizes.max()), -1)
    for i, ((_, x, y), scaler) in enumerate(zip(groups, scalers)):
        inputs[i, :, : len(x)], labels[i, : len(y)] = scaler.inputs(x), y

    run = Run.begin(
        "stack", settings, Model.unscaled(start).scaler, start, start.sizes[-1]
    )
    for _ in range(settings.epochs):
        lookahead = run.look_ahead()
        gradient_sums = (
            lookahead.gradient_sum(
                lookahead.forward(inputs[..., block])[1], labels[:, block]
            )
            for block in row_blocks(labels.shape[1])
        )
        run.step(sum(gradient_sums) / sizes)

    for (part, x, y), scaler, parameters in zip(
        groups, scalers, run.model.network.parameters
    ):
        trained_model = Model(Network(start.sizes, parameters), scaler)
        start_metrics = compute_loss_and_correct_count(
            Model(start, scaler).probabilities(x).T, y
        ) / len(y)
        final_metrics = compute_loss_and_correct_count(
            trained_model.probabilities(x).T, y
        ) / len(y)
        yield _build_result_record(
            part, len(y), trained_model, start_metrics[0], *final_metrics
        )


def _build_result_record(
    part: int,
    n_rows: int,
    model: Model,
    start_loss: float,
    final_loss: float,
    final_acc: float,
) -> dict:
    return {
        "part": part,
        "n_rows": n_rows,
        "start_loss": start_loss,
        "final_loss": final_loss,
        "final_acc": final_acc,
        "parameters": model.network.parameters,
        "mean": model.scaler.mean,
        "std": model.scaler.std,
    }
