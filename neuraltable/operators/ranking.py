"""Evaluate any number of models on the same rows, in batches small enough to send to tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import chain, combinations_with_replacement, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, try_divide, when

from neuraltable.errors import MissingInputError
from neuraltable.functions.arrow import to_matrix
from neuraltable.functions.columns import global_row_number
from neuraltable.functions.network import get_common_input_width
from neuraltable.model import Model, NamedModels, batch_models, row_blocks
from neuraltable.operators.evaluation import accuracy, quality_metrics
from neuraltable.operators.reduction import sum_per_cell
from neuraltable.operators.scoring import probability_of, score_with_models
from neuraltable.schema import BENIGN, MALIGNANT
from neuraltable.sources.scratch import checkpointed
from neuraltable.sources.tables import create_local_df

# Compare two model batches at a time, each this fraction of full size, to bound the pairs per task.
COMPARED_SHARE = 1 / 8

_RANGE_TOTALS = (
    "run_id string, range long, benign double, malignant double, wins double"
)

type _Wave = Mapping[str, Model]


def leaderboard(df: DataFrame, models: NamedModels) -> DataFrame:
    """Evaluate all models on the same labelled rows and rank them by accuracy, loss and name."""
    return (
        _summarize_per_model(
            df,
            models,
            lambda scored_df: scored_df.groupBy("run_id").agg(*quality_metrics()),
        )
        .fillna(0, ["n_rows", "missed_malignant", "false_malignant"])
        .withColumn("place", global_row_number(desc("accuracy"), "loss", "run_id"))
    )


def estimated_accuracy(sample_df: DataFrame, models: NamedModels) -> DataFrame:
    """Estimate each model's accuracy from a stratified sample, weighting classes by population size."""

    def compute_weighted_accuracy(scored_df: DataFrame) -> DataFrame:
        class_stats_df = scored_df.groupBy("run_id", "label", "class_rows").agg(
            count("*").alias("n_sampled"), accuracy()
        )
        return class_stats_df.groupBy("run_id").agg(
            F.sum("class_rows").alias("n_rows"),
            F.sum("n_sampled").alias("n_sampled"),
            expr("sum(accuracy * class_rows) / sum(class_rows) AS accuracy"),
        )

    return _summarize_per_model(sample_df, models, compute_weighted_accuracy).fillna(
        0, ["n_rows", "n_sampled"]
    )


def roc_auc(df: DataFrame, models: NamedModels) -> DataFrame:
    """Compute each model's exact ROC AUC on labelled rows; null unless both classes are present.

    A running sum of lower-scored benign rows counts concordant pairs without materializing them.
    Tied probabilities are aggregated first, so range partitions stay balanced even with skewed
    scores. Each partition counts its own pairs and emits only totals.
    """

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for run_id, run_pdf in batch.to_pandas().groupby("run_id"):
                total = totals.setdefault(run_id, np.zeros(3))
                benign_below = (
                    total[0] + run_pdf["benign"].cumsum() - run_pdf["benign"] / 2
                )
                total += (
                    run_pdf["benign"].sum(),
                    run_pdf["malignant"].sum(),
                    run_pdf["malignant"] @ benign_below,
                )
        for run_id, total in totals.items():
            values = (run_id, TaskContext.get().partitionId(), *total)
            column_names = ["run_id", "range", "benign", "malignant", "wins"]
            yield pa.record_batch([[value] for value in values], column_names)

    def compute_auc(scored_df: DataFrame) -> DataFrame:
        range_window = Window.partitionBy("run_id").orderBy("range")
        preceding_benign = F.sum("benign").over(range_window) - col("benign")
        return (
            scored_df.groupBy("run_id", probability_of(MALIGNANT).alias("probability"))
            .agg(
                count_if(col("label") == BENIGN).alias("benign"),
                count_if(col("label") == MALIGNANT).alias("malignant"),
            )
            .repartitionByRange("run_id", "probability")
            .sortWithinPartitions("probability")
            .mapInArrow(count_pairs, _RANGE_TOTALS)
            .withColumn("wins", col("wins") + col("malignant") * preceding_benign)
            .groupBy("run_id")
            .agg(
                F.sum("benign").cast("long").alias("n_benign"),
                F.sum("malignant").cast("long").alias("n_malignant"),
                try_divide(F.sum("wins"), F.sum("benign") * F.sum("malignant")).alias(
                    "auc"
                ),
            )
        )

    return _summarize_per_model(df, models, compute_auc).fillna(
        0, ["n_benign", "n_malignant"]
    )


def disagreement(df: DataFrame, models: NamedModels) -> DataFrame:
    """Compare model pairs on scorable rows: disagreements, which is correct, and probability gaps.

    Each task compares the predictions locally and emits only aggregates.
    """
    model_batches = _require_same_features(
        batch_models(sorted(dict(models).items()), COMPARED_SHARE)
    )
    return _together(
        _compare_waves(df, *pair)
        for pair in combinations_with_replacement(model_batches, 2)
    )


def _compare_waves(df: DataFrame, left_models: _Wave, right_models: _Wave) -> DataFrame:
    run_ids, models = zip(*{**left_models, **right_models}.items())
    n_features = get_common_input_width(models)
    left_idx, right_idx = np.triu_indices(len(run_ids), k=1)
    pair_mask = (left_idx < len(left_models)) & (
        right_idx >= len(run_ids) - len(right_models)
    )
    left_idx, right_idx = left_idx[pair_mask], right_idx[pair_mask]

    def compute_pair_metrics(batch: pa.RecordBatch) -> Iterable[dict]:
        for block in (batch[row_slice] for row_slice in row_blocks(len(batch))):
            matrix = to_matrix(block["features"], n_features)
            probabilities = np.stack([model.probabilities(matrix) for model in models])
            predicted = probabilities.argmax(axis=2)
            correct = predicted == block["label"].fill_null(-1).to_numpy()
            disagrees = predicted[left_idx] != predicted[right_idx]
            gaps = np.abs(
                probabilities[left_idx, :, MALIGNANT]
                - probabilities[right_idx, :, MALIGNANT]
            )
            yield {
                "n_rows": len(matrix),
                "n_disagree": disagrees.sum(axis=1),
                "only_1_correct": (disagrees & correct[left_idx]).sum(axis=1),
                "only_2_correct": (disagrees & correct[right_idx]).sum(axis=1),
                "gap": gaps.sum(axis=1),
                "max_gap": gaps.max(axis=1, initial=0),
            }

    count_cols = ["n_rows", "n_disagree", "only_1_correct", "only_2_correct"]
    totals_df = sum_per_cell(
        df.select("label", "features"),
        cells={
            "run_1": pa.array(run_ids).take(left_idx),
            "run_2": pa.array(run_ids).take(right_idx),
        },
        measures={
            **dict.fromkeys(count_cols, np.int64),
            "gap": np.float64,
            "max_gap": np.float64,
        },
        measure=compute_pair_metrics,
        largest=["max_gap"],
    )
    return totals_df.select(
        "run_1",
        "run_2",
        *count_cols,
        try_divide("gap", "n_rows").alias("mean_gap"),
        when(col("n_rows") > 0, col("max_gap")).alias("max_gap"),
    )


def _summarize_per_model(
    df: DataFrame, models: NamedModels, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate predictions with ``summarize``, returning one row per model."""

    def summarize_batch(model_batch: _Wave) -> DataFrame:
        run_ids_df = create_local_df(
            df.sparkSession, [(run_id,) for run_id in model_batch], "run_id string"
        )
        return run_ids_df.join(
            summarize(score_with_models(df, model_batch)), "run_id", "left"
        )

    return _together(map(summarize_batch, _require_same_features(batch_models(models))))


def _require_same_features(model_batches: Iterable[_Wave]) -> Iterator[_Wave]:
    """The same waves, as long as all take the same features."""
    feature_sets = set()
    for model_batch in model_batches:
        feature_sets.update(model.scaler.features for model in model_batch.values())
        if len(feature_sets) > 1:
            raise ValueError("Models that are compared need the same features")
        yield model_batch


def _together(batch_dfs: Iterator[DataFrame]) -> DataFrame:
    """Union batch results. If there are several, checkpoint each in turn to release its models."""
    peeked_dfs = list(islice(batch_dfs, 2))
    if not peeked_dfs:
        raise MissingInputError("There is no usable model")
    if len(peeked_dfs) == 1:
        return peeked_dfs[0]
    return reduce(DataFrame.union, map(checkpointed, chain(peeked_dfs, batch_dfs)))
