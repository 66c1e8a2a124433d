"""Evaluate predictions. Each task pre-aggregates its rows, so only partial sums are shuffled."""

from collections.abc import Iterable, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    rint,
    row_number,
    try_divide,
)

from neuraltable.functions.arrow import to_matrix
from neuraltable.functions.columns import add_pushdown_barrier, global_sum
from neuraltable.functions.labels import class_code
from neuraltable.functions.losses import (
    binary_loss,
    categorical_loss,
    compute_loss_and_correct_count,
)
from neuraltable.functions.network import get_common_input_width
from neuraltable.model import Model, row_blocks
from neuraltable.operators.reduction import sum_per_cell
from neuraltable.operators.scaling import group_scalers
from neuraltable.operators.scoring import (
    is_correct,
    probability_of,
    score,
    score_group_scaled,
    with_prediction,
)
from neuraltable.schema import BENIGN, CLASSES, MALIGNANT
from neuraltable.sources.scratch import checkpointed
from neuraltable.sources.tables import create_local_df


def accuracy() -> Column:
    """Return the fraction of rows predicted correctly. Unknown labels count as incorrect."""
    return avg(is_correct().cast("int")).alias("accuracy")


def mean_categorical_loss() -> Column:
    """Return the mean categorical cross-entropy over rows with a label and a prediction."""
    return avg(categorical_loss("probabilities", "label"))


def mean_binary_loss() -> Column:
    """Return the mean binary cross-entropy over rows with a label and a prediction."""
    return avg(binary_loss(probability_of(MALIGNANT), col("label")))


def quality_metrics() -> list[Column]:
    """Return aggregates for labelled rows: count, loss, accuracy, false negatives and positives."""
    label = col("label")
    is_incorrect = ~is_correct()
    return [
        count("*").alias("n_rows"),
        mean_categorical_loss().alias("loss"),
        accuracy(),
        count_if(is_incorrect & (label == MALIGNANT)).alias("missed_malignant"),
        count_if(is_incorrect & (label == BENIGN)).alias("false_malignant"),
    ]


def confusion_cells() -> list[Column]:
    """Return aggregates for the four binary confusion matrix cells, excluding unknown labels."""
    cells = {
        "true_benign": (BENIGN, BENIGN),
        "false_malignant": (BENIGN, MALIGNANT),
        "true_malignant": (MALIGNANT, MALIGNANT),
        "missed_malignant": (MALIGNANT, BENIGN),
    }
    return [
        expr(f"count_if(label = {actual} AND predicted_label = {predicted}) AS {name}")
        for name, (actual, predicted) in cells.items()
    ]


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Return one row with the scored and labelled row counts, accuracy and both losses."""
    return scored_df.agg(
        count("*").alias("n_scored"),
        count("label").alias("n_labelled"),
        accuracy(),
        mean_categorical_loss().alias("categorical_loss"),
        mean_binary_loss().alias("binary_loss"),
    )


def confusion_counts(
    scored_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Count rows per actual and predicted class, including zeros. Unknown labels are excluded."""
    counts_df = (
        _prevent_rescoring(scored_df)
        .groupBy(
            class_code("label", classes).alias("actual"),
            class_code("predicted_label", classes).alias("predicted"),
        )
        .agg(count("*").alias("n_rows"))
    )
    class_pairs = product(classes, repeat=2)
    cells_df = create_local_df(
        scored_df.sparkSession, class_pairs, "actual string, predicted string"
    )
    return cells_df.join(counts_df, cells_df.columns, "left").fillna(0, ["n_rows"])


def prediction_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows in each predicted class and the rows that could not be scored."""
    predicted = col("predicted_label")
    return scored_df.groupBy(*by).agg(
        count_if(predicted == BENIGN).alias("n_predicted_benign"),
        count_if(predicted == MALIGNANT).alias("n_predicted_malignant"),
        count_if(predicted.isNull()).alias("n_unscored"),
    )


def worst_predictions(
    scored_df: DataFrame, key_col: str, per_class: int = 50
) -> DataFrame:
    """Return the misclassified rows with the lowest ``true_probability`` in each class.

    Spark applies the rank limit in each task before the shuffle, so no class is shuffled in full.
    """
    misclassified_df = _prevent_rescoring(scored_df).where(
        col("predicted_label") != col("label")
    )
    rank = row_number().over(
        Window.partitionBy("label").orderBy("true_probability", key_col)
    )
    return (
        misclassified_df.withColumn("true_probability", get("probabilities", "label"))
        .withColumn("place", rank)
        .where(col("place") <= per_class)
    )


def threshold_confusion(scored_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix and accuracy of labelled rows at each cutoff from 1% to 99%.

    Each row is counted once, at the lowest cutoff that classifies it as benign. Cumulative sums
    over that histogram give the counts for all cutoffs.
    """
    probability = probability_of(MALIGNANT)
    nearest_pct = rint(probability * 100)
    min_benign_cutoff = nearest_pct.cast("int") + (
        probability > nearest_pct / 100
    ).cast("int")
    cutoffs_df = scored_df.sparkSession.range(1, 100, numPartitions=1).selectExpr(
        "int(id)", "NULL"
    )
    histogram_df = (
        scored_df.select(min_benign_cutoff.alias("cutoff_pct"), "label")
        .union(cutoffs_df)
        .groupBy("cutoff_pct")
        .agg(
            count_if(col("label") == BENIGN).alias("benign"),
            count_if(col("label") == MALIGNANT).alias("malignant"),
        )
    )
    window = Window.orderBy("cutoff_pct")
    true_negatives = F.sum("benign").over(window)
    false_negatives = F.sum("malignant").over(window)
    n_benign = global_sum("benign")
    n_malignant = global_sum("malignant")
    return histogram_df.select(
        "cutoff_pct",
        true_negatives.alias("true_benign"),
        (n_benign - true_negatives).alias("false_malignant"),
        (n_malignant - false_negatives).alias("true_malignant"),
        false_negatives.alias("missed_malignant"),
        try_divide(
            true_negatives + n_malignant - false_negatives, n_benign + n_malignant
        ).alias("accuracy"),
    ).where(col("cutoff_pct").between(1, 99))


def feature_importance(df: DataFrame, model: Model) -> DataFrame:
    """Measure how ablating each feature changes loss, accuracy and predictions on labelled rows.

    A feature is ablated by setting its z-score to 0. All features are evaluated on each block in a
    single pass.
    """
    n_features = get_common_input_width([model])

    def measure_batch(batch: pa.RecordBatch) -> Iterable[dict]:
        matrix = to_matrix(batch["features"], n_features)
        labels = batch["label"].to_numpy()
        for block in row_blocks(len(labels)):
            inputs = model.scaler.inputs(matrix[block])
            masks = 1 - np.eye(n_features + 1, n_features, -1)
            baseline, *ablated = (
                model.network.forward(inputs * m[:, None])[1][-1] for m in masks
            )
            deltas = np.array(
                [
                    compute_loss_and_correct_count(outputs, labels[block])
                    for outputs in ablated
                ]
            )
            deltas -= compute_loss_and_correct_count(baseline, labels[block])
            yield {
                "n_rows": inputs.shape[1],
                "n_flipped": (
                    np.argmax(ablated, axis=1) != baseline.argmax(axis=0)
                ).sum(axis=1),
                "more_loss": deltas[:, 0],
                "fewer_hits": -deltas[:, 1],
            }

    count_cols = ("n_rows", "n_flipped")
    sum_cols = ("more_loss", "fewer_hits")
    totals_df = sum_per_cell(
        df.select("label", "features"),
        cells={"feature": pa.array(model.scaler.features)},
        measures=dict.fromkeys(count_cols, np.int64)
        | dict.fromkeys(sum_cols, np.float64),
        measure=measure_batch,
    )
    return totals_df.select(
        "feature",
        *count_cols,
        try_divide("more_loss", "n_rows").alias("loss_increase"),
        try_divide("fewer_hits", "n_rows").alias("accuracy_drop"),
    )


def scaling_mode_gap(
    df: DataFrame, model: Model, group_col: str, key_col: str
) -> DataFrame:
    """Compare each group's predictions using the saved scaler and one refitted on that group."""
    scalers_df = checkpointed(group_scalers(df, group_col))
    refitted_df = score_group_scaled(
        df, model.network, scalers_df, group_col, key_col
    ).select(
        group_col,
        "label",
        "features",
        col("predicted_label").alias("refitted_label"),
        probability_of(MALIGNANT).alias("refitted_probability"),
    )
    probability_gap = F.abs(probability_of(MALIGNANT) - col("refitted_probability"))
    return (
        score(refitted_df, model)
        .groupBy(group_col)
        .agg(
            count("*").alias("n_scored"),
            count_if(col("predicted_label") != col("refitted_label")).alias(
                "n_flipped"
            ),
            avg(probability_gap).alias("mean_gap"),
            count_if(is_correct()).alias("correct_saved"),
            count_if(col("refitted_label") == col("label")).alias("correct_batch"),
        )
    )


def _prevent_rescoring(scored_df: DataFrame) -> DataFrame:
    """Add a pushdown barrier so that filtering on the prediction does not rerun the model."""
    return with_prediction(
        add_pushdown_barrier(scored_df, "probabilities"), col("probabilities")
    )
