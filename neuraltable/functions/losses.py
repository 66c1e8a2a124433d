"""Per-row cross-entropy, as columns and on blocks of rows."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import get, ln, when

# Probabilities are kept this far from 0 and 1, so that a certain mistake has a finite loss.
CLIP = 1e-15


def categorical_loss(probabilities: Column | str, label: Column | str) -> Column:
    """Minus the log of the true class's probability; null without a label or a prediction."""
    return -ln(_clip_probability(get(probabilities, label)))


def binary_loss(positive_probability: Column, label: Column) -> Column:
    """The two-class loss from the probability of class 1; null without a label or a prediction."""
    clipped = _clip_probability(positive_probability)
    return -ln(when(label == 1, clipped).when(label == 0, 1 - clipped))


def compute_loss_and_correct_count(
    probabilities: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """The summed categorical loss and the correct predictions, given one column per sample."""
    of_true_class = probabilities[labels, np.arange(len(labels))]
    loss = -np.log(of_true_class.clip(CLIP, 1 - CLIP)).sum()
    return np.array([loss, np.count_nonzero(probabilities.argmax(axis=0) == labels)])


def _clip_probability(probability: Column) -> Column:
    # greatest() and least() skip nulls, and would turn a missing probability into a bound.
    return (
        when(probability < CLIP, CLIP)
        .when(probability > 1 - CLIP, 1 - CLIP)
        .otherwise(probability)
    )
