"""Convert between class codes, class indexes and display names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, array_position, coalesce, when

from neuraltable.functions.columns import name_at
from neuraltable.schema import CLASS_NAMES, CLASSES


def class_index(code: Column, classes: Sequence[str] = CLASSES) -> Column:
    """Return the index of a code in ``classes``, or null if there is no exact match."""
    return coalesce(
        *(when(code == known_code, index) for index, known_code in enumerate(classes))
    )


def class_code(index: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """Return the code for a class index."""
    return name_at(classes, index)


def class_name(index: Column | str, names: Sequence[str] = CLASS_NAMES) -> Column:
    """Return the display name for a class index."""
    return name_at(names, index)


def one_hot(index: Column, n_classes: int = len(CLASSES)) -> Column:
    """One-hot encode a class index as an array; null if the index is null or out of range."""
    encoded = array(*((index == position).cast("int") for position in range(n_classes)))
    return when(index.between(0, n_classes - 1), encoded)


def argmax_class(probabilities: Column | str) -> Column:
    """Return the index of the highest probability, breaking ties by lowest index."""
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")
