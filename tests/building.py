"""Builders for small test inputs. All measurements are synthetic."""

from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from neuraltable.model import Network
from neuraltable.schema import FEATURES, METRICS
from neuraltable.sources.tables import create_local_df

HISTORY_SCHEMA = "run_id string, epoch int, " + ", ".join(
    f"{name} double" for name in METRICS
)


def network(*layers: tuple[list, list]) -> Network:
    """Build a network from each layer's ``(weights[dst][src], biases)``."""
    sizes = (len(layers[0][0][0]), *(len(biases) for _, biases in layers))
    matrices = [np.column_stack([biases, weights]) for weights, biases in layers]
    return Network(sizes, np.concatenate(matrices, axis=None).astype(float))


def make_labelled_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame with sequential row IDs from ``(label, features)`` pairs."""
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    return create_local_df(
        spark, indexed_rows, "row_id bigint, label int, features array<double>"
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up executor loss")

    return df.mapInArrow(yield_then_fail, df.schema)


def sample_lines(n_benign: int, n_malignant: int, seed: int = 0) -> list[str]:
    """Generate valid CSV lines in which malignant samples have clearly larger feature values."""
    rng = np.random.default_rng(seed)
    codes = ["B"] * n_benign + ["M"] * n_malignant
    values = [
        rng.normal(10 + 3 * (code == "M"), 1, len(FEATURES)).round(3) for code in codes
    ]
    return [
        ",".join([str(100 + i), code, *map(str, row)])
        for i, (code, row) in enumerate(zip(codes, values))
    ]


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
