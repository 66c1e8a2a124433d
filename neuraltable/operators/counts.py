"""Count rows by class, split and data file."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    try_divide,
)

from neuraltable.functions.columns import global_row_number, global_sum
from neuraltable.functions.labels import class_name
from neuraltable.schema import BENIGN, CLASS_NAMES, FEATURES, MALIGNANT
from neuraltable.sources.tables import create_local_df

SPLITS = ("train", "val")


def class_distribution(
    df: DataFrame, class_names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Count rows per observed class and rank by descending count. Null labels are ignored."""
    return (
        df.where(col("label").isNotNull())
        .groupBy("label")
        .agg(count("*").alias("n_rows"))
        .select(
            class_name("label", class_names).alias("class_name"),
            "n_rows",
            global_row_number(desc("n_rows"), "label").alias("place"),
        )
    )


def dataset_summary(
    df: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count rows per class, and base measurements with a finite value in any of their features."""
    checks_by_base: dict[str, list[str]] = {}
    for i, name in enumerate(features):
        base = name.rsplit("_", 1)[0]
        checks_by_base.setdefault(base, []).append(
            f"abs(features[{i}]) < double('inf')"
        )
    count_expr = " + ".join(
        f"int(count_if({' OR '.join(checks)}) > 0)"
        for checks in checks_by_base.values()
    )
    return df.groupBy(*by).agg(
        *_class_counts(),
        count_if(col("label").isNull()).alias("n_other"),
        expr(count_expr).alias("n_measurements"),
    )


def split_summary(df: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Return the row count, percent of all rows and class counts per split, plus a ``total``."""
    counts = df.groupBy("split").agg(*_class_counts())
    zero_counts = create_local_df(
        df.sparkSession, [(split, 0, 0, 0) for split in splits], counts.schema.toDDL()
    )
    return (
        counts.union(zero_counts)
        .withColumn("all_rows", global_sum("n_rows"))
        .withColumn("split", explode(array("split", lit("total"))))
        .groupBy("split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            try_divide(100 * F.sum("n_rows"), F.max("all_rows")).alias("pct"),
            F.sum("n_benign").alias("n_benign"),
            F.sum("n_malignant").alias("n_malignant"),
        )
    )


def split_class_distribution(
    df: DataFrame,
    splits: Sequence[str] = SPLITS,
    class_names: Sequence[str] = CLASS_NAMES,
) -> DataFrame:
    """Return the row count and overall share of each (split, class) pair, including empty ones."""
    combinations = create_local_df(
        df.sparkSession,
        product(splits, range(len(class_names))),
        "split string, label int",
    )
    counts = df.groupBy("split", "label").agg(count("*").alias("n_rows"))
    return (
        combinations.join(counts, ["split", "label"], "left")
        .fillna(0, ["n_rows"])
        .select(
            "split",
            class_name("label", class_names).alias("class_name"),
            "n_rows",
            try_divide("n_rows", global_sum("n_rows")).alias("share"),
        )
    )


def _class_counts() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        count_if(col("label") == BENIGN).alias("n_benign"),
        count_if(col("label") == MALIGNANT).alias("n_malignant"),
    ]
