"""Compute feature statistics and use them to standardize features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
)

from neuraltable.functions.numbers import double_literal, finite_or_null, quoted
from neuraltable.model import Scaler
from neuraltable.operators.prepare import replace_columns
from neuraltable.schema import FEATURES
from neuraltable.sources.tables import create_local_df

_MOMENTS = {
    "n": "count(value)",
    "n_skipped": "count(*) - count(value)",
    "mean": "if(min(value) = max(value), min(value), avg(value))",
    "variance": "if(min(value) = max(value), 0, var_pop(value))",
    "std": "if(min(value) = max(value) OR var_pop(value) = 0, 1, sqrt(var_pop(value)))",
    "low": "min(value)",
    "high": "max(value)",
}


def feature_values(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Explode ``features`` into ``(pos, value)`` rows, replacing non-finite values with null."""
    exploded_df = df.select(*group_cols, posexplode("features").alias("pos", "value"))
    return exploded_df.withColumn("value", finite_or_null(col("value")))


def feature_moments(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, population variance and range of finite values per group and feature.

    ``std`` is the scaler's divisor, so it is 1 for a constant feature. Constant features are
    detected by comparing min and max, since a computed mean or variance is rarely exact. Each task
    pre-aggregates to one row per group and feature before the shuffle. Also supports streaming.
    """
    agg_exprs = (expr(f"{sql} AS {name}") for name, sql in _MOMENTS.items())
    return feature_values(df, group_cols).groupBy(*group_cols, "pos").agg(*agg_exprs)


def feature_names(spark: SparkSession, features: Sequence[str] = FEATURES) -> DataFrame:
    """Build the ``(pos, feature)`` lookup table."""
    return create_local_df(spark, enumerate(features), "pos int, feature string")


def scaler_table(moments: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return ``pos``, ``feature``, ``n``, ``n_skipped``, ``mean`` and ``std`` for every feature."""
    joined_df = feature_names(moments.sparkSession, features).join(
        moments, "pos", "left"
    )
    count_cols = ["n", "n_skipped"]
    return joined_df.select("pos", "feature", *count_cols, "mean", "std").fillna(
        0, count_cols
    )


def scaler_from_moments(moments: Sequence[Row], features: Sequence[str]) -> Scaler:
    """Build a scaler from collected moments. Features with no values get NaN statistics."""
    mean, std = np.full((2, len(features)), np.nan)
    for row in moments:
        if row.n:
            mean[row.pos], std[row.pos] = row.mean, row.std
    return Scaler(tuple(features), mean, std)


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Fit a scaler by computing each feature's mean and population std in one pass."""
    moments = feature_moments(df).select("pos", "n", "mean", "std")
    return scaler_from_moments(moments.collect(), features)


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the scaler's named feature columns with z-scores.

    The statistics are inlined as literals, so this is a plain projection. It multiplies by 1 / std
    because thirty checked divisions would make the generated method too long for the JVM to
    compile.
    """
    z_score_exprs = {
        name: f"({quoted(name)} - {double_literal(mean)}) * {double_literal(1 / std)}"
        for name, mean, std in zip(scaler.features, scaler.mean, scaler.std)
    }
    return replace_columns(df, z_score_exprs)


def group_scalers(df: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's row count ``n`` and its ``mean`` and ``std`` arrays."""
    sorted_stats = sort_array(collect_list(struct("pos", "mean", "std")))
    return (
        feature_moments(df, [group_col])
        .groupBy(group_col)
        .agg(
            F.max("n").alias("n"),
            sorted_stats["mean"].alias("mean"),
            sorted_stats["std"].alias("std"),
        )
    )
