"""Profile the features of a sample table, overall and by class.

Non-finite values are excluded per feature, without dropping the row. Z-scores are linear in the
raw values, so their statistics are derived from raw moments without a standardized copy of the data.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    get,
    hypot,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from neuraltable.functions.columns import name_at, global_row_number
from neuraltable.functions.labels import class_code
from neuraltable.functions.numbers import double_array
from neuraltable.model import Scaler
from neuraltable.operators.quantiles import quantile, quantile_summaries
from neuraltable.operators.scaling import feature_moments, feature_names, feature_values
from neuraltable.operators.selection import ValueRange, values_at_ranks
from neuraltable.schema import BENIGN, CLASSES, FEATURES, MALIGNANT
from neuraltable.sources.tables import create_local_df

QUARTILES = (0.25, 0.5, 0.75)


def feature_profile(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each feature's counts, label correlation and mean z-score per class.

    ``n`` counts all finite values and ``n_labelled`` those in labelled rows. With a binary label,
    Pearson's r can be derived from the per-class moments, so a single pass is enough.
    """
    moments_df = _class_moments(df)
    class_stats_df = moments_df.groupBy("pos").agg(
        F.sum("n").alias("n"),
        *(
            F.max(when(col("label") == label, col(stat))).alias(f"{prefix}_{stat}")
            for prefix, label in (("benign", BENIGN), ("malignant", MALIGNANT))
            for stat in ("n", "mean", "variance", "mean_z")
        ),
    )
    n_0, n_1 = col("benign_n"), col("malignant_n")
    p_0 = try_divide(n_0, n_0 + n_1)
    p_1 = try_divide(n_1, n_0 + n_1)
    between_class = (col("malignant_mean") - col("benign_mean")) * sqrt(p_0 * p_1)
    within_class = sqrt(p_0 * col("benign_variance") + p_1 * col("malignant_variance"))
    return (
        feature_names(df.sparkSession, features)
        .join(class_stats_df, "pos", "left")
        .fillna(0, ["n", "benign_n", "malignant_n"])
        .select(
            "pos",
            "feature",
            "n",
            (n_0 + n_1).alias("n_labelled"),
            try_divide(between_class, hypot(between_class, within_class)).alias(
                "correlation"
            ),
            "benign_mean_z",
            "malignant_mean_z",
        )
    )


def label_correlation(profile_df: DataFrame) -> DataFrame:
    """Rank the profiled features by ascending correlation, nulls last."""
    return profile_df.select(
        "feature",
        col("n_labelled").alias("n"),
        "correlation",
        global_row_number(asc_nulls_last("correlation"), "feature").alias("place"),
    )


def most_correlated(profile_df: DataFrame, count: int) -> tuple[str, ...]:
    """Return the top ``count`` features by absolute correlation, in column order."""
    top_df = profile_df.orderBy(F.abs("correlation").desc_nulls_last(), "pos").limit(
        count
    )
    return tuple(name for _, name in sorted(top_df.select("pos", "feature").collect()))


def family_means(profile_df: DataFrame) -> DataFrame:
    """Return per-class mean z-scores, with feature names split into ``base`` and ``family``."""
    return profile_df.select(
        regexp_replace("feature", "_[^_]*$", "").alias("base"),
        substring_index("feature", "_", -1).alias("family"),
        "benign_mean_z",
        "malignant_mean_z",
    )


def describe_by_class(
    df: DataFrame, features: Sequence[str] = FEATURES, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Compute z-score count, mean, sample standard deviation, range and exact quartiles per class.

    Spark's ``percentile`` would hold all values of a class in one task. Instead, select the two
    values adjacent to each quartile and interpolate linearly.
    """
    n_features = len(features)
    group_stats = (
        _class_moments(df).where(col("label").isNotNull() & (col("n") > 0)).collect()
    )
    value_ranges = [
        ValueRange(g.label * n_features + g.pos, g.low, g.high, g.n)
        for g in group_stats
    ]
    values_df = feature_values(df.where(col("label").isNotNull()), ["label"]).select(
        (col("label") * n_features + col("pos")).alias("group"), "value"
    )
    order_stats = values_at_ranks(
        values_df,
        {
            (value_range, index): (value_range, index + 1)
            for value_range in value_ranges
            for q in QUARTILES
            for index in (
                math.floor(q * (value_range.size - 1)),
                math.ceil(q * (value_range.size - 1)),
            )
        },
    )

    def interpolate_quantile(value_range: ValueRange, q: float) -> float:
        index = q * (value_range.size - 1)
        lower = order_stats[value_range, math.floor(index)]
        upper = order_stats[value_range, math.ceil(index)]
        return lower + (upper - lower) * (index % 1)

    summary_rows = []
    for stats, value_range in zip(group_stats, value_ranges):
        five_number_summary = [
            value_range.low,
            *(interpolate_quantile(value_range, q) for q in QUARTILES),
            value_range.high,
        ]
        std_z = (
            math.sqrt(stats.variance * stats.n / max(stats.n - 1, 1)) / stats.table_std
        )
        summary_rows.append(
            (
                classes[stats.label],
                features[stats.pos],
                stats.n,
                stats.mean_z,
                std_z if stats.n > 1 else None,
                *(
                    (value - stats.table_mean) / stats.table_std
                    for value in five_number_summary
                ),
            )
        )
    return create_local_df(
        df.sparkSession,
        summary_rows,
        "diagnosis string, feature string, n bigint, mean_z double, std_z double, min_z double, "
        "q1_z double, median_z double, q3_z double, max_z double",
    )


def approx_class_quartiles(
    df: DataFrame, features: Sequence[str] = FEATURES, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Compute unscaled quartiles (rank error at most 0.05%) and the exact range per class."""
    return quantile_summaries(df, len(features)).select(
        class_code("label", classes).alias("diagnosis"),
        name_at(features, "pos").alias("feature"),
        "n",
        col("low").alias("min_value"),
        *(quantile(q).alias(f"q{i}") for i, q in enumerate(QUARTILES, start=1)),
        quantile(1).alias("max_value"),
    )


def split_balance(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return each feature's training scaler and the scaled validation mean and standard deviation."""

    def get_split_stat(split: str, stat: str) -> Column:
        return F.max(when(col("split") == split, col(stat)))

    train_mean = get_split_stat("train", "mean")
    train_std = get_split_stat("train", "std")
    balance_df = (
        feature_moments(df, ["split"])
        .groupBy("pos")
        .agg(
            train_mean.alias("train_mean"),
            train_std.alias("train_std"),
            ((get_split_stat("val", "mean") - train_mean) / train_std).alias(
                "val_mean_z"
            ),
            (sqrt(get_split_stat("val", "variance")) / train_std).alias("val_std_z"),
        )
    )
    return (
        feature_names(df.sparkSession, features)
        .join(balance_df, "pos", "left")
        .drop("pos")
    )


def group_drift(df: DataFrame, group_col: str, scaler: Scaler) -> DataFrame:
    """Measure each group's drift from the scaler's means and report the most shifted feature."""
    mean, std = (
        get(double_array(values), "pos") for values in (scaler.mean, scaler.std)
    )
    shifts_df = (
        feature_moments(df, [group_col])
        .where(col("n") > 0)
        .select(group_col, "pos", "n", ((col("mean") - mean) / std).alias("shift"))
    )
    top_feature = F.min(struct(-F.abs("shift"), "pos", "shift", "n"))
    return shifts_df.groupBy(group_col).agg(
        F.count("*").cast("int").alias("n_features"),
        avg(F.abs("shift")).alias("mean_abs_shift"),
        name_at(scaler.features, top_feature["pos"]).alias("top_feature"),
        top_feature["shift"].alias("top_shift"),
        top_feature["n"].alias("top_n"),
    )


def _class_moments(df: DataFrame) -> DataFrame:
    """Compute moments per feature and label (including null), plus table-wide scaling statistics."""
    feature_window = Window.partitionBy("pos")

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            F.sum(col("n") * value).over(feature_window),
            F.sum("n").over(feature_window),
        )

    low = F.min("low").over(feature_window)
    high = F.max("high").over(feature_window)
    mean_diff = col("mean") - col("table_mean")
    variance = weighted_mean(col("variance") + mean_diff * mean_diff)
    return (
        feature_moments(df, ["label"])
        .withColumn(
            "table_mean", when(low == high, low).otherwise(weighted_mean(col("mean")))
        )
        .withColumn("table_std", when(variance > 0, sqrt(variance)).otherwise(1.0))
        .withColumn("mean_z", mean_diff / col("table_std"))
    )
