"""Seeded splits, folds, samples and shuffles with exact counts.

Each row's random value is a hash of the seed and its key, so it is independent of row order and
partitioning, and stable across task retries. A class is split by using the hash at the target rank
as a threshold, so the rows themselves are neither sorted nor shuffled.
"""

import math
import random
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from neuraltable.operators.selection import ValueRange, values_at_ranks
from neuraltable.sources.scratch import cached

DEFAULT_SEED = 42

# Tolerance when checking that the two split fractions sum to 1.
SIZE_TOLERANCE = 1e-6


def random_draw(namespace: str, seed: int, *key: Column | str) -> Column:
    """Return a deterministic 64-bit hash of the key, independent for each namespace and seed."""
    return xxhash64(lit(f"{namespace}:{seed}"), *key)


def check_split_sizes(train_size: float, val_size: float) -> None:
    """Raise ``ValueError`` unless the split fractions are non-negative and sum to 1."""
    if not (
        min(train_size, val_size) >= 0
        and abs(train_size + val_size - 1) <= SIZE_TOLERANCE
    ):
        raise ValueError(
            f"Split sizes must be shares that sum to 1, got {train_size}, {val_size}"
        )


def stratified_split(
    df: DataFrame,
    key: str,
    train_size: float = 0.8,
    val_size: float = 0.2,
    seed: int = DEFAULT_SEED,
    held_out: str = "val",
) -> DataFrame:
    """Add ``split``, holding out exactly ``floor(n * val_size)`` of each class's n rows.

    ``key`` is a unique integer column. Rows with a null ``label`` are dropped.
    """
    check_split_sizes(train_size, val_size)
    bucketed_df = _assign_stratified_buckets(
        df, key, seed, lambda n: [min(math.floor(n * val_size), n)]
    )
    split = when(col("pile") == 0, held_out).otherwise("train")
    return bucketed_df.withColumn("split", split).drop("pile", "class_rows")


def stratified_holdout(
    df: DataFrame, key: str, test_size: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``shuffle_pos``, a random order within each split."""
    split_df = stratified_split(
        df, key, 1 - test_size, test_size, seed, held_out="test"
    )
    return shuffle(split_df, [key], seed, within=["split"])


def stratified_folds(
    df: DataFrame, key: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column. Within a class, fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, got {n_folds}")
    bucketed_df = _assign_stratified_buckets(
        df, key, seed, lambda n: [n * fold // n_folds for fold in range(1, n_folds)]
    )
    return bucketed_df.withColumn("fold", col("pile") + 1).drop("pile", "class_rows")


def stratified_sample(
    df: DataFrame, key: str, per_class: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``per_class`` rows of each class without replacement, or all rows of a smaller class.

    ``class_rows`` holds the class's original row count, for weighting estimates.
    """
    bucketed_df = _assign_stratified_buckets(
        df, key, seed, lambda n: [min(per_class, n)]
    )
    return bucketed_df.where(col("pile") == 0).drop("pile")


def draw_rows(
    df: DataFrame, key: str, n_samples: int, seed: int = DEFAULT_SEED
) -> list[Row]:
    """Collect ``n_samples`` rows sampled uniformly with replacement, or none if ``df`` is empty."""
    row_hash = random_draw("pick", seed, col(key).cast("bigint"))
    with cached(df.select(lit(0).alias("group"), row_hash.alias("value"))) as hashes_df:
        hash_range = ValueRange(
            0, *hashes_df.agg(F.min("value"), F.max("value"), count("*")).first()
        )
        ranks = random.Random(seed).choices(
            range(1, hash_range.size + 1), k=n_samples if hash_range.size else 0
        )
        hash_by_rank = values_at_ranks(
            hashes_df, {rank: (hash_range, rank) for rank in ranks}
        )
    row_by_hash = dict(
        df.where(row_hash.isin(*hash_by_rank.values()))
        .select(row_hash, struct("*"))
        .collect()
    )
    return [row_by_hash[hash_by_rank[rank]] for rank in ranks]


def shuffle(
    df: DataFrame,
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``shuffle_pos``, a 1-based row number in random order for each ``within`` group.

    The leading bits of the hash assign rows to evenly sized buckets. Buckets are numbered in
    parallel and offset by the sizes of preceding ones. The bucket count doesn't affect the result.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = random_draw("order", seed, *key)
    bucketed_df = df.withColumn(
        "bucket", shiftright(row_hash, 64 - (32 * n_partitions).bit_length())
    )
    bucket_cols = [*within, "bucket"]
    running_count = F.sum("count").over(Window.partitionBy(*within).orderBy("bucket"))
    offsets_df = (
        bucketed_df.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, (running_count - col("count")).alias("offset"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(row_hash, *key)
    )
    return (
        bucketed_df.withColumn("in_bucket", bucket_row_number)
        .join(offsets_df, bucket_cols)
        .select(*df.columns, (col("offset") + col("in_bucket")).alias("shuffle_pos"))
    )


def union_shuffle(
    dfs: Sequence[DataFrame], key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Union the DataFrames, keeping duplicates, and number all rows in random order."""
    return shuffle(reduce(DataFrame.unionByName, dfs), key, seed)


def shuffle_rows(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Randomize row order across and within partitions, for writing shuffled files."""
    row_hash = random_draw("order", seed, key)
    return df.repartition(row_hash).sortWithinPartitions(row_hash)


def _assign_stratified_buckets(
    df: DataFrame, key: str, seed: int, boundary_ranks: Callable[[int], Sequence[int]]
) -> DataFrame:
    """Add the class size (``class_rows``) and a bucket index (``pile``).

    Each class of n rows is ordered randomly and split after each rank in ``boundary_ranks(n)``.
    """
    if dict(df.dtypes)[key] not in ("int", "bigint"):
        raise ValueError(
            f"Rows are drawn by a unique integer key, which {key!r} is not"
        )
    labelled_df = df.where(col("label").isNotNull())
    # This hash is collision-free for a single 64-bit integer, so no two rows tie at a boundary.
    row_hash = random_draw("deal", seed, col(key).cast("bigint"))
    with cached(
        labelled_df.select(col("label").alias("group"), row_hash.alias("value"))
    ) as hashes_df:
        class_stats_df = hashes_df.groupBy("group").agg(
            F.min("value"), F.max("value"), count("*")
        )
        strata = [ValueRange(*row) for row in class_stats_df.collect()]
        thresholds = values_at_ranks(
            hashes_df,
            {
                (stratum.group, rank): (stratum, rank)
                for stratum in strata
                for rank in boundary_ranks(stratum.size)
                if rank
            },
        )
    bucket = lit(0)
    class_size = lit(0).cast("bigint")
    for stratum in strata:
        exceeds_threshold = (
            (row_hash > thresholds[stratum.group, rank]).cast("int") if rank else lit(1)
            for rank in boundary_ranks(stratum.size)
        )
        in_class = col("label") == stratum.group
        bucket = when(in_class, sum(exceeds_threshold)).otherwise(bucket)
        class_size = when(in_class, stratum.size).otherwise(class_size)
    return labelled_df.withColumns({"pile": bucket, "class_rows": class_size})
