"""Salted and broadcast joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from neuraltable.sources.scratch import checkpointed, row_count

# A key with more rows than this is salted across multiple tasks.
ROWS_PER_SALT = 100_000

# If the total number of salt buckets would exceed this, the buckets grow instead. This bounds the
# hot key table, and no task gets more than a millionth of the rows from one key.
MAX_PARTS = 1_000_000

MAX_BROADCAST_BYTES = 32 * 2**20


def find_hot_keys(
    df: DataFrame,
    key: str,
    count: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame | None:
    """Return ``key_hash`` and the number of ``salts`` for keys with over ``rows_per_salt`` rows.

    Returns None if there are no hot keys. ``count`` names a column of precomputed row counts.
    """
    hot_keys_df = (
        df.groupBy(xxhash64(key).alias("key_hash"))
        .agg(F.sum(count or lit(1)).alias("n"))
        .where(col("n") > rows_per_salt)
    )
    n_hot_rows = hot_keys_df.agg(F.sum("n")).first()[0]
    if not n_hot_rows:
        return None
    n_salts = ceil(col("n") / max(rows_per_salt, n_hot_rows / MAX_PARTS)).cast("int")
    return checkpointed(
        hot_keys_df.select("key_hash", n_salts.alias("salts")).where("salts > 1")
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    hot: DataFrame | None,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``on[0]`` across multiple tasks.

    The result is the same as for an unsalted join.
    """
    if hot is None:
        return fact_df.join(dim_df, list(on), how)
    salted_fact_df, replicated_dim_df = salt_tables(
        fact_df, dim_df, on[0], hot, spread_by
    )
    return salted_fact_df.join(replicated_dim_df, [*on, "salt"], how).drop("salt")


def salt_tables(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    hot: DataFrame | None,
    spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both tables that splits each hot key into buckets.

    Fact rows are salted by the hash of ``spread_by``, which is stable across task retries.
    Dimension rows are replicated for every salt of their key.
    """
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    return tuple(
        with_salt_counts(df, key, hot).withColumn("salt", salt).drop("salts")
        for df, salt in (
            (fact_df, pmod(F.hash(spread_by), "salts")),
            (dim_df, all_salts),
        )
    )


def with_salt_counts(df: DataFrame, key: str, hot: DataFrame | None) -> DataFrame:
    """Add ``salts``, the salt count for each row's key, which is 1 unless the key is hot."""
    if hot is None:
        return df.withColumn("salts", lit(1))
    joined_df = df.join(broadcast(hot), xxhash64(key) == col("key_hash"), "left")
    return joined_df.fillna(1, ["salts"]).drop("key_hash")


def broadcast_if_small(df: DataFrame, bytes_per_row: int) -> DataFrame:
    """Add a broadcast hint to a materialized table if its row count shows it is small enough."""
    return broadcast(df) if _is_small(df, bytes_per_row) else df


def join_group_table(
    df: DataFrame,
    groups_df: DataFrame,
    key: str,
    spread_by: str,
    bytes_per_group: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized table that has one row per key.

    ``groups_df`` grows with the data, so it is broadcast only if it passes a size check. Otherwise
    the join is salted. If ``groups_df`` has each key's row count in ``n``, hot keys are detected
    without counting ``df``.
    """
    if _is_small(groups_df, bytes_per_group):
        return df.join(broadcast(groups_df.drop("n")), key, how)
    hot_keys_df = (
        find_hot_keys(groups_df, key, "n")
        if "n" in groups_df.columns
        else find_hot_keys(df, key)
    )
    return salted_join(df, groups_df.drop("n"), [key], hot_keys_df, spread_by, how)


def _is_small(df: DataFrame, bytes_per_row: int) -> bool:
    return row_count(df) * bytes_per_row <= MAX_BROADCAST_BYTES
