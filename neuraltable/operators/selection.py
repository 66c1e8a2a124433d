"""Exact order statistics for groups that are too large to sort in one task.

The search for each target rank starts with its group's full value range. Each pass builds a
1,024-bin histogram per range and narrows to the bin containing the rank. Once a range is small
enough, each distinct value gets its own bin, which resolves the rank. Only bin counts are shuffled,
and a trillion uniformly distributed values take four passes.

A range of doubles spanning several orders of magnitude uses logarithmic bins, so outliers don't add
a pass. That leaves fewer than 2 ** 46 doubles, and no input takes more than seven passes.
"""

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log2,
    signum,
    when,
)

from neuraltable.sources.tables import create_local_df

CELLS = 1024
CELLS_PER_DOUBLING = 128

# A range with at most this many values is sorted directly.
SORT_LIMIT = 50_000

# Capped because the target ranks are broadcast in every pass.
MAX_RANKS = 100_000


@dataclass(frozen=True)
class ValueRange:
    """A range of ``size`` values in a group, with observed minimum ``low`` and maximum ``high``."""

    group: int
    low: float
    high: float
    size: int


def values_at_ranks(
    values: DataFrame, targets: Mapping[Hashable, tuple[ValueRange, int]]
) -> dict[Hashable, float]:
    """Return the value at each target rank. Ranks are 1-based within their range.

    ``values`` has an integer ``group`` and a numeric ``value``; null values are ignored.
    """
    if len(targets) > MAX_RANKS:
        raise ValueError(f"At most {MAX_RANKS:,} ranks can be selected at once")
    resolved, pending = {}, dict(targets)
    while True:
        for key, (value_range, rank) in list(pending.items()):
            if rank in (1, value_range.size) or value_range.low == value_range.high:
                resolved[key] = value_range.low if rank == 1 else value_range.high
                del pending[key]
        if not pending:
            return resolved
        pending = dict(
            zip(pending, _narrowed(values, list(pending.values())), strict=True)
        )


def _narrowed(
    values: DataFrame, targets: list[tuple[ValueRange, int]]
) -> list[tuple[ValueRange, int]]:
    spark = values.sparkSession
    value_type = dict(values.dtypes)["value"]
    range_ids = {
        value_range: i
        for i, value_range in enumerate(
            dict.fromkeys(value_range for value_range, _ in targets)
        )
    }
    ranges_df = create_local_df(
        spark,
        [
            (
                i,
                value_range.group,
                value_range.low,
                value_range.high,
                _cell_width(value_range),
            )
            for value_range, i in range_ids.items()
        ],
        f"span int, group int, low {value_type}, high {value_type}, width double",
    )
    ranks_df = create_local_df(
        spark,
        [
            (i, range_ids[value_range], rank)
            for i, (value_range, rank) in enumerate(targets)
        ],
        "target int, span int, rank bigint",
    )
    value = col("value")
    # Halve before subtracting, because the difference of two finite doubles can overflow.
    bin_id = floor((value / 2 - col("low") / 2) / col("width"))
    if value_type in ("float", "double"):
        # log2 of the smallest positive double is -1074.
        log_bin_id = signum(value) * floor(
            (log2(F.abs(value)) + 1075) * CELLS_PER_DOUBLING
        )
        is_wide = col("width") * CELLS >= least(F.abs("low"), F.abs("high"))
        bin_id = when(is_wide, coalesce(log_bin_id, lit(0.0))).otherwise(bin_id)
    histogram_df = (
        values.join(broadcast(ranges_df), "group")
        .where(value.between(col("low"), col("high")))
        .groupBy("span", coalesce(bin_id, value).alias("cell"))
        .agg(
            count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("span").orderBy("cell")
    ) - col("size")
    target_bins_df = (
        histogram_df.withColumn("before", preceding_count)
        .join(broadcast(ranks_df), "span")
        .withColumn("rank", col("rank") - col("before"))
        .where(col("rank").between(1, col("size")))
    )
    return [
        (
            ValueRange(targets[row.target][0].group, row.low, row.high, row.size),
            row.rank,
        )
        for row in sorted(target_bins_df.collect(), key=lambda row: row.target)
    ]


def _cell_width(value_range: ValueRange) -> float | None:
    """Return half the bin width, or None if the range has few distinct values."""
    half_width = (value_range.high / 2 - value_range.low / 2) / CELLS
    return (
        half_width
        if value_range.size > SORT_LIMIT and half_width > math.ulp(0)
        else None
    )
