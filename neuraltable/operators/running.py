"""Global prefix sums that avoid moving all rows into a single window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from neuraltable.sources.scratch import Stage


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    exprs: Mapping[str, Column],
    stage: Stage,
) -> DataFrame:
    """Add the exclusive prefix sum of each named expression. ``order_by`` must have no ties.

    Rows are range-partitioned by the sort key. Each range is summed in its own task and offset by
    the totals of the preceding ranges. There is at most one range per shuffle partition.
    """
    staged_df = stage(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )

    def prefix_sum(expr: Column, window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(expr).over(preceding_rows), lit(0))

    offsets_df = (
        staged_df.groupBy("range")
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .withColumns(
            {name: prefix_sum(col(name), Window.orderBy("range")) for name in exprs}
        )
    )
    range_window = Window.partitionBy("range").orderBy(*order_by)
    sums = {
        name: col(name) + prefix_sum(expr, range_window) for name, expr in exprs.items()
    }
    return (
        staged_df.join(broadcast(offsets_df), "range").withColumns(sums).drop("range")
    )
