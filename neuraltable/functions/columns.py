"""Small general-purpose column expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    explode,
    expr,
    from_json,
    get,
    lit,
    row_number,
    when,
)


def add_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on an expensive column without changing the rows.

    Catalyst inlines a projected expression into every filter it pushes down, but does not push down
    filters on a generator's output.
    """
    return df.withColumn(column, explode(array(column)))


def global_row_number(*order_by: Column | str) -> Column:
    """Return 1-based row numbers for a small report with one row per class, feature or model.

    This moves all rows to a single partition. To number a large table, see ``sampling.shuffle``.
    """
    return row_number().over(Window.orderBy(*order_by))


def global_sum(column: Column | str) -> Column:
    """Sum a column over an unpartitioned window. Intended for small reports."""
    return F.sum(column).over(Window.partitionBy())


def rows_digest(*columns: str, where: Column | None = None) -> Column:
    """Aggregate distinct rows into an order-independent checksum."""
    row_hash = expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    )
    return bit_xor(row_hash if where is None else when(where, row_hash))


def typed_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a single typed literal from a nested Python collection of any size."""
    return from_json(lit(json.dumps(value)), data_type)


def name_at(names: Sequence[str], index: Column | str) -> Column:
    """Return the name at a 0-based index, or null if the index is out of range."""
    return get(typed_literal(list(names), "array<string>"), index)
