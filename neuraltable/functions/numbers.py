"""Parse numeric strings and check for missing or non-finite values."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    concat_ws,
    expr,
    transform,
    when,
)

# Spark's cast also accepts NaN, 1.5d, 0x1p3 and tabs, which must be rejected in data files.
_NUMBER_PATTERN = r"\A *+[+-]?(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf(?:inity)?)) *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_CAST_SAFE_PATTERN = r"\A[0123456789.eE+ -]*\z"


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal or signed infinity, ignoring surrounding spaces; null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_numbers(texts: Column) -> Column:
    """Apply ``parse_number`` to each array element.

    Most rows contain only characters for which Spark's cast is strict enough. These take a fast
    path with one regex check per row instead of one per value.
    """
    is_cast_safe = concat_ws("", texts).rlike(_CAST_SAFE_PATTERN)
    return when(is_cast_safe, texts.try_cast("array<double>")).otherwise(
        transform(texts, parse_number)
    )


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit ASCII integer, ignoring surrounding spaces; null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def all_finite(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are finite. Never returns null."""
    predicate = " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in columns)
    return expr(f"({predicate}) IS TRUE")


def is_complete_vector(values: Column | str) -> Column:
    """Check whether the array is non-null and contains no null or NaN. Never returns null."""
    # array_contains() returns null if nothing matches and an element is null. Far cheaper than forall().
    return array_contains(values, math.nan).eqNullSafe(False)


def is_finite_vector(values: Column | str) -> Column:
    """Check whether the array is non-empty and all elements are finite. Never returns null."""
    has_finite_bounds = is_finite(array_min(values)) & is_finite(array_max(values))
    return is_complete_vector(values) & has_finite_bounds.eqNullSafe(True)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a value as an exact SQL double, or null for NaN. Spark parses a bare ``0.1`` as decimal."""
    return "double(NULL)" if math.isnan(value) else f"double('{float(value)!r}')"


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array column, formatting each value with ``double_literal``."""
    return expr(f"array({', '.join(map(double_literal, values))})")
