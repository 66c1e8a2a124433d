"""Clean samples and convert them to model inputs. The row-level transforms need no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, transform, when

from neuraltable.functions.columns import add_pushdown_barrier, name_at
from neuraltable.functions.labels import class_index, class_name, one_hot
from neuraltable.functions.numbers import (
    all_finite,
    is_complete_vector,
    is_finite,
    is_finite_vector,
    parse_integer,
    parse_numbers,
    quoted,
)
from neuraltable.schema import CLASSES, FEATURES


def has_id() -> Column:
    """Check whether a raw row has a non-null, non-empty id."""
    return col("id").isNotNull() & (col("id") != "")


def is_header() -> Column:
    """Check whether a raw row is a header line that was read as data."""
    return col("diagnosis").eqNullSafe("diagnosis")


def filter_labels(df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Keep the rows whose diagnosis is exactly one of ``classes``."""
    return df.where(col("diagnosis").isin(*classes))


def encode_labels(df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Add ``label``: the index of the diagnosis in ``classes``, or null if unknown."""
    return df.withColumn("label", class_index(col("diagnosis"), classes))


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """Combine the named columns into an array column."""
    return expr(f"array({', '.join(map(quoted, features))})")


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace the numeric feature columns with a single ``features`` array."""
    vector = feature_vector(features).cast("array<double>")
    return df.withColumn("features", vector).drop(*features)


def coerce_numeric(raw_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace string feature columns with a numeric ``features`` array; invalid values become null."""
    parsed_df = raw_df.withColumn("features", parse_numbers(feature_vector(features)))
    return add_pushdown_barrier(parsed_df.drop(*features), "features")


def expand_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace the ``features`` array with one named column per feature."""
    feature_exprs = (
        f"features[{i}] AS {quoted(name)}" for i, name in enumerate(features)
    )
    return df.selectExpr("*", *feature_exprs).drop("features")


def replace_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    quoted_names = {name: quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"{exprs.get(name, column)} AS {column}"
            for name, column in quoted_names.items()
        )
    )


def nullify_non_finite(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace NaN and infinite values in the named columns with null."""
    template = "if(abs({0}) < double('inf'), {0}, NULL)"
    return replace_columns(
        df, {name: template.format(quoted(name)) for name in features}
    )


def select_features(
    df: DataFrame, selected: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Subset the ``features`` array to the ``selected`` features."""
    if tuple(selected) == tuple(features):
        return df
    elements = ", ".join(f"features[{features.index(name)}]" for name in selected)
    return df.withColumn("features", expr(f"array({elements})"))


def with_integer_id(raw_df: DataFrame) -> DataFrame:
    """Parse the string ``id`` as an integer; invalid values become null."""
    return raw_df.withColumn("id", parse_integer(col("id")))


def typed_samples(raw_df: DataFrame) -> DataFrame:
    """Parse the id as an integer and the features as numbers without dropping any rows."""
    return expand_features(coerce_numeric(with_integer_id(raw_df)))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a missing id, diagnosis or feature. Infinite values count as present."""
    return df.where(
        has_id() & (col("diagnosis") != "") & is_complete_vector("features")
    )


def training_rows(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows for training, keeping those with an id, a known label and only finite features."""
    labelled_df = encode_labels(filter_labels(raw_df).where(has_id()))
    return coerce_numeric(labelled_df).where(is_finite_vector("features"))


def all_rows(samples: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Encode ``label`` and assemble ``features`` for every typed sample."""
    return assemble_features(encode_labels(samples), features)


def scorable_rows(samples: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the typed samples whose features are all finite, including unlabelled ones."""
    return all_rows(samples.where(all_finite(features)), features)


def labelled_rows(samples: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the typed samples with a known label and only finite features."""
    return scorable_rows(filter_labels(samples), features)


def model_inputs(samples: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``features`` (with NaN replaced by null), ``label``, ``class_name`` and ``one_hot``."""
    elements = ", ".join(f"nanvl({quoted(name)}, NULL)" for name in features)
    return encode_labels(samples).withColumns(
        {
            "features": expr(f"array({elements})"),
            "class_name": class_name("label"),
            "one_hot": one_hot(col("label")),
        }
    )


def cleaning_losses(raw_df: DataFrame) -> DataFrame:
    """Count rows per split by their first failed training check; valid rows count as ``kept``."""
    finite_mask = transform("features", lambda value: is_finite(value).eqNullSafe(True))
    first_invalid_feature = name_at(
        FEATURES, array_position(finite_mask, False).cast("int") - 1
    )
    outcome = (
        when(is_header(), "header")
        .when(col("label").isNull(), "label")
        .when(~has_id(), "id")
        .when(is_finite_vector("features"), "kept")
        .otherwise(first_invalid_feature)
    )
    counts_df = (
        coerce_numeric(encode_labels(raw_df))
        .groupBy("split", outcome.alias("outcome"))
        .agg(count("*").alias("n_rows"))
    )
    split_total = F.sum("n_rows").over(Window.partitionBy("split"))
    return counts_df.withColumn("share", col("n_rows") / split_total)


def check_preview_size(df: DataFrame, size: int | None) -> None:
    """Raise ``ValueError`` if ``size`` is given and is not between 1 and the row count."""
    if size is not None and size not in range(1, (n_rows := df.count()) + 1):
        raise ValueError(f"The preview size must be between 1 and {n_rows}, got {size}")


def head(
    df: DataFrame, key: str, size: int | None = None, default: int = 5
) -> DataFrame:
    """Return the first rows ordered by ``key``.

    An explicit ``size`` must be between 1 and the row count. If it is omitted, up to ``default``
    rows are returned.
    """
    check_preview_size(df, size)
    return df.orderBy(key).limit(size or default)


def first_by_key(df: DataFrame, key: str, size: int | None, default: int) -> DataFrame:
    """Return the same rows as ``head``, unordered, for a wide stored table with a unique key.

    Only the key column is fully scanned. Rows are then fetched by a filter that allows file skipping.
    """
    (max_key,) = head(df.select(key), key, size, default).agg(F.max(key)).first()
    return df.where(col(key) <= max_key)
