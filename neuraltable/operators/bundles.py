"""Validate and flatten saved model bundles, each a row with nested layers and training history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    expr,
    forall,
    hour,
    isnull,
    max_by,
    posexplode,
    size,
    struct,
    to_date,
    when,
)

from neuraltable.functions.columns import add_pushdown_barrier
from neuraltable.functions.numbers import is_finite_vector
from neuraltable.schema import CLASSES, FEATURES, METRICS

# Expected layer sizes for a bundle's declared architecture, from input to output.
_SIZES = f"concat(array({len(FEATURES)}), architecture, array({len(CLASSES)}))"

_SHAPES_MATCH = f"""forall(
    transform(layers, (layer, at) ->
        size(layer.b) = get({_SIZES}, at + 1)
        AND size(layer.w) = size(layer.b)
        AND array_distinct(transform(layer.w, w -> size(w))) = array(get({_SIZES}, at))
    ),
    fits -> fits
)"""


def rejection_reason() -> Column:
    """Return the first validation failure for a bundle, or null if it is valid."""

    def has_non_finite_value(layer: Column) -> Column:
        return ~is_finite_vector(layer["b"]) | ~forall(layer["w"], is_finite_vector)

    return (
        when(isnull("architecture"), "no_architecture")
        .when(isnull("layers"), "no_layers")
        .when(size("layers") != size("architecture") + 1, "wrong_depth")
        .when(expr(f"{_SHAPES_MATCH} IS NOT TRUE"), "wrong_shape")
        .when(exists("layers", has_non_finite_value), "bad_value")
    )


def valid_bundles(bundles: DataFrame) -> DataFrame:
    """Return the bundles whose layers match their architecture and contain only finite values."""
    return bundles.where(rejection_reason().isNull())


def rejected_bundles(bundles: DataFrame) -> DataFrame:
    """Return ``save_id``, ``run_id`` and ``reason`` for each bundle that fails validation."""
    return bundles.select(
        "save_id", "run_id", rejection_reason().alias("reason")
    ).dropna(subset=["reason"])


def latest_save_agg(*columns: Column | str) -> Column:
    """Aggregate to the latest save's ``columns``, breaking ties by highest ``save_id``."""
    return max_by(struct(*columns), struct("saved_at", "save_id"))


def latest_bundles(bundles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``run_id`` and ``columns`` from the latest bundle of each run.

    Partial aggregation keeps one bundle per run in each task, so frequently saved runs don't
    inflate the shuffle.
    """
    latest = bundles.groupBy("run_id").agg(latest_save_agg(*columns).alias("newest"))
    return latest.select("run_id", "newest.*")


def latest_and_rejected_bundles(
    bundles: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each run's latest valid bundle and all rejected bundles, validating only once.

    Rejected bundles have a ``reason``, and all their ``columns`` except ``save_id`` are null.
    """
    is_valid = col("reason").isNull()
    payload = (
        when(is_valid, col(name)).alias(name) for name in columns if name != "save_id"
    )
    return (
        add_pushdown_barrier(bundles.withColumn("reason", rejection_reason()), "reason")
        .groupBy("run_id", "reason", when(~is_valid, col("save_id")))
        .agg(latest_save_agg("save_id", *payload).alias("newest"))
        .select("run_id", "reason", "newest.*")
    )


def join_version_as_of(
    events: DataFrame, time_col: str, versions: DataFrame
) -> DataFrame:
    """Add the ``save_id`` of the latest version saved at or before each event's time, or null.

    Events and saves are unioned, partitioned by hour and ordered by time. An hourly aggregate
    forward-fills the latest version across hours, so no task receives all saves or all events.
    """
    version = struct("saved_at", "save_id").alias("version")
    saves = versions.select(col("saved_at").alias("time"), version)
    event_rows = events.select(col(time_col).alias("time"), struct("*").alias("event"))
    timeline = saves.unionByName(event_rows, allowMissingColumns=True)
    timeline = timeline.withColumn("hour", struct(to_date("time"), hour("time")))
    prior_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    prior_versions = timeline.groupBy("hour").agg(
        F.max(F.max("version")).over(prior_hours).alias("carried")
    )
    latest_in_hour = F.max("version").over(Window.partitionBy("hour").orderBy("time"))
    return (
        timeline.join(prior_versions, "hour")
        .withColumn("save_id", coalesce(latest_in_hour, "carried")["save_id"])
        .where("event IS NOT NULL")
        .select("event.*", "save_id")
    )


def bundle_weights(bundles: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Explode weights and biases into rows of ``id_cols`` and ``(layer, dst, src, weight)``."""
    return (
        bundles.select(*id_cols, posexplode("layers").alias("depth", "content"))
        .selectExpr(
            *id_cols,
            "depth",
            "posexplode(arrays_zip(content.b, content.w)) AS (dst, neuron)",
        )
        .selectExpr(
            "*", "posexplode(array_prepend(neuron.w, neuron.b)) AS (at, weight)"
        )
        .selectExpr(*id_cols, "depth + 1 AS layer", "dst", "at - 1 AS src", "weight")
    )


def bundle_history(bundles: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Explode history into rows of ``id_cols``, ``epoch`` and the four metrics (NaN as null)."""
    metrics = (
        f"nanvl(get(entry, {i}), NULL) AS {name}" for i, name in enumerate(METRICS)
    )
    entries = bundles.select(
        *id_cols, posexplode("training_history").alias("at", "entry")
    )
    return entries.selectExpr(*id_cols, "at + 1 AS epoch", *metrics)
