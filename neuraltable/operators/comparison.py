"""Compare training runs by final metrics, learning curves and optimizer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
    when,
)

from neuraltable.operators.history import (
    STRETCH_KEY,
    final_rows,
    nullify_non_finite_metrics,
    epoch_bucket,
)
from neuraltable.operators.run_catalog import with_default_settings
from neuraltable.operators.skew import (
    ROWS_PER_SALT,
    find_hot_keys,
    salted_join,
    with_salt_counts,
)
from neuraltable.schema import METRICS
from neuraltable.settings import GRADIENT_DESCENT, NESTEROV
from neuraltable.sources.scratch import checkpointed

# Each pair of curves explodes to one row per epoch, so hot runs need a much lower salt threshold.
CURVE_PAIRS_PER_SALT = 1000

# Number of accuracy bands for the two-level sort: first within each band, then across bands.
ACCURACY_BANDS = 65_536


def requested_runs(pairs: DataFrame) -> DataFrame:
    """Return one ``run_id`` row for each side of each pair."""
    return pairs.select(explode(array("run_1", "run_2")).alias("run_id"))


def compare_finals(pairs: DataFrame, final_metrics: DataFrame) -> DataFrame:
    """Return each pair's final validation metric differences (run 2 minus run 1) and winners.

    The status is ``missing`` unless ``final_metrics`` has a row for both runs.
    """
    metrics = final_metrics.selectExpr(
        "run_id", "final_val_acc AS acc", "final_val_loss AS loss"
    )
    joined = _join_both_sides(
        pairs, metrics, _find_hot_runs(pairs, ROWS_PER_SALT), "left"
    )
    acc_diff = col("acc_2") - col("acc_1")
    loss_diff = col("loss_2") - col("loss_1")
    return joined.select(
        "pair_id",
        "run_1",
        "run_2",
        when(acc_diff.isNull(), "missing").otherwise("ok").alias("status"),
        acc_diff.alias("val_acc_diff"),
        loss_diff.alias("val_loss_diff"),
        _winner(acc_diff).alias("acc_winner"),
        _winner(-loss_diff).alias("loss_winner"),
    )


def compare_curves(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Return both runs' four metrics at every epoch either logged, where both runs have history.

    Curves are joined as one map per epoch bucket and aligned after the last join, so the result,
    which is far larger than both inputs, is never shuffled. The hotter run of each pair is joined
    last, which also avoids shuffling its curve once per pair.
    """
    entry = struct("epoch", struct(*METRICS).alias("metrics"))
    curves = checkpointed(
        nullify_non_finite_metrics(history)
        .groupBy("run_id", epoch_bucket())
        .agg(map_from_entries(collect_set(entry)).alias("curve"))
    )
    run_buckets = curves.groupBy("run_id").agg(
        collect_list("stretch").alias("stretches")
    )
    hot_runs = _find_hot_runs(pairs, CURVE_PAIRS_PER_SALT)
    first_salts = with_salt_counts(pairs, "run_1", hot_runs).withColumnRenamed(
        "salts", "first_salts"
    )
    reordered = with_salt_counts(first_salts, "run_2", hot_runs).selectExpr(
        "pair_id",
        "first_salts > salts AS turned",
        "if(first_salts > salts, run_2, run_1) AS run_1",
        "if(first_salts > salts, run_1, run_2) AS run_2",
    )
    bucket = explode(array_union("stretches_1", "stretches_2")).alias("stretch")
    pair_buckets = _join_both_sides(reordered, run_buckets, hot_runs, "inner").select(
        *reordered.columns, bucket
    )
    aligned = expr("""map_zip_with(
            coalesce(if(turned, curve_2, curve_1), map()),
            coalesce(if(turned, curve_1, curve_2), map()),
            (epoch, one, two) -> named_struct('run_1', one, 'run_2', two)
        )""")
    metrics = (
        f"at.run_{side}.{name} AS {name}_{side}" for side in (1, 2) for name in METRICS
    )
    return (
        # Force a shuffle to distribute the pairs, which are small but explode into many rows.
        _join_both_sides(pair_buckets, curves.hint("merge"), hot_runs, "left")
        .select("pair_id", explode(aligned).alias("epoch", "at"))
        .selectExpr("pair_id", "epoch", *metrics)
    )


def compare_optimizers(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Per sweep, how Nesterov runs fare against descent runs that share their other settings.

    The matches are counted, never formed: a Nesterov run beats as many descent runs as lie below
    it in accuracy, which is a running sum. Mean differences follow from each side's totals.
    """
    config_keys = ["sweep", "architecture", "learning_rate"]
    accuracy = col("final_val_acc")
    band = floor(least(greatest(accuracy, lit(0)), lit(1)) * ACCURACY_BANDS)
    optimizer_aggs = {
        f"{prefix}_{name}": F.sum(
            when(col("optimizer") == optimizer, value).otherwise(0)
        )
        for prefix, optimizer in (("descent", GRADIENT_DESCENT), ("nesterov", NESTEROV))
        for name, value in {
            "runs": 1,
            "acc": accuracy,
            "loss": col("final_val_loss"),
        }.items()
    }
    n_descent = col("descent_runs")
    n_nesterov = col("nesterov_runs")

    def roll_up(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
        """Aggregate by ``keys``, adding each row's Nesterov wins over lower-ranked descent runs."""
        n_lower = (
            F.sum(n_descent).over(Window.partitionBy(*keys).orderBy(order_col))
            - n_descent
        )
        totals = (F.sum(name).alias(name) for name in (*optimizer_aggs, "wins", "ties"))
        with_wins = df.withColumn("wins", col("wins") + n_nesterov * n_lower)
        return with_wins.groupBy(*keys).agg(*totals)

    def mean_difference(metric: str) -> Column:
        total = n_descent * col(f"nesterov_{metric}") - n_nesterov * col(
            f"descent_{metric}"
        )
        return (F.sum(total) / F.sum(n_descent * n_nesterov)).alias(
            f"mean_{metric}_diff"
        )

    by_accuracy = (
        with_default_settings(runs.dropna(subset=["sweep", "architecture"]))
        .join(final_rows(history), "run_id")
        .groupBy(*config_keys, band.alias("band"), accuracy)
        .agg(*(total.alias(name) for name, total in optimizer_aggs.items()))
        .withColumns({"wins": lit(0), "ties": n_descent * n_nesterov})
    )
    by_band = roll_up(by_accuracy, [*config_keys, "band"], "final_val_acc")
    return (
        roll_up(by_band, config_keys, "band")
        .where(n_descent * n_nesterov > 0)
        .groupBy("sweep")
        .agg(
            F.sum(n_descent * n_nesterov).alias("n_pairs"),
            F.sum("wins").alias("nesterov_wins"),
            F.sum(n_descent * n_nesterov - col("wins") - col("ties")).alias(
                "descent_wins"
            ),
            F.sum("ties").alias("n_ties"),
            mean_difference("acc"),
            mean_difference("loss"),
        )
    )


def _find_hot_runs(pairs: DataFrame, pairs_per_salt: int) -> DataFrame | None:
    return find_hot_keys(requested_runs(pairs), "run_id", rows_per_salt=pairs_per_salt)


def _join_both_sides(
    pairs: DataFrame, run_data: DataFrame, hot_runs: DataFrame | None, how: str
) -> DataFrame:
    """Join ``run_data`` to both runs of each pair, suffixing its columns with ``_1`` and ``_2``."""
    extra_keys = [name for name in STRETCH_KEY[1:] if name in run_data.columns]
    for side in (1, 2):
        renames = {
            name: f"{name}_{side}"
            for name in run_data.columns
            if name not in STRETCH_KEY
        }
        side_data = run_data.withColumnsRenamed({"run_id": f"run_{side}", **renames})
        join_keys = [f"run_{side}", *extra_keys]
        pairs = salted_join(
            pairs, side_data, join_keys, hot_runs, spread_by="pair_id", how=how
        )
    return pairs


def _winner(run_2_margin: Column) -> Column:
    return (
        when(run_2_margin > 0, "model_2")
        .when(run_2_margin < 0, "model_1")
        .when(run_2_margin == 0, "tie")
    )
