"""Compute diagnostic metrics from training run histories.

Every metric is an aggregate over a run's ordered epochs, where ``pos`` is the 1-based position and
``n`` is the run's length. Any combination of metric groups therefore needs only one ``groupBy``.
Variances are population variances, and a metric is null if the run is too short to compute it.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    lit,
    posexplode_outer,
    size,
    when,
)

from neuraltable.functions.numbers import double_literal
from neuraltable.operators.history import ordered_epochs, filter_finite_rows
from neuraltable.schema import METRICS

# An absolute change in validation loss below this threshold counts as a plateau step.
PLATEAU_STEP = 0.001

# A run is overfitting when training accuracy exceeds validation accuracy by more than this.
OVERFITTING_GAP = 0.05

# Exclusive lower bound for each grade.
OVERFITTING_GRADES = {"severe": 0.15, "significant": 0.10, "mild": OVERFITTING_GAP}
PROGRESS_GRADES = {"excellent": 0.1, "good": 0.05, "moderate": 0.01}

_N = "max(n)"
_ACC_GAP = "(train_acc - val_acc)"
_LOSS_GAP = "(val_loss - train_loss)"

# Boundary positions of the initial, middle and final training phases.
_INITIAL_END = "least(n div 4, 10)"
_MIDDLE_END = "least(3 * n div 4, n - 5)"
_FINAL_START = f"greatest({_MIDDLE_END}, n - 10)"


def _value_at(pos: str | int, value_expr: str = "val_acc") -> str:
    """Return SQL for the value at ``pos``, which is null if the run has no such position."""
    return f"max(if(pos = {pos}, {value_expr}, NULL))"


def _accuracy_gain(start: str | int, end: str | int) -> str:
    """The change of validation accuracy between two positions."""
    return f"({_value_at(end)} - {_value_at(start)})"


def _phase_gain(start: str | int, end: str) -> str:
    """Return SQL for a phase's ``_accuracy_gain``, defaulting to 0 if the run is too short."""
    return f"coalesce(if(bool_and({start} < {end}), {_accuracy_gain(start, end)}, NULL), 0)"


def _five_epoch_mean(start: str | int) -> str:
    """Return SQL for the mean validation accuracy of the five epochs beginning at ``start``.

    Values are summed in epoch order so that a grade never depends on partitioning.
    """
    return (
        f"(({' + '.join(_value_at(f'{start} + {offset}') for offset in range(5))}) / 5)"
    )


def _coefficient_of_variation(column: str) -> str:
    return f"if(avg({column}) > 0, stddev_pop({column}) / avg({column}), double('inf'))"


def _grade(value: str, grades: Mapping[str, float], default_grade: str) -> str:
    cases = (
        f"WHEN {value} > {double_literal(bound)} THEN '{name}'"
        for name, bound in grades.items()
    )
    return f"CASE {' '.join(cases)} ELSE '{default_grade}' END"


def _with_min_epochs(min_epochs: int, **metrics: str) -> dict[str, str]:
    """Wrap each metric expression so it is null for runs shorter than ``min_epochs``."""
    return {
        name: f"if({_N} >= {min_epochs}, {sql}, NULL)" for name, sql in metrics.items()
    }


FINAL = {f"final_{name}": _value_at("n", name) for name in ("epoch", *METRICS)}

# The epoch is part of the sort key, so ties resolve to the earliest epoch.
PEAKS = {
    "best_train_acc": "max(train_acc)",
    "best_train_acc_epoch": "min_by(epoch, struct(-train_acc, epoch))",
    "best_val_acc": "max(val_acc)",
    "best_val_acc_epoch": "min_by(epoch, struct(-val_acc, epoch))",
    "min_train_loss": "min(train_loss)",
    "min_train_loss_epoch": "min_by(epoch, struct(train_loss, epoch))",
    "min_val_loss": "min(val_loss)",
    "min_val_loss_epoch": "min_by(epoch, struct(val_loss, epoch))",
}


def plateau_steps(threshold: float = PLATEAU_STEP) -> str:
    """Return SQL counting the steps where validation loss changed by less than ``threshold``.

    The steps do not have to be consecutive.
    """
    return f"count_if(abs(val_loss - prev_val_loss) < {double_literal(threshold)})"


CONVERGENCE = {
    "n_epochs": _N,
    "final_loss_variance": "var_pop(if(pos > n - 10, val_loss, NULL))",
    "loss_plateau_epochs": plateau_steps(),
    "accuracy_stability": "1 - stddev_pop(if(pos > n - 10, val_acc, NULL))",
    "early_learning_rate": f"{_accuracy_gain(1, 'least(n, 10)')} / least({_N}, 10)",
    "overall_learning_rate": f"{_accuracy_gain(1, 'n')} / {_N}",
}

OVERFITTING = {
    "final_acc_gap": _value_at("n", _ACC_GAP),
    "final_loss_gap": _value_at("n", _LOSS_GAP),
    "max_acc_gap": f"max({_ACC_GAP})",
    "max_loss_gap": f"max({_LOSS_GAP})",
    "overfitting_onset_epoch": (
        f"coalesce(min(if({_ACC_GAP} > {double_literal(OVERFITTING_GAP)}, epoch, NULL)), -1)"
    ),
    # A drop counts only if the peak was reached before the last five epochs.
    "val_acc_degradation": (
        f"if({_N} >= 10 AND max(if(pos <= n - 5, val_acc, NULL)) = max(val_acc), "
        f"max(val_acc) - {_value_at('n')}, 0)"
    ),
    "overfitting_grade": _grade(_value_at("n", _ACC_GAP), OVERFITTING_GRADES, "good"),
}

_LOSS_REDUCTION = f"({_value_at(1, 'val_loss')} - {_value_at('n', 'val_loss')})"

DYNAMICS = {
    **_with_min_epochs(
        3,
        initial_phase_improvement=_phase_gain(1, _INITIAL_END),
        middle_phase_improvement=_phase_gain(_INITIAL_END, _MIDDLE_END),
        final_phase_improvement=_phase_gain(_FINAL_START, "n"),
    ),
    # Sums of first and second differences telescope, so only the run's endpoints are needed.
    **_with_min_epochs(
        2,
        avg_learning_velocity=f"{_accuracy_gain(1, 'n')} / ({_N} - 1)",
        learning_acceleration=f"({_accuracy_gain('n - 1', 'n')} - {_accuracy_gain(1, 2)}) / greatest({_N} - 2, 1)",
        total_loss_reduction=_LOSS_REDUCTION,
        loss_reduction_per_epoch=f"{_LOSS_REDUCTION} / {_N}",
    ),
}

_RECENT_ACC = "if(pos > n - greatest(n div 5, 5), val_acc, NULL)"

CONSISTENCY = _with_min_epochs(
    2,
    accuracy_cv=_coefficient_of_variation("val_acc"),
    loss_cv=_coefficient_of_variation("val_loss"),
    recent_accuracy_consistency=f"1 - try_divide(stddev_pop({_RECENT_ACC}), avg({_RECENT_ACC}))",
    improvement_ratio=f"count_if(val_acc > prev_val_acc) / ({_N} - 1)",
)

_PROGRESS = f"({_five_epoch_mean('n - 4')} - {_five_epoch_mean(1)})"

PROGRESS = _with_min_epochs(
    10,
    early_val_acc=_five_epoch_mean(1),
    recent_val_acc=_five_epoch_mean("n - 4"),
    progress=_PROGRESS,
    progress_grade=_grade(_PROGRESS, PROGRESS_GRADES, "poor"),
)

# Recommendations for the next run, in output order, mapped to the conditions that trigger them.
RECOMMENDATION_RULES = {
    "reduce_complexity": "final_acc_gap > 0.1D",
    "use_early_stopping": "final_acc_gap > 0.1D",
    "raise_learning_rate": "loss_plateau_epochs > 0.3D * n_epochs",
    "more_epochs": "coalesce(final_phase_improvement, 0) < 0.001D AND n_epochs < 50",
    "tune_optimizer": "coalesce(improvement_ratio, 0) < 0.3D",
}
DEFAULT_RECOMMENDATION = "well_optimized"


def run_metrics(history: DataFrame, *metric_groups: Mapping[str, str]) -> DataFrame:
    """Compute the given metric groups for every run that has an epoch with all metrics finite."""
    return _aggregate_per_run(ordered_epochs(history), *metric_groups)


def peak_metrics(history: DataFrame) -> DataFrame:
    """Compute only the ``PEAKS`` metrics, which need no sorting or deduplication."""
    return _aggregate_per_run(filter_finite_rows(history), PEAKS)


def all_metrics(history: DataFrame) -> DataFrame:
    """Compute all metrics and an ordered ``recommendations`` array for each run."""
    metric_groups = (
        FINAL,
        PEAKS,
        CONVERGENCE,
        OVERFITTING,
        DYNAMICS,
        CONSISTENCY,
        PROGRESS,
    )
    rules = (
        when(expr(condition), advice)
        for advice, condition in RECOMMENDATION_RULES.items()
    )
    matched = array_compact(array(*rules))
    return run_metrics(history, *metric_groups).withColumn(
        "recommendations",
        when(size(matched) > 0, matched).otherwise(lit([DEFAULT_RECOMMENDATION])),
    )


def recommendations(metrics_df: DataFrame) -> DataFrame:
    """Explode the recommendations from ``all_metrics`` into rows with a 1-based ``place``."""
    exploded_df = metrics_df.select(
        "run_id", posexplode_outer("recommendations").alias("at", "advice")
    )
    return exploded_df.select("run_id", (col("at") + 1).alias("place"), "advice")


def training_report(history: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Join ``all_metrics`` with each run's settings, which are null if the run was never saved."""
    settings_df = runs_df.select(
        "run_id",
        "sweep",
        "architecture",
        "learning_rate",
        "optimizer",
        col("epochs").alias("requested_epochs"),
    )
    return settings_df.join(all_metrics(history), "run_id", "right")


def _aggregate_per_run(
    epochs_df: DataFrame, *metric_groups: Mapping[str, str]
) -> DataFrame:
    agg_exprs = (
        expr(f"{sql} AS {name}")
        for group in metric_groups
        for name, sql in group.items()
    )
    return epochs_df.groupBy("run_id").agg(*agg_exprs)
