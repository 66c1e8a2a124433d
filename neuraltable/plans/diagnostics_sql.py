"""DuckDB reference SQL for the queries in ``diagnostics``."""

from neuraltable.plans import shared_sql as sql

# One row per run, with each series as a list: e = epochs, a and l = validation accuracy and loss,
# ta and tl = training accuracy and loss.
_SERIES = f"""(
    SELECT *, [a[i + 1] - a[i] FOR i IN range(1, n)] AS steps,
        [ta[i] - a[i] FOR i IN range(1, n + 1)] AS gaps
    FROM (
        SELECT run_id, count(*) AS n, list(epoch ORDER BY epoch) AS e,
            list(val_acc ORDER BY epoch) AS a, list(val_loss ORDER BY epoch) AS l,
            list(train_acc ORDER BY epoch) AS ta, list(train_loss ORDER BY epoch) AS tl
        FROM {sql.VALID_EPOCHS} GROUP BY run_id
    )
)"""

FINAL_METRICS = f"""
SELECT run_id, n AS n_epochs, e[n] AS final_epoch, tl[n] AS final_train_loss,
    ta[n] AS final_train_acc, l[n] AS final_val_loss, a[n] AS final_val_acc
FROM {_SERIES}
"""

PEAK_METRICS = f"""
SELECT run_id,
    list_max(ta) AS best_train_acc, e[list_position(ta, list_max(ta))] AS best_train_acc_epoch,
    list_max(a) AS best_val_acc, e[list_position(a, list_max(a))] AS best_val_acc_epoch,
    list_min(tl) AS min_train_loss, e[list_position(tl, list_min(tl))] AS min_train_loss_epoch,
    list_min(l) AS min_val_loss, e[list_position(l, list_min(l))] AS min_val_loss_epoch
FROM {_SERIES}
"""

CONVERGENCE_METRICS = f"""
SELECT run_id, n AS n_epochs, list_var_pop(l[n - k + 1:]) AS final_loss_variance,
    len([i FOR i IN range(1, n) IF abs(l[i + 1] - l[i]) < 1e-3]) AS loss_plateau_epochs,
    1 - list_stddev_pop(a[n - k + 1:]) AS accuracy_stability,
    (a[k] - a[1]) / k AS early_learning_rate, (a[n] - a[1]) / n AS overall_learning_rate
FROM (SELECT *, least(10, n) AS k FROM {_SERIES})
"""

PLATEAU_EPOCHS = f"""
SELECT run_id, loss_plateau_epochs AS plateau_epochs FROM ({CONVERGENCE_METRICS})
"""

OVERFITTING_METRICS = f"""
SELECT run_id, gaps[n] AS final_acc_gap, l[n] - tl[n] AS final_loss_gap,
    list_max(gaps) AS max_acc_gap,
    list_max([l[i] - tl[i] FOR i IN range(1, n + 1)]) AS max_loss_gap,
    coalesce(e[list_position([gap > 5e-2 FOR gap IN gaps], true)], -1) AS overfitting_onset_epoch,
    if(n >= 10 AND list_position(a, list_max(a)) <= n - 5, list_max(a) - a[n], 0)
        AS val_acc_degradation,
    CASE WHEN gaps[n] > 15e-2 THEN 'severe' WHEN gaps[n] > 10e-2 THEN 'significant'
        WHEN gaps[n] > 5e-2 THEN 'mild' ELSE 'good' END AS overfitting_grade
FROM {_SERIES}
"""

OVERFITTING_GRADE = (
    f"SELECT run_id, final_acc_gap, overfitting_grade FROM ({OVERFITTING_METRICS})"
)

LEARNING_DYNAMICS = f"""
SELECT run_id,
    if(n < 3, NULL, if(p > 0, a[p] - a[1], 0)) AS initial_phase_improvement,
    if(n < 3, NULL, if(q > p, a[q] - a[p], 0)) AS middle_phase_improvement,
    if(n < 3, NULL, if(r > 0, a[n] - a[r], 0)) AS final_phase_improvement,
    list_avg(steps) AS avg_learning_velocity,
    if(n = 2, 0, list_avg([steps[i + 1] - steps[i] FOR i IN range(1, n - 1)]))
        AS learning_acceleration,
    if(n < 2, NULL, l[1] - l[n]) AS total_loss_reduction,
    if(n < 2, NULL, (l[1] - l[n]) / n) AS loss_reduction_per_epoch
FROM (
    SELECT *, least(n // 4, 10) AS p, least(3 * n // 4, n - 5) AS q, greatest(q, n - 10) AS r
    FROM {_SERIES}
)
"""

PERFORMANCE_CONSISTENCY = f"""
SELECT run_id,
    if(n < 2, NULL, if(list_avg(a) > 0, list_stddev_pop(a) / list_avg(a), 'inf')) AS accuracy_cv,
    if(n < 2, NULL, if(list_avg(l) > 0, list_stddev_pop(l) / list_avg(l), 'inf')) AS loss_cv,
    if(n < 2, NULL, 1 - list_stddev_pop(recent) / nullif(list_avg(recent), 0))
        AS recent_accuracy_consistency,
    if(n < 2, NULL, len([s FOR s IN steps IF s > 0]) / (n - 1)) AS improvement_ratio
FROM (SELECT *, a[n - least(n, greatest(n // 5, 5)) + 1:] AS recent FROM {_SERIES})
"""

LEARNING_PROGRESS = f"""
SELECT run_id,
    if(n < 10, NULL, (a[1] + a[2] + a[3] + a[4] + a[5]) / 5) AS early_val_acc,
    if(n < 10, NULL, (a[-5] + a[-4] + a[-3] + a[-2] + a[-1]) / 5) AS recent_val_acc,
    recent_val_acc - early_val_acc AS progress,
    CASE WHEN progress > 10e-2 THEN 'excellent' WHEN progress > 5e-2 THEN 'good'
        WHEN progress > 1e-2 THEN 'moderate' WHEN n >= 10 THEN 'poor' END AS progress_grade
FROM {_SERIES}
"""

_ALL_METRICS = f"""(
    SELECT * EXCLUDE (advice), if(len(advice) > 0, advice, ['well_optimized']) AS recommendations
    FROM (
        SELECT *, [given FOR given IN [
            if(final_acc_gap > 1e-1, 'reduce_complexity', NULL),
            if(final_acc_gap > 1e-1, 'use_early_stopping', NULL),
            if(loss_plateau_epochs > 3e-1 * n_epochs, 'raise_learning_rate', NULL),
            if(n_epochs < 50 AND coalesce(final_phase_improvement, 0) < 1e-3, 'more_epochs', NULL),
            if(n_epochs = 1 OR improvement_ratio < 3e-1, 'tune_optimizer', NULL)
        ] IF given IS NOT NULL] AS advice
        FROM ({FINAL_METRICS})
        JOIN ({PEAK_METRICS}) USING (run_id)
        JOIN ({CONVERGENCE_METRICS}) USING (run_id, n_epochs)
        JOIN ({OVERFITTING_METRICS}) USING (run_id)
        JOIN ({LEARNING_DYNAMICS}) USING (run_id)
        JOIN ({PERFORMANCE_CONSISTENCY}) USING (run_id)
        JOIN ({LEARNING_PROGRESS}) USING (run_id)
    )
)"""

RECOMMENDATIONS = f"""
SELECT run_id, generate_subscripts(recommendations, 1)::INT AS place,
    unnest(recommendations) AS advice
FROM {_ALL_METRICS}
"""

TRAINING_REPORT = f"""
SELECT m.*, sweep, architecture, learning_rate, optimizer, epochs AS requested_epochs
FROM {_ALL_METRICS} m LEFT JOIN runs USING (run_id)
"""

DIAGNOSE_RUNS = f"""
SELECT run_id, architecture, learning_rate, n_epochs, final_val_acc, final_val_loss, best_val_acc,
    best_val_acc_epoch AS best_epoch, loss_plateau_epochs AS plateau_epochs, overfitting_grade,
    progress_grade
FROM ({TRAINING_REPORT})
"""

LEARNING_CURVES = """
SELECT run_id, epoch, unnest(['train', 'train', 'val', 'val']) AS split,
    unnest(['loss', 'accuracy', 'loss', 'accuracy']) AS metric,
    unnest([if(isfinite(v), v, NULL) FOR v IN [train_loss, train_acc, val_loss, val_acc]])
        AS metric_value
FROM (SELECT DISTINCT * FROM run_history)
"""

REPLAY_EARLY_STOPPING = f"""
WITH marked AS (
    SELECT run_id, row_number() OVER w AS pos, coalesce(
        val_acc > max(val_acc) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true
    ) AS improves
    FROM {sql.VALID_EPOCHS} WINDOW w AS (PARTITION BY run_id ORDER BY epoch)
),
stops AS (
    SELECT run_id, patience, min(pos) AS stop
    FROM (
        SELECT *,
            pos - max(if(improves, pos, 0)) OVER (PARTITION BY run_id ORDER BY pos) AS patience
        FROM marked
    )
    GROUP BY ALL
)
SELECT run_id, patience::INT AS patience, e[stop] AS stopped_epoch,
    coalesce(stop - 1, n) AS kept_rows, e[coalesce(stop - patience, n)] AS kept_epoch,
    a[coalesce(stop - patience, n)] AS kept_val_acc
FROM (SELECT *, unnest([1, 3, 5, 10]) AS patience FROM {_SERIES})
LEFT JOIN stops USING (run_id, patience)
"""
