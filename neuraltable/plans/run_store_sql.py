"""DuckDB reference SQL for the queries in ``run_store``, excluding approximate queries."""

from neuraltable.plans import shared_sql as sql
from neuraltable.schema import METRICS

_RUNS = """(
    SELECT * REPLACE (
        coalesce(optimizer, 'gradient_descent') AS optimizer,
        coalesce(learning_rate, 1e-2) AS learning_rate
    ), if(architecture = [], '', array_to_string(architecture, ' ')) AS hidden
    FROM runs
)"""

REJECTED_MODELS = f"""
SELECT save_id, run_id, reason FROM {sql.VALIDATED_BUNDLES} WHERE reason IS NOT NULL
"""

LOAD_MODELS = f"FROM {sql.unnest_bundle_weights(sql.LATEST_VALID_BUNDLES)}"

_METRIC_COLUMNS = ", ".join(
    f"if(isnan(entry[{i}]), NULL, entry[{i}]) AS {name}"
    for i, name in enumerate(METRICS, 1)
)

LOAD_HISTORIES = f"""
SELECT run_id, save_id, epoch, {_METRIC_COLUMNS}
FROM (
    SELECT run_id, save_id, generate_subscripts(training_history, 1)::INT AS epoch,
        unnest(training_history) AS entry
    FROM (FROM model_files QUALIFY {sql.IS_LATEST})
)
"""

SAVE_MODELS = f"""
WITH winners AS {sql.BUNDLES_TO_UPSERT}
SELECT run_id, outcome, save_id, optimizer, learning_rate,
    coalesce(len(training_history), 0) AS history_rows,
    len(flatten([flatten(l.w) || l.b FOR l IN layers])) AS weight_rows
FROM winners
UNION ALL
SELECT run_id, 'kept', NULL, optimizer, learning_rate,
    (SELECT count(DISTINCT epoch) FROM run_history h WHERE h.run_id = r.run_id),
    (SELECT count(*) FROM weights w WHERE w.run_id = r.run_id)
FROM runs r ANTI JOIN winners USING (run_id)
"""

COMPARE_MODELS = f"""
WITH finals AS (FROM {sql.FINAL_EPOCHS} SEMI JOIN runs USING (run_id))
SELECT pair_id, run_1, run_2, if(a.epoch IS NULL OR b.epoch IS NULL, 'missing', 'ok') AS status,
    b.val_acc - a.val_acc AS val_acc_diff, b.val_loss - a.val_loss AS val_loss_diff,
    CASE WHEN a.val_acc > b.val_acc THEN 'model_1' WHEN a.val_acc < b.val_acc THEN 'model_2'
        WHEN a.val_acc = b.val_acc THEN 'tie' END AS acc_winner,
    CASE WHEN a.val_loss < b.val_loss THEN 'model_1' WHEN a.val_loss > b.val_loss THEN 'model_2'
        WHEN a.val_loss = b.val_loss THEN 'tie' END AS loss_winner
FROM run_pairs LEFT JOIN finals a ON a.run_id = run_1 LEFT JOIN finals b ON b.run_id = run_2
"""

_PAIRED_METRIC_COLUMNS = ", ".join(
    f"if(isfinite(h{side}.{name}), h{side}.{name}, NULL) AS {name}_{side}"
    for side in (1, 2)
    for name in METRICS
)

COMPARE_CURVES = f"""
WITH logged AS (SELECT DISTINCT * FROM run_history),
known AS (
    FROM run_pairs
    WHERE run_1 IN (SELECT run_id FROM logged) AND run_2 IN (SELECT run_id FROM logged)
)
SELECT pair_id, epoch, {_PAIRED_METRIC_COLUMNS}
FROM (FROM known JOIN logged ON run_id = run_1) h1
FULL JOIN (FROM known JOIN logged ON run_id = run_2) h2 USING (pair_id, epoch)
"""

COMPARE_OPTIMIZERS = f"""
WITH measured AS (FROM {_RUNS} JOIN {sql.FINAL_EPOCHS} USING (run_id))
SELECT sweep, count(*) AS n_pairs, count(*) FILTER (n.val_acc > d.val_acc) AS nesterov_wins,
    count(*) FILTER (n.val_acc < d.val_acc) AS descent_wins,
    count(*) FILTER (n.val_acc = d.val_acc) AS n_ties,
    avg(n.val_acc - d.val_acc) AS mean_acc_diff, avg(n.val_loss - d.val_loss) AS mean_loss_diff
FROM measured d JOIN measured n USING (sweep, architecture, learning_rate)
WHERE d.optimizer = 'gradient_descent' AND n.optimizer = 'nesterov' GROUP BY sweep
"""

MODEL_SUMMARY = f"""
SELECT run_id, optimizer, learning_rate, hidden AS architecture,
    (SELECT count(DISTINCT epoch) FROM run_history h WHERE h.run_id = r.run_id) AS epochs_completed,
    epoch AS final_epoch, {", ".join(f"{name} AS final_{name}" for name in METRICS)}
FROM {_RUNS} r LEFT JOIN {sql.FINAL_EPOCHS} USING (run_id)
"""

BEST_RUNS_PER_SWEEP = f"""
SELECT sweep,
    (row_number() OVER (PARTITION BY sweep ORDER BY val_acc DESC, val_loss, run_id))::INT AS place,
    run_id, epoch AS final_epoch, val_acc AS final_val_acc, val_loss AS final_val_loss
FROM runs JOIN {sql.FINAL_EPOCHS} USING (run_id) WHERE sweep IS NOT NULL QUALIFY place <= 3
"""

CONFIG_SUMMARY = f"""
SELECT optimizer, learning_rate, coalesce(hidden, 'Unknown') AS architecture, count(*) AS n_runs,
    count(epoch) AS n_measured, avg(val_acc) AS mean_val_acc, max(val_acc) AS best_val_acc,
    avg(val_loss) AS mean_val_loss, count(*) FILTER (train_acc - val_acc > 5e-2) AS n_overfit
FROM {_RUNS} LEFT JOIN {sql.FINAL_EPOCHS} USING (run_id) GROUP BY optimizer, learning_rate, hidden
"""

AUDIT_RUNS = f"""
SELECT coalesce(r.run_id, h.run_id) AS run_id, count(DISTINCT epoch) AS n_epochs,
    count(epoch) - n_epochs AS n_repeats, coalesce(max(epoch), 0) - n_epochs AS n_missing,
    count(DISTINCT epoch) FILTER (NOT {sql.ALL_METRICS_FINITE}) AS n_bad,
    CASE WHEN count(r.run_id) = 0 THEN 'unsaved' WHEN n_epochs = 0 THEN 'no_history'
        WHEN n_missing > 0 OR n_bad > 0 THEN 'damaged'
        WHEN n_epochs < max(epochs) THEN 'ended_early' ELSE 'complete' END AS status
FROM runs r FULL JOIN run_history h ON h.run_id = r.run_id GROUP BY 1
"""
