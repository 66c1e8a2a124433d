"""DuckDB reference SQL for the queries in ``streams`` after all available input is processed."""

from neuraltable.plans import shared_sql as sql
from neuraltable.plans.diagnostics_sql import REPLAY_EARLY_STOPPING, TRAINING_REPORT
from neuraltable.plans.prediction_sql import SCORE_SAMPLES

STREAM_INGEST_SAMPLES = f"""
SELECT file_name, CASE
    WHEN {sql.IS_BLANK} THEN 'blank'
    WHEN n_fields <> 32 THEN 'malformed'
    WHEN diagnosis = 'diagnosis' THEN 'header'
    WHEN diagnosis IS NULL OR NOT {sql.HAS_VALID_LABEL} THEN 'bad_label'
    WHEN id IS NULL OR NOT {sql.ALL_FINITE} THEN 'incomplete'
    ELSE 'accepted'
END AS outcome, count(*) AS n_lines
FROM {sql.PARSED_LINES} GROUP BY ALL
"""

STREAM_SCORE_SAMPLES = f"""
SELECT row_id, id, predicted_class, malignant_probability FROM ({SCORE_SAMPLES})
"""

STREAM_DAILY_EVALUATION = f"""
{sql.WITH_DEFAULT_MODEL}
SELECT coalesce(measured_at, received_at)::DATE AS measured_on, {sql.EVALUATION_METRICS}
FROM scored WHERE {sql.HAS_VALID_LABEL} GROUP BY measured_on
"""

STREAM_FIT_SCALER = f"""
SELECT feature, count(x) AS n, (SELECT count(*) FROM samples) - count(x) AS n_skipped,
    avg(x) AS mean, {sql.SCALER_STD} AS std
FROM {sql.FEATURE_NAMES} LEFT JOIN {sql.unpivot_features("samples", "row_id")} USING (feature)
GROUP BY feature
"""

STREAM_TRAINING_MONITOR = f"""
SELECT run_id, n_epochs, final_epoch AS last_epoch, final_train_loss AS train_loss,
    final_train_acc AS train_acc, final_val_loss AS val_loss, final_val_acc AS val_acc,
    best_val_acc, best_val_acc_epoch AS best_epoch, overfitting_onset_epoch
FROM ({TRAINING_REPORT})
"""

STREAM_EARLY_STOPPING = f"""
SELECT run_id, stopped_epoch, kept_epoch AS best_epoch, kept_val_acc AS best_val_acc
FROM ({REPLAY_EARLY_STOPPING}) WHERE patience = 5 AND stopped_epoch IS NOT NULL
"""

STREAM_MODEL_CATALOG = f"""
SELECT run_id, save_id, coalesce(optimizer, 'gradient_descent') AS optimizer,
    len(flatten([flatten(l.w) || l.b FOR l IN layers])) AS n_parameters,
    coalesce(len(training_history), 0)::INT AS epochs_completed,
    if(isnan(training_history[-1][4]), NULL, training_history[-1][4]) AS final_val_acc,
    count(*) OVER (PARTITION BY run_id) AS n_versions
FROM {sql.VALIDATED_BUNDLES} WHERE reason IS NULL QUALIFY {sql.IS_LATEST}
"""
