"""DuckDB reference SQL for the queries in ``prediction``, excluding approximate queries."""

from neuraltable.plans import shared_sql as sql

_VERDICT = "if(diagnosis = guess, 'Correct', 'Wrong')"
_REPORT = f"""
    id AS "ID", diagnosis AS "Actual", {sql.PREDICTED_CLASS_NAME} AS "Predicted", p_b AS "Benign_Prob",
    p_m AS "Malignant_Prob", {_VERDICT} AS "Result"
"""
_OUTPUTS = f"""
    {sql.PREDICTED_CLASS_NAME} AS predicted_class, (guess = 'M')::INT AS predicted_label,
    p_b AS benign_probability, p_m AS malignant_probability"""
_BATCH_SCALED = sql.score_with_refit_scaler(
    "samples", "row_id", "PARTITION BY batch_id"
)

PREDICT_DATASET = f"""
SELECT line_id, {_REPORT}
FROM {sql.PARSED_LINES} LEFT JOIN {sql.score_with_refit_scaler(sql.PARSED_LINES, "line_id")} ON row_id = line_id
WHERE NOT {sql.IS_BLANK} AND n_fields <= 32
"""

PREDICT_BATCHES = f"""
SELECT batch_id, count(*) AS n_scored, count(*) FILTER (guess = 'M') AS n_predicted_malignant,
    {sql.MEAN_ACCURACY} AS accuracy, {sql.MEAN_BINARY_LOSS} AS loss
FROM samples JOIN {_BATCH_SCALED} USING (row_id) GROUP BY batch_id
"""

MERGE_AND_PREDICT = f"""
WITH winners AS (FROM {sql.BUNDLES_TO_UPSERT} SEMI JOIN weights USING (run_id))
SELECT run_id, row_id, save_id, if(save_id IS NULL, 'saved', 'own') AS scaling,
    p_m AS malignant_probability, {sql.PREDICTED_CLASS_NAME} AS predicted_class
FROM (
    FROM ({sql.score_with_saved_scaler("run_id NOT IN (SELECT run_id FROM winners)")} FROM outputs)
    UNION ALL
    FROM (
        WITH RECURSIVE inputs AS (
            SELECT run_id, row_id, a FROM {sql.standardize_within_partition("samples", "row_id")}, winners
        ), {sql.forward_pass("true", sql.unnest_bundle_weights("winners"))}
        FROM outputs
    )
) LEFT JOIN winners USING (run_id)
"""

BACKFILL_PREDICTIONS = f"""
WITH RECURSIVE versions AS (
    SELECT * REPLACE (save_id AS run_id)
    FROM (FROM {sql.VALIDATED_BUNDLES} WHERE {sql.IS_DEFAULT_MODEL} AND reason IS NULL)
),
taken AS (
    SELECT row_id, batch_id, (
        SELECT max((saved_at, save_id))[2] FROM versions WHERE saved_at <= arrived_at
    ) AS save_id
    FROM (
        SELECT *, max(received_at) OVER (PARTITION BY batch_id) AS arrived_at
        FROM samples WHERE {sql.ALL_FINITE}
    )
),
inputs AS (
    SELECT save_id AS run_id, row_id, a
    FROM {sql.standardize_within_partition("samples", "row_id", "PARTITION BY batch_id")} JOIN taken USING (row_id)
), {sql.forward_pass("true", sql.unnest_bundle_weights("versions"))}
SELECT row_id, batch_id, save_id, p_m AS malignant_probability, {sql.PREDICTED_CLASS_NAME} AS predicted_class
FROM taken LEFT JOIN outputs USING (row_id)
"""

PREDICT_PROBA = (
    f"{sql.WITH_DEFAULT_MODEL} SELECT row_id, [p_b, p_m] AS probabilities FROM outputs"
)

PREDICT = f"""
{sql.WITH_DEFAULT_MODEL} SELECT row_id, (guess = 'M')::INT AS predicted_label FROM outputs
"""

SCORE_SAMPLES = f"""
{sql.WITH_DEFAULT_MODEL} SELECT row_id, id, {_OUTPUTS} FROM samples LEFT JOIN outputs USING (row_id)
"""

SCORE_SELF_SCALED = f"""
SELECT row_id, id, {_OUTPUTS}
FROM samples LEFT JOIN {sql.score_with_refit_scaler("samples", "row_id")} USING (row_id)
"""

PREDICTION_REPORT = f"""
{sql.WITH_DEFAULT_MODEL} SELECT row_id, {_REPORT} FROM samples LEFT JOIN outputs USING (row_id)
"""

WRITE_PREDICTIONS = f"SELECT * EXCLUDE (row_id) FROM ({PREDICTION_REPORT})"

FIRST_PREDICTIONS = f"""
{sql.WITH_DEFAULT_MODEL}
SELECT row_id, id, diagnosis, {sql.PREDICTED_CLASS_NAME} AS predicted_class, p_b AS benign_probability,
    p_m AS malignant_probability, {_VERDICT} AS verdict
FROM samples LEFT JOIN outputs USING (row_id) ORDER BY row_id LIMIT 10
"""

EVALUATE_MODEL = f"""
{sql.WITH_DEFAULT_MODEL}
SELECT count(*) AS n_scored, count(*) FILTER ({sql.HAS_VALID_LABEL}) AS n_labelled,
    {sql.MEAN_ACCURACY} AS accuracy, {sql.MEAN_CATEGORICAL_LOSS} AS categorical_loss,
    {sql.MEAN_BINARY_LOSS} AS binary_loss
FROM scored
"""

ACCURACY_PER_BATCH = f"""
{sql.WITH_DEFAULT_MODEL}
SELECT batch_id, {sql.MEAN_ACCURACY} AS accuracy FROM scored GROUP BY batch_id
"""

CATEGORICAL_LOSS_PER_BATCH = f"""
{sql.WITH_DEFAULT_MODEL}
SELECT batch_id, {sql.MEAN_CATEGORICAL_LOSS} AS loss
FROM scored WHERE {sql.HAS_VALID_LABEL} GROUP BY batch_id
"""

BINARY_LOSS_PER_BATCH = f"""
{sql.WITH_DEFAULT_MODEL}
SELECT batch_id, {sql.MEAN_BINARY_LOSS} AS loss
FROM scored WHERE {sql.HAS_VALID_LABEL} GROUP BY batch_id
"""

CONFUSION_COUNTS = f"""
{sql.WITH_DEFAULT_MODEL}
SELECT actual, predicted, count(row_id) AS n_rows
FROM (VALUES ('B', 'B'), ('B', 'M'), ('M', 'B'), ('M', 'M')) cells(actual, predicted)
LEFT JOIN scored ON diagnosis = actual AND guess = predicted GROUP BY ALL
"""

PREDICTION_SUMMARY = f"""
{sql.WITH_DEFAULT_MODEL}
SELECT batch_id, count(*) FILTER (guess = 'B') AS n_predicted_benign,
    count(*) FILTER (guess = 'M') AS n_predicted_malignant,
    count(*) FILTER (guess IS NULL) AS n_unscored
FROM samples LEFT JOIN outputs USING (row_id) GROUP BY batch_id
"""

WORST_PREDICTIONS = f"""
{sql.WITH_DEFAULT_MODEL}
SELECT row_id, id, batch_id, diagnosis, {sql.TRUE_CLASS_PROBABILITY} AS true_probability
FROM scored WHERE {sql.HAS_VALID_LABEL} AND diagnosis <> guess
QUALIFY row_number() OVER (PARTITION BY diagnosis ORDER BY true_probability, row_id) <= 50
"""

THRESHOLD_CONFUSION = f"""
{sql.WITH_DEFAULT_MODEL}
SELECT cutoff_pct::INT AS cutoff_pct,
    count(*) FILTER (diagnosis = 'B' AND NOT above) AS true_benign,
    count(*) FILTER (diagnosis = 'B' AND above) AS false_malignant,
    count(*) FILTER (diagnosis = 'M' AND above) AS true_malignant,
    count(*) FILTER (diagnosis = 'M' AND NOT above) AS missed_malignant,
    avg(((diagnosis = 'M') = above)::INT) AS accuracy
FROM (
    SELECT cutoff_pct, diagnosis, p_m > cutoff_pct / 100 AS above
    FROM range(1, 100) cutoffs(cutoff_pct) LEFT JOIN scored ON {sql.HAS_VALID_LABEL}
)
GROUP BY ALL
"""

SCALING_MODE_GAP = f"""
SELECT batch_id, count(*) AS n_scored, count(*) FILTER (saved.guess <> own.guess) AS n_flipped,
    avg(abs(saved.p_m - own.p_m)) AS mean_gap,
    count(*) FILTER (diagnosis = saved.guess) AS correct_saved,
    count(*) FILTER (diagnosis = own.guess) AS correct_batch
FROM ({sql.WITH_DEFAULT_MODEL} FROM scored) saved JOIN {_BATCH_SCALED} own USING (row_id)
GROUP BY batch_id
"""

_MODELS = "(SELECT DISTINCT run_id FROM weights)"

ROC_AUC = f"""
{sql.WITH_ALL_MODELS}
SELECT run_id, count(*) FILTER (diagnosis = 'B') AS n_benign,
    count(*) FILTER (diagnosis = 'M') AS n_malignant,
    (sum(mean_rank) FILTER (diagnosis = 'M') - n_malignant * (n_malignant + 1) / 2)
        / nullif(n_benign * n_malignant, 0) AS auc
FROM {_MODELS} LEFT JOIN (
    SELECT run_id, diagnosis, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM scored WHERE {sql.HAS_VALID_LABEL} WINDOW w AS (PARTITION BY run_id ORDER BY p_m)
) USING (run_id)
GROUP BY run_id
"""

MODEL_LEADERBOARD = f"""
{sql.WITH_ALL_MODELS}
SELECT *, (row_number() OVER (ORDER BY accuracy DESC, loss, run_id))::INT AS place
FROM (
    SELECT run_id, {sql.EVALUATION_METRICS}
    FROM {_MODELS} LEFT JOIN (FROM scored WHERE {sql.HAS_VALID_LABEL}) USING (run_id) GROUP BY run_id
)
"""

MODEL_DISAGREEMENT = f"""
{sql.WITH_ALL_MODELS}
SELECT one.run_id AS run_1, two.run_id AS run_2, count(a.row_id) AS n_rows,
    count(*) FILTER (a.guess <> b.guess) AS n_disagree,
    count(*) FILTER (a.guess <> b.guess AND diagnosis = a.guess) AS only_1_correct,
    count(*) FILTER (a.guess <> b.guess AND diagnosis = b.guess) AS only_2_correct,
    avg(abs(a.p_m - b.p_m)) AS mean_gap, max(abs(a.p_m - b.p_m)) AS max_gap
FROM {_MODELS} one JOIN {_MODELS} two ON one.run_id < two.run_id
LEFT JOIN scored a ON a.run_id = one.run_id
LEFT JOIN outputs b ON b.run_id = two.run_id AND b.row_id = a.row_id
GROUP BY ALL
"""
