"""DuckDB reference SQL for the queries in ``preparation``."""

from neuraltable.plans import shared_sql as sql

READ_SAMPLES = (
    f"SELECT * EXCLUDE (line_text) FROM {sql.PARSED_LINES} WHERE NOT {sql.IS_BLANK}"
)

READ_SPLITS = f"SELECT * FROM {sql.TEXT_SPLITS}"

HEAD = "SELECT * FROM samples ORDER BY row_id LIMIT 5"

FILTER_LABELS = f"SELECT * FROM samples WHERE {sql.HAS_VALID_LABEL}"

COERCE_NUMERIC = f"SELECT * FROM {sql.NUMERIC_SPLITS}"

DROP_INCOMPLETE = f"""
{COERCE_NUMERIC}
WHERE id <> '' AND diagnosis <> '' AND {sql.format_per_feature("{name} IS NOT NULL", " AND ")}
"""

CLEAN_SPLITS = f"{DROP_INCOMPLETE} AND {sql.HAS_VALID_LABEL}"

CLEANING_LOSSES = f"""
SELECT split, outcome, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM (
    SELECT split, CASE
        WHEN diagnosis = 'diagnosis' THEN 'header'
        WHEN diagnosis IS NULL OR NOT {sql.HAS_VALID_LABEL} THEN 'label'
        WHEN id IS NULL OR id = '' THEN 'id'
        {sql.format_per_feature("WHEN NOT coalesce(isfinite({name}), false) THEN '{name}'", " ")}
        ELSE 'kept'
    END AS outcome
    FROM {sql.NUMERIC_SPLITS}
)
GROUP BY split, outcome
"""

ASSEMBLE_FEATURES = f"SELECT row_id, [{sql.FEATURE_COLUMNS}] AS features FROM samples"

ENCODE_LABELS = f"SELECT row_id, diagnosis, {sql.LABEL} AS label FROM samples"

NAME_LABELS = f"SELECT row_id, diagnosis, {sql.CLASS_NAME} AS class_name FROM samples"

ONE_HOT = """
SELECT vec_id, label,
    if(label BETWEEN 0 AND 9, [(k = label)::INT FOR k IN range(10)], NULL) AS one_hot
FROM embeddings
"""

ENCODE_SAMPLES = f"""
SELECT row_id, [if(isnan(x), NULL, x) FOR x IN [{sql.FEATURE_COLUMNS}]] AS features,
    {sql.LABEL} AS label, {sql.CLASS_NAME} AS class_name,
    CASE diagnosis WHEN 'B' THEN [1, 0] WHEN 'M' THEN [0, 1] END AS one_hot
FROM samples
"""

FIT_SCALER = f"""
SELECT pos, feature, count(x) AS n, avg(x) AS mean, {sql.SCALER_STD} AS std
FROM {sql.FEATURE_NAMES}
LEFT JOIN (FROM {sql.unpivot_features(sql.VALID_SPLIT_ROWS, "split")} WHERE split = 'train')
    USING (pos, feature)
GROUP BY ALL
"""

_SCORES = sql.format_per_feature(
    "if(isfinite({name}), ({name} - s.means[{pos} + 1]) / s.stds[{pos} + 1], NULL) AS {name}"
)


def _standardize_query(passthrough_cols: str, source: str, scaler_query: str) -> str:
    stats_struct = "{means: list(mean ORDER BY pos), stds: list(std ORDER BY pos)}"
    with_scaler = (
        f"SELECT *, (SELECT {stats_struct} FROM ({scaler_query})) AS s FROM {source}"
    )
    return f"SELECT {passthrough_cols}, {_SCORES} FROM ({with_scaler})"


STANDARDIZE = _standardize_query(
    "row_id", "samples", f"FROM scalers WHERE {sql.IS_DEFAULT_MODEL}"
)

STANDARDIZE_SPLITS = _standardize_query(
    "split, row_id, diagnosis", sql.VALID_SPLIT_ROWS, FIT_SCALER
)

STANDARDIZE_SELF = _standardize_query(
    "row_id",
    "samples",
    f"""
    SELECT pos, avg(x) AS mean, {sql.SCALER_STD} AS std
    FROM {sql.FEATURE_NAMES} LEFT JOIN {sql.unpivot_features("samples", "row_id")} USING (pos)
    GROUP BY pos
    """,
)
