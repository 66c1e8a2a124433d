"""DuckDB reference SQL for the queries in ``exploration``, excluding approximate queries."""

from neuraltable.plans import shared_sql as sql


def _profile(relation: str) -> str:
    labelled_x = f"if({sql.HAS_VALID_LABEL}, x, NULL)"
    return f"""(
        SELECT feature, count(x) AS n, count({labelled_x}) AS n_labelled,
            {sql.pearson(labelled_x, sql.LABEL)} AS correlation,
            avg(z) FILTER (diagnosis = 'B') AS benign_mean_z,
            avg(z) FILTER (diagnosis = 'M') AS malignant_mean_z
        FROM {sql.FEATURE_NAMES} LEFT JOIN {sql.z_scores(relation, "diagnosis")} USING (feature)
        GROUP BY feature
    )"""


EXPLORE_DATASET = f"SELECT * EXCLUDE (n_labelled) FROM {_profile(sql.PARSED_LINES)}"

LABEL_CORRELATION = f"""
SELECT feature, n_labelled AS n, correlation,
    (row_number() OVER (ORDER BY correlation NULLS LAST, feature))::INT AS place
FROM {_profile("samples")}
"""

_BASE = "regexp_extract(feature, '(.*)_', 1)"

FAMILY_MEANS = f"""
SELECT {_BASE} AS base, string_split(feature, '_')[-1] AS family, benign_mean_z, malignant_mean_z
FROM {_profile("samples")}
"""

CLASS_DISTRIBUTION = f"""
SELECT {sql.CLASS_NAME} AS class_name, count(*) AS n_rows,
    (row_number() OVER (ORDER BY count(*) DESC, diagnosis))::INT AS place
FROM samples WHERE {sql.HAS_VALID_LABEL} GROUP BY diagnosis
"""

_CLASS_COUNTS = """
    count(*) AS n_rows, count(*) FILTER (diagnosis = 'B') AS n_benign,
    count(*) FILTER (diagnosis = 'M') AS n_malignant, n_rows - n_benign - n_malignant AS n_other"""
_MEASUREMENTS = f"SELECT count(DISTINCT {_BASE})::INT FROM {sql.unpivot_features('samples', 'batch_id')} v"

DATASET_SUMMARY = (
    f"SELECT {_CLASS_COUNTS}, ({_MEASUREMENTS}) AS n_measurements FROM samples"
)

BATCH_SUMMARY = f"""
SELECT batch_id, {_CLASS_COUNTS}, ({_MEASUREMENTS} WHERE v.batch_id = s.batch_id) AS n_measurements
FROM samples s GROUP BY batch_id
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (FROM {sql.unpivot_features("samples", "row_id")}),
found AS (
    SELECT a.feature AS feature_1, b.feature AS feature_2, count(*) AS n,
        {sql.pearson("a.x", "b.x")} AS correlation
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.pos < b.pos GROUP BY ALL
)
SELECT a.feature AS feature_1, b.feature AS feature_2, coalesce(n, 0) AS n, correlation
FROM {sql.FEATURE_NAMES} a JOIN {sql.FEATURE_NAMES} b ON a.pos < b.pos
LEFT JOIN found ON found.feature_1 = a.feature AND found.feature_2 = b.feature
"""

DESCRIBE_BY_CLASS = f"""
SELECT diagnosis, feature, count(*) AS n, avg(z) AS mean_z, stddev_samp(z) AS std_z,
    min(z) AS min_z, quantile_cont(z, 0.25) AS q1_z, quantile_cont(z, 0.5) AS median_z,
    quantile_cont(z, 0.75) AS q3_z, max(z) AS max_z
FROM {sql.z_scores("samples", "diagnosis")} WHERE {sql.HAS_VALID_LABEL} GROUP BY ALL
"""

BATCH_DRIFT = f"""
SELECT batch_id, (count(*) OVER batch)::INT AS n_features,
    avg(abs(shift)) OVER batch AS mean_abs_shift,
    feature AS top_feature, shift AS top_shift, n AS top_n
FROM (
    SELECT batch_id, pos, feature, count(*) AS n, avg((x - mean) / std) AS shift
    FROM {sql.unpivot_features("samples", "batch_id")} JOIN scalers USING (pos, feature)
    WHERE {sql.IS_DEFAULT_MODEL} GROUP BY ALL
)
WINDOW batch AS (PARTITION BY batch_id)
QUALIFY row_number() OVER (batch ORDER BY abs(shift) DESC, pos) = 1
"""
