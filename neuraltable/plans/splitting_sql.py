"""DuckDB reference SQL for the queries in ``splitting``, excluding randomized queries."""

from neuraltable.plans import shared_sql as sql

_SUMMARY = """
SELECT split, (b + m)::BIGINT AS n_rows, 100 * (b + m) / nullif(max(b + m) OVER (), 0) AS pct,
    b::BIGINT AS n_benign, m::BIGINT AS n_malignant
FROM (FROM counts UNION ALL SELECT 'total', sum(b), sum(m) FROM counts)
"""
_CLASS_COUNTS = (
    "count(*) FILTER (diagnosis = 'B') AS b, count(*) FILTER (diagnosis = 'M') AS m"
)

SPLIT_DATASET = f"""
WITH classes AS (SELECT {_CLASS_COUNTS} FROM {sql.PARSED_LINES}),
counts(split, b, m) AS (
    SELECT 'train', b - b // 5, m - m // 5 FROM classes
    UNION ALL SELECT 'val', b // 5, m // 5 FROM classes
)
{_SUMMARY}
"""

SPLIT_SUMMARY = f"""
WITH counts AS (
    SELECT 'train' AS split, {_CLASS_COUNTS} FROM train_data
    UNION ALL SELECT 'val', {_CLASS_COUNTS} FROM val_data
)
{_SUMMARY}
"""

WRITE_SPLITS = f"""
SELECT split, nullif(id, '') AS id, diagnosis, {sql.format_per_feature("nullif({name}, '') AS {name}")}
FROM {sql.TEXT_SPLITS} WHERE {sql.HAS_VALID_LABEL}
"""

SPLIT_CLASS_DISTRIBUTION = f"""
SELECT *, n_rows / nullif(sum(n_rows) OVER (), 0) AS share
FROM (
    SELECT split, unnest(['Benign', 'Malignant']) AS class_name,
        unnest([n_benign, n_malignant]) AS n_rows
    FROM ({SPLIT_SUMMARY}) WHERE split <> 'total'
)
"""

SPLIT_BALANCE = f"""
WITH cells AS (FROM {sql.unpivot_features(sql.VALID_SPLIT_ROWS, "split")}),
scaler AS (
    SELECT feature, avg(x) AS train_mean, {sql.SCALER_STD} AS train_std
    FROM cells WHERE split = 'train' GROUP BY feature
)
SELECT feature, train_mean, train_std, avg((x - train_mean) / train_std) AS val_mean_z,
    stddev_pop((x - train_mean) / train_std) AS val_std_z
FROM {sql.FEATURE_NAMES}
LEFT JOIN scaler USING (feature)
LEFT JOIN (FROM cells WHERE split = 'val') USING (feature)
GROUP BY feature, train_mean, train_std
"""
