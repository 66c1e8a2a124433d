"""DuckDB reference SQL for the loss gradient. Full training runs are tested against NumPy instead."""

from neuraltable.plans import shared_sql as sql

LOSS_GRADIENT = f"""
{sql.WITH_DEFAULT_MODEL},
errors AS (
    SELECT row_id, layer, [a[1] - (diagnosis = 'B')::INT, a[2] - (diagnosis = 'M')::INT] AS e
    FROM forward JOIN samples USING (row_id) WHERE is_last AND {sql.HAS_VALID_LABEL}
    UNION ALL
    SELECT f.row_id, f.layer, [
        a[i] * (1 - a[i]) * list_dot_product([w[i + 1] FOR w IN matrix], e)
        FOR i IN range(1, len(a) + 1)
    ]
    FROM errors JOIN layers USING (layer)
    JOIN forward f ON f.row_id = errors.row_id AND f.layer = errors.layer - 1
    WHERE f.layer > 0
)
SELECT w.layer, dst, src, avg(e[dst + 1] * if(src < 0, 1, a[src + 1])) AS gradient
FROM (FROM weights WHERE {sql.IS_DEFAULT_MODEL}) w
LEFT JOIN errors ON errors.layer = w.layer
LEFT JOIN forward f ON f.row_id = errors.row_id AND f.layer = w.layer - 1
GROUP BY ALL
"""
