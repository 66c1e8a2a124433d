"""DuckDB reference SQL for the queries in ``inspection``."""

from neuraltable.plans import shared_sql as sql

_LEVELS = f"""
{sql.WITH_DEFAULT_MODEL},
levels AS (
    SELECT *, if(high = low, 0.5, (activation - low) / (high - low)) AS level,
        level >= 0.55e0 AS is_active
    FROM (
        SELECT row_id, layer, unnest(range(len(a)))::INT AS neuron, unnest(a) AS activation,
            list_min(a) AS low, list_max(a) AS high
        FROM forward
    )
)"""

_LIT_EDGES = f"""
{_LEVELS},
edges AS (
    SELECT layer, dst, src, if(weight >= 0, 'positive', 'negative') AS polarity,
        abs(weight) / (max(abs(weight)) OVER (PARTITION BY layer) + 1e-12) AS share
    FROM weights WHERE {sql.IS_DEFAULT_MODEL} AND src >= 0
),
lit AS (
    SELECT d.row_id, edges.*, share * s.level * d.level AS strength
    FROM levels d JOIN levels s ON s.row_id = d.row_id AND s.layer = d.layer - 1
    JOIN edges ON edges.layer = d.layer AND dst = d.neuron AND src = s.neuron
    WHERE d.is_active AND s.is_active
)"""

LAYER_ACTIVATIONS = f"""
{sql.WITH_DEFAULT_MODEL} SELECT row_id, layer, z, a AS activations FROM forward
"""

ACTIVE_NEURONS = f"""
{_LEVELS}
SELECT row_id, layer, coalesce(list(neuron ORDER BY neuron) FILTER (is_active), []) AS active,
    (count(*) FILTER (is_active))::INT AS n_active
FROM levels GROUP BY row_id, layer
"""

NEURON_ACTIVITY_BY_CLASS = f"""
{_LEVELS}
SELECT diagnosis, layer, neuron, count(*) AS n_rows, count(*) FILTER (is_active) AS n_active,
    avg(activation) AS mean_activation, stddev_pop(activation) AS std_activation
FROM levels JOIN samples USING (row_id) WHERE {sql.HAS_VALID_LABEL} GROUP BY ALL
"""

EDGE_STRENGTH = f"""
{_LIT_EDGES}
SELECT layer, dst, src, polarity, count(strength) AS n_lit, avg(strength) AS mean_strength
FROM edges LEFT JOIN lit USING (layer, dst, src, polarity) GROUP BY ALL
"""

STRONGEST_EDGES = f"""
{_LIT_EDGES}
SELECT row_id, layer, dst, src, strength, polarity FROM lit
QUALIFY row_number() OVER (PARTITION BY row_id, layer ORDER BY strength DESC, dst, src) = 1
"""
