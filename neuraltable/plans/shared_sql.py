"""DuckDB SQL fragments shared by the reference queries that define expected results.

The reference queries favor readability and are not designed to scale.
"""

from neuraltable.schema import FEATURES, METRICS


def format_per_feature(template: str, separator: str = ", ") -> str:
    """Format the template with each feature's ``{name}`` and ``{pos}``, and join the results."""
    return separator.join(
        template.format(name=name, pos=pos) for pos, name in enumerate(FEATURES)
    )


def number(expr: str) -> str:
    """Build an expression that parses a string as a double, yielding null if it is not numeric."""
    pattern = (
        r" *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *"
    )
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST(trim({expr}) AS DOUBLE), NULL)"


def clip_probability(probability: str) -> str:
    """Build an expression that clips a probability to [1e-15, 1 - 1e-15]."""
    return f"least(greatest({probability}, 1e-15), 1 - 1e-15)"


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that is null if either input is constant."""
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL)"


def unpivot_features(source: str, *passthrough_cols: str) -> str:
    """Build a subquery that unpivots the feature columns into one row per finite value."""
    return f"""(
        SELECT * FROM (
            SELECT {", ".join(passthrough_cols)}, unnest(range({len(FEATURES)}))::INT AS pos,
                unnest({list(FEATURES)}) AS feature, unnest([{FEATURE_COLUMNS}]) AS x
            FROM {source}
        ) WHERE isfinite(x)
    )"""


def z_scores(source: str, *passthrough_cols: str) -> str:
    """Build a subquery that adds per-feature z-scores to the output of ``unpivot_features``."""
    return f"""(
        SELECT *,
            if(min(x) OVER f = max(x) OVER f, 0, (x - avg(x) OVER f) / stddev_pop(x) OVER f) AS z
        FROM {unpivot_features(source, *passthrough_cols)} WINDOW f AS (PARTITION BY feature)
    )"""


FEATURE_COLUMNS = format_per_feature("{name}")
ALL_FINITE = "coalesce(" + format_per_feature("isfinite({name})", " AND ") + ", false)"
HAS_VALID_LABEL = "diagnosis IN ('B', 'M')"
LABEL = "CASE diagnosis WHEN 'B' THEN 0 WHEN 'M' THEN 1 END"
CLASS_NAME = "CASE diagnosis WHEN 'B' THEN 'Benign' WHEN 'M' THEN 'Malignant' END"
SCALER_STD = "if(min(x) = max(x), 1, stddev_pop(x))"

FEATURE_NAMES = f"(SELECT unnest(range({len(FEATURES)}))::INT AS pos, unnest({list(FEATURES)}) AS feature)"

PARSED_LINES = f"""(
    SELECT line_id, file_name, line_text, n_fields,
        if(regexp_full_match(f[1], ' *[+-]?[0-9]+ *'), TRY_CAST(trim(f[1]) AS BIGINT), NULL) AS id,
        nullif(f[2], '') AS diagnosis,
        {format_per_feature(number("f[{pos} + 3]") + " AS {name}")}
    FROM (
        SELECT *, len(string_split(line_text, ','))::INT AS n_fields,
            if(n_fields <= 32, string_split(line_text, ','), NULL) AS f
        FROM (SELECT DISTINCT line_id, file_name, line_text FROM sample_lines)
    )
)"""
IS_BLANK = "regexp_full_match(line_text, ' *')"

TEXT_SPLITS = "(SELECT 'train' AS split, * FROM train_data UNION ALL SELECT 'val', * FROM val_data)"
NUMERIC_SPLITS = f"""(
    SELECT split, row_id, id, diagnosis, {format_per_feature(number("{name}") + " AS {name}")}
    FROM {TEXT_SPLITS}
)"""
VALID_SPLIT_ROWS = (
    f"(FROM {NUMERIC_SPLITS} WHERE id <> '' AND {HAS_VALID_LABEL} AND {ALL_FINITE})"
)

ALL_METRICS_FINITE = (
    "coalesce(" + " AND ".join(f"isfinite({name})" for name in METRICS) + ", false)"
)
VALID_EPOCHS = f"(SELECT DISTINCT * EXCLUDE (logged_at) FROM run_history WHERE {ALL_METRICS_FINITE})"
FINAL_EPOCHS = (
    f"(FROM {VALID_EPOCHS} QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))"
)

VALIDATED_BUNDLES = """(
    SELECT *, [30] || architecture || [2] AS sizes, CASE
        WHEN architecture IS NULL THEN 'no_architecture'
        WHEN layers IS NULL THEN 'no_layers'
        WHEN len(layers) <> len(architecture) + 1 THEN 'wrong_depth'
        WHEN [[len(l.b)] || [len(w) FOR w IN l.w] FOR l IN layers] IS DISTINCT FROM [
            [sizes[i + 1]] || [sizes[i] FOR dst IN range(sizes[i + 1])]
            FOR i IN range(1, len(sizes))
        ] THEN 'wrong_shape'
        WHEN len([
            v FOR v IN flatten([flatten(l.w) || l.b FOR l IN layers])
            IF NOT coalesce(isfinite(v), false)
        ]) > 0 THEN 'bad_value'
    END AS reason
    FROM model_files
)"""
IS_LATEST = (
    "row_number() OVER (PARTITION BY run_id ORDER BY saved_at DESC, save_id DESC) = 1"
)
LATEST_VALID_BUNDLES = (
    f"(FROM {VALIDATED_BUNDLES} WHERE reason IS NULL QUALIFY {IS_LATEST})"
)
BUNDLES_TO_UPSERT = f"""(
    SELECT f.*, if(r.run_id IS NULL, 'inserted', 'replaced') AS outcome
    FROM {LATEST_VALID_BUNDLES} f LEFT JOIN runs r ON r.run_id = f.run_id
    WHERE r.run_id IS NULL OR f.saved_at >= r.saved_at
)"""


def unnest_bundle_weights(bundles: str) -> str:
    """Build a subquery that unnests validated bundles into one row per weight or bias."""
    return f"""(
        SELECT run_id, save_id, layer::INT AS layer, dst::INT AS dst, src::INT AS src,
            if(src < 0, layers[layer].b[dst + 1], layers[layer].w[dst + 1][src + 1]) AS weight
        FROM (
            SELECT *, unnest(range(-1, sizes[layer])) AS src
            FROM (
                SELECT *, unnest(range(sizes[layer + 1])) AS dst
                FROM (SELECT *, unnest(range(1, len(sizes))) AS layer FROM {bundles})
            )
        )
    )"""


def forward_pass(model_filter: str, weights_table: str = "weights") -> str:
    """Build CTEs that apply models matching ``model_filter`` to a CTE ``inputs(run_id, row_id, a)``.

    ``forward`` contains each layer's pre-activations ``z`` and activations ``a``. ``outputs``
    contains the class probabilities ``p_b`` and ``p_m`` and the predicted class ``guess``.
    """
    return f"""
    neurons AS (
        SELECT run_id, layer, dst, list(weight ORDER BY src) AS w
        FROM {weights_table} WHERE {model_filter} GROUP BY ALL
    ),
    layers AS (
        SELECT run_id, layer, list(w ORDER BY dst) AS matrix,
            layer = max(layer) OVER (PARTITION BY run_id) AS is_last
        FROM neurons GROUP BY run_id, layer
    ),
    forward AS (
        SELECT run_id, row_id, 0 AS layer, false AS is_last, NULL::DOUBLE[] AS z, a FROM inputs
        UNION ALL
        SELECT run_id, row_id, layer, is_last, z, if(
            is_last,
            [1 / list_sum([exp(other - own) FOR other IN z]) FOR own IN z],
            [1 / (1 + exp(-own)) FOR own IN z]
        )
        FROM (
            SELECT l.run_id, row_id, l.layer, l.is_last,
                [w[1] + list_dot_product(w[2:], a) FOR w IN matrix] AS z
            FROM forward f JOIN layers l ON l.run_id = f.run_id AND l.layer = f.layer + 1
        )
    ),
    outputs AS (
        SELECT run_id, row_id, a[1] AS p_b, a[2] AS p_m, if(a[2] > a[1], 'M', 'B') AS guess
        FROM forward WHERE is_last
    )"""


def score_with_saved_scaler(model_filter: str) -> str:
    """Build a WITH clause that runs ``forward_pass`` on the samples using each model's saved scaler.

    The ``scored`` CTE joins the predictions back to the samples.
    """
    return f"""
    WITH RECURSIVE inputs AS (
        SELECT run_id, row_id, [(x[i] - means[i]) / stds[i] FOR i IN range(1, len(x) + 1)] AS a
        FROM (SELECT row_id, [{FEATURE_COLUMNS}] AS x FROM samples WHERE {ALL_FINITE})
        JOIN (
            SELECT run_id, list(mean ORDER BY pos) AS means, list(std ORDER BY pos) AS stds
            FROM scalers WHERE {model_filter} GROUP BY run_id
        ) ON len(x) = len(means)
    ), {forward_pass(model_filter)},
    scored AS (FROM outputs JOIN samples USING (row_id))"""


def standardize_within_partition(
    source: str, key_col: str, partition_clause: str = ""
) -> str:
    """Build a subquery with each scorable row's ``row_id`` and per-partition z-scores ``a``."""
    z_score_exprs = format_per_feature(
        "if(min({name}) OVER g = max({name}) OVER g, 0, "
        "({name} - avg({name}) OVER g) / stddev_pop({name}) OVER g)"
    )
    return f"""(
        SELECT {key_col} AS row_id, [{z_score_exprs}] AS a
        FROM {source} WHERE {ALL_FINITE} WINDOW g AS ({partition_clause})
    )"""


def score_with_refit_scaler(
    source: str, key_col: str, partition_clause: str = ""
) -> str:
    """Build a subquery with the default model's ``outputs``, refitting the scaler on the input."""
    return f"""(
        WITH RECURSIVE inputs AS (
            SELECT 'gradient_descent' AS run_id, * FROM {standardize_within_partition(source, key_col, partition_clause)}
        ), {forward_pass(IS_DEFAULT_MODEL)}
        FROM outputs
    )"""


IS_DEFAULT_MODEL = "run_id = 'gradient_descent'"
WITH_DEFAULT_MODEL = score_with_saved_scaler(IS_DEFAULT_MODEL)
WITH_ALL_MODELS = score_with_saved_scaler("true")

PREDICTED_CLASS_NAME = "CASE guess WHEN 'B' THEN 'Benign' WHEN 'M' THEN 'Malignant' END"
MEAN_ACCURACY = (
    "avg(coalesce(diagnosis = guess, false)::INT) FILTER (guess IS NOT NULL)"
)
TRUE_CLASS_PROBABILITY = "if(diagnosis = 'M', p_m, p_b)"
MEAN_CATEGORICAL_LOSS = (
    f"avg(-ln({clip_probability(TRUE_CLASS_PROBABILITY)})) FILTER ({HAS_VALID_LABEL})"
)
MEAN_BINARY_LOSS = f"avg(-ln(if(diagnosis = 'M', {clip_probability('p_m')}, 1 - {clip_probability('p_m')}))) FILTER ({HAS_VALID_LABEL})"
EVALUATION_METRICS = f"""
    count(row_id) AS n_rows, {MEAN_CATEGORICAL_LOSS} AS loss, {MEAN_ACCURACY} AS accuracy,
    count(*) FILTER (diagnosis = 'M' AND guess = 'B') AS missed_malignant,
    count(*) FILTER (diagnosis = 'B' AND guess = 'M') AS false_malignant"""
