"""DuckDB SQL equivalents of the scoring jobs, for the production model as of 2024-07-15."""

from creditloom.columns import NOMINAL_FEATURES, NUMERIC_FEATURES
from creditloom.plans.inputs_sql import LABELLED_CUSTOMERS, NAN_TO_NULL, format_each
from creditloom.plans.limits_sql import with_limits

_PRODUCTION_MODEL_FILTER = "model_name = 'mlp_v2'"

_NUMERIC_VALUE = f"CASE entry.source_column {format_each(f"WHEN '{{0}}' THEN {NAN_TO_NULL}", NUMERIC_FEATURES, ' ')} END"
_NOMINAL_VALUE = f"CASE entry.source_column {format_each("WHEN '{0}' THEN {0}", NOMINAL_FEATURES, ' ')} END"

_INPUT_VALUES = f"""list_transform(inputs, lambda entry:
    (if(entry.level_value IS NULL, coalesce({_NUMERIC_VALUE}, 0), if({_NOMINAL_VALUE} = entry.level_value, 1, 0)) - entry.lo)
    / if(entry.hi = entry.lo, 1, entry.hi - entry.lo))"""


def _probabilities_sql(
    customers_relation: str, passthrough_cols: str, model_filter: str
) -> str:
    """Return a forward-pass subquery selecting ``passthrough_cols`` and ``default_prob`` for each matching model."""
    return f"""(
        WITH RECURSIVE layers AS (
            SELECT model_name, {passthrough_cols}, 0 AS depth, false AS done, {_INPUT_VALUES} AS units
            FROM {customers_relation} JOIN model_artifacts ON {model_filter}
            UNION ALL
            SELECT model_name, {passthrough_cols}, depth + 1, depth + 1 = len(biases),
                   list_transform(biases[depth + 1], lambda bias, j: greatest(
                       bias + list_dot_product(units, by_unit[depth + 1][j]), if(depth + 1 < len(biases), 0, NULL)))
            FROM layers JOIN (
                SELECT *, list_transform(weights, lambda layer: list_transform(
                    layer[1], lambda first, j: list_transform(layer, lambda outgoing: outgoing[j]))) AS by_unit
                FROM model_artifacts
            ) USING (model_name)
            WHERE NOT done
        )
        SELECT model_name, {passthrough_cols}, 1 / (1 + exp(-units[1])) AS default_prob FROM layers WHERE done
    )"""


def production_scores_sql(customers_relation: str, key_cols: str) -> str:
    """Return a subquery of customer IDs and their scores from the production model."""
    return f"""(
        SELECT * EXCLUDE (model_name), (default_prob > 0.5)::INT AS predicted_status,
               CASE WHEN default_prob <= 0.2 THEN 'Very Low Risk' WHEN default_prob <= 0.4 THEN 'Low Risk'
                    WHEN default_prob <= 0.6 THEN 'Medium Risk' WHEN default_prob <= 0.8 THEN 'High Risk'
                    ELSE 'Very High Risk' END AS risk_category
        FROM {_probabilities_sql(customers_relation, f"{key_cols}, account_num, id_number", _PRODUCTION_MODEL_FILTER)}
    )"""


PREPARE_SCORING_DATA = f"""
SELECT row_id, account_num, {_INPUT_VALUES} AS input_values FROM customer_extract JOIN model_artifacts ON {_PRODUCTION_MODEL_FILTER}
"""

SCORING_INPUT_CHECK = f"""
SELECT source_column AS feature, count(row_id) FILTER (number IS NULL AND level IS NULL) AS missing,
       count(row_id) FILTER (NOT list_contains(levels, level)) AS unseen,
       count(row_id) FILTER (levels IS NULL AND coalesce(number, 0) < lo) AS below_range,
       count(row_id) FILTER (levels IS NULL AND coalesce(number, 0) > hi) AS above_range
FROM (
    SELECT entry.*, row_id, {_NUMERIC_VALUE} AS number, {_NOMINAL_VALUE} AS level
    FROM (
        SELECT source_column, list(level_value) FILTER (level_value IS NOT NULL) AS levels, min(lo) AS lo, max(hi) AS hi
        FROM (SELECT unnest(inputs, recursive := true) FROM model_artifacts WHERE {_PRODUCTION_MODEL_FILTER}) GROUP BY ALL
    ) entry LEFT JOIN customer_extract ON true
)
GROUP BY ALL
"""

SCORE_CUSTOMERS = f"SELECT * FROM {production_scores_sql('customer_extract', 'row_id')}"

SCORE_AND_SET_LIMITS = f"SELECT * FROM {with_limits(f'({SCORE_CUSTOMERS})')}"

EVALUATE_SAVED_MODELS = f"""
SELECT model_name, count(*) FILTER (label = 1 AND default_prob > 0.5) AS tp,
       count(*) FILTER (label = 0 AND default_prob > 0.5) AS fp,
       count(*) FILTER (label = 0 AND default_prob <= 0.5) AS tn,
       count(*) FILTER (label = 1 AND default_prob <= 0.5) AS fn,
       (tp + tn) / nullif(count(label), 0) AS accuracy, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM model_artifacts LEFT JOIN {_probabilities_sql(LABELLED_CUSTOMERS, "label", "true")} USING (model_name)
GROUP BY model_name
"""
