"""DuckDB SQL equivalents of the limit jobs, as of 2024-07-15 and under the standard policy matrix."""

from creditloom.plans.income_sql import PROXY_INCOME, SALARY_BAND
from creditloom.plans.inputs_sql import SCORES, RISK_TIERS

_SALARY_BANDS = "['<=20', '>20>30', '>30>40', '>40>50', '>50>60', '>60>70', '>70>80', '>80>90', '>90>100', '>100']"

_POLICY_MATRIX = f"""(
    SELECT risk_band, unnest({_SALARY_BANDS}[2:]) AS salary_band, unnest(multipliers::DOUBLE[]) AS multiplier
    FROM (VALUES ('Low-Medium', [1.5, 1.5, 2, 2, 2.5, 3, 4, 4, 5]), ('High', [0.5, 0.5, 1, 1, 1, 1, 1, 1, 1]),
                 ('Very High', [0, 0, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5])) m(risk_band, multipliers)
)"""

_MODEL_TOTALS = (
    "(SELECT model_name, count(*) AS total_scored FROM score_log GROUP BY model_name)"
)


def with_limits(scores_relation: str) -> str:
    """Return a subquery that adds the policy inputs, credit limit and decision to a relation of scores."""
    return f"""(
        SELECT banded.*, multiplier, est_salary * multiplier AS credit_limit,
               if(est_salary * multiplier > 0, 'Accepted', 'Rejected') AS decision
        FROM (
            SELECT s.*, est_salary, {SALARY_BAND} AS salary_band,
                   CASE WHEN default_prob > 1 THEN NULL WHEN default_prob > 0.8 THEN 'Very High'
                        WHEN default_prob > 0.6 THEN 'High' WHEN default_prob > 0 THEN 'Low-Medium' END AS risk_band
            FROM {scores_relation} s LEFT JOIN ({PROXY_INCOME}) USING (account_num)
        ) banded LEFT JOIN {_POLICY_MATRIX} USING (risk_band, salary_band)
    )"""


def _format_percent(numerator: str, denominator: str, decimals: int) -> str:
    scale = 10**decimals
    return f"printf('%.{decimals}f%%', round_even({100 * scale} * {numerator} / {denominator}, 0) / {scale})"


_LIMITS = with_limits(SCORES)

DETERMINE_LIMITS = f"SELECT * EXCLUDE (scored_at, id_number) FROM {_LIMITS}"

RISK_SUMMARY = f"""
SELECT m.model_name, tier_no, risk_category, count(score_id) AS scored, total_scored,
       100 * count(score_id) / total_scored AS pct_of_total,
       {_format_percent("count(score_id)", "total_scored", 2)} AS pct_text, avg(default_prob) AS avg_default_prob
FROM {_MODEL_TOTALS} m JOIN {RISK_TIERS} ON true
LEFT JOIN {SCORES} s ON s.model_name = m.model_name AND default_prob > lo AND default_prob <= hi
GROUP BY m.model_name, tier_no, risk_category, total_scored
"""

DECISION_SUMMARY = f"""
SELECT *, 100 * accepted / total AS acceptance_pct, {_format_percent("accepted", "total", 1)} AS acceptance_text,
       printf('%,d', accepted) AS accepted_text, printf('%,d', rejected) AS rejected_text,
       printf('%,d', total) AS total_text
FROM (
    SELECT model_name, count(*) FILTER (decision = 'Accepted') AS accepted,
           count(*) FILTER (decision = 'Rejected') AS rejected, count(*) AS total
    FROM {_LIMITS} GROUP BY model_name
)
"""

EXPOSURE_BY_POLICY_CELL = f"""
SELECT model_name, risk_band, salary_band, cells.multiplier, count(score_id) AS scored,
       avg(est_salary) AS avg_est_salary, coalesce(sum(credit_limit), 0) AS total_limit
FROM {_MODEL_TOTALS} JOIN {_POLICY_MATRIX} cells ON true LEFT JOIN {_LIMITS} USING (model_name, risk_band, salary_band)
GROUP BY ALL
"""

REJECTION_REASONS = f"""
SELECT score_id, model_name, account_num,
       CASE WHEN est_salary IS NULL THEN 'no_income' WHEN est_salary <= 20000 THEN 'low_income'
            WHEN risk_band IS NULL THEN 'no_risk_band'
            WHEN default_prob > 0.8 AND est_salary <= 40000 THEN 'zero_multiplier' END AS reason
FROM {_LIMITS} WHERE decision = 'Rejected'
"""

VALIDATE_LIMIT_POLICIES = f"""
SELECT *, unknown_bands + bad_multipliers + repeated_cells = 0 AS is_valid
FROM (
    SELECT policy_name, count(*) AS row_count, count(*) FILTER (known IS NOT TRUE) AS unknown_bands,
           count(*) FILTER (multiplier IS NULL OR isnan(multiplier) OR multiplier < 0) AS bad_multipliers,
           count(DISTINCT (risk_band, salary_band)) FILTER (known AND copies > 1) AS repeated_cells,
           30 - count(DISTINCT (risk_band, salary_band)) FILTER (known) AS empty_cells
    FROM (
        SELECT *, risk_band IN ('Low-Medium', 'High', 'Very High') AND salary_band IN {_SALARY_BANDS} AS known,
               count(*) OVER (PARTITION BY policy_name, risk_band, salary_band) AS copies
        FROM limit_policies
    )
    GROUP BY policy_name
)
"""

REPRICE_UNDER_POLICIES = f"""
SELECT policy_name, model_name, count(*) FILTER (est_salary * p.multiplier > 0) AS accepted,
       count(*) FILTER ((est_salary * p.multiplier > 0) IS NOT TRUE) AS rejected,
       sum(greatest(est_salary * p.multiplier, 0)) AS total_limit,
       count(*) FILTER (coalesce(p.multiplier, 0) > coalesce(l.multiplier, 0)) AS raised,
       count(*) FILTER (coalesce(p.multiplier, 0) < coalesce(l.multiplier, 0)) AS lowered
FROM {_LIMITS} l JOIN ({VALIDATE_LIMIT_POLICIES}) ON is_valid
LEFT JOIN limit_policies p USING (policy_name, risk_band, salary_band)
GROUP BY ALL
"""
