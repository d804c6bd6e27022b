"""DuckDB reference queries for the label jobs."""

from creditloom.columns import HOLDING_FEATURES, NOMINAL_FEATURES, NUMERIC_FEATURES
from creditloom.plans.inputs_sql import (
    BASELINE,
    CARD_HOLDERS,
    LABELLED_CUSTOMERS,
    NAN_TO_NULL,
    SCORES,
    format_each,
)

_SALARY_BRACKETS = """(
    VALUES (1, '<=20', -1, 20000), (2, '21-25', 20000, 25000), (3, '26-30', 25000, 30000),
           (4, '31-35', 30000, 35000), (5, '36-40', 35000, 40000), (6, '41-45', 40000, 45000),
           (7, '46-50', 45000, 50000), (8, '>=50', 50000, 'inf'::DOUBLE)
) brackets(bracket_no, salary_bracket, lo, hi)"""

DEFAULT_LABELS = (
    f"SELECT person_id, card_rows, worst_ag, defaulter, label FROM {CARD_HOLDERS}"
)

SALARY_BRACKET_EXPORT = f"""
SELECT person_id, worst_ag, declared_salary, salary_bracket, defaulter
FROM {CARD_HOLDERS} LEFT JOIN {_SALARY_BRACKETS} ON declared_salary > lo AND declared_salary <= hi
"""

_NUMERIC_EXPRS = [
    name if name in HOLDING_FEATURES else f"{NAN_TO_NULL.format(name)} AS {name}"
    for name in NUMERIC_FEATURES
]

TRAINING_SET_EXPORT = f"""
SELECT row_id, defaulter, {format_each("nullif({0}, '') AS {0}", NOMINAL_FEATURES)}, {", ".join(_NUMERIC_EXPRS)}
FROM {LABELLED_CUSTOMERS}
"""

SCORES_WITH_DECLARED_SALARY = f"""
SELECT score_id, model_name, account_num, id_number, default_prob, worst_ag, declared_salary, defaulter
FROM {SCORES} JOIN {CARD_HOLDERS} ON id_number = person_id
"""

DEFAULTS_BY_BRACKET = f"""
SELECT bracket_no, salary_bracket, count(*) FILTER (label = 0) AS non_defaulters,
       count(*) FILTER (label = 1) AS defaulters, avg(label) AS default_rate
FROM {_SALARY_BRACKETS} LEFT JOIN {CARD_HOLDERS} ON declared_salary > lo AND declared_salary <= hi
GROUP BY ALL
"""

CLASS_BALANCE = f"""
WITH members AS (
    SELECT 'customers' AS data_set, defaulter FROM {LABELLED_CUSTOMERS} UNION ALL SELECT 'baseline', defaulter FROM card_baseline
), classes AS (
    SELECT data_set, defaulter, count(members.data_set) AS row_count
    FROM (VALUES ('customers', 'No'), ('customers', 'Yes'),
                 ('baseline', 'No'), ('baseline', 'Yes')) c(data_set, defaulter)
    LEFT JOIN members USING (data_set, defaulter) GROUP BY ALL
)
SELECT data_set, defaulter, row_count, row_count / nullif(sum(row_count) OVER w, 0) AS share,
       sum(row_count) OVER w / nullif(2 * row_count, 0) AS class_weight,
       max(row_count) OVER w - row_count AS rows_to_add
FROM classes WINDOW w AS (PARTITION BY data_set)
"""

CLEAN_BASELINE = f"SELECT * FROM {BASELINE}"

AGING_ROLL_RATES = """
WITH states AS (
    SELECT card_id, date_trunc('month', report_month)::DATE AS month_start,
           CASE WHEN max(ag) <= 0 THEN 'current' WHEN max(ag) = 1 THEN '30' WHEN max(ag) = 2 THEN '60'
                WHEN max(ag) >= 3 THEN '90+' ELSE 'unknown' END AS state
    FROM card_portfolio GROUP BY 1, 2
), moves AS (
    SELECT a.month_start AS from_month, a.state AS from_state, coalesce(b.state, 'absent') AS to_state,
           count(*) AS cards
    FROM states a LEFT JOIN states b ON a.card_id = b.card_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
    WHERE a.month_start < (SELECT max(month_start) FROM states) GROUP BY ALL
)
SELECT *, cards / sum(cards) OVER (PARTITION BY from_month, from_state) AS roll_rate FROM moves
"""
