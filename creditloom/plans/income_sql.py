"""DuckDB reference queries for the income jobs, as of 2024-07-15."""

from creditloom.plans.labels_sql import SCORES_WITH_DECLARED_SALARY

SALARY_BAND = """CASE
    WHEN est_salary > 100000 THEN '>100' WHEN est_salary > 90000 THEN '>90>100' WHEN est_salary > 80000 THEN '>80>90'
    WHEN est_salary > 70000 THEN '>70>80' WHEN est_salary > 60000 THEN '>60>70' WHEN est_salary > 50000 THEN '>50>60'
    WHEN est_salary > 40000 THEN '>40>50' WHEN est_salary > 30000 THEN '>30>40' WHEN est_salary > 20000 THEN '>20>30'
    WHEN est_salary > -1 THEN '<=20'
END"""

PROXY_INCOME = """
SELECT account_num, avg(avg_bal) FILTER (NOT isnan(avg_bal)) AS est_salary,
       count(*) FILTER (NOT isnan(avg_bal)) AS balance_rows
FROM customer_deposits
WHERE account_num IS NOT NULL AND length(rtrim(id_number, ' ')) = 13
  AND month_deposit BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY account_num
"""

MONTHLY_INCOME_BACKFILL = f"""
SELECT *, {SALARY_BAND} AS salary_band
FROM (
    SELECT account_num, (date_trunc('month', month_deposit) + to_months(later::INT))::DATE AS run_month,
           count(*) AS balance_rows, avg(avg_bal) AS est_salary
    FROM (SELECT *, unnest(range(1, 7)) AS later FROM customer_deposits)
    WHERE account_num IS NOT NULL AND length(rtrim(id_number, ' ')) = 13 AND NOT isnan(avg_bal)
    GROUP BY ALL
)
WHERE run_month <= DATE '2024-07-01'
"""

DEPOSIT_ID_CHECK = """
WITH checked AS (
    SELECT account_num, CASE WHEN coalesce(id, '') = '' THEN 'missing' WHEN length(id) <> 13 THEN 'wrong_length'
                             WHEN regexp_full_match(id, '[0-9]+') THEN 'digits' ELSE 'other_characters' END AS found
    FROM (SELECT account_num, rtrim(id_number, ' ') AS id FROM customer_deposits)
)
SELECT id_status, passes, count(found) AS row_count, count(DISTINCT account_num) AS accounts
FROM (VALUES ('missing', false), ('wrong_length', false), ('digits', true),
             ('other_characters', true)) s(id_status, passes)
LEFT JOIN checked ON found = id_status
GROUP BY ALL
"""

MONTHS_PER_ACCOUNT = """
SELECT account_num, count(month_deposit) AS month_rows,
       count(DISTINCT year(month_deposit) * 12 + month(month_deposit)) AS distinct_months
FROM customer_deposits WHERE account_num IS NOT NULL GROUP BY account_num
"""

DECLARED_VS_PROXY_INCOME = f"""
SELECT score_id, account_num, default_prob, defaulter, declared_salary, est_salary,
       if(declared_salary > 0, est_salary / declared_salary, NULL) AS income_ratio
FROM ({SCORES_WITH_DECLARED_SALARY}) JOIN ({PROXY_INCOME}) USING (account_num)
"""
