"""DuckDB SQL equivalents of the streaming jobs' final output tables, as of 2024-07-15."""

from creditloom.plans.features_sql import TRANSACTION_PERIOD_TOTALS
from creditloom.plans.income_sql import PROXY_INCOME, SALARY_BAND
from creditloom.plans.ingest_sql import INGEST_CUSTOMER_FEED
from creditloom.plans.inputs_sql import CARDS, SCORES
from creditloom.plans.limits_sql import with_limits
from creditloom.plans.scoring_sql import production_scores_sql

INCREMENTAL_SCORING = f"SELECT * FROM {with_limits(production_scores_sql(f'({INGEST_CUSTOMER_FEED})', 'line_id'))}"

CURRENT_LIMITS = f"""
SELECT model_name, account_num, score_id, scored_at, default_prob, est_salary, credit_limit, decision
FROM {with_limits(SCORES)} WHERE account_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name, account_num ORDER BY scored_at DESC, score_id DESC) = 1
"""

CURRENT_INCOMES = f"SELECT *, {SALARY_BAND} AS salary_band FROM ({PROXY_INCOME})"

CURRENT_LABELS = f"""
SELECT person_id, max(ag) AS worst_ag, if(max(ag) > 0, 'Yes', 'No') AS defaulter,
       min(report_month) FILTER (ag > 0) AS first_default_month
FROM {CARDS} GROUP BY person_id
"""

WEEKLY_CHANNEL_TOTALS = f"""
SELECT account_num, channel, period_start AS week_start, txn_count, total_amount
FROM ({TRANSACTION_PERIOD_TOTALS}) WHERE grain = 'week' AND channel IN ('ATM', 'POS', 'UBP', 'CCBLP', 'FT_out')
"""
