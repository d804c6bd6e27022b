"""DuckDB reference queries for the feature jobs, as of 2024-07-15."""

from creditloom.columns import CHANNEL_FEATURES, HOLDING_FEATURES
from creditloom.plans.inputs_sql import CARDS, CARD_HOLDERS

DEDUPLICATED_TRANSACTIONS = "(SELECT DISTINCT ON (txn_id) * FROM account_transactions)"

_CHANNEL_AVERAGES = ", ".join(
    f"sum(if(channel = '{channel}', {measure}, 0))::DOUBLE / {periods} AS {grain}_{channel.lower()}{suffix}"
    for channel in ("ATM", "POS", "UBP", "CCBLP", "FT_out")
    for suffix, measure in (("", "1"), ("_amt", "coalesce(amount, 0)"))
    for grain, periods in (("daily", 182), ("weekly", 26), ("monthly", 6))
)

TRANSACTION_FEATURES = f"""
SELECT account_num, {_CHANNEL_AVERAGES}
FROM {DEDUPLICATED_TRANSACTIONS}
WHERE account_num IS NOT NULL AND channel IN ('ATM', 'POS', 'UBP', 'CCBLP', 'FT_out')
  AND txn_ts >= TIMESTAMP '2024-01-01' AND txn_ts < TIMESTAMP '2024-07-01'
GROUP BY account_num
"""

TRANSACTION_PERIOD_TOTALS = f"""
SELECT account_num, channel, grain, date_trunc(grain, txn_ts)::DATE AS period_start, count(*) AS txn_count,
       sum(coalesce(amount, 0))::DECIMAL(24, 2) AS total_amount
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {DEDUPLICATED_TRANSACTIONS})
WHERE account_num IS NOT NULL AND channel IS NOT NULL AND txn_ts IS NOT NULL
GROUP BY ALL
"""

BALANCE_FEATURES = """
SELECT account_num,
       avg(balance) FILTER (month = DATE '2024-02-01') AS avg_bal_month1,
       avg(balance) FILTER (month = DATE '2024-03-01') AS avg_bal_month2,
       avg(balance) FILTER (month = DATE '2024-04-01') AS avg_bal_month3,
       avg(balance) FILTER (month = DATE '2024-05-01') AS avg_bal_month4,
       avg(balance) FILTER (month = DATE '2024-06-01') AS avg_bal_month5,
       list_avg([avg_bal_month1, avg_bal_month2, avg_bal_month3, avg_bal_month4, avg_bal_month5]) AS avg_bal_5m,
       avg(balance) FILTER (month < DATE '2024-07-01') AS avg_deposit_bal
FROM (
    SELECT account_num, date_trunc('month', month_deposit) AS month, if(isnan(avg_bal), NULL, avg_bal) AS balance
    FROM customer_deposits WHERE account_num IS NOT NULL
)
GROUP BY account_num
"""

HOLDING_COUNTS = """
SELECT account_num,
       count(DISTINCT holding_id) FILTER (product = 'current' AND active) AS current_acct,
       count(DISTINCT holding_id) FILTER (product = 'saving' AND active) AS saving_acct,
       least(count(*) FILTER (product = 'sms' AND active), 1) AS sms_facility,
       least(count(*) FILTER (product = 'internet' AND active), 1) AS internet_banking,
       count(DISTINCT holding_id) FILTER (product = 'loan' AND active) AS no_of_loans,
       count(DISTINCT holding_id) FILTER (product = 'policy' AND active) AS no_of_policies,
       count(DISTINCT holding_id) FILTER (product = 'card' AND active) AS active_cr_card,
       count(DISTINCT holding_id) FILTER (product = 'card' AND active IS NOT TRUE) AS inactive_cr_card
FROM product_holdings GROUP BY account_num
"""

_YEARS_SINCE_TEMPLATE = "if({0} <= DATE '2024-07-15', year(age(TIMESTAMP '2024-07-15', {0}::TIMESTAMP)), NULL)::INT"

AGE_AND_TENURE = f"""
SELECT account_num, profile_id, {_YEARS_SINCE_TEMPLATE.format("birth_date")} AS now_age,
       {_YEARS_SINCE_TEMPLATE.format("opened_on")} AS account_op_age, {_YEARS_SINCE_TEMPLATE.format("customer_since")} AS relationship
FROM account_profiles
QUALIFY row_number() OVER (PARTITION BY account_num ORDER BY updated_at DESC, profile_id DESC) = 1
"""

REPAYMENT_FEATURES = f"""
SELECT person_id, count(*) FILTER (min_due > 0) AS statements,
       count(*) FILTER (min_due > 0 AND coalesce(amount_paid, 0) < min_due) AS short_payments,
       count(*) FILTER (min_due > 0 AND paid_on > due_date) AS late_payments,
       coalesce(sum(min_due) FILTER (min_due > 0), 0)::BIGINT AS total_due,
       coalesce(sum(amount_paid) FILTER (min_due > 0), 0)::BIGINT AS total_paid, max(card_limit) AS cr_card_cust_limit
FROM (SELECT DISTINCT * FROM {CARDS}) GROUP BY person_id
"""

CUSTOMER_360 = f"""
SELECT p.account_num, id_number, gender, address_type, banking_group, now_age, account_op_age, relationship,
       {", ".join(HOLDING_FEATURES)}, avg_bal_month5, avg_deposit_bal, {", ".join(CHANNEL_FEATURES)},
       defaulter, short_payments, late_payments, cr_card_cust_limit
FROM account_profiles p JOIN ({AGE_AND_TENURE}) USING (account_num, profile_id)
LEFT JOIN ({HOLDING_COUNTS}) h ON h.account_num = p.account_num
LEFT JOIN ({BALANCE_FEATURES}) b ON b.account_num = p.account_num
LEFT JOIN ({TRANSACTION_FEATURES}) t ON t.account_num = p.account_num
LEFT JOIN {CARD_HOLDERS} l ON l.person_id = id_number
LEFT JOIN ({REPAYMENT_FEATURES}) r ON r.person_id = id_number
"""
