"""DuckDB SQL fragments for the inputs shared by several jobs."""

from collections.abc import Iterable

from creditloom.columns import BASELINE_FEATURES


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


NAN_TO_NULL = "if(isnan({0}::DOUBLE), NULL, {0}::DOUBLE)"
FILL_ZERO = f"coalesce({NAN_TO_NULL}, 0)"

CARDS = "(SELECT *, replace(cnic, '-', '') AS person_id FROM card_portfolio WHERE replace(cnic, '-', '') <> '')"

CARD_HOLDERS = f"""(
    SELECT person_id, count(*) AS card_rows, max(ag) AS worst_ag, max(mth_basic_salary) AS declared_salary,
           if(max(ag) > 0, 'Yes', 'No') AS defaulter, if(max(ag) > 0, 1, 0) AS label
    FROM {CARDS} GROUP BY person_id
)"""

LABELLED_CUSTOMERS = f"(SELECT e.*, defaulter, label FROM customer_extract e JOIN {CARD_HOLDERS} ON id_number = person_id)"

BASELINE = f"""(
    SELECT baseline_id, mth_basic_salary, trunc(avg_bal) AS avg_bal,
           trunc(total_transaction_amt) AS total_transaction_amt, marital_status_code, category_code,
           gender_code, age, if(defaulter = 'Yes', 1, 0) AS label
    FROM card_baseline
    WHERE defaulter IN ('Yes', 'No') AND {format_each(NAN_TO_NULL + " IS NOT NULL", BASELINE_FEATURES, " AND ")}
)"""

SCORES = f"(SELECT * REPLACE ({NAN_TO_NULL.format('default_prob')} AS default_prob) FROM score_log)"

RISK_TIERS = """(
    SELECT tier_no, risk_category, lo::DOUBLE AS lo, hi::DOUBLE AS hi
    FROM (VALUES (1, 'Very Low Risk', '-1', '0.2'), (2, 'Low Risk', '0.2', '0.4'), (3, 'Medium Risk', '0.4', '0.6'),
                 (4, 'High Risk', '0.6', '0.8'), (5, 'Very High Risk', '0.8', 'inf')
         ) tiers(tier_no, risk_category, lo, hi)
)"""
