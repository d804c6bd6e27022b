"""Shared column names. Feature groups follow the table's column order."""

NOMINAL_FEATURES = ("banking_group", "product_type", "address_type", "gender")

TENURE_FEATURES = ("relationship", "account_op_age", "now_age")

HOLDING_FEATURES = (
    "current_acct",
    "saving_acct",
    "sms_facility",
    "internet_banking",
    "no_of_loans",
    "no_of_policies",
    "active_cr_card",
    "inactive_cr_card",
)

AMOUNT_FEATURES = (
    "avg_bal_month5",
    "avg_deposit_bal",
    "cr_card_cust_limit",
    "sm_debit",
)

CHANNEL_FEATURES = (
    "daily_atm_amt",
    "weekly_atm_amt",
    "monthly_atm_amt",
    "weekly_pos",
    "weekly_ubp_amt",
    "monthly_ubp_amt",
    "weekly_ubp",
    "weekly_ccblp_amt",
    "monthly_ccblp",
    "daily_ft_out_amt",
    "weekly_ft_out_amt",
    "monthly_ft_out_amt",
    "weekly_ft_out",
)

NUMERIC_FEATURES = (
    TENURE_FEATURES + HOLDING_FEATURES + AMOUNT_FEATURES + CHANNEL_FEATURES
)

MODEL_FEATURES = NOMINAL_FEATURES + NUMERIC_FEATURES

# Feature selection candidates: the model's numeric features plus those it does not use.
NUMERIC_CANDIDATES = NUMERIC_FEATURES + (
    "avg_bal_month1",
    "avg_bal_month2",
    "avg_bal_month3",
    "avg_bal_month4",
    "daily_atm",
    "daily_ccblp",
    "daily_ccblp_amt",
    "daily_ft_out",
    "daily_pos",
    "daily_pos_amt",
    "daily_ubp",
    "daily_ubp_amt",
    "monthly_atm",
    "monthly_ccblp_amt",
    "monthly_ft_out",
    "monthly_pos",
    "monthly_pos_amt",
    "monthly_ubp",
    "weekly_atm",
    "weekly_ccblp",
    "weekly_pos_amt",
)

BASELINE_FEATURES = (
    "mth_basic_salary",
    "avg_bal",
    "total_transaction_amt",
    "marital_status_code",
    "category_code",
    "gender_code",
    "age",
)

# Types of the non-string, non-key columns in the two source tables.
EXTRACT_TYPES = dict.fromkeys(NUMERIC_CANDIDATES, "double") | dict.fromkeys(
    HOLDING_FEATURES, "int"
)
BASELINE_TYPES = (
    dict.fromkeys((*BASELINE_FEATURES, "defaulter_code"), "int")
    | dict.fromkeys(("mth_basic_salary", "avg_bal", "total_transaction_amt"), "double")
    | {"card_limit": "bigint"}
)

# Maps ``defaulter`` values to the numeric ``label`` used by models.
LABEL_CODES = {"No": 0, "Yes": 1}

# Preprocessed feature vector column, of type ``array<double>``.
VECTOR_COL = "input_values"

# Column that identifies the model in scores and reports.
MODEL_NAME_COL = "model_name"
