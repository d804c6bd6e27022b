"""Build features from the bank's source systems and join them into a view with one row per account."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from creditloom.columns import CHANNEL_FEATURES
from creditloom.functions.dates import (
    Period,
    completed_years,
    date_literal,
    month_start,
)
from creditloom.functions.numbers import (
    sum_columns,
    nan_to_null,
    sum_or_zero,
    zero_filled,
)
from creditloom.operators.labels import default_labels, with_person_id
from creditloom.operators.ledger import channel_features
from creditloom.operators.tables import latest_per_key, lookup_join, stack_rows

BALANCE_MONTHS = 5

DEMOGRAPHICS = ("gender", "address_type", "banking_group")

# Maps each age or tenure feature to the profile column that holds its start date.
TENURE_DATE_COLS = {
    "now_age": "birth_date",
    "account_op_age": "opened_on",
    "relationship": "customer_since",
}

# Sources joined to the profiles. The view flags a match in ``found_<source>``.
JOINED_SOURCES = ("holdings", "deposits", "transactions", "card_aging", "repayments")
MATCH_FLAG_COLS = tuple(f"found_{source}" for source in JOINED_SOURCES)


def profile_features(profiles: DataFrame, as_of: date, *extra_cols: str) -> DataFrame:
    """Return ages and tenure in completed years, plus any ``extra_cols``, from each account's latest profile."""
    selected_df = profiles.select(
        "account_num",
        "updated_at",
        "profile_id",
        *extra_cols,
        *TENURE_DATE_COLS.values(),
    )
    return latest_per_key(
        selected_df, ["account_num"], ["updated_at", "profile_id"]
    ).select(
        "account_num",
        "profile_id",
        *extra_cols,
        *[
            completed_years(date_col, as_of).alias(name)
            for name, date_col in TENURE_DATE_COLS.items()
        ],
    )


def holding_features(holdings: DataFrame) -> DataFrame:
    """Compute product counts and service flags per account. A null status is treated as inactive."""

    def count_holdings(product: str, active: bool = True) -> Column:
        return count_if(
            (col("product") == product) & (col("active").eqNullSafe(True) == active)
        )

    deduplicated_df = holdings.select(
        "holding_id", "account_num", "product", "active"
    ).distinct()
    return deduplicated_df.groupBy("account_num").agg(
        count_holdings("current").alias("current_acct"),
        count_holdings("saving").alias("saving_acct"),
        (count_holdings("sms") > 0).cast("bigint").alias("sms_facility"),
        (count_holdings("internet") > 0).cast("bigint").alias("internet_banking"),
        count_holdings("loan").alias("no_of_loans"),
        count_holdings("policy").alias("no_of_policies"),
        count_holdings("card").alias("active_cr_card"),
        count_holdings("card", active=False).alias("inactive_cr_card"),
    )


def balance_features(deposits: DataFrame, as_of: date) -> DataFrame:
    """Compute balances for the last five complete months (5 is the latest), their mean, and the all-time mean."""

    def mean_balance(condition: Column) -> Column:
        return avg(when(condition, nan_to_null("avg_bal")))

    months = {
        f"avg_bal_month{month_no}": Period.months_before(
            month_start(as_of, month_no - BALANCE_MONTHS), 1
        )
        for month_no in range(1, BALANCE_MONTHS + 1)
    }
    by_account = deposits.filter(col("account_num").isNotNull()).groupBy("account_num")
    means_df = by_account.agg(
        *[
            mean_balance(month.holds("month_deposit")).alias(name)
            for name, month in months.items()
        ],
        mean_balance(col("month_deposit") < date_literal(month_start(as_of))).alias(
            "avg_deposit_bal"
        ),
    )
    non_null_count = sum_columns(col(name).isNotNull().cast("int") for name in months)
    mean_of_months = try_divide(sum_columns(map(zero_filled, months)), non_null_count)
    return means_df.select(
        "account_num", *months, mean_of_months.alias("avg_bal_5m"), "avg_deposit_bal"
    )


def repayment_features(cards: DataFrame) -> DataFrame:
    """Compute repayment statistics and the highest card limit per cardholder, ignoring exact duplicates."""
    has_payment_due = col("min_due") > 0
    amount_paid = coalesce("amount_paid", lit(0))
    by_holder = with_person_id(cards.distinct()).groupBy("person_id")
    return by_holder.agg(
        count_if(has_payment_due).alias("statements"),
        count_if(has_payment_due & (amount_paid < col("min_due"))).alias(
            "short_payments"
        ),
        count_if(has_payment_due & (col("paid_on") > col("due_date"))).alias(
            "late_payments"
        ),
        sum_or_zero(when(has_payment_due, col("min_due"))).alias("total_due"),
        sum_or_zero(when(has_payment_due, amount_paid)).alias("total_paid"),
        F.max("card_limit").alias("cr_card_cust_limit"),
    )


def _with_match_flag(source: str, df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, lit(True).alias(f"found_{source}"))


def customer_view(
    profiles: DataFrame,
    cards: DataFrame,
    holdings: DataFrame,
    deposits: DataFrame,
    ledger: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per account in ``profiles`` with features from every source and the ``MATCH_FLAG_COLS``.

    Each source is first aggregated to one row per key, which prevents join fan-out and lets the joins on
    account reuse the partitioning of those aggregates. Columns from an unmatched source are null.
    """
    view_df = profile_features(profiles, as_of, "id_number", *DEMOGRAPHICS).drop(
        "profile_id"
    )
    for features_df in (
        _with_match_flag("holdings", holding_features(holdings), "*"),
        _with_match_flag(
            "deposits",
            balance_features(deposits, as_of),
            "account_num",
            "avg_bal_month5",
            "avg_deposit_bal",
        ),
        _with_match_flag(
            "transactions",
            channel_features(ledger, as_of),
            "account_num",
            *CHANNEL_FEATURES,
        ),
    ):
        view_df = view_df.join(features_df, "account_num", "left")
    aging_df = _with_match_flag(
        "card_aging", default_labels(cards), "person_id", "defaulter"
    )
    repayments_df = _with_match_flag(
        "repayments",
        repayment_features(cards),
        "person_id",
        "short_payments",
        "late_payments",
        "cr_card_cust_limit",
    )
    return lookup_join(
        view_df,
        "id_number",
        aging_df.join(repayments_df, "person_id"),
        "person_id",
        "left",
    )


def source_matches(view_df: DataFrame) -> DataFrame:
    """Count the accounts in the customer view that matched each source."""
    counts_df = view_df.agg(
        count("*").alias("accounts"),
        *[count(flag).alias(flag) for flag in MATCH_FLAG_COLS],
    )
    count_cols = {
        "demographics": "accounts",
        "relationship": "accounts",
        **dict(zip(JOINED_SOURCES, MATCH_FLAG_COLS)),
    }
    report_rows = stack_rows(
        {"source": source, "matched": col(name)} for source, name in count_cols.items()
    )
    return counts_df.select(report_rows, "accounts")
