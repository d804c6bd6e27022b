"""Estimate income from deposits for customers with no salary on record."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    trunc,
    year,
)

from creditloom.functions.bands import SALARY_BANDS
from creditloom.functions.dates import Period, date_literal, month_start
from creditloom.functions.ids import id_status, is_valid_id
from creditloom.functions.numbers import nan_to_null, sum_or_zero
from creditloom.operators.tables import fill_grid, lookup_join

INCOME_MONTHS = 6

# Maps each id status to whether its rows are valid for income estimation.
ID_STATUS_VALIDITY = {
    "missing": False,
    "wrong_length": False,
    "digits": True,
    "other_characters": True,
}


def _filter_valid_ids(deposits: DataFrame, digits_only: bool = False) -> DataFrame:
    return deposits.filter(
        col("account_num").isNotNull() & is_valid_id("id_number", digits_only)
    )


def proxy_income(
    deposits: DataFrame,
    as_of: date,
    lookback_months: int = INCOME_MONTHS,
    digits_only: bool = False,
) -> DataFrame:
    """Compute ``est_salary`` as each account's mean balance over the last ``lookback_months`` complete months.

    The denominator is the number of non-missing balances, not months. Supports batch and streaming DataFrames.
    """
    recent_df = _filter_valid_ids(deposits, digits_only).filter(
        Period.months_before(as_of, lookback_months).holds("month_deposit")
    )
    balance = nan_to_null("avg_bal")
    return recent_df.groupBy("account_num").agg(
        avg(balance).alias("est_salary"), count(balance).alias("balance_rows")
    )


def with_income(df: DataFrame, income_df: DataFrame, how: str = "left") -> DataFrame:
    """Add ``est_salary`` by joining on ``account_num``. A left join keeps accounts without deposits."""
    return lookup_join(
        df,
        "account_num",
        income_df.select("account_num", "est_salary"),
        "account_num",
        how,
    )


def income_history(
    deposits: DataFrame, as_of: date, lookback_months: int = INCOME_MONTHS
) -> DataFrame:
    """Backfill each account's income estimate for every monthly run up to ``as_of``."""
    last_run = date_literal(month_start(as_of))
    valid_df = _filter_valid_ids(deposits).filter(
        (col("month_deposit") < last_run) & nan_to_null("avg_bal").isNotNull()
    )
    monthly_df = valid_df.groupBy(
        "account_num", trunc("month_deposit", "month").alias("month")
    ).agg(F.sum("avg_bal").alias("balance_sum"), count("*").alias("rows"))
    # Each account now has one row per month. Repartition by account first to avoid shuffling the exploded rows.
    run_months = explode(
        array(
            *[add_months("month", offset) for offset in range(1, lookback_months + 1)]
        )
    )
    exploded_df = (
        monthly_df.repartition("account_num")
        .withColumn("run_month", run_months)
        .filter(col("run_month") <= last_run)
    )
    return (
        exploded_df.groupBy("account_num", "run_month")
        .agg(
            F.sum("rows").alias("balance_rows"),
            (F.sum("balance_sum") / F.sum("rows")).alias("est_salary"),
        )
        .withColumn("salary_band", SALARY_BANDS.label("est_salary"))
    )


def id_status_report(deposits: DataFrame) -> DataFrame:
    """Count rows and accounts per id status, and flag the statuses that are valid for income estimation."""
    counts_df = deposits.groupBy(id_status("id_number").alias("id_status")).agg(
        count("*").alias("row_count"), count_distinct("account_num").alias("accounts")
    )
    statuses = [
        {"id_status": status, "passes": is_valid}
        for status, is_valid in ID_STATUS_VALIDITY.items()
    ]
    return fill_grid(counts_df, [], statuses, {"row_count": 0, "accounts": 0})


def months_per_account(deposits: DataFrame) -> DataFrame:
    """Count each account's rows with a non-null date and its distinct calendar months."""
    # Encode each year's months as a bitmask, so an account shuffles one row per year instead of one per month.
    by_account_year = deposits.filter(col("account_num").isNotNull()).groupBy(
        "account_num", year("month_deposit")
    )
    yearly_df = by_account_year.agg(
        count("month_deposit").alias("rows"),
        bit_or(expr("shiftleft(1, month(month_deposit))")).alias("months"),
    )
    return yearly_df.groupBy("account_num").agg(
        F.sum("rows").alias("month_rows"),
        sum_or_zero(bit_count("months")).alias("distinct_months"),
    )
