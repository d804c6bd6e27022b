"""Aggregate transaction counts and amounts per channel from the ledger.

All aggregations are hash aggregates, so a skewed key such as a high-volume collection account is partially
aggregated within each task before the shuffle. Weekly totals gain little from partial aggregation, so their input
is first repartitioned by account, channel and week, with a partition count that scales with the row count.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, trunc, when

from creditloom.functions.dates import Period, week_start
from creditloom.functions.numbers import sum_or_zero
from creditloom.operators.tables import stack_rows
from creditloom.runtime import get_shuffle_partitions

# Cash withdrawals, card purchases, utility bills, card bills and outgoing transfers.
SPENDING_CHANNELS = ("ATM", "POS", "UBP", "CCBLP", "FT_out")

LEDGER_MONTHS = 6
MONEY = "decimal(24,2)"

TRANSACTIONS_PER_TASK = 250_000


def _deduplicate_transactions(
    ledger: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Drop redelivered transactions. They are exact duplicates, so only the id and required columns are shuffled."""
    valid_df = ledger.filter(col("account_num").isNotNull() & col("txn_ts").isNotNull())
    return valid_df.select(
        "txn_id", "account_num", "channel", "amount", *extra_cols
    ).distinct()


def _aggregate_transactions(transactions_df: DataFrame, period_col: str) -> DataFrame:
    return transactions_df.groupBy("account_num", "channel", period_col).agg(
        F.count("*").alias("txn_count"),
        sum_or_zero("amount").cast(MONEY).alias("total_amount"),
    )


def channel_features(
    ledger: DataFrame, as_of: date, lookback_months: int = LEDGER_MONTHS
) -> DataFrame:
    """Compute average daily, weekly and monthly counts and amounts per spending channel, including inactive periods."""
    period = Period.months_before(as_of, lookback_months)
    recent_df = _deduplicate_transactions(
        ledger.filter(period.holds("txn_ts") & col("channel").isin(*SPENDING_CHANNELS))
    )
    agg_exprs = {}
    for channel in SPENDING_CHANNELS:
        in_channel = col("channel") == channel
        agg_exprs[channel.lower()] = count_if(in_channel)
        agg_exprs[f"{channel.lower()}_amt"] = sum_or_zero(
            when(in_channel, col("amount"))
        ).cast("double")
    totals_df = recent_df.groupBy("account_num").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    num_periods = {
        "daily": period.days,
        "weekly": period.weeks,
        "monthly": lookback_months,
    }
    return totals_df.select(
        "account_num",
        *[
            (col(name) / count).alias(f"{grain}_{name}")
            for name in agg_exprs
            for grain, count in num_periods.items()
        ],
    )


def period_totals(ledger: DataFrame) -> DataFrame:
    """Compute transaction counts and exact amounts per account and channel at day, week and month grain."""
    day = col("txn_ts").cast("date").alias("day")
    # Aggregating by day first removes skew on account and channel; the weekly and monthly rollups share one shuffle.
    daily_df = _aggregate_transactions(
        _deduplicate_transactions(ledger.filter(col("channel").isNotNull()), day), "day"
    )
    daily_df = daily_df.repartition(
        get_shuffle_partitions(ledger.sparkSession), "account_num", "channel"
    )
    period_starts = {"week": week_start("day"), "month": trunc("day", "month")}
    rollups_df = (
        daily_df.select(
            "*",
            stack_rows(
                {"grain": grain, "period_start": start}
                for grain, start in period_starts.items()
            ),
        )
        .groupBy("account_num", "channel", "grain", "period_start")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("total_amount").cast(MONEY).alias("total_amount"),
        )
    )
    return rollups_df.unionByName(
        daily_df.withColumnRenamed("day", "period_start").withColumn(
            "grain", lit("day")
        )
    )


def _repartition_by_row_count(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows and repartition by ``keys`` accordingly, to keep per-task hash tables bounded."""
    num_partitions = max(
        math.ceil(df.count() / TRANSACTIONS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)


def spending_by_week(ledger: DataFrame) -> DataFrame:
    """Return deduplicated transactions in the spending channels, each with its ``week_start``."""
    spending_df = _repartition_by_row_count(
        ledger.filter(col("channel").isin(*SPENDING_CHANNELS)), "txn_id"
    )
    return _deduplicate_transactions(
        spending_df, week_start("txn_ts").alias("week_start")
    )


def weekly_totals(spending_df: DataFrame) -> DataFrame:
    """Compute transaction counts and exact amounts per account, channel and week.

    The input is deduplicated first, as it may combine overlapping results of ``spending_by_week``.
    """
    return _aggregate_transactions(
        _repartition_by_row_count(
            spending_df, "account_num", "channel", "week_start"
        ).distinct(),
        "week_start",
    )
