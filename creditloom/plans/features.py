"""Jobs that build customer features from the bank's source systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from creditloom.operators import customer_view, ledger
from creditloom.runtime import resolve_reporting_date
from creditloom.sources.outputs import Outputs
from creditloom.sources.tables import read_table


def transaction_features(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute each account's average daily, weekly and monthly spending in five channels over six months."""
    return ledger.channel_features(
        read_table(spark, data_dir, "account_transactions"),
        resolve_reporting_date(as_of),
    )


def transaction_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions per account and channel at daily, weekly and monthly grain."""
    return ledger.period_totals(read_table(spark, data_dir, "account_transactions"))


def balance_features(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute each account's last five monthly balances and its average balances."""
    return customer_view.balance_features(
        read_table(spark, data_dir, "customer_deposits"), resolve_reporting_date(as_of)
    )


def holding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's products and flag its services."""
    return customer_view.holding_features(
        read_table(spark, data_dir, "product_holdings")
    )


def age_and_tenure(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Derive customer age, account age and customer tenure from each account's latest profile."""
    return customer_view.profile_features(
        read_table(spark, data_dir, "account_profiles"), resolve_reporting_date(as_of)
    )


def repayment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each card holder's statement repayment history."""
    return customer_view.repayment_features(
        read_table(spark, data_dir, "card_portfolio")
    )


def customer_360(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Publish one row per account from all seven sources, with a report of match counts per source.

    Both tables form one release under ``customer_360``, which replaces the previous release only after validation.
    """
    view = customer_view.customer_view(
        profiles=read_table(spark, data_dir, "account_profiles"),
        cards=read_table(spark, data_dir, "card_portfolio"),
        holdings=read_table(spark, data_dir, "product_holdings"),
        deposits=read_table(spark, data_dir, "customer_deposits"),
        ledger=read_table(spark, data_dir, "account_transactions"),
        as_of=resolve_reporting_date(as_of),
    )
    with Outputs(spark, output_dir).release("customer_360") as staging:
        written_view = staging.table("customer_view", view)
        row_count, account_count = written_view.agg(
            count("*"), count_distinct("account_num")
        ).first()
        if row_count != account_count:
            raise RuntimeError(
                f"The customer view has {row_count:,} rows for {account_count:,} accounts and was not published."
            )
        staging.table("source_matches", customer_view.source_matches(written_view))
    return written_view.drop(*customer_view.MATCH_FLAG_COLS)
