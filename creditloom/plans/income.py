"""Jobs that estimate income from deposits and assess the reliability of the estimates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from creditloom.operators import income
from creditloom.operators.tables import require_columns, replace_nan_with_null
from creditloom.plans.labels import scores_with_declared_salary
from creditloom.runtime import resolve_reporting_date
from creditloom.sources.database import (
    Connection,
    read_by_last_digits,
    read_database_table,
)
from creditloom.sources.outputs import Outputs
from creditloom.sources.tables import read_table


def proxy_income(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Estimate each account's monthly income as its mean balance over the last six complete months."""
    return income.proxy_income(
        read_table(spark, data_dir, "customer_deposits"), resolve_reporting_date(as_of)
    )


def get_or_estimate_incomes(
    incomes: DataFrame | None, spark: SparkSession, data_dir: str, as_of: date | None
) -> DataFrame:
    """Return ``incomes`` (``account_num`` and ``est_salary``, one row per account), defaulting to ``proxy_income``."""
    if incomes is None:
        return proxy_income(spark, data_dir, as_of=as_of)
    require_columns(incomes, ["account_num", "est_salary"], "setting limits")
    return replace_nan_with_null(incomes)


def proxy_income_from_database(
    spark: SparkSession,
    connection: Connection,
    output_dir: str | None = None,
    *,
    as_of: date | None = None,
    table: str = "customer_deposits",
    split_column: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Estimate incomes directly from the deposit system's database and write them as a table.

    The month filter is pushed down to the database. ID validation and grouping by account run in Spark, because
    databases differ on trailing spaces and on the length of non-ASCII strings. The read is partitioned by the last
    digits of the account number, or by ranges of ``split_column`` if given, which should be an indexed, evenly
    distributed numeric or date column.
    """
    if split_column:
        deposits = read_database_table(
            spark, connection, table, split_column, connections
        )
    else:
        deposits = read_by_last_digits(
            spark, connection, table, "account_num", connections
        )
    return Outputs(spark, output_dir).table(
        "incomes", income.proxy_income(deposits, resolve_reporting_date(as_of))
    )


def monthly_income_backfill(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Backfill each account's estimated income and salary band for every past monthly run."""
    return income.income_history(
        read_table(spark, data_dir, "customer_deposits"), resolve_reporting_date(as_of)
    )


def deposit_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many deposit rows fail ID validation, and how many more would fail a digits-only check."""
    return income.id_status_report(read_table(spark, data_dir, "customer_deposits"))


def months_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months of balance history for each account."""
    return income.months_per_account(read_table(spark, data_dir, "customer_deposits"))


def declared_vs_proxy_income(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compare estimated income with declared salary, for scored card holders who have deposits."""
    incomes = proxy_income(spark, data_dir, as_of=as_of)
    declared_salary = col("declared_salary")
    return income.with_income(
        scores_with_declared_salary(spark, data_dir), incomes, "inner"
    ).select(
        "score_id",
        "account_num",
        "default_prob",
        "defaulter",
        declared_salary,
        "est_salary",
        when(declared_salary > 0, col("est_salary") / declared_salary).alias(
            "income_ratio"
        ),
    )
