"""Jobs that compute credit limits from logged scores, report on them and evaluate alternative policies.

``incomes`` overrides the estimate from stored deposits, e.g. with the output of ``proxy_income_from_database``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import MODEL_NAME_COL
from creditloom.operators import limits, policies
from creditloom.plans.income import get_or_estimate_incomes
from creditloom.runtime import checkpoint
from creditloom.sources.delimited import TAB
from creditloom.sources.outputs import Outputs
from creditloom.sources.tables import read_table


def _compute_limits_from_score_log(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None,
    incomes: DataFrame | None,
    policy: DataFrame | None = None,
) -> DataFrame:
    scores = read_table(spark, data_dir, "score_log").select(
        "score_id", "model_name", "account_num", "default_prob"
    )
    return limits.set_limits(
        scores, get_or_estimate_incomes(incomes, spark, data_dir, as_of), policy
    )


def determine_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = None,
    policy: DataFrame | None = None,
    incomes: DataFrame | None = None,
) -> DataFrame:
    """Compute a credit limit and a decision for each logged score, and export them as tab-separated text.

    ``policy`` is a table of ``risk_band``, ``salary_band`` and ``multiplier`` that overrides the
    standard policy matrix.
    """
    return Outputs(spark, output_dir).text(
        "limits",
        _compute_limits_from_score_log(spark, data_dir, as_of, incomes, policy),
        TAB,
    )


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's score distribution across the five risk tiers."""
    return limits.risk_summary(
        read_table(spark, data_dir, "score_log"), [MODEL_NAME_COL]
    )


def decision_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    incomes: DataFrame | None = None,
) -> DataFrame:
    """Report the number of accepted and rejected accounts per model."""
    return limits.decision_summary(
        _compute_limits_from_score_log(spark, data_dir, as_of, incomes),
        [MODEL_NAME_COL],
    )


def exposure_by_policy_cell(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    incomes: DataFrame | None = None,
) -> DataFrame:
    """Report each model's account count and credit exposure per cell of the standard policy matrix."""
    return limits.exposure_by_cell(
        _compute_limits_from_score_log(spark, data_dir, as_of, incomes),
        [MODEL_NAME_COL],
    )


def rejection_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    incomes: DataFrame | None = None,
) -> DataFrame:
    """Return the reason for each rejection: no income, low income, no valid score or a zero multiplier."""
    rejected = limits.rejection_reasons(
        _compute_limits_from_score_log(spark, data_dir, as_of, incomes)
    )
    return rejected.select("score_id", "model_name", "account_num", "reason")


def _validate_and_write_proposals(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Write valid proposals and quarantine invalid ones. Returns the validation results and the valid rows."""
    proposals = read_table(spark, data_dir, "limit_policies")
    validation_results = checkpoint(policies.validate_policies(proposals))
    written_tables = Outputs(spark, output_dir).tables(
        valid_policies=policies.valid_policies(proposals, validation_results),
        quarantined_policies=policies.refused_policies(proposals, validation_results),
    )
    return validation_results, written_tables["valid_policies"]


def validate_limit_policies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate proposed policies, write the valid ones and quarantine all rows of each invalid one, with reasons."""
    validation_results, _ = _validate_and_write_proposals(spark, data_dir, output_dir)
    return validation_results


def reprice_under_policies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = None,
    incomes: DataFrame | None = None,
) -> DataFrame:
    """Compare the credit limits of each valid proposed policy with the standard policy's, without rescoring."""
    _, valid_policies = _validate_and_write_proposals(spark, data_dir, output_dir)
    return limits.reprice(
        _compute_limits_from_score_log(spark, data_dir, as_of, incomes),
        valid_policies,
        [MODEL_NAME_COL],
    )
