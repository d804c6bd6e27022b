"""Compare every job that has a SQL equivalent against DuckDB, on edge-case and empty tables."""

import pytest

from creditloom.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    income,
    income_sql,
    labels,
    labels_sql,
    limits,
    limits_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    sampling,
    sampling_sql,
)
from creditloom.streaming import jobs as streams
from creditloom.streaming import jobs_sql as streams_sql
from tests.helpers import assert_same_rows, run_sql

SQL_BY_JOB = {
    labels.default_labels: labels_sql.DEFAULT_LABELS,
    labels.salary_bracket_export: labels_sql.SALARY_BRACKET_EXPORT,
    labels.training_set_export: labels_sql.TRAINING_SET_EXPORT,
    labels.scores_with_declared_salary: labels_sql.SCORES_WITH_DECLARED_SALARY,
    labels.defaults_by_bracket: labels_sql.DEFAULTS_BY_BRACKET,
    labels.aging_roll_rates: labels_sql.AGING_ROLL_RATES,
    labels.class_balance: labels_sql.CLASS_BALANCE,
    labels.clean_baseline: labels_sql.CLEAN_BASELINE,
    income.proxy_income: income_sql.PROXY_INCOME,
    income.monthly_income_backfill: income_sql.MONTHLY_INCOME_BACKFILL,
    income.deposit_id_check: income_sql.DEPOSIT_ID_CHECK,
    income.months_per_account: income_sql.MONTHS_PER_ACCOUNT,
    income.declared_vs_proxy_income: income_sql.DECLARED_VS_PROXY_INCOME,
    features.transaction_features: features_sql.TRANSACTION_FEATURES,
    features.transaction_period_totals: features_sql.TRANSACTION_PERIOD_TOTALS,
    features.balance_features: features_sql.BALANCE_FEATURES,
    features.holding_features: features_sql.HOLDING_COUNTS,
    features.age_and_tenure: features_sql.AGE_AND_TENURE,
    features.repayment_features: features_sql.REPAYMENT_FEATURES,
    features.customer_360: features_sql.CUSTOMER_360,
    profiling.column_profile: profiling_sql.COLUMN_PROFILE,
    profiling.category_value_counts: profiling_sql.CATEGORY_VALUE_COUNTS,
    profiling.prediction_histogram: profiling_sql.PREDICTION_HISTOGRAM,
    preparation.one_hot_encode: preparation_sql.ONE_HOT_ENCODE,
    preparation.min_max_scale: preparation_sql.MIN_MAX_SCALE,
    preparation.standard_scale: preparation_sql.STANDARD_SCALE,
    preparation.quantile_bins: preparation_sql.QUANTILE_BINS,
    preparation.row_normalize: preparation_sql.ROW_NORMALIZE,
    preparation.map_category_codes: preparation_sql.MAP_CATEGORY_CODES,
    sampling.minority_neighbours: sampling_sql.MINORITY_NEIGHBOURS,
    limits.determine_limits: limits_sql.DETERMINE_LIMITS,
    limits.risk_summary: limits_sql.RISK_SUMMARY,
    limits.decision_summary: limits_sql.DECISION_SUMMARY,
    limits.exposure_by_policy_cell: limits_sql.EXPOSURE_BY_POLICY_CELL,
    limits.rejection_reasons: limits_sql.REJECTION_REASONS,
    limits.validate_limit_policies: limits_sql.VALIDATE_LIMIT_POLICIES,
    limits.reprice_under_policies: limits_sql.REPRICE_UNDER_POLICIES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.model_leaderboard: evaluation_sql.MODEL_LEADERBOARD,
    evaluation.cutoff_sweep: evaluation_sql.CUTOFF_SWEEP,
    evaluation.default_rate_by_tier: evaluation_sql.DEFAULT_RATE_BY_TIER,
    streams.incremental_scoring: streams_sql.INCREMENTAL_SCORING,
    streams.stream_current_limits: streams_sql.CURRENT_LIMITS,
    streams.stream_proxy_income: streams_sql.CURRENT_INCOMES,
    streams.stream_default_labels: streams_sql.CURRENT_LABELS,
    streams.stream_weekly_channel_totals: streams_sql.WEEKLY_CHANNEL_TOTALS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql_on_edge_case_tables(spark, awkward, job):
    expected = run_sql(SQL_BY_JOB[job], awkward)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, awkward), expected)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql_on_empty_tables(spark, empty, job):
    assert_same_rows(job(spark, empty), run_sql(SQL_BY_JOB[job], empty))
