import math
from datetime import date

import pandas as pd
import pytest
from creditloom.operators import income
from creditloom.plans import limits as jobs
from creditloom.sources.tables import create_local_df
from tests import datasets
from tests.helpers import to_pandas, read_output, collect_sorted_tuples

# Input probability and income, then the hand-computed tier, risk band, salary band, multiplier, limit and decision.
LIMIT_TEST_CASES = [
    (0.1, 80_000, "Very Low Risk", "Low-Medium", ">70>80", 3, 240_000, "Accepted"),
    (0.1, 80_001, "Very Low Risk", "Low-Medium", ">80>90", 4, 320_004, "Accepted"),
    (0.2, 100_000, "Very Low Risk", "Low-Medium", ">90>100", 4, 400_000, "Accepted"),
    (0.6, 50_000, "Medium Risk", "Low-Medium", ">40>50", 2, 100_000, "Accepted"),
    (0.7, 80_000, "High Risk", "High", ">70>80", 1, 80_000, "Accepted"),
    (0.8, 30_000, "High Risk", "High", ">20>30", 0.5, 15_000, "Accepted"),
    (1.0, 100_001, "Very High Risk", "Very High", ">100", 0.5, 50_000.5, "Accepted"),
    (0.81, 40_000, "Very High Risk", "Very High", ">30>40", 0, 0, "Rejected"),
    (0.0, 90_000, "Very Low Risk", None, ">80>90", None, None, "Rejected"),
    (0.4, 20_000, "Low Risk", "Low-Medium", "<=20", None, None, "Rejected"),
    (0.3, -1, "Low Risk", "Low-Medium", None, None, None, "Rejected"),
    (0.3, None, "Low Risk", "Low-Medium", None, None, None, "Rejected"),
    (None, 50_000, None, None, ">40>50", None, None, "Rejected"),
    (math.nan, 50_000, None, None, ">40>50", None, None, "Rejected"),
]


def test_estimate_income_respects_as_of_date_and_id_validation(spark):
    balances = {
        date(2018, 12, 31): 9,
        date(2019, 1, 1): 30_000,
        date(2019, 3, 1): None,
        date(2019, 6, 30): 50_000,
    }
    rows = [
        ("a", "0" * 13, month, balance)
        for month, balance in (balances | {date(2019, 7, 1): 10_000}).items()
    ]
    rows.append(("b", "0" * 12 + "X", date(2019, 5, 1), 7))
    deposits_df = create_local_df(
        spark,
        rows,
        "account_num string, id_number string, month_deposit date, avg_bal double",
    )
    assert collect_sorted_tuples(
        income.proxy_income(deposits_df, date(2019, 7, 15))
    ) == [("a", 40_000, 2), ("b", 7, 1)]
    assert collect_sorted_tuples(
        income.proxy_income(deposits_df, date(2019, 8, 1), digits_only=True)
    ) == [("a", 30_000, 2)]


def test_limits_export_preserves_leading_zeros_and_overwrites_previous_output(
    spark, tiny, tmp_path
):
    jobs.determine_limits(spark, tiny, tmp_path, as_of=date(2024, 3, 1))
    expected = to_pandas(jobs.determine_limits(spark, tiny, tmp_path), "score_id")
    parts = [
        pd.read_csv(path, sep="\t", dtype={"account_num": str})
        for path in (tmp_path / "limits").glob("*.csv")
    ]
    exported = pd.concat(parts).set_index("score_id").sort_index()
    assert (
        exported.account_num.fillna("").tolist()
        == expected.account_num.fillna("").tolist()
    )
    assert exported.credit_limit.tolist() == pytest.approx(
        expected.credit_limit.tolist(), nan_ok=True
    )


def test_all_rows_are_accepted_or_quarantined_per_policy(spark, tiny, tmp_path):
    validation_results = to_pandas(
        jobs.validate_limit_policies(spark, tiny, tmp_path), "policy_name"
    )
    valid = read_output(tmp_path, "valid_policies")
    quarantined = read_output(tmp_path, "quarantined_policies")
    assert (
        len(valid) + len(quarantined) == datasets.read(tiny, "limit_policies").num_rows
    )
    assert set(valid.policy_name) == set(
        validation_results.index[validation_results.is_valid]
    )
    assert len(quarantined) > 0
    for policy_name, reasons in zip(quarantined.policy_name, quarantined.reasons):
        assert all(
            validation_results.loc[policy_name, reason] > 0
            for reason in reasons.split(", ")
        )
