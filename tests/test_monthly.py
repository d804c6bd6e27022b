"""Tests for the monthly jobs that ingest delivered files."""

import pandas as pd
import pytest
from creditloom.plans import training
from creditloom.plans.inputs_sql import CARD_HOLDERS
from creditloom.plans.sampling import train_test_split
from creditloom.sources.tables import read_table
from tests.helpers import brute_force_auc, to_pandas, run_sql, read_output


def read_uploaded_defaults(output_dir) -> pd.Series:
    """Return a past-due flag for each person in the loaded workbooks."""
    cards = read_output(output_dir, "card_rows")
    return (
        (cards.ag > 0)
        .groupby(cards.cnic.str.replace("-", ""))
        .any()
        .drop("", errors="ignore")
    )


def test_out_of_time_validation_ranks_future_defaulters(spark, large, tmp_path):
    scored = to_pandas(
        training.out_of_time_validation(spark, large, str(tmp_path)), "row_id"
    )
    later_labels = read_uploaded_defaults(tmp_path)
    prior_defaulter_ids = run_sql(
        f"SELECT person_id FROM {CARD_HOLDERS} WHERE label = 1", large
    )["person_id"].to_pylist()
    customers = run_sql(
        "SELECT row_id, id_number FROM customer_extract ORDER BY 1", large
    ).to_pandas()
    assert list(scored.index) == list(
        customers.row_id[
            customers.id_number.isin(later_labels.index.difference(prior_defaulter_ids))
        ]
    )
    assert list(scored.later_label) == list(later_labels[scored.id_number])
    expected_subsets = to_pandas(
        train_test_split(spark, large), "row_id"
    ).subset.reindex(scored.index)
    assert list(scored.earlier_subset.fillna("new")) == list(
        expected_subsets.fillna("new")
    )

    summary = read_output(tmp_path, "validation_summary").set_index("test_set")
    assert summary.roc_auc["later_month"] == pytest.approx(
        brute_force_auc(scored.later_label, scored.default_prob)
    )
    assert summary.accuracy["later_month"] == pytest.approx(
        (scored.later_label == scored.predicted_status).mean()
    )
    assert (
        summary.roc_auc["random_hold_out"]
        == read_output(tmp_path, "roc_auc").roc_auc.item()
    )
    assert summary.roc_auc.min() >= 0.6
