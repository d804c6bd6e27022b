import io
import re
import zipfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.plans import features, labels
from tests import datasets
from tests.helpers import to_pandas, find_latest_release, read_output


def worst_aging(cards: pd.DataFrame) -> pd.Series:
    return (
        cards.groupby(cards.cnic.str.replace("-", ""))
        .ag.max()
        .drop("", errors="ignore")
    )


def test_customer_view_reports_source_match_counts(spark, awkward, tmp_path):
    customer_view = to_pandas(features.customer_360(spark, awkward, tmp_path))
    match_counts = (
        read_output(find_latest_release(tmp_path / "customer_360"), "source_matches")
        .set_index("source")
        .matched
    )
    deposit_accounts = set(
        datasets.read(awkward, "customer_deposits")["account_num"].to_pylist()
    )
    assert match_counts.to_dict() == {
        "demographics": len(customer_view),
        "relationship": len(customer_view),
        "holdings": customer_view.current_acct.count(),
        "deposits": customer_view.account_num.isin(deposit_accounts).sum(),
        "transactions": customer_view.weekly_pos.count(),
        "card_aging": customer_view.defaulter.count(),
        "repayments": customer_view.short_payments.count(),
    }


def test_training_set_export_selects_requested_columns(spark, tiny):
    exported_df = labels.training_set_export(
        spark, tiny, columns=["now_age", "no such column", "gender", "defaulter"]
    )
    assert exported_df.columns == ["row_id", "defaulter", "gender", "now_age"]


def test_clean_baseline_reports_dropped_row_count(spark, small, tmp_path):
    output_count = labels.clean_baseline(spark, small, tmp_path).count()
    input_count = datasets.read(small, "card_baseline").num_rows
    assert read_output(tmp_path, "dropped_rows").values.tolist() == [
        [input_count, output_count, input_count - output_count]
    ]
