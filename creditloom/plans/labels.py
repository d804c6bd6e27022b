"""Jobs that derive default labels and export them for analysis and model training."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.columns import MODEL_FEATURES
from creditloom.functions.codes import encode_label
from creditloom.operators import aging, labels
from creditloom.operators.tables import (
    select_columns,
    select_by_position,
    replace_nan_with_null,
)
from creditloom.plans.inputs import labelled_customers
from creditloom.sources.delimited import COMMA, TAB
from creditloom.sources.outputs import Outputs
from creditloom.sources.tables import read_table, create_local_df
from creditloom.sources.workbooks import CARD_SHEET_POSITIONS

log = logging.getLogger(__name__)


def default_labels(spark: SparkSession, data_dir: str, *, grace: int = 0) -> DataFrame:
    """Label each card holder as a defaulter if their worst aging across all cards and months exceeds ``grace``."""
    return labels.default_labels(read_table(spark, data_dir, "card_portfolio"), grace)


def salary_bracket_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, grace: int = 0
) -> DataFrame:
    """Export each card holder's aging, declared salary, salary bracket and default status as CSV.

    Columns are selected by position because card sheets have a stable column order but inconsistent headers.
    """
    cards = select_by_position(
        read_table(spark, data_dir, "card_portfolio"), CARD_SHEET_POSITIONS
    )
    return Outputs(spark, output_dir).text(
        "salary_brackets", labels.card_holders(cards, grace), COMMA
    )


def training_set_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Export labelled customers as TSV. Unknown names in ``columns`` are ignored."""
    labelled = labelled_customers(spark, data_dir)
    leading_cols = ["row_id", "defaulter"]
    reordered = labelled.select(*leading_cols, *labelled.drop(*leading_cols).columns)
    training_set = replace_nan_with_null(
        select_columns(reordered, [*leading_cols, *columns])
    ).replace("", None)
    return Outputs(spark, output_dir).text("training_set", training_set, TAB)


def scores_with_declared_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each card holder's declared salary and observed default status to their logged scores."""
    scores = replace_nan_with_null(read_table(spark, data_dir, "score_log"))
    return labels.with_declared_salary(
        scores, read_table(spark, data_dir, "card_portfolio")
    ).select(
        "score_id",
        "model_name",
        "account_num",
        "id_number",
        "default_prob",
        "worst_ag",
        "declared_salary",
        "defaulter",
    )


def defaults_by_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defaulters and non-defaulters in each declared salary bracket."""
    return labels.defaults_by_bracket(
        labels.card_holders(read_table(spark, data_dir, "card_portfolio"))
    )


def aging_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates between card aging states, to distinguish arrears that cure from defaults."""
    return aging.roll_rates(read_table(spark, data_dir, "card_portfolio"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class imbalance in both training sets, with the class weights or extra rows needed to balance each."""
    baseline = read_table(spark, data_dir, "card_baseline").select(
        encode_label("defaulter").alias("label")
    )
    customer_report, baseline_report = (
        labels.class_balance(df).select(lit(name).alias("data_set"), "*")
        for name, df in (
            ("customers", labelled_customers(spark, data_dir)),
            ("baseline", baseline),
        )
    )
    return customer_report.unionByName(baseline_report)


def clean_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the card baseline dataset for modelling and report the number of incomplete rows dropped."""
    baseline = read_table(spark, data_dir, "card_baseline")
    cleaned = labels.clean_baseline(baseline)
    input_count = baseline.count()
    output_count = cleaned.count()
    log.info(
        "Dropped %d of %d baseline rows as incomplete.",
        input_count - output_count,
        input_count,
    )
    report = create_local_df(
        spark,
        [(input_count, output_count, input_count - output_count)],
        "rows_read bigint, rows_kept bigint, rows_dropped bigint",
    )
    Outputs(spark, output_dir).table("dropped_rows", report)
    return cleaned
