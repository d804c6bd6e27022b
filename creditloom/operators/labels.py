"""Default labels: a cardholder is a defaulter if any of their cards has been past due."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, try_divide

from creditloom.columns import BASELINE_FEATURES, LABEL_CODES
from creditloom.functions.bands import SALARY_BRACKETS
from creditloom.functions.codes import default_flag, encode_label
from creditloom.functions.ids import person_id
from creditloom.functions.numbers import truncate
from creditloom.operators.tables import (
    fill_grid,
    lookup_join,
    stack_rows,
    replace_nan_with_null,
)


def with_person_id(cards: DataFrame) -> DataFrame:
    """Add the normalised cardholder id as ``person_id`` and drop rows without one."""
    return (
        replace_nan_with_null(cards)
        .withColumn("person_id", person_id("cnic"))
        .filter(col("person_id") != "")
    )


def default_labels(cards: DataFrame, grace: int = 0) -> DataFrame:
    """Return one row per cardholder with their worst aging, labelled as a default if it exceeds ``grace``."""
    by_holder = with_person_id(cards).groupBy("person_id")
    return (
        by_holder.agg(count("*").alias("card_rows"), F.max("ag").alias("worst_ag"))
        .withColumn("defaulter", default_flag("worst_ag", grace))
        .withColumn("label", encode_label("defaulter"))
    )


def card_holders(cards: DataFrame, grace: int = 0) -> DataFrame:
    """Return each cardholder's worst aging and highest declared salary, which may come from different cards."""
    by_holder = with_person_id(cards).groupBy("person_id")
    return (
        by_holder.agg(
            F.max("ag").alias("worst_ag"),
            F.max("mth_basic_salary").alias("declared_salary"),
        )
        .withColumn("salary_bracket", SALARY_BRACKETS.label("declared_salary"))
        .withColumn("defaulter", default_flag("worst_ag", grace))
    )


def with_labels(
    df: DataFrame, labels_df: DataFrame, how: str = "inner", grace: int = 0
) -> DataFrame:
    """Add ``defaulter`` and ``label``, derived from ``worst_ag``, by joining ``id_number`` to ``person_id``.

    A left join keeps customers without cards.
    """
    flags_df = labels_df.select(
        "person_id", default_flag("worst_ag", grace).alias("defaulter")
    )
    return lookup_join(
        df,
        "id_number",
        flags_df.withColumn("label", encode_label("defaulter")),
        "person_id",
        how,
    )


def with_declared_salary(df: DataFrame, cards: DataFrame, grace: int = 0) -> DataFrame:
    """Add the ``card_holders`` columns, keeping only rows that match a cardholder."""
    return lookup_join(
        df, "id_number", card_holders(cards, grace), "person_id", "inner"
    )


def defaults_by_bracket(holders_df: DataFrame) -> DataFrame:
    """Count defaulters and non-defaulters per declared salary bracket, including empty brackets."""
    counts_df = holders_df.groupBy("salary_bracket").agg(
        count_if(col("defaulter") == "No").alias("non_defaulters"),
        count_if(col("defaulter") == "Yes").alias("defaulters"),
        avg(encode_label("defaulter")).alias("default_rate"),
    )
    brackets = SALARY_BRACKETS.numbered("bracket_no", "salary_bracket")
    return fill_grid(
        counts_df,
        [],
        brackets,
        {"non_defaulters": 0, "defaulters": 0, "default_rate": None},
    )


def class_balance(df: DataFrame) -> DataFrame:
    """Return the row count, share, class weight and number of rows to oversample for each ``label`` class."""
    counts_df = df.agg(
        *[
            count_if(col("label") == code).alias(name)
            for name, code in LABEL_CODES.items()
        ]
    )
    classes_df = counts_df.select(
        "*",
        stack_rows({"defaulter": name, "row_count": col(name)} for name in LABEL_CODES),
    )
    class_size = col("row_count")
    total = col("No") + col("Yes")
    return classes_df.select(
        "defaulter",
        "row_count",
        try_divide(class_size, total).alias("share"),
        try_divide(total, 2 * class_size).alias("class_weight"),
        (greatest(*LABEL_CODES) - class_size).alias("rows_to_add"),
    )


def clean_baseline(baseline: DataFrame) -> DataFrame:
    """Keep the complete, labelled rows of the baseline card study, truncating amounts and dropping unused columns."""
    labelled_df = baseline.filter(col("defaulter").isin(*LABEL_CODES))
    return (
        labelled_df.select(
            "baseline_id", *BASELINE_FEATURES, encode_label("defaulter").alias("label")
        )
        .dropna(subset=BASELINE_FEATURES)
        .withColumns(
            {name: truncate(name) for name in ("avg_bal", "total_transaction_amt")}
        )
    )
