"""Jobs that encode, scale and bin features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import (
    BASELINE_FEATURES,
    NOMINAL_FEATURES,
    NUMERIC_CANDIDATES,
    NUMERIC_FEATURES,
)
from creditloom.operators import scaling
from creditloom.operators.preparation import (
    Preparation,
    one_hot_encode_long,
    fit_min_max_bounds,
    build_level_table,
)
from creditloom.plans.inputs import load_baseline, labelled_customers
from creditloom.sources.outputs import Outputs
from creditloom.sources.tables import read_table

# Number of equal-frequency bins for each tenure or age column.
TENURE_BINS = {"relationship": 3, "account_op_age": 2, "now_age": 2}


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit category levels on labelled customers, save them and one-hot encode all customers."""
    fitted_levels = build_level_table(
        labelled_customers(spark, data_dir), NOMINAL_FEATURES
    )
    levels = Outputs(spark, output_dir).table("levels", fitted_levels)
    return one_hot_encode_long(
        read_table(spark, data_dir, "customer_extract"),
        "row_id",
        NOMINAL_FEATURES,
        levels,
    )


def min_max_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit min-max bounds on labelled customers, save them and scale the numeric features of all customers."""
    bounds = Preparation(
        fit_min_max_bounds(labelled_customers(spark, data_dir), NUMERIC_FEATURES)
    )
    Outputs(spark, output_dir).table("bounds", bounds.as_table(spark))
    scaled_cols = [feature.value().alias(feature.name) for feature in bounds.inputs]
    return read_table(spark, data_dir, "customer_extract").select(
        "row_id", *scaled_cols
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the baseline features to zero mean and unit variance."""
    baseline = load_baseline(spark, data_dir).drop("label")
    return scaling.Standardiser.fit(baseline, BASELINE_FEATURES).apply(baseline)


def quantile_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    bins_per_column: Mapping[str, int] = TENURE_BINS,
) -> DataFrame:
    """Discretise tenure, account age and customer age into exact equal-frequency bins."""
    customers = read_table(spark, data_dir, "customer_extract")
    edges = scaling.compute_exact_bin_edges(customers, bins_per_column)
    return customers.select(
        "row_id",
        *[scaling.bin_number(name, edges[name]).alias(f"{name}_bin") for name in edges],
    )


def quantile_edges_approx(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for every numeric candidate feature in one pass."""
    return scaling.compute_approx_bin_edges(
        read_table(spark, data_dir, "customer_extract"), NUMERIC_CANDIDATES, bins
    )


def row_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each customer's numeric features to unit L2 norm."""
    return scaling.l2_normalize(
        read_table(spark, data_dir, "customer_extract"), "row_id", NUMERIC_FEATURES
    )


def map_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map banking group, product type and address type to their fixed codes."""
    return read_table(spark, data_dir, "customer_extract").select(
        "row_id", *scaling.encode_categories()
    )
