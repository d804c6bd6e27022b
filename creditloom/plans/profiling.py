"""Jobs that profile the modelling inputs and the logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.columns import NOMINAL_FEATURES
from creditloom.operators import profiling
from creditloom.sources.tables import read_table

PROFILED_CATEGORIES = ("nationality", *NOMINAL_FEATURES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing-value count of every column in both modelling input tables."""
    extract_profile, baseline_profile = (
        profiling.profile_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("customer_extract", "card_baseline")
    )
    return extract_profile.unionByName(baseline_profile)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by nationality and by each nominal feature, ranking values by descending frequency."""
    return profiling.value_counts(
        read_table(spark, data_dir, "customer_extract"), PROFILED_CATEGORIES
    )


def prediction_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram of each model's predicted probabilities."""
    return profiling.histogram(
        read_table(spark, data_dir, "score_log"), "default_prob", "model_name", bins
    )
