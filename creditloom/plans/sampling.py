"""Jobs that split the labelled rows and balance their classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditloom.columns import (
    BASELINE_FEATURES,
    NOMINAL_FEATURES,
    NUMERIC_FEATURES,
    VECTOR_COL,
)
from creditloom.functions.vectors import pack_vector, unpack_vector
from creditloom.operators import clustering, oversampling
from creditloom.operators.neighbours import nearest_neighbours
from creditloom.operators.preparation import Preparation
from creditloom.operators.sampling import (
    NUM_FOLDS,
    ClassCounts,
    with_stratified_folds,
    with_train_test_split,
)
from creditloom.plans.inputs import (
    load_baseline,
    labelled_customers,
    load_modelling_data,
)
from creditloom.runtime import checkpoint
from creditloom.settings import DEFAULT_SETTINGS, Settings
from creditloom.sources.outputs import Outputs
from creditloom.sources.tables import create_local_df


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled customers 70/30 deterministically, keeping each person's accounts in the same subset."""
    return with_train_test_split(
        labelled_customers(spark, data_dir).select("row_id", "id_number", "label"),
        "id_number",
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign labelled customers to cross-validation folds stratified by label."""
    return with_stratified_folds(
        checkpoint(labelled_customers(spark, data_dir).select("row_id", "label")),
        "row_id",
        folds,
    )


def _load_baseline_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_baseline(spark, data_dir).select(
        "baseline_id", "label", pack_vector(BASELINE_FEATURES).alias(VECTOR_COL)
    )


def _load_customer_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    labelled = load_modelling_data(spark, data_dir, settings=settings)
    preparation = Preparation.fit(labelled, NUMERIC_FEATURES, NOMINAL_FEATURES)
    return preparation.apply(labelled).select("row_id", "label", VECTOR_COL)


def _find_minority_neighbours(
    rows: DataFrame, key: str, neighbours: int, recall: float
) -> DataFrame:
    points = rows.filter(col("label") == 1).select(
        lit(0).alias("group_id"),
        col(key).alias("point_id"),
        col(VECTOR_COL).alias("vector"),
    )
    return nearest_neighbours(checkpoint(points), neighbours, recall).withColumnRenamed(
        "point_id", key
    )


def minority_neighbours(
    spark: SparkSession, data_dir: str, *, neighbours: int = 5
) -> DataFrame:
    """Find the exact nearest minority-class neighbours of each defaulter in the baseline dataset."""
    return _find_minority_neighbours(
        _load_baseline_vectors(spark, data_dir), "baseline_id", neighbours, recall=1.0
    )


def minority_neighbours_approx(
    spark: SparkSession, data_dir: str, *, neighbours: int = 10
) -> DataFrame:
    """Find approximate minority-class neighbours in the full feature space, where exact search scans too many cells."""
    return _find_minority_neighbours(
        _load_customer_vectors(spark, data_dir),
        "row_id",
        neighbours,
        oversampling.NEIGHBOUR_RECALL,
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the baseline dataset by oversampling defaulters with SMOTE, and write class counts before and after."""
    baseline = _load_baseline_vectors(spark, data_dir)
    balanced = checkpoint(
        oversampling.smote(baseline, "baseline_id", ClassCounts.of(baseline))
    )
    Outputs(spark, output_dir).table(
        "class_counts", oversampling.balancing_report(balanced)
    )
    return balanced.select("*", *unpack_vector(VECTOR_COL, BASELINE_FEATURES)).drop(
        VECTOR_COL
    )


def training_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster labelled customers with k-means, and write each cluster's centroid and class counts."""
    customers = _load_customer_vectors(spark, data_dir)
    clustered = clustering.with_clusters(customers, "row_id", customers.count())
    summary = Outputs(spark, output_dir).table(
        "clusters", clustering.cluster_summary(clustered)
    )
    return clustering.with_centre_distance(clustered, summary).select(
        "row_id", "label", "cluster_id", "sq_distance"
    )


def cluster_oversampling_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cluster's quota of synthetic defaulters, allocated by defaulter count and by sparsity.

    Use this report to choose the allocation strategy (``sharing``) in a training job's settings.
    """
    customers = _load_customer_vectors(spark, data_dir)
    counts = ClassCounts.of(customers)
    clustered = clustering.with_clusters(customers, "row_id", counts.total)
    cluster_stats = oversampling.cluster_statistics(clustered).collect()
    strategies = oversampling.ALLOCATION_STRATEGIES.values()
    allocations = [
        oversampling.allocate_cluster_quotas(
            cluster_stats, oversampling.synthetic_row_count(counts), strategy
        )
        for strategy in strategies
    ]
    return create_local_df(
        spark,
        [
            (
                c.cluster_id,
                c.goods,
                c.bads,
                c.spread,
                *[quotas.get(c.cluster_id, 0) for quotas in allocations],
            )
            for c in cluster_stats
        ],
        "cluster_id int, non_defaulters bigint, defaulters bigint, defaulter_spread double, "
        "rows_by_defaulters bigint, rows_by_sparsity bigint",
    )


def kmeans_smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Balance labelled customers by oversampling defaulters with k-means SMOTE, and write the class counts."""
    customers = _load_customer_vectors(spark, data_dir, settings)
    balanced = checkpoint(settings.balanced(customers, ClassCounts.of(customers)))
    Outputs(spark, output_dir).table(
        "class_counts", oversampling.balancing_report(balanced)
    )
    return balanced
