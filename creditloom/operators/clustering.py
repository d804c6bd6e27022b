"""K-means clustering of preprocessed rows, used to oversample defaulters within each cluster."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, lit

from creditloom.columns import VECTOR_COL
from creditloom.functions.vectors import squared_distance, to_matrix
from creditloom.operators.sampling import repartition_for_training

NUM_CLUSTERS = 100
FIRST_PASSES = 20

# A fit has converged when another iteration would reduce the sum of squared distances by at most this fraction.
CONVERGENCE_TOLERANCE = 0.01


def with_clusters(
    rows: DataFrame,
    key: str,
    row_count: int,
    clusters: int = NUM_CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Fit k-means and add ``cluster_id`` to ``row_count`` rows with a unique ``key``, ``label`` and ``VECTOR_COL``.

    MLlib cannot resume a fit, so a model that has not converged is refitted with twice as many iterations.
    """
    if row_count == 0:
        return rows.withColumn("cluster_id", lit(0))
    train_df = repartition_for_training(rows, row_count, [key]).withColumn(
        "features", array_to_vector(VECTOR_COL)
    )
    max_iter = FIRST_PASSES
    while True:
        model = KMeans(
            k=clusters, maxIter=max_iter, tol=0.0, seed=seed, predictionCol="cluster_id"
        ).fit(train_df)
        clustered_df = model.transform(train_df).drop("features")
        converged = model.summary.numIter < max_iter
        if converged or next_iteration_gain(clustered_df) <= CONVERGENCE_TOLERANCE:
            return clustered_df
        max_iter *= 2


def next_iteration_gain(clustered_df: DataFrame) -> float:
    """Return the relative drop in total squared distance from reassigning each row to its nearest centroid."""
    centroid_ids, centroids = map(
        np.array,
        zip(
            *sorted(
                cluster_summary(clustered_df).select("cluster_id", "centre").collect()
            )
        ),
    )

    @arrow_udf("own double, nearest double")
    def compute_sq_distances(vectors: pa.Array, cluster_ids: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        assignments = centroid_ids.searchsorted(cluster_ids), (
            (centroids**2).sum(axis=1) - 2 * points @ centroids.T
        ).argmin(axis=1)
        sq_distances = [
            ((points - centroids[centroid_idx]) ** 2).sum(axis=1)
            for centroid_idx in assignments
        ]
        return pa.StructArray.from_arrays(sq_distances, ["own", "nearest"])

    cost, next_cost = (
        clustered_df.select(compute_sq_distances(VECTOR_COL, "cluster_id").alias("to"))
        .select("to.*")
        .groupBy()
        .sum()
        .first()
    )
    return 0.0 if np.isclose(cost, 0) else 1 - next_cost / cost


def cluster_summary(clustered_df: DataFrame) -> DataFrame:
    """Return the centroid and class counts of each cluster."""
    return clustered_df.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(array_to_vector(VECTOR_COL))).alias("centre"),
        count_if(col("label") == 0).alias("non_defaulters"),
        count_if(col("label") == 1).alias("defaulters"),
    )


def with_centre_distance(clustered_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add ``sq_distance``, the squared distance from each row to its cluster centroid."""
    centroids_df = broadcast(summary_df.select("cluster_id", "centre"))
    distances_df = clustered_df.join(centroids_df, "cluster_id").withColumn(
        "sq_distance", squared_distance(VECTOR_COL, "centre")
    )
    return distances_df.drop("centre")
