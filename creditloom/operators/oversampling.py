"""Class balancing with synthetic defaulters interpolated between real ones.

SMOTE follows Chawla et al. (2002) and k-means SMOTE follows Douzas et al. (2018). Synthetic row ids
come from ``spark.range`` and determine each row's parent, neighbour and interpolation factor (``gap``)
through hashing. This spreads the work evenly even with few defaulters and makes reruns deterministic.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, least, lit, size, sqrt, when

from creditloom.columns import VECTOR_COL
from creditloom.functions.draws import choice, uniform
from creditloom.functions.vectors import between, element_sum
from creditloom.operators.clustering import NUM_CLUSTERS, with_clusters
from creditloom.operators.labels import class_balance
from creditloom.operators.neighbours import nearest_neighbours
from creditloom.operators.ordering import RANGE_COL, with_ranges, with_shuffled_position
from creditloom.operators.sampling import ClassCounts, partitions_for
from creditloom.runtime import checkpoint
from creditloom.sources.tables import create_local_df

log = logging.getLogger(__name__)

# Target recall of the approximate nearest-neighbour search.
NEIGHBOUR_RECALL = 0.97

# Maps the rows of ``cluster_statistics`` to weights that decide how many synthetic rows each cluster gets.
AllocationStrategy = Callable[[Sequence[Row]], list[float]]


def by_defaulters(clusters: Sequence[Row]) -> list[float]:
    """Weight clusters by defaulter count, preserving the distribution of defaulters across clusters."""
    return [cluster.bads for cluster in clusters]


@dataclass(frozen=True)
class SparsityAllocation:
    """Weight clusters by the sparsity of their defaulters, excluding clusters that are too imbalanced.

    A cluster qualifies if ``(goods + 1) / (bads + 1)`` is below ``max_imbalance``, and its weight is
    ``spread ** exponent / bads``. The paper uses a threshold of 1 and sets the exponent to the number of
    features, which is also the default exponent here. With many features, this allocates nearly all
    synthetic rows to one or two clusters.
    """

    exponent: float | None = None
    max_imbalance: float = math.inf

    def _log_weight(self, cluster: Row) -> float:
        if (
            cluster.spread == 0
            or (cluster.goods + 1) / (cluster.bads + 1) >= self.max_imbalance
        ):
            return -math.inf
        exponent = cluster.inputs if self.exponent is None else self.exponent
        return exponent * math.log(cluster.spread) - math.log(cluster.bads)

    def __call__(self, clusters: Sequence[Row]) -> list[float]:
        log_weights = [self._log_weight(cluster) for cluster in clusters]
        if max(log_weights) == -math.inf:
            log.warning(
                "No cluster qualifies by sparsity; sharing the new rows by defaulters instead."
            )
            return by_defaulters(clusters)
        return [math.exp(log_weight - max(log_weights)) for log_weight in log_weights]


ALLOCATION_STRATEGIES: dict[str, AllocationStrategy] = {
    "defaulters": by_defaulters,
    "sparsity": SparsityAllocation(),
}


def synthetic_row_count(counts: ClassCounts) -> int:
    """Return how many rows balance the classes, or 0 if defaulters are fewer than two or not the minority."""
    return max(counts.goods - counts.bads, 0) if counts.bads >= 2 else 0


def smote(
    rows: DataFrame, key: str, counts: ClassCounts, neighbours: int = 5, seed: int = 3
) -> DataFrame:
    """Append synthetic defaulters until the classes are balanced, using exact nearest neighbours.

    ``rows`` needs a unique integer ``key``, a ``label`` and ``VECTOR_COL``. In the result, ``sample_no``
    is the key for original rows and a 1-based sequence number for ``synthetic`` rows, which also record
    their ``parent_id``, ``neighbour_id`` and ``gap``.
    """
    original_df = select_original_samples(rows, key)
    num_synthetic = synthetic_row_count(counts)
    if not num_synthetic:
        return original_df
    synthetic_df = _generate_synthetic_samples(
        original_df.withColumn("group_id", lit(0)),
        {0: (counts.bads, num_synthetic)},
        neighbours,
        seed,
    )
    return original_df.unionByName(synthetic_df.drop("group_id"))


def kmeans_smote(
    rows: DataFrame,
    key: str,
    counts: ClassCounts,
    clusters: int = NUM_CLUSTERS,
    neighbours: int = 10,
    seed: int = 0,
    sharing: AllocationStrategy = by_defaulters,
) -> DataFrame:
    """Oversample like ``smote``, but add ``cluster_id`` and interpolate only within each k-means cluster."""
    clustered_df = with_clusters(
        rows.select(key, "label", VECTOR_COL), key, counts.total, clusters, seed
    )
    original_df = select_original_samples(clustered_df, key, "cluster_id")
    num_synthetic = synthetic_row_count(counts)
    if not num_synthetic:
        return original_df
    cluster_stats = cluster_statistics(original_df).collect()
    quotas = allocate_cluster_quotas(cluster_stats, num_synthetic, sharing)
    if quotas:
        defaulter_counts = {
            cluster.cluster_id: cluster.bads for cluster in cluster_stats
        }
        allocation = {
            cluster_id: (defaulter_counts[cluster_id], quota)
            for cluster_id, quota in quotas.items()
        }
        group_id = col("cluster_id")
        synthetic_cluster_id = col("group_id")
    else:
        log.warning(
            "No cluster holds two defaulters; oversampling all defaulters as one cluster."
        )
        allocation = {0: (counts.bads, num_synthetic)}
        group_id = lit(0)
        synthetic_cluster_id = lit(None).cast("int")
    synthetic_df = _generate_synthetic_samples(
        original_df.withColumn("group_id", group_id),
        allocation,
        neighbours,
        seed,
        NEIGHBOUR_RECALL,
    )
    return original_df.unionByName(
        synthetic_df.withColumn("cluster_id", synthetic_cluster_id).drop("group_id")
    )


def cluster_statistics(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's ``goods`` and ``bads`` counts, defaulter ``spread`` and feature count (``inputs``).

    The spread is the root mean square distance between defaulters. It is derived from their variance,
    which avoids computing pairwise distances.
    """
    is_defaulter = col("label") == 1
    variances = vector_to_array(Summarizer.variance(array_to_vector(VECTOR_COL)))
    stats_df = clustered_df.groupBy("cluster_id", "label").agg(
        count("*").alias("rows"), variances.alias("variances")
    )
    return stats_df.groupBy("cluster_id").agg(
        F.sum(when(is_defaulter, 0).otherwise(col("rows"))).alias("goods"),
        F.sum(when(is_defaulter, col("rows")).otherwise(0)).alias("bads"),
        F.max(when(is_defaulter, sqrt(2 * element_sum("variances")))).alias("spread"),
        F.max(size("variances")).alias("inputs"),
    )


def allocate_cluster_quotas(
    cluster_stats: Sequence[Row], num_synthetic: int, sharing: AllocationStrategy
) -> dict[int, int]:
    """Return non-zero synthetic row quotas by cluster id. Only clusters with at least two defaulters are eligible."""
    eligible = sorted(cluster for cluster in cluster_stats if cluster.bads >= 2)
    quotas = apportion(num_synthetic, sharing(eligible)) if eligible else []
    return {
        cluster.cluster_id: quota for cluster, quota in zip(eligible, quotas) if quota
    }


def apportion(total: int, weights: Sequence[float]) -> list[int]:
    """Split ``total`` into integers proportional to ``weights`` using the largest remainder method."""
    total_weight = sum(map(Fraction, weights))
    exact_quotas = [total * Fraction(weight) / total_weight for weight in weights]
    quotas = [math.floor(quota) for quota in exact_quotas]
    by_remainder = sorted(
        range(len(exact_quotas)), key=lambda i: quotas[i] - exact_quotas[i]
    )
    for i in by_remainder[: total - sum(quotas)]:
        quotas[i] += 1
    return quotas


def balancing_report(oversampled_df: DataFrame) -> DataFrame:
    """Return class counts and proportions before and after oversampling."""
    before_df = class_balance(oversampled_df.filter(~col("synthetic"))).withColumn(
        "stage", lit("before")
    )
    after_df = class_balance(oversampled_df).withColumn("stage", lit("after"))
    return before_df.unionByName(after_df).select(
        "stage", "defaulter", "row_count", "share"
    )


def select_original_samples(
    rows: DataFrame, key: str, *passthrough_cols: str
) -> DataFrame:
    """Project the original rows onto the oversampled output schema."""
    null = lit(None)
    return rows.select(
        lit(False).alias("synthetic"),
        col(key).cast("bigint").alias("sample_no"),
        "label",
        *passthrough_cols,
        null.cast("bigint").alias("parent_id"),
        null.cast("bigint").alias("neighbour_id"),
        null.cast("double").alias("gap"),
        VECTOR_COL,
    )


def _generate_synthetic_samples(
    original_df: DataFrame,
    allocation: Mapping[int, tuple[int, int]],
    neighbours: int,
    seed: int,
    recall: float = 1.0,
) -> DataFrame:
    """Generate synthetic defaulters. ``allocation`` maps each ``group_id`` to its defaulter count and quota."""
    parents_df = original_df.filter(
        (col("label") == 1) & col("group_id").isin(list(allocation))
    )
    points_df = checkpoint(
        parents_df.select("group_id", "sample_no", VECTOR_COL).toDF(
            "group_id", "point_id", "vector"
        )
    )
    neighbour_vectors_df = points_df.select(
        col("point_id").alias("neighbour_id"), col("vector").alias("far_end")
    )
    pairs_df = (
        with_shuffled_position(points_df, ["group_id"], "point_id", seed)
        .join(nearest_neighbours(points_df, neighbours, recall), "point_id")
        .join(neighbour_vectors_df, "neighbour_id")
    )
    return (
        _draw_smote_params(original_df.sparkSession, allocation, neighbours, seed)
        .join(pairs_df, ["group_id", "position", "neighbour_rank"])
        .select(
            lit(True).alias("synthetic"),
            "sample_no",
            lit(1).alias("label"),
            "group_id",
            col("point_id").alias("parent_id"),
            "neighbour_id",
            "gap",
            between("vector", "far_end", "gap").alias(VECTOR_COL),
        )
    )


def _draw_smote_params(
    spark: SparkSession,
    allocation: Mapping[int, tuple[int, int]],
    neighbours: int,
    seed: int,
) -> DataFrame:
    """Return each synthetic row's group, shuffled parent position, neighbour rank and interpolation factor.

    Parents are assigned round-robin, so they are used evenly.
    """
    *start_ids, end_id = accumulate(
        (quota for _, quota in allocation.values()), initial=1
    )
    groups_df = create_local_df(
        spark,
        [
            (range_id, group_id, group_size)
            for range_id, (group_id, (group_size, _)) in enumerate(
                allocation.items(), 1
            )
        ],
        f"{RANGE_COL} int, group_id int, members bigint",
    )
    sample_ids_df = spark.range(1, end_id, numPartitions=partitions_for(end_id)).toDF(
        "sample_no"
    )
    sample_id = col("sample_no")
    group_size = col("members")
    rank = (
        choice(least(group_size - 1, lit(neighbours)), seed, "neighbour", sample_id) + 1
    )
    return (
        with_ranges(sample_ids_df, sample_id, start_ids)
        .join(broadcast(groups_df), RANGE_COL)
        .select(
            sample_id,
            "group_id",
            (sample_id % group_size).alias("position"),
            rank.cast("int").alias("neighbour_rank"),
            uniform(seed, "gap", sample_id).alias("gap"),
        )
    )
