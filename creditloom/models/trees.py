"""Convert tree ensembles to queryable DataFrames with one row per node.

A tree's root is ``node_no`` 1, and node n has children 2n and 2n + 1. Rows at or below an internal
node's ``threshold`` go to 2n. A leaf's ``leaf_value`` is its contribution to the ensemble's output.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from creditloom.columns import VECTOR_COL
from creditloom.models.booster import Booster
from creditloom.models.forest import LAST_BIN, Forest
from creditloom.runtime import broadcast_object, new_shared_path, run_concurrently


def booster_nodes(
    spark: SparkSession, booster: Booster, feature_names: Sequence[str]
) -> DataFrame:
    """Return one row per booster node, labelling splits with ``feature_names``."""
    return _ensemble_nodes(
        spark, booster.trees, feature_names, col("prediction") * booster.rate
    )


def forest_nodes(
    spark: SparkSession, forest: Forest, feature_names: Sequence[str]
) -> DataFrame:
    """Return one row per forest node, labelling splits with ``feature_names``."""
    get_broadcast = broadcast_object(
        spark, (forest.trees, forest.edges, forest.nodes, list(feature_names))
    )

    def iter_node_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_trees, bin_edges, nodes, names = get_broadcast()
        for batch in batches:
            in_batch = np.isin(nodes.tree, batch["id"].to_numpy())
            tree_idx, node_no, node_value, feature_idx, split_bin, _ = (
                column[in_batch] for column in nodes
            )
            is_leaf = split_bin == LAST_BIN
            yield pa.record_batch(
                {
                    "tree_idx": tree_idx,
                    "node_no": node_no,
                    "feature": pa.array(names).take(
                        pa.array(feature_idx, mask=is_leaf)
                    ),
                    "threshold": pa.array(
                        bin_edges[feature_idx, split_bin], mask=is_leaf
                    ),
                    "leaf_value": pa.array(node_value / num_trees, mask=~is_leaf),
                }
            )

    schema = (
        "tree_idx int, node_no int, feature string, threshold double, leaf_value double"
    )
    return spark.range(forest.trees).mapInArrow(iter_node_batches, schema)


def _ensemble_nodes(
    spark: SparkSession,
    models: Sequence[Model],
    feature_names: Sequence[str],
    leaf_value: Column,
) -> DataFrame:
    """Union the nodes of several MLlib forests, numbering trees consecutively across models."""

    def extract_nodes(model: Model, tree_offset: int) -> DataFrame:
        # MLlib only exposes tree nodes to Python through the saved model files.
        model_path = new_shared_path(spark, "trees")
        model.save(model_path)
        tree_idx = (col("treeID") + tree_offset).alias("tree_idx")
        return spark.read.parquet(f"{model_path}/data").select(tree_idx, "nodeData.*")

    offsets = accumulate((model.getNumTrees for model in models), initial=0)
    node_dfs = run_concurrently(
        spark,
        [
            partial(extract_nodes, model, offset)
            for model, offset in zip(models, offsets)
        ],
    )
    is_internal = col("leftChild") >= 0
    nodes_df = reduce(DataFrame.union, node_dfs).select(
        "tree_idx",
        "id",
        "leftChild",
        "rightChild",
        when(is_internal, lit(list(feature_names))[col("split.featureIndex")]).alias(
            "feature"
        ),
        when(is_internal, col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        when(~is_internal, leaf_value).alias("leaf_value"),
    )
    numbered_df = nodes_df.groupBy("tree_idx").applyInArrow(
        _number_nodes, nodes_df.schema.toNullable().add("node_no", "integer")
    )
    return numbered_df.select(
        "tree_idx", "node_no", "feature", "threshold", "leaf_value"
    )


def _number_nodes(tree: pa.Table) -> pa.Table:
    """Add a heap-style ``node_no``. MLlib assigns ids depth first, so parents sort before their children."""
    node_ids, left_ids, right_ids = (
        tree[name].to_pylist() for name in ("id", "leftChild", "rightChild")
    )
    node_numbers = {0: 1}
    for node_id, left_id, right_id in sorted(zip(node_ids, left_ids, right_ids)):
        if left_id >= 0:
            node_numbers[left_id], node_numbers[right_id] = (
                2 * node_numbers[node_id],
                2 * node_numbers[node_id] + 1,
            )
    return tree.append_column(
        "node_no", pa.array([node_numbers[node_id] for node_id in node_ids], pa.int32())
    )


def _leaf_sql_expression(
    splits: Mapping[int, Row], feature_names: Sequence[str], node_no: int = 1
) -> str:
    if node_no not in splits:
        return str(node_no)
    condition = f"{VECTOR_COL}[{feature_names.index(splits[node_no].feature)}] <= {splits[node_no].threshold!r}D"
    left_sql, right_sql = (
        _leaf_sql_expression(splits, feature_names, 2 * node_no + side)
        for side in (0, 1)
    )
    return f"IF({condition}, {left_sql}, {right_sql})"


def with_node_counts(
    nodes_df: DataFrame, labelled_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Add ``row_count`` and ``defaulters`` for the rows that reach each node of a small ensemble.

    Each tree is compiled to a nested SQL ``IF`` expression. Rows are counted per leaf in a single pass,
    and the leaf counts are then rolled up to all ancestor nodes.
    """
    splits_by_tree: dict[int, dict[int, Row]] = {}
    for node in nodes_df.collect():
        splits = splits_by_tree.setdefault(node.tree_idx, {})
        if node.feature is not None:
            splits[node.node_no] = node
    leaves = array(
        *[
            expr(_leaf_sql_expression(splits_by_tree[tree], feature_names))
            for tree in sorted(splits_by_tree)
        ]
    )
    leaf_counts_df = (
        labelled_df.select("label", posexplode(leaves).alias("tree_idx", "leaf"))
        .groupBy("tree_idx", "leaf")
        .agg(count("*").alias("row_count"), F.sum("label").alias("defaulters"))
    )
    ancestors = expr(
        "transform(sequence(0, length(bin(leaf)) - 1), up -> shiftright(leaf, up))"
    )
    node_counts_df = (
        leaf_counts_df.withColumn("node_no", explode(ancestors))
        .groupBy("tree_idx", "node_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("defaulters").alias("defaulters"),
        )
    )
    return nodes_df.join(node_counts_df, ["tree_idx", "node_no"], "left").fillna(
        0, ["row_count", "defaulters"]
    )
