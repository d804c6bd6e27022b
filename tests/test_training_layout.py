"""Tests for training set partitioning. All test data is synthetic."""

from creditloom.models.training_set import build_unbalanced_training_set
from creditloom.operators.preparation import ModelInput, Preparation


def test_training_set_uses_few_large_partitions(spark):
    columns = (
        "id AS row_id",
        "string(id) AS id_number",
        "int(id % 2) AS label",
        "double(id) AS amount",
    )
    training_set = build_unbalanced_training_set(
        spark.range(180_000).selectExpr(*columns), Preparation((ModelInput("amount"),))
    )
    assert training_set.rows.count() == 180_000
    assert (
        training_set.rows.rdd.getNumPartitions()
        == training_set.without_validation().rows.rdd.getNumPartitions()
        == 3
    )
