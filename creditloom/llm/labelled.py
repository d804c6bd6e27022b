"""Size-limited stratified sampling of labelled documents for classifier training."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    struct,
    xxhash64,
)

from creditloom.runtime import checkpoint

HOLDOUT_MODULUS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation; false for a null id."""
    return coalesce(
        crc32(col(id_col).cast("string")) % HOLDOUT_MODULUS == 0, lit(False)
    )


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class StratifiedSample:
    """Samples up to ``rows_per_class`` documents per label, dropping those longer than ``max_chars``.

    Both limits apply only to training, never to scoring.
    """

    rows_per_class: int = 3000
    max_chars: int = 20_000

    def draw(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        extra_cols: Sequence[Column] = (),
    ) -> DataFrame:
        """Sample ``text``, ``extra_cols``, a 0/1 ``label``, a ``weight`` restoring class proportions, and ``draw``.

        Rows are selected by ``draw``, a hash of their id. Null ids and labels are ignored, conflicting labels
        resolve to 1, and duplicate ids resolve to the lexicographically greatest text.
        """
        valid_labels = checkpoint(
            labels.select("doc_id", col(label_col).cast("int").alias("label"))
            .filter(col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id", "semi")
            .withColumn("draw", xxhash64("doc_id"))
        )
        class_counts = dict(valid_labels.groupBy("label").count().collect())
        negatives, positives = (
            valid_labels.filter(col("label") == label)
            .orderBy("draw")
            .limit(self.rows_per_class)
            .withColumn(
                "weight",
                lit(max(1.0, class_counts.get(label, 0) / self.rows_per_class)),
            )
            for label in (0, 1)
        )
        content = struct(coalesce("text", lit("")).alias("text"), *extra_cols)
        return (
            docs.select("doc_id", content.alias("content"))
            .join(broadcast(negatives.union(positives)), "doc_id")
            .groupBy("draw", "label", "weight")
            .agg(F.max("content").alias("content"))
            .select("content.*", "label", "weight", "draw")
            .filter(length("text") <= self.max_chars)
        )
