"""Near-duplicate document detection using the Jaccard similarity of word shingles.

Documents with identical shingle sets are first collapsed into one vertex, so exact duplicates add no further cost.
Chosen Path trees then generate candidates from sketches alone, and only candidate texts are fetched to verify
matches on the full shingle sets.
"""

from functools import partial

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from creditloom.llm.batches import apply_row_udf
from creditloom.llm.chosen_path import ChosenPath, find_candidate_groups, minhash_sketch
from creditloom.llm.components import with_component_minimum
from creditloom.llm.set_links import SLICE_SHINGLES, verify_candidate_links
from creditloom.llm.shingles import shingle_set
from creditloom.operators.tables import broadcast_if_small, disable_broadcast
from creditloom.runtime import checkpoint, stage_as_parquet


def _row_key() -> Column:
    """Build a composite key from the id and text hash that sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _sketch_text(
    width: int, text: str | None
) -> tuple[int, bytes | None, bytes | None]:
    shingles = shingle_set(text, width)
    if not len(shingles):
        return 0, None, None
    return len(shingles), xxhash.xxh3_128_digest(shingles), minhash_sketch(shingles)


def _with_representatives(
    docs: DataFrame, width: int, search: ChosenPath, slice_shingles: int
) -> DataFrame:
    """Return each row's key (``identity``), ``n_shingles`` and the minimum key in its component (``keeper``)."""
    signature = apply_row_udf(
        lambda: partial(_sketch_text, width),
        "n_shingles long, digest binary, sketch binary",
        "text",
    )
    signatures = stage_as_parquet(
        docs.select(_row_key().alias("identity"), signature.alias("of")).select(
            "identity", "of.*"
        )
    )
    unique_sets = stage_as_parquet(
        signatures.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("identity").alias("first"),
            *[first(name).alias(name) for name in ("n_shingles", "sketch")]
        )
        .withColumn("vertex", monotonically_increasing_id())
    )
    candidates = checkpoint(
        find_candidate_groups(unique_sets, search)
        .groupBy("group", "vertex")
        .agg(count("*").alias("hits"))
    )
    candidate_sets = unique_sets.select("vertex", "first", "n_shingles").join(
        disable_broadcast(candidates), "vertex", "semi"
    )
    texts = (
        docs.select(_row_key().alias("first"), "text")
        .join(broadcast_if_small(candidate_sets), "first")
        .drop("first")
    )
    texts = stage_as_parquet(texts.dropDuplicates(["vertex"]))
    edges = verify_candidate_links(
        candidates, texts, width, search.similarity, slice_shingles
    )
    representatives = with_component_minimum(
        unique_sets.select("vertex", "digest", "first"), edges, "first", "keeper"
    )
    return signatures.join(
        disable_broadcast(stage_as_parquet(representatives.select("digest", "keeper"))),
        "digest",
        "left",
    ).select("identity", "n_shingles", coalesce("keeper", "identity").alias("keeper"))


def near_duplicate_components(
    docs: DataFrame,
    width: int = 5,
    search: ChosenPath = ChosenPath(),
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per input row.

    Texts that are null or contain no words match nothing. Null ids sort last. Rows with the same id are compared
    by their own texts, and rows with the same id and text get the same result. Other columns are ignored, and
    empty input produces empty output.
    """
    return _with_representatives(docs, width, search, slice_shingles).select(
        "identity.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        (col("identity") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Keep exactly one full row per component of ``near_duplicate_components``, even if that row is duplicated."""
    key_counts = (
        _with_representatives(docs, width, search, SLICE_SHINGLES)
        .groupBy("identity", (col("identity") == col("keeper")).alias("kept"))
        .count()
    )
    duplicate_keys = checkpoint(key_counts.filter(~col("kept") | (col("count") > 1)))
    keyed_docs = docs.select(_row_key().alias("identity"), struct("*").alias("row"))
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "identity", "anti"
    )
    duplicated_representatives = keyed_docs.join(
        broadcast_if_small(duplicate_keys.filter("kept")), "identity", "semi"
    )
    return unique_docs.union(
        duplicated_representatives.dropDuplicates(["identity"])
    ).select("row.*")
