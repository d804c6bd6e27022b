import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, floor, format_string, least, length, lit

from creditloom.llm import jobs
from creditloom.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, with_conflicting_columns


def shard_sizes(rows) -> list[int]:
    """Return sorted row counts per shard, asserting that slots are contiguous and in Hilbert curve order."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)
    return sorted(map(len, slots_by_shard.values()))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_shard_statistics_allow_data_skipping_on_either_dimension(spark, tmp_path):
    id_col = col("id")
    grid_df = spark.range(4096).select(
        id_col.alias("doc_id"),
        exp(id_col % 64).alias("x"),
        format_string("%02d", floor(id_col / 64)).alias("y"),
    )
    manifest = write_shards(
        assign_shards(grid_df, ["x", "y"], 16), str(tmp_path / "shards"), ["x", "y"]
    ).collect()
    assert [shard.n_rows for shard in manifest] == [256] * 16
    assert sum(shard.min_x <= 1e9 <= shard.max_x for shard in manifest) == 4
    assert sum(shard.min_y <= "40" <= shard.max_y for shard in manifest) == 4


def test_skewed_data_is_balanced_by_weight_regardless_of_partitioning(spark):
    id_col = col("id")
    skewed_df = spark.range(900).select(
        id_col.alias("doc_id"), least(id_col, lit(300)).alias("x"), id_col.alias("size")
    )
    first_rows, second_rows = (
        assign_shards(skewed_df.repartition(n), ["x"], 7, weight="size").collect()
        for n in (1, 5)
    )
    assert (
        sorted(first_rows) == sorted(second_rows) and len(shard_sizes(first_rows)) == 7
    )
    weights = [
        sum(row.size for row in first_rows if row.shard == shard) for shard in range(7)
    ]
    assert np.abs(weights - np.mean(weights)).max() < 900


def test_preserves_columns_for_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)).withColumn(
        "shard", length("text")
    )
    sharded_df = assign_shards(docs, ["shard", "label"], 4)
    rows = sharded_df.collect()
    assert sharded_df.columns == [*docs.columns, "curve_index", "slot"]
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS) and {
        row.weight for row in rows
    } == {"mine"}
    assert shard_sizes(rows) == [3, 3, 3, 4]
    assert assign_shards(make_documents(spark, []), ["text"], 4).collect() == []


def test_shard_plan_job_produces_forty_balanced_shards(spark, tiny):
    rows = jobs.shard_plan(spark, tiny).collect()
    texts = dict(jobs.read_documents(spark, tiny).select("doc_id", "text").collect())
    sizes = shard_sizes(rows)
    assert len(sizes) == 40 and sizes[-1] - sizes[0] <= 1
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode()) + 16 for doc_id, text in texts.items()
    }
