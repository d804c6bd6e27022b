"""Near-duplicate embedding search using error-bounded binary quantisation (based on RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and quantised to its sign bits plus a correction factor: the cosine between
the signs and the rotated vector. The signs divided by that factor are an unbiased estimate of the vector, with
an error of known norm in a random direction. Each vector is encoded under two independent rotations, so the dot
product of one vector's first estimate and another's second is an unbiased estimate of their cosine similarity.

Candidate generation shuffles only the codes. Vectors are bucketed in LSH tables keyed by a few code bits, and a
pair is pruned when the upper confidence bound of its similarity is below the threshold. Full vectors are joined
only for the remaining pairs, which are verified in double precision. Pairs are stored as bitmaps, never as rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    xxhash64,
)

from creditloom.llm.batches import apply_row_udf
from creditloom.llm.components import find_matrix_roots, with_component_minimum
from creditloom.llm.frames import tile_buckets
from creditloom.runtime import checkpoint, stage_as_parquet

MIN_CODE_BITS = 256
MIN_KEY_BITS = 4

_BUCKET_COLS = ["label", "dimension", "table", "key"]
_TILE_COLS = [*_BUCKET_COLS, "low_slice", "high_slice"]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)


def _unpack_bits(packed: pa.ChunkedArray) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b"".join(packed.to_pylist()), np.uint8)).reshape(
        len(packed), -1
    )


class Quantiser:
    """Binary quantiser with error bounds. Rotations are derived from the seed, so they need not be broadcast."""

    def __init__(self, seed: int):
        self._seed = seed
        self._known: dict[int, np.ndarray] = {}

    def encode(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a vector's sign bits and correction factor under each of the two rotations."""
        rotated = self._rotations(len(vector)) @ _l2_normalise(vector)
        return rotated > 0, np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])

    def estimates(
        self, signs: np.ndarray, factors: np.ndarray, dimension: int
    ) -> np.ndarray:
        """Return unbiased estimates of pairwise cosine similarity from stacked ``encode`` outputs."""
        corrected = (2.0 * signs - 1) / (
            factors[:, :, None] * math.sqrt(signs.shape[2])
        )
        first, second = (corrected.swapaxes(0, 1) @ self._rotations(dimension)).astype(
            np.float32
        )
        return first @ second.T

    @staticmethod
    def deviations(
        factors: np.ndarray, code_bits: int, min_cosine: float
    ) -> np.ndarray:
        """Bound the standard deviation of ``estimates`` for pairs whose true similarity is at least ``min_cosine``."""
        first, second = (1 / factors.T**2 - 1).clip(0).astype(np.float32)
        return np.sqrt(
            ((1 - min_cosine**2) * (first[:, None] + second) + first[:, None] * second)
            / (code_bits - 1)
        )

    def _rotations(self, dimension: int) -> np.ndarray:
        """Return two cached random rotation matrices for vectors zero-padded to a multiple of 64 dimensions."""
        if dimension not in self._known:
            shape = (2, max(MIN_CODE_BITS, -(-dimension // 64) * 64), dimension)
            q, r = np.linalg.qr(
                np.random.default_rng(self._seed).standard_normal(shape)
            )
            self._known[dimension] = q * np.sign(r.diagonal(axis1=1, axis2=2))[:, None]
        return self._known[dimension]


@dataclass(frozen=True)
class CodeSearch:
    """Search parameters. A pair at the ``cosine`` threshold collides in some LSH table with probability ``recall``.

    Upper confidence bounds are ``deviations`` standard deviations above the estimates. Hash keys are sized for
    buckets of about ``slice_rows`` rows, and oversized buckets are split into tiles.
    """

    cosine: float = 0.93
    recall: float = 0.9999
    deviations: float = 5.0
    slice_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.cosine <= 1 and 0 < self.recall < 1 and self.slice_rows >= 1):
            raise ValueError(
                f"Cosine and recall must be shares, and a slice must hold a row, unlike in {self}."
            )


def _quantise_vectors(
    vectors_df: DataFrame, config: CodeSearch, max_label_count: int
) -> DataFrame:
    """Replace each ``vector`` with its ``dimension``, ``signs``, ``factors`` and ``keys`` (one per LSH table)."""
    key_bits = max(MIN_KEY_BITS, (max_label_count // config.slice_rows).bit_length())
    miss_probability = 1 - (1 - math.acos(config.cosine) / math.pi) ** key_bits
    n_tables = (
        math.ceil(math.log(1 - config.recall, miss_probability))
        if miss_probability
        else 1
    )
    rng = np.random.default_rng(config.seed)
    bit_indices = np.array(
        [
            rng.choice(2 * MIN_CODE_BITS, key_bits, replace=False)
            for _ in range(n_tables)
        ]
    )
    quantiser = Quantiser(config.seed)

    def encode(vector: list[float]) -> tuple:
        signs, factors = quantiser.encode(np.array(vector, np.float64))
        keys = signs.ravel()[bit_indices] @ (1 << np.arange(key_bits))
        return (
            len(vector),
            np.packbits(signs).tobytes(),
            factors.tolist(),
            keys.tolist(),
        )

    code = apply_row_udf(
        lambda: encode,
        "dimension int, signs binary, factors array<float>, keys array<long>",
        "vector",
    )
    return vectors_df.select("vertex", "label", code.alias("code")).select(
        "vertex", "label", "code.*"
    )


def _find_candidate_pairs(codes_df: DataFrame, config: CodeSearch) -> DataFrame:
    """Prune pairs by confidence bound and return each tile's candidate vertices with a bitmap of their ``partners``."""
    quantiser = Quantiser(config.seed)

    def prune_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vertex")
        _, dimension, table_index, _, low_slice, high_slice = (
            tile[name][0].as_py() for name in _TILE_COLS
        )
        signs = _unpack_bits(tile["signs"]).reshape(len(tile), 2, -1)
        factors = _to_matrix(tile["factors"])
        margins = config.deviations * quantiser.deviations(
            factors, signs.shape[2], config.cosine
        )
        candidates = np.triu(
            quantiser.estimates(signs, factors, dimension) + margins >= config.cosine, 1
        )
        # Deduplicate pairs: keep each only in its own tile of the first table where it collides.
        groupings = [
            *_to_matrix(tile["keys"]).T[:table_index],
            *[tile["slice"].to_numpy()] * (low_slice != high_slice),
        ]
        for group_ids in groupings:
            candidates &= group_ids[:, None] != group_ids
        (indices,) = (candidates.any(axis=0) | candidates.any(axis=1)).nonzero()
        partners = pa.array(
            map(bytes, np.packbits(candidates[np.ix_(indices, indices)], axis=1)),
            pa.binary(),
        )
        return (
            tile.select([*_TILE_COLS, "vertex"])
            .take(indices)
            .append_column("partners", partners)
        )

    tiles_df = tile_buckets(
        codes_df.select("*", posexplode("keys").alias("table", "key")),
        _BUCKET_COLS,
        "vertex",
        config.slice_rows,
    )
    schema = tiles_df.select(
        *_TILE_COLS, "vertex", col("signs").alias("partners")
    ).schema.toNullable()
    return tiles_df.groupBy(*_TILE_COLS).applyInArrow(prune_tile, schema)


def _verify_candidate_pairs(
    candidates_df: DataFrame, vectors_df: DataFrame, config: CodeSearch
) -> DataFrame:
    """Check exact similarity. Per tile and vertex, return the matched row count and the smallest reachable vertex."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vertex")
        unit_vectors = _l2_normalise(_to_matrix(tile["vector"]).astype(np.float64))
        adjacency = _unpack_bits(tile["partners"])[:, : len(tile)].astype(bool)
        for unit_vector, neighbours in zip(unit_vectors, adjacency, strict=True):
            neighbours[neighbours.nonzero()] = (
                unit_vectors[neighbours] @ unit_vector >= config.cosine
            )
        adjacency |= adjacency.T
        vertices = tile["vertex"]
        match_counts = adjacency @ tile["copies"].to_numpy()
        return pa.table(
            {
                "vertex": vertices,
                "reached": match_counts,
                "root": vertices.take(find_matrix_roots(adjacency)),
            }
        )

    tiles_df = candidates_df.join(
        vectors_df.select("vertex", "vector", "copies"), "vertex"
    )
    return tiles_df.groupBy(*_TILE_COLS).applyInArrow(
        verify_tile, "vertex long, reached long, root long"
    )


def embedding_components(
    df: DataFrame,
    config: CodeSearch = CodeSearch(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = "label",
) -> DataFrame:
    """Return each row's ``key_col``, ``n_links``, ``component_id`` (its component's smallest key) and ``kept`` flag.

    Only vectors with the same length and the same non-null ``group_col`` are compared. Null vectors, zero vectors
    and vectors with null or non-finite elements never match. Identical vectors are deduplicated before the search,
    and duplicate rows match each other. A null key never identifies a component, and is kept only if its component
    has no non-null key. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    input_df = df.select(
        col(key_col), col(vector_col), col(group_col) if group_col else lit(0)
    ).toDF("id", "vector", "label")
    is_valid = (
        col("label").isNotNull()
        & forall("vector", lambda value: F.abs(value) < math.inf)
        & exists("vector", lambda value: value != 0)
    )
    digest = array(*[xxhash64(lit(salt), "label", "vector") for salt in range(2)])
    input_df = input_df.withColumn("digest", when(is_valid, digest))
    vectors_df = stage_as_parquet(
        input_df.filter(is_valid)
        .groupBy("digest", "label")
        .agg(
            F.first("vector").alias("vector"),
            F.min("id").alias("first_id"),
            count("*").alias("copies"),
        )
        .withColumn("vertex", monotonically_increasing_id())
    )
    max_label_count = (
        vectors_df.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    codes_df = stage_as_parquet(_quantise_vectors(vectors_df, config, max_label_count))
    matches_df = checkpoint(
        _verify_candidate_pairs(
            _find_candidate_pairs(codes_df, config), vectors_df, config
        )
    )

    edges_df = matches_df.select(
        col("vertex").alias("a"), col("root").alias("b")
    ).distinct()
    match_counts_df = matches_df.groupBy("vertex").agg(
        F.sum("reached").alias("reached")
    )
    n_links = col("copies") - 1 + coalesce("reached", lit(0))
    components_df = checkpoint(
        with_component_minimum(vectors_df, edges_df, "first_id", "component_id")
        .join(match_counts_df, "vertex", "left")
        .select("digest", "component_id", n_links.alias("n_links"))
    )
    component_id = coalesce("component_id", "id")
    return input_df.join(components_df, "digest", "left").select(
        col("id").alias(key_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
