import math
from collections import Counter

import numpy as np

from creditloom.llm import jobs
from creditloom.llm.binary_codes import CodeSearch, Quantiser, embedding_components
from creditloom.sources.tables import read_table, create_local_df
from tests.llm.corpora import brute_force_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = brute_force_components(len(unit_vectors), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


def test_similarity_estimates_are_unbiased_and_within_error_bounds():
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 3, (0.93, math.sqrt(1 - 0.93**2))
    errors = []
    for seed in range(300):
        quantiser = Quantiser(seed)
        signs, factors = map(np.array, zip(*map(quantiser.encode, pair)))
        estimate = quantiser.estimates(signs, factors, 64)[0, 1]
        errors.append(
            (estimate - 0.93)
            / quantiser.deviations(factors, signs.shape[2], 0.93)[0, 1]
        )
    assert (
        abs(np.mean(errors)) < 0.15
        and 0.5 < np.std(errors) < 1
        and np.abs(errors).max() < 4
    )


def test_tiled_search_matches_brute_force_near_threshold(spark):
    rng = np.random.default_rng(0)
    cluster_ids = np.concatenate([np.zeros(300, int), rng.integers(60, size=500)])
    noise = rng.choice([0, 0.2, 0.27, 0.35], (800, 1)) * rng.standard_normal((800, 48))
    vectors = (rng.standard_normal((60, 48))[cluster_ids] + noise).astype(np.float32)
    labels = rng.integers(2, size=800)
    df = create_local_df(
        spark, zip(range(800), vectors.tolist(), labels.tolist()), SCHEMA
    ).repartition(3)
    components_df = embedding_components(df, CodeSearch(recall=1 - 1e-7, slice_rows=40))
    assert sorted(components_df.collect()) == brute_force_duplicates(
        vectors.astype(float), labels
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    unmatched_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 0),
        (None, [-1.0, 1.0], 0),
    ]
    matched_rows = [
        (30, [1.0, 1.0], 0),
        (30, [1.0, 1.0], 0),
        (31, [3e38, 3e38], 0),
        (None, [1e-30, 1e-30], 0),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, unmatched_rows + matched_rows, SCHEMA)
    )
    assert Counter(embedding_components(df).collect()) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in matched_rows]
    )
    assert embedding_components(df.limit(0)).collect() == []


def test_near_duplicate_embeddings_job_matches_brute_force(spark, tiny):
    _, vectors, labels = map(
        np.array, zip(*sorted(read_table(spark, tiny, "embeddings").collect()))
    )
    assert sorted(
        jobs.near_duplicate_embeddings(spark, tiny).collect()
    ) == brute_force_duplicates(vectors, labels)
