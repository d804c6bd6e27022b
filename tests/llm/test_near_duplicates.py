import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from creditloom.llm import jobs
from creditloom.llm.chosen_path import ChosenPath, find_candidate_groups, minhash_sketch
from creditloom.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from creditloom.llm.set_links import jaccard_adjacency
from creditloom.llm.shingles import shingle_set
from creditloom.runtime import stage_as_parquet
from creditloom.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    make_text,
    brute_force_components,
    with_conflicting_columns,
)


def brute_force_duplicates(
    texts: list[str], width: int, threshold_pct: int
) -> list[tuple]:
    word_lists = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        for words in word_lists
    ]
    pairs = itertools.combinations(enumerate(shingles), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in enumerate(brute_force_components(len(shingles), edges))
    ]


def test_only_ascii_case_and_whitespace_are_normalised():
    assert (shingle_set("A\x0bb\r\nC  a B c", 3) == shingle_set("a b c a b", 3)).all()
    assert shingle_set("É", 3) != shingle_set("é", 3) and shingle_set(
        "a b", 3
    ) != shingle_set("b a", 3)
    assert [
        len(shingle_set(text, 3)) for text in (None, " ", "a\xa0b\xa0c\xa0d", "a b c d")
    ] == [0, 0, 1, 2]


def test_jaccard_threshold_is_inclusive():
    sets = [np.arange(size, dtype=np.uint64) for size in (100, 85, 84)]
    assert jaccard_adjacency(sets, 0.85)[0, 1:].tolist() == [True, False]


def test_candidates_include_pairs_at_threshold_and_exclude_disjoint_sets(spark):
    elements = np.random.default_rng(0).integers(
        2**63, size=(1_500, 100), dtype=np.uint64
    )
    sketches = [
        minhash_sketch(subset)
        for base_set in elements
        for subset in (base_set[:90], base_set[10:])
    ]
    groups_df = find_candidate_groups(
        create_local_df(spark, enumerate(sketches), "vertex long, sketch binary"),
        ChosenPath(0.8),
    )
    candidates = groups_df.filter(col("group") != col("vertex")).distinct().collect()
    assert len(candidates) >= 1_497 and all(
        group % 2 == 0 and vertex == group + 1 for group, vertex in candidates
    )


def test_tree_count_grows_with_set_count_and_recall():
    assert ChosenPath(1.0).trees(10**9) == 1
    assert (
        ChosenPath().trees(100)
        < ChosenPath().trees(10**9)
        < ChosenPath(recall=0.9999).trees(10**9)
    )
    with pytest.raises(ValueError, match="shares"):
        ChosenPath(recall=1)


def test_deep_trees_and_sliced_groups_match_brute_force(spark):
    base_text = make_text("hot", 150)
    template = make_text("template", 60)
    texts = [replace_words(base_text, i, i % 7) for i in range(200)]
    texts += [replace_words(texts[i], -i, 2) for i in range(6, 200, 7)]
    texts += [f"{template} {make_text(i, 40)}" for i in range(150)]
    texts += [replace_words(texts[-i], i, 2) for i in range(1, 60)]
    texts += itertools.accumulate(
        range(12),
        lambda text, step: replace_words(text, step, 2),
        initial=make_text("chain", 100),
    )
    search = ChosenPath(0.85, leaf_size=4)
    components_df = near_duplicate_components(
        make_documents(spark, enumerate(texts)), 3, search, slice_shingles=20_000
    )
    assert sorted(components_df.collect()) == brute_force_duplicates(texts, 3, 85)


def test_assigns_components_to_edge_case_rows(spark):
    components_df = near_duplicate_components(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    ).drop("n_shingles")
    root_rows = [
        (doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5, 6, 7, 7, 8, 8, None, None)
    ]
    assert Counter(components_df.collect()) == Counter([*root_rows, (None, 7, False)])


def test_deduplication_keeps_one_row_per_component(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (9, make_text("twice", 80) + " more")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        set(EDGE_CASE_ROWS) - {(None, make_text("twice", 80))}
    )


def test_near_duplicate_documents_job_matches_brute_force(spark, tiny):
    texts = [
        row.text for row in jobs.read_documents(spark, tiny).orderBy("doc_id").collect()
    ]
    assert sorted(
        jobs.near_duplicate_documents(spark, tiny).collect()
    ) == brute_force_duplicates(texts, 3, 85)


def test_highly_compressible_texts_and_sketches_are_not_broadcast(spark, stored_plans):
    texts = [replace_words(make_text("copied", 150), i, i % 6) for i in range(40)]
    docs = make_documents(spark, enumerate(texts))
    components_df = stage_as_parquet(
        near_duplicate_components(docs, 3, ChosenPath(0.85), slice_shingles=5_000)
    )
    assert sorted(components_df.collect()) == brute_force_duplicates(texts, 3, 85)
    assert stored_plans and not any(
        "BroadcastExchange" in plan for plan in stored_plans
    )
