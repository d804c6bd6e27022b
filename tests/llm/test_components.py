import random

import pytest

from creditloom.llm import components
from creditloom.sources.tables import create_local_df
from tests.llm.corpora import brute_force_components


@pytest.mark.parametrize("broadcast_links", [0, components.BROADCAST_LINKS])
def test_roots_match_brute_force_for_chain_star_and_random_graphs(
    spark, monkeypatch, broadcast_links
):
    monkeypatch.setattr(components, "BROADCAST_LINKS", broadcast_links)
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *[(199, leaf) for leaf in range(100, 199)], (5, 5)]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)] * 2
    roots = brute_force_components(300, edges)
    actual = components.find_component_roots(
        create_local_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        {(vertex, roots[vertex]) for edge in edges for vertex in edge}
    )


def test_plan_size_estimate_does_not_compound_across_iterations(spark):
    chain_df = create_local_df(spark, zip(range(12), range(1, 13)), "a long, b long")
    estimated_bytes = (
        components.find_component_roots(chain_df)
        ._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
    )
    assert estimated_bytes < 2**63
