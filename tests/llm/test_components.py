"""Test connected components on worst-case graph topologies."""

import random

import numpy as np

from hearthcast.llm.components import connected_components, union_sets
from hearthcast.sources.tables import create_small_dataframe
from tests.llm.made_up import reference_connected_components


def make_adversarial_edges():
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(300), 300)
    star_edges = [(leaf, 999) for leaf in range(600, 999)]
    random_edges = [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(300)
    ]
    return [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *zip(range(300, 599), range(301, 600)),
        *star_edges,
        *random_edges,
        *star_edges[:5],
        (7, 7),
    ]


def test_handles_long_paths_stars_self_loops_and_duplicate_edges(spark):
    edges_df = create_small_dataframe(
        spark,
        [*make_adversarial_edges(), (None, 1499), (None, None)],
        "node bigint, parent bigint",
    )
    expected = {
        node: root
        for node, root in reference_connected_components(
            range(1500), make_adversarial_edges()
        ).items()
        if node != root
    }
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )


def test_incremental_union_matches_reference():
    roots = np.arange(1500)
    for edge_batch in np.array_split(np.array(make_adversarial_edges()), 7):
        union_sets(roots, *edge_batch.T)
    assert dict(enumerate(roots.tolist())) == reference_connected_components(
        range(1500), make_adversarial_edges()
    )
