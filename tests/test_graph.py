"""Tests for PageRank (against a dense matrix reference) and connected components."""

import random

import numpy as np
import pytest

from shoptrail import schemas
from shoptrail.operators import graph
from tests.support import collect_sorted_rows, table

# Node 3 is dangling (no outgoing edges) and node 5 is isolated.
EDGES = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (1, 3, 1), (2, 0, 1), (4, 3, 5)]


def build_transition_matrix():
    weights = np.zeros((6, 6))
    for src, dst, score in EDGES:
        weights[src, dst] = score
    return weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)


@pytest.mark.parametrize("steps", [1, 5])
def test_pagerank_redistributes_dangling_mass_uniformly(spark, steps):
    transition_matrix = build_transition_matrix()
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1 / 6
    expected = np.full(6, 1 / 6)
    for _ in range(steps):
        expected = 0.15 / 6 + 0.85 * expected @ transition_matrix
    scores_df = graph.pagerank(
        spark.range(6).toDF("aid"), table(spark, EDGES, schemas.COVISITATION), steps
    )
    np.testing.assert_allclose(
        [score for _, score in collect_sorted_rows(scores_df)], expected
    )


def test_connected_components_of_path_and_star_graphs_across_blocks(
    spark, limit_groups
):
    limit_groups(100)
    shuffled_nodes = random.Random(5).sample(range(300, 600), 300)
    edges = [(n, n + 1) for n in range(299)] + [
        sorted(pair) for pair in zip(shuffled_nodes, shuffled_nodes[1:])
    ]
    edges += [(leaf, 799) for leaf in range(600, 799)]
    components_df = graph.connected_components(
        spark.range(802).toDF("aid"), table(spark, edges, "low long, high long")
    )
    expected_components = [range(300), range(300, 600), range(600, 800), [800], [801]]
    assert collect_sorted_rows(components_df) == [
        (aid, component[0], len(component))
        for component in expected_components
        for aid in component
    ]
