"""Test graph distances and topological levels against breadth-first reference implementations."""

import random
from unittest.mock import patch

import pytest

from sparkmart.operators import graphs
from tests.support import assert_rows

EDGES_SCHEMA = "node int, dependent int"


def random_edges(seed):
    rng = random.Random(seed)
    forward_edges = {
        (n, min(79, n + rng.randint(1, 6))) for n in rng.choices(range(79), k=130)
    }
    return sorted(forward_edges | {(70, 62), (50, 50)})


GRAPHS = {
    "no_edges": [],
    "random": random_edges(1),
    "ring": [(n, (n + 1) % 7) for n in range(7)],
    # Path doubling would pair each of the hub's 40 predecessors with all 40 of its successors.
    "hub": [(n, 40) for n in range(40)]
    + [(40, n) for n in range(41, 81)]
    + [(80, 81), (81, 82)],
}


def expected_distances(start, edges):
    distances, frontier, distance = {start: 0}, {start}, 0
    while frontier := {dst for src, dst in edges if src in frontier} - set(distances):
        distance += 1
        distances.update(dict.fromkeys(frontier, distance))
    return [(node, start, distance) for node, distance in distances.items() if distance]


def expected_levels(nodes, edges):
    levels, level = {}, 0
    while (
        ready := set(nodes)
        - set(levels)
        - {dst for src, dst in edges if src not in levels}
    ):
        level += 1
        levels.update(dict.fromkeys(ready, level))
    return [(node, levels.get(node)) for node in nodes]


@pytest.fixture
def as_if_large(monkeypatch):
    """Simulate a large graph, where a hub node can disable path doubling."""
    monkeypatch.setattr(graphs, "_ALWAYS_AFFORDABLE", 0)


@pytest.mark.parametrize("name", GRAPHS)
def test_distances_match_reference(frame, as_if_large, name):
    starts = [0, 3, 45, 999]
    starts_df = frame("node int, start int", *zip(starts, starts))
    expected = [
        row for start in starts for row in expected_distances(start, GRAPHS[name])
    ]
    assert_rows(
        graphs.compute_distances(starts_df, frame(EDGES_SCHEMA, *GRAPHS[name])),
        expected,
    )


@pytest.mark.parametrize("name", GRAPHS)
def test_topological_levels_match_reference(frame, as_if_large, name):
    levels_df = graphs.compute_topological_levels(
        frame("node int", *zip(range(90))), frame(EDGES_SCHEMA, *GRAPHS[name])
    )
    assert_rows(levels_df, expected_levels(range(90), GRAPHS[name]))


def test_long_chain_converges_in_few_iterations(frame, as_if_large):
    chain_df = frame(EDGES_SCHEMA, *[(n, n + 1) for n in range(999)])
    with patch.object(graphs, "checkpoint", wraps=graphs.checkpoint) as checkpoint_spy:
        distances_df = graphs.compute_distances(frame("node int", (0,)), chain_df)
    assert_rows(distances_df, [(n, n) for n in range(1, 1000)])
    assert checkpoint_spy.call_count <= 22
    levels_df = graphs.compute_topological_levels(
        frame("node int", *zip(range(1000))), chain_df
    )
    assert_rows(levels_df, [(n, n + 1) for n in range(1000)])


def test_small_hub_does_not_slow_convergence_of_downstream_chain(frame):
    edges = GRAPHS["hub"] + [(n, n + 1) for n in range(82, 139)]
    with patch.object(graphs, "checkpoint", wraps=graphs.checkpoint) as checkpoint_spy:
        levels_df = graphs.compute_topological_levels(
            frame("node int", *zip(range(140))), frame(EDGES_SCHEMA, *edges)
        )
    assert_rows(levels_df, expected_levels(range(140), edges))
    assert checkpoint_spy.call_count <= 12
