"""Local reference implementations used to verify the distributed graph algorithms."""

from collections.abc import Hashable, Iterable, Sequence

import numpy as np


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_pagerank(
    nodes: Sequence[Hashable], weights: dict[tuple, int], damping: float = 0.85
) -> dict:
    """Compute exact PageRank scores by solving the linear system directly."""
    node_index = {node: position for position, node in enumerate(nodes)}
    num_nodes = len(nodes)
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - damping * transitions,
                np.full(num_nodes, (1 - damping) / num_nodes),
            ),
        )
    )
