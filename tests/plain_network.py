"""Brute-force reference implementations of the distributed geometry and graph algorithms."""

import math

import numpy as np


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return {node: min(component) for node, component in component_by_node.items()}


def page_rank(
    n_nodes: int, edges: list[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the out-degree and PageRank score of nodes numbered from 0. Duplicate edges add weight."""
    src, dst = np.array(edges).T
    out_degree = np.bincount(src, minlength=n_nodes)
    score = np.ones(n_nodes)
    for _ in range(200):
        inflow = (
            np.bincount(dst, score[src] / out_degree[src], n_nodes)
            + score[out_degree == 0].sum() / n_nodes
        )
        score = 0.15 + 0.85 * inflow
    return out_degree, score
