"""In-memory reference implementations for validating the distributed graph algorithms on small graphs.

A graph is an adjacency map from each vertex to its neighbours and their edge weights.
"""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np


def build_graph_from_groups(groups) -> dict:
    graph = {vertex: Counter() for group in groups for vertex in group}
    for group in groups:
        for src, dst in permutations(set(group), 2):
            graph[src][dst] += 1
    return graph


def search(graph: dict, source) -> dict:
    """Run a breadth-first search and return each reachable vertex's hop count and smallest predecessor."""
    visited, frontier = {source: (0, None)}, [source]
    while frontier:
        next_level = {}
        for vertex in sorted(frontier):
            for neighbour in graph[vertex].keys() - visited.keys():
                next_level.setdefault(neighbour, (visited[vertex][0] + 1, vertex))
        visited.update(next_level)
        frontier = list(next_level)
    return visited


def find_connected_components(graph: dict) -> dict:
    """Map each vertex to the set of vertices in its connected component."""
    component_by_vertex = {}
    for vertex in graph:
        if vertex not in component_by_vertex:
            members = frozenset(search(graph, vertex))
            component_by_vertex.update(dict.fromkeys(members, members))
    return component_by_vertex


def pagerank(graph: dict, damping: float = 0.85) -> dict:
    """Compute exact PageRank scores by solving the linear system."""
    index = {vertex: position for position, vertex in enumerate(graph)}
    transitions = np.zeros((len(index), len(index)))
    for vertex, neighbours in graph.items():
        if not neighbours:
            transitions[:, index[vertex]] = 1 / len(index)
        for neighbour, weight in neighbours.items():
            transitions[index[neighbour], index[vertex]] = weight / sum(
                neighbours.values()
            )
    return dict(
        zip(
            index,
            np.linalg.solve(
                np.eye(len(index)) - damping * transitions,
                np.full(len(index), 1 - damping),
            ),
        )
    )


def contract_graph(graph: dict, labels: dict) -> dict:
    contracted = defaultdict(Counter)
    for vertex, neighbours in graph.items():
        contracted[labels[vertex]].update({})
        for neighbour, weight in neighbours.items():
            contracted[labels[vertex]][labels[neighbour]] += weight
    return contracted


def modularity(graph: dict, labels: dict) -> float:
    communities = contract_graph(graph, labels)
    total = sum(weights.total() for weights in communities.values())
    return total and sum(
        weights[label] / total - (weights.total() / total) ** 2
        for label, weights in communities.items()
    )


def louvain(graph: dict) -> dict:
    """Assign each vertex to a community using the sequential Louvain method."""
    strength = {
        vertex: sum(neighbours.values()) for vertex, neighbours in graph.items()
    }
    total = sum(strength.values())
    volume = dict(strength)
    labels = {vertex: vertex for vertex in graph}
    moved = True
    while moved:
        moved = False
        for vertex, neighbours in graph.items():
            current_label = labels[vertex]
            volume[current_label] -= strength[vertex]
            weights = Counter({current_label: 0})
            for neighbour, weight in neighbours.items():
                weights[labels[neighbour]] += weight * (neighbour != vertex)
            gains = {
                label: (
                    weights[label] * total - volume[label] * strength[vertex],
                    label == current_label,
                )
                for label in weights
            }
            labels[vertex] = max(gains, key=gains.get)
            volume[labels[vertex]] += strength[vertex]
            moved |= labels[vertex] != current_label
    if len(set(labels.values())) == len(graph):
        return labels
    coarse_labels = louvain(contract_graph(graph, labels))
    return {vertex: coarse_labels[label] for vertex, label in labels.items()}
