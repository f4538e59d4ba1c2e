"""Brute-force reference implementations that follow each algorithm's definition using exact arithmetic."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def group_by_key(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def frequent_itemsets(pairs, support) -> list[tuple]:
    counts = Counter(
        items
        for basket in group_by_key(pairs).values()
        for size in range(1, len(basket) + 1)
        for items in combinations(sorted(basket), size)
    )
    return [
        (items, len(items), count)
        for items, count in counts.items()
        if count >= support
    ]


def pairwise_jaccard(pairs) -> list[tuple]:
    """Return ``a, b, n_shared, similarity`` for each pair of overlapping sets with ``a < b``."""
    sets = group_by_key(pairs)
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a] & sets[b]
    ]


def shortest_paths(edges) -> dict:
    """Run a BFS from every vertex and return ``{root: {vertex: (distance, number of shortest paths)}}``."""
    neighbours = group_by_key([*edges, *((b, a) for a, b in edges)])
    paths = {}
    for root in neighbours:
        paths[root], frontier, distance = {}, {root: 1}, 0
        while frontier:
            paths[root].update(
                (vertex, (distance, count)) for vertex, count in frontier.items()
            )
            next_frontier = Counter()
            for vertex, count in frontier.items():
                next_frontier.update(
                    dict.fromkeys(neighbours[vertex] - paths[root].keys(), count)
                )
            frontier, distance = next_frontier, distance + 1
    return paths


def edge_betweenness(edges) -> dict:
    paths = shortest_paths(edges)
    return {
        (a, b): sum(
            Fraction(n_paths_to_a * n_paths_from_b, paths[start][end][1])
            for start, (distance_to_a, n_paths_to_a) in paths[a].items()
            for end, (distance_from_b, n_paths_from_b) in paths[b].items()
            if distance_to_a + 1 + distance_from_b == paths[start][end][0]
        )
        for a, b in edges
    }


def vertex_centrality(edges) -> list[tuple]:
    paths, rows = shortest_paths(edges), []
    for vertex, vertex_paths in paths.items():
        reachable = [target for target in vertex_paths if target != vertex]
        betweenness = sum(
            vertex_paths[start][1] * vertex_paths[end][1] / paths[start][end][1]
            for start, end in combinations(reachable, 2)
            if vertex_paths[start][0] + vertex_paths[end][0] == paths[start][end][0]
        )
        distances = [vertex_paths[target][0] for target in reachable]
        rows.append(
            (
                vertex,
                float(betweenness),
                len(reachable) / sum(distances),
                max(distances),
            )
        )
    return rows


def components(edges, vertices=()) -> dict:
    return {vertex: vertex for vertex in vertices} | {
        root: min(reachable) for root, reachable in shortest_paths(edges).items()
    }


def modularity(edges, partition: dict) -> Fraction:
    n_internal_edges = sum(partition[a] == partition[b] for a, b in edges)
    community_degrees = Counter(partition[vertex] for edge in edges for vertex in edge)
    return Fraction(n_internal_edges, len(edges)) - sum(
        Fraction(degree, 2 * len(edges)) ** 2 for degree in community_degrees.values()
    )


def removals(edges, limit=None) -> list[tuple]:
    """Return ``step, src, dst, betweenness, n_communities, modularity, partition`` per Girvan-Newman edge removal."""
    remaining_edges = set(edges)
    vertices = {vertex for edge in edges for vertex in edge}
    steps = []
    while remaining_edges and len(steps) != limit:
        (src, dst), betweenness = min(
            edge_betweenness(remaining_edges).items(),
            key=lambda entry: (-entry[1], entry[0]),
        )
        remaining_edges.remove((src, dst))
        partition = components(remaining_edges, vertices)
        n_communities = len(set(partition.values()))
        steps.append(
            (
                len(steps) + 1,
                src,
                dst,
                betweenness,
                n_communities,
                modularity(edges, partition),
                partition,
            )
        )
    return steps


def to_trace_rows(steps) -> list[tuple]:
    return [
        (step, src, dst, float(betweenness), n, float(modularity_score))
        for step, src, dst, betweenness, n, modularity_score, _ in steps
    ]


def best_partition(steps) -> list[tuple]:
    """Return ``id, community, modularity`` for the step with the highest modularity, preferring the latest on ties."""
    *_, modularity_score, partition = max(steps, key=lambda step: (step[5], step[0]))
    return [
        (vertex, community, float(modularity_score))
        for vertex, community in partition.items()
    ]


def best_component_splits(edges) -> list[tuple]:
    component_by_vertex = components(edges)
    return [
        (vertex, component_id, community, modularity_score)
        for component_id, component_edges in group_by_key(
            (component_by_vertex[edge[0]], edge) for edge in edges
        ).items()
        for vertex, community, modularity_score in best_partition(
            removals(component_edges)
        )
    ]


def split_hierarchy(edges) -> list[tuple]:
    component_by_vertex, rows = components(edges), []
    for component_id, component_edges in group_by_key(
        (component_by_vertex[edge[0]], edge) for edge in edges
    ).items():
        n_cut_before = 0
        for (
            _,
            src,
            dst,
            betweenness,
            n_communities,
            modularity_score,
            partition,
        ) in removals(component_edges):
            n_cut = (
                sum(partition[a] != partition[b] for a, b in component_edges)
                - n_cut_before
            )
            if n_cut:
                rows.append(
                    (
                        component_id,
                        n_communities,
                        src,
                        dst,
                        float(betweenness),
                        n_cut,
                        float(modularity_score),
                    )
                )
            n_cut_before += n_cut
    return rows
