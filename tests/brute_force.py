"""Naive pure-Python reference implementations for testing the Spark graph operators."""

from collections import Counter, defaultdict


def build_adjacency(edges):
    """Map each vertex to its successors, ignoring self-loops. Sinks map to an empty set."""
    adjacency = {}
    for src, dst in edges:
        if src != dst:
            adjacency.setdefault(src, set()).add(dst)
            adjacency.setdefault(dst, set())
    return adjacency


def neighbours(edges):
    return build_adjacency(
        edge for src, dst in edges for edge in ((src, dst), (dst, src))
    )


def distances(adjacency, source):
    """Map each reachable vertex to its hop count from ``source``, in breadth-first order."""
    hops, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in adjacency.get(vertex, ()):
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return hops


def components(edges, vertices=()):
    adjacency, labels = neighbours(edges), {}
    for vertex in sorted(
        {*vertices, *(endpoint for edge in edges for endpoint in edge)}
    ):
        if vertex not in labels:
            labels.update(dict.fromkeys(distances(adjacency, vertex), vertex))
    return labels


def summary(edges, vertices):
    labels = components(edges, vertices)
    return len(edges), len(labels), len(set(labels.values()))


def strong_components(edges):
    forward = build_adjacency(edges)
    backward = build_adjacency(edge[::-1] for edge in edges)
    labels = {}
    for vertex in sorted(forward):
        if vertex not in labels:
            component = (
                distances(forward, vertex).keys() & distances(backward, vertex).keys()
            )
            for member in component - labels.keys():
                labels[member] = vertex
                forward[member] = backward[member] = ()
    return labels


def core_numbers(adjacency):
    remaining = {vertex: set(adjacent) for vertex, adjacent in adjacency.items()}
    cores, k = {}, 0
    while remaining:
        to_remove = [
            vertex for vertex, adjacent in remaining.items() if len(adjacent) <= k
        ]
        if not to_remove:
            k += 1
        for vertex in to_remove:
            cores[vertex] = k
            for neighbour in remaining.pop(vertex):
                remaining[neighbour].discard(vertex)
    return cores


def random_walk(adjacency, sources, num_iterations=20, damping=0.85):
    personalization = {vertex: 1 / len(sources) for vertex in sources}
    ranks = {vertex: personalization.get(vertex, 0.0) for vertex in adjacency}
    for _ in range(num_iterations):
        contribs = defaultdict(float)
        for vertex, targets in adjacency.items():
            for target in targets:
                contribs[target] += ranks[vertex] / len(targets)
        dangling_mass = sum(
            ranks[vertex] for vertex in adjacency if not adjacency[vertex]
        )
        restart_mass = 1 - damping + damping * dangling_mass
        ranks = {
            v: restart_mass * personalization.get(v, 0.0) + damping * contribs[v]
            for v in adjacency
        }
    return ranks if sources else {}


def propagate_labels(adjacency, num_iterations=10):
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(num_iterations):
        label_counts = {
            v: Counter(labels[u] for u in {v, *adjacency[v]}) for v in adjacency
        }
        labels = {
            v: max((n, label) for label, n in label_counts[v].items())[1]
            for v in adjacency
        }
    return labels


def betweenness(adjacency, sources):
    centrality = dict.fromkeys(adjacency, 0.0)
    for source in set(sources) & adjacency.keys():
        hops = distances(adjacency, source)
        predecessors = {
            v: [u for u in adjacency[v] if hops[u] == hops[v] - 1] for v in hops
        }
        num_paths, dependency = {}, defaultdict(float)
        for vertex in hops:
            num_paths[vertex] = (
                sum(num_paths[pred] for pred in predecessors[vertex]) or 1
            )
        for vertex in reversed(hops):
            for pred in predecessors[vertex]:
                dependency[pred] += (
                    num_paths[pred] / num_paths[vertex] * (1 + dependency[vertex])
                )
            if vertex != source:
                centrality[vertex] += dependency[vertex]
    return centrality


def modularity(adjacency, labels):
    total_degree = sum(map(len, adjacency.values())) or 1
    internal_degree = sum(
        labels[v] == labels[u] for v in adjacency for u in adjacency[v]
    )
    volumes = Counter(labels[vertex] for vertex in adjacency for _ in adjacency[vertex])
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def louvain(adjacency):
    """Return the modularity after each level of the sequential Louvain algorithm."""
    weights = {
        vertex: Counter(sorted(adjacency[vertex])) for vertex in sorted(adjacency)
    }
    total_degree, labels, modularities = (
        sum(map(len, adjacency.values())),
        {v: v for v in adjacency},
        [],
    )
    while True:
        degrees = {
            vertex: edge_weights.total() for vertex, edge_weights in weights.items()
        }
        community, volumes, moved = (
            {vertex: vertex for vertex in weights},
            dict(degrees),
            True,
        )
        while moved:
            moved = False
            for vertex, edge_weights in weights.items():
                volumes[community[vertex]] -= degrees[vertex]
                community_weights = Counter({community[vertex]: 0})
                for neighbour, weight in edge_weights.items():
                    community_weights[community[neighbour]] += weight * (
                        neighbour != vertex
                    )
                best = max(
                    community_weights,
                    key=lambda c: community_weights[c] * total_degree
                    - degrees[vertex] * volumes[c],
                )
                moved, community[vertex] = moved or best != community[vertex], best
                volumes[best] += degrees[vertex]
        if len(set(community.values())) == len(community):
            return modularities or [0.0]
        labels = {vertex: community[label] for vertex, label in labels.items()}
        modularities.append(modularity(adjacency, labels))
        aggregated_weights = defaultdict(Counter)
        for vertex, edge_weights in weights.items():
            for neighbour, weight in edge_weights.items():
                aggregated_weights[community[vertex]][community[neighbour]] += weight
        weights = aggregated_weights


def count_path_occurrences(
    edges, allowed_vertices, sources, direction, min_hops, max_hops
):
    """Count each vertex's occurrences across paths with no repeated edges."""
    adjacency = defaultdict(set)
    occurrences = Counter()
    for edge in edges:
        for src, dst in {"out": [edge], "in": [edge[::-1]], "both": [edge, edge[::-1]]}[
            direction
        ]:
            if dst in allowed_vertices:
                adjacency[src].add((dst, edge))

    def extend_path(path, visited_edges):
        if len(visited_edges) >= min_hops:
            occurrences.update(path)
        for dst, edge in adjacency[path[-1]] if len(visited_edges) < max_hops else ():
            if edge not in visited_edges:
                extend_path([*path, dst], [*visited_edges, edge])

    for source in set(sources):
        extend_path([source], [])
    return occurrences


def greedy_regimen(diseases, drugs_by_disease, interactions):
    """Yield (drug, number of newly covered diseases) for one case, in greedy selection order."""
    uncovered, excluded_drugs = set(diseases), set()
    while gains := Counter(
        d for disease in uncovered for d in drugs_by_disease[disease] - excluded_drugs
    ):
        best_drug = min(gains, key=lambda drug: (-gains[drug], drug))
        yield best_drug, gains[best_drug]
        uncovered = {
            disease
            for disease in uncovered
            if best_drug not in drugs_by_disease[disease]
        }
        excluded_drugs |= interactions.get(best_drug, set())


def area_under_roc(scores_and_labels):
    """Compute the area under the ROC curve from (score, label) pairs."""
    counts_by_score = defaultdict(Counter)
    for score, label in scores_and_labels:
        counts_by_score[score][label] += 1
    u_statistic = negatives = positives = 0
    for _, label_counts in sorted(counts_by_score.items()):
        u_statistic += label_counts[1] * (negatives + label_counts[0] / 2)
        negatives = negatives + label_counts[0]
        positives = positives + label_counts[1]
    return u_statistic / (negatives * positives)


def split_fields(line):
    fields = []
    while True:
        quote_end = line.find('"', 1) if line.startswith('"') else -1
        if quote_end > 0 and line[quote_end + 1 : quote_end + 2] in ("", "\t"):
            field = line[1:quote_end]
            sep = line[quote_end + 1 : quote_end + 2]
            line = line[quote_end + 2 :]
        else:
            field, sep, line = line.partition("\t")
        fields.append(field)
        if not sep:
            return fields


def group_by_key(pairs):
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def with_group_sizes(labels):
    sizes = Counter(labels.values())
    return [(vertex, label, sizes[label]) for vertex, label in labels.items()]
