"""Brute-force reference implementations in exact arithmetic, used as test oracles on small inputs."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import numpy as np


def simple(links):
    return sorted(
        {
            (min(link), max(link))
            for link in links
            if None not in link and link[0] != link[1]
        }
    )


def build_adjacency(edges, extra_vertices=()):
    adjacency = {vertex: set() for vertex in extra_vertices}
    for a, b in edges:
        adjacency.setdefault(a, set()).add(b)
        adjacency.setdefault(b, set()).add(a)
    return adjacency


def group_products_by_user(pairs):
    products_by_user = defaultdict(set)
    for user, product in pairs:
        if user is not None and product is not None:
            products_by_user[user].add(product)
    return dict(products_by_user)


def count_shared_products(pairs, min_shared):
    products_by_user = group_products_by_user(pairs)
    shared_counts = {
        (a, b): len(products_by_user[a] & products_by_user[b])
        for a, b in combinations(sorted(products_by_user), 2)
    }
    return {pair: count for pair, count in shared_counts.items() if count >= min_shared}


def apply_changes(pairs, changes):
    is_present = dict.fromkeys(pairs, True)
    for _, user, product, op, *_ in sorted(changes):
        if op in ("upsert", "delete"):
            is_present[user, product] = op == "upsert"
    return [pair for pair in is_present if is_present[pair]]


def bfs_distances(adjacency, root):
    distances, queue = {root: 0}, [root]
    for vertex in queue:
        for neighbor in adjacency.get(vertex, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
    return distances


def shortest_paths(adjacency, root):
    """Return all shortest paths from the root, keyed by target vertex."""
    depth = bfs_distances(adjacency, root)
    paths = {root: [(root,)]}
    for vertex in list(depth)[1:]:
        parents = [
            neighbor
            for neighbor in adjacency[vertex]
            if depth[neighbor] < depth[vertex]
        ]
        paths[vertex] = [
            (*path, vertex) for parent in parents for path in paths[parent]
        ]
    return paths


def shortest_paths_with_shares(adjacency, root):
    """Return each shortest path from the root, weighted by 1 / the number of shortest paths to its target."""
    return [
        (path, Fraction(1, len(paths)))
        for paths in shortest_paths(adjacency, root).values()
        for path in paths
    ]


def edge_betweenness(edges):
    adjacency = build_adjacency(edges)
    scores = Counter()
    for root in adjacency:
        for path, weight in shortest_paths_with_shares(adjacency, root):
            if root < path[-1]:
                for edge in pairwise(path):
                    scores[min(edge), max(edge)] += weight
    return dict(scores)


def ranking(edges):
    scores = edge_betweenness(edges)
    return sorted(
        scores, key=lambda edge: (-int(scores[edge] * 10**6 + Fraction(1, 2)), edge)
    )


def connected_components(edges, extra_vertices=()):
    adjacency = build_adjacency(edges, extra_vertices)
    labels = {}
    for vertex in sorted(adjacency):
        if vertex not in labels:
            labels |= dict.fromkeys(bfs_distances(adjacency, vertex), vertex)
    return labels


def group_by_label(labels):
    members = defaultdict(list)
    for vertex, label in sorted(labels.items()):
        members[label].append(vertex)
    return dict(members)


def components_after_cut(edges, k, extra_vertices=()):
    return connected_components(
        ranking(edges)[k:], build_adjacency(edges, extra_vertices)
    )


def cut_modularity(remaining_edges, original_edges):
    """Return each cluster's modularity contribution, summed over ordered pairs of distinct members."""
    adjacency = build_adjacency(original_edges)
    total_degree = 2 * len(original_edges)
    degree = Counter(endpoint for edge in remaining_edges for endpoint in edge)

    def modularity_term(i, j):
        return (j in adjacency[i]) * total_degree - degree[i] * degree[j]

    return {
        label: Fraction(
            sum(modularity_term(i, j) for i, j in permutations(members, 2)),
            total_degree**2,
        )
        for label, members in group_by_label(
            connected_components(remaining_edges, adjacency)
        ).items()
    }


def sweep_cuts(ranked_edges, isolated_vertices=()):
    """Return ``cut, communities, modularity, is_best`` after removing each prefix of the ranked edges."""
    curve = []
    for cut in range(len(ranked_edges) + 1):
        modularity_by_cluster = cut_modularity(ranked_edges[cut:], ranked_edges)
        curve.append(
            (
                cut,
                len(modularity_by_cluster) + len(isolated_vertices),
                sum(modularity_by_cluster.values()),
            )
        )
    best = max(curve, key=lambda row: row[2])
    return [(*row, row is best) for row in curve]


def iterative_betweenness_cut(edges, num_passes, max_size):
    remaining_edges = set(edges)
    vertices = build_adjacency(edges)
    for _ in range(num_passes):
        ranked_edges, labels = ranking(remaining_edges), connected_components(
            remaining_edges
        )
        for label, members in group_by_label(labels).items():
            if len(members) > max_size:
                remaining_edges.remove(
                    next(edge for edge in ranked_edges if labels[edge[0]] == label)
                )
    return connected_components(remaining_edges, vertices)


def bridges(edges):
    side_sizes = {}
    for edge in edges:
        adjacency = build_adjacency(other for other in edges if other != edge)
        if edge[1] not in (src_side := bfs_distances(adjacency, edge[0])):
            side_sizes[edge] = len(src_side), len(bfs_distances(adjacency, edge[1]))
    return side_sizes


def articulation_points(edges):
    cut_vertices = {}
    for vertex, neighbors in build_adjacency(edges).items():
        labels = connected_components(
            [edge for edge in edges if vertex not in edge], neighbors
        )
        sizes = Counter(labels.values())
        fragment_sizes = [
            sizes[label] for label in {labels[neighbor] for neighbor in neighbors}
        ]
        if len(fragment_sizes) > 1:
            cut_vertices[vertex] = len(fragment_sizes), sum(fragment_sizes) - max(
                fragment_sizes
            )
    return cut_vertices


def core_numbers(edges, extra_vertices=()):
    adjacency = build_adjacency(edges, extra_vertices)
    core, remaining, k = dict.fromkeys(adjacency, 0), set(adjacency), 0
    while remaining:
        k += 1
        while low_degree := {
            vertex for vertex in remaining if len(adjacency[vertex] & remaining) < k
        }:
            remaining -= low_degree
        core |= dict.fromkeys(remaining, k)
    return core


def maximum_spanning_forest(weights):
    components = {vertex: {vertex} for vertex in build_adjacency(weights)}
    forest = {}
    for a, b in sorted(weights, key=lambda edge: (-weights[edge], edge)):
        if components[a] is not components[b]:
            forest[a, b] = weights[a, b]
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return forest


def standard_modularity(edges, labels):
    volume = Counter(labels[endpoint] for edge in edges for endpoint in edge)
    internal_edge_count = sum(labels[a] == labels[b] for a, b in edges)
    return Fraction(internal_edge_count, len(edges)) - sum(
        Fraction(total, 2 * len(edges)) ** 2 for total in volume.values()
    )


def louvain(edges):
    """Run sequential Louvain, visiting vertices in ascending order and moving whole communities at later levels."""
    adjacency = build_adjacency(edges)
    total_degree = 2 * len(edges)
    labels = {vertex: vertex for vertex in adjacency}
    volume = Counter(
        {vertex: len(neighbors) for vertex, neighbors in adjacency.items()}
    )
    while True:
        supernodes = [set(members) for members in group_by_label(labels).values()]
        moved = True
        while moved:
            moved = False
            for supernode in supernodes:
                current_label, degree = labels[min(supernode)], sum(
                    len(adjacency[vertex]) for vertex in supernode
                )
                edge_counts = Counter(
                    labels[neighbor]
                    for vertex in supernode
                    for neighbor in adjacency[vertex] - supernode
                )
                volume[current_label] -= degree
                gains = {
                    label: edge_counts[label] * total_degree - degree * volume[label]
                    for label in [current_label, *sorted(edge_counts)]
                }
                best_label = max(gains, key=gains.get)
                volume[best_label] += degree
                labels |= dict.fromkeys(supernode, best_label)
                moved |= best_label != current_label
        if len(group_by_label(labels)) == len(supernodes):
            return labels


def stability(pairs, min_shared, k):
    """Return ``cluster_id, size, stability, dissolved`` by reclustering with each of ten product folds held out.

    A product's fold is the last digit of its id.
    """

    def cluster_without_fold(digit):
        edges = count_shared_products(
            [pair for pair in pairs if str(pair[1])[-1] != digit], min_shared
        )
        return [
            set(members)
            for members in group_by_label(components_after_cut(edges, k)).values()
            if len(members) > 1
        ]

    runs = list(map(cluster_without_fold, "0123456789"))
    rows = []
    for cluster in cluster_without_fold(None):
        best_jaccards = [
            max(
                (Fraction(len(cluster & other), len(cluster | other)) for other in run),
                default=0,
            )
            for run in runs
        ]
        rows.append(
            (
                min(cluster),
                len(cluster),
                Fraction(sum(best_jaccards), 10),
                sum(2 * jaccard <= 1 for jaccard in best_jaccards),
            )
        )
    return rows


def strongly_connected_components(links):
    """Return ``id, cluster_id, size, tier``, computed from each user's reachable set."""
    successors = {user: set() for user in build_adjacency(simple(links))}
    for src, dst in links:
        if src in successors and dst in successors:
            successors[src].add(dst)
    reachable = {user: set(bfs_distances(successors, user)) for user in successors}
    tiers = {}
    clusters = {
        user: {other for other in reachable[user] if user in reachable[other]}
        for user in successors
    }
    for user in sorted(successors, key=lambda user: len(reachable[user])):
        tiers[user] = max(
            (1 + tiers[other] for other in reachable[user] - clusters[user]), default=0
        )
    return [
        (user, min(clusters[user]), len(clusters[user]), tiers[user])
        for user in successors
    ]


def cascades(ratings, links):
    """Return ``product_id, origin, size, depth, started_at, ended_at`` by replaying adoptions chronologically."""
    adoptions, trees = {}, defaultdict(list)
    for rated_at, user, product in sorted(
        (rated_at, user, product) for user, product, rated_at in drop_null_rows(ratings)
    ):
        if (user, product) not in adoptions:
            followees = sorted(
                dst
                for src, dst, linked_at in drop_null_rows(links)
                if src == user and linked_at <= rated_at
            )
            prior_adoptions = [
                adoptions[dst, product]
                for dst in followees
                if adoptions.get((dst, product), (rated_at,))[0] < rated_at
            ]
            _, origin, depth = max(
                prior_adoptions,
                key=lambda adoption: adoption[0],
                default=(None, user, -1),
            )
            adoptions[user, product] = rated_at, origin, depth + 1
            trees[product, origin].append((depth + 1, rated_at))
    return [
        (*key, len(tree), max(tree)[0], tree[0][1], tree[-1][1])
        for key, tree in trees.items()
        if len(tree) > 1
    ]


def backtest(ratings, cutoff):
    """Return ``method, users, hits, products, recall, mrr`` for the top 10 recommendations of each of three methods."""
    train_pairs = {row[:2] for row in drop_null_rows(ratings) if row[2] < cutoff}
    train = group_products_by_user(train_pairs)
    test = group_products_by_user(
        {row[:2] for row in drop_null_rows(ratings)} - train_pairs
    )
    adjacency = build_adjacency(count_shared_products(train_pairs, 7))
    rows = []
    test_users = adjacency.keys() & test.keys()
    rater_selectors = {
        "neighbors": adjacency.get,
        "component": lambda user: bfs_distances(adjacency, user),
        "popular": lambda _: train,
    }
    for method, select_raters in rater_selectors.items():
        recommended, hit_ranks = set(), {}
        for user in test_users:
            counts = Counter(
                product
                for rater in select_raters(user)
                for product in train[rater] - train[user]
            )
            top_products = [
                product
                for _, product in sorted(
                    (-count, product) for product, count in counts.items()
                )[:10]
            ]
            recommended.update(top_products)
            hit_ranks[user] = [
                rank
                for rank, product in enumerate(top_products, 1)
                if product in test[user]
            ]
        recall = sum(
            Fraction(len(hit_ranks[user]), len(test[user])) for user in test_users
        ) / len(test_users)
        mrr = sum(Fraction(1, ranks[0]) for ranks in hit_ranks.values() if ranks) / len(
            test_users
        )
        rows.append(
            (
                method,
                len(test_users),
                sum(map(len, hit_ranks.values())),
                len(recommended),
                recall,
                mrr,
            )
        )
    return rows


def drop_null_rows(rows):
    return [row for row in rows if None not in row]


def two_hop_audiences(links):
    """Return each user's audience: the user, their followers, and their followers' followers."""
    one_hop = {user: {user} for user in build_adjacency(simple(links))}
    for src, dst in links:
        if src in one_hop and dst in one_hop:
            one_hop[dst].add(src)
    return {user: set().union(*map(one_hop.get, one_hop[user])) for user in one_hop}


def select_greedy_seeds(audiences, num_seeds, tie_break=None):
    seeds, reached = [], set()
    for _ in range(num_seeds):
        candidates = sorted(audiences.keys() - seeds, key=tie_break)
        seeds.append(max(candidates, key=lambda user: len(audiences[user] - reached)))
        reached |= audiences[seeds[-1]]
    return seeds


def seed_credits(audiences, seeds):
    rows, reached = [], set()
    for seed in sorted(seeds):
        rows.append((seed, len(audiences[seed]), len(audiences[seed] - reached)))
        reached |= audiences[seed]
    return rows


def roc_auc(positive_scores, negative_scores):
    """Return the probability that a positive scores higher than a negative, counting ties as half."""
    negative_scores = np.sort(negative_scores)
    doubled_wins = np.searchsorted(
        negative_scores, positive_scores, "left"
    ) + np.searchsorted(negative_scores, positive_scores, "right")
    return doubled_wins.sum() / (2 * len(positive_scores) * len(negative_scores))
