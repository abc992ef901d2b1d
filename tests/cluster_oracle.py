"""Density clusters of a spanning tree on one machine, to compare with."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

def _lam(d: float) -> float:
    return math.inf if d <= 0 else 1.0 / d


def condense(ids: np.ndarray, edges: pd.DataFrame, min_cluster_size: int):
    """Condensed cluster tree of a spanning tree.

    Returns (parent of each cluster, birth lambda of each cluster, stability of
    each cluster, for each point its deepest cluster and the lambda at which it
    left it).  Cluster 0 is the root.
    """
    n = len(ids)
    if len(edges) != n - 1:
        raise ValueError(f"a spanning tree of {n} points has {n - 1} edges, got {len(edges)}")
    pos = {int(v): i for i, v in enumerate(ids)}
    order = np.lexsort((edges["b"].to_numpy(), edges["a"].to_numpy(), edges["weight"].to_numpy()))
    a = np.array([pos[int(x)] for x in edges["a"].to_numpy()[order]], dtype=np.int64)
    b = np.array([pos[int(x)] for x in edges["b"].to_numpy()[order]], dtype=np.int64)
    w = edges["weight"].to_numpy()[order]
    # Single-linkage dendrogram: leaves 0..n-1, merge nodes n..2n-2.
    uf = np.arange(2 * n - 1)
    left = np.full(2 * n - 1, -1)
    right = np.full(2 * n - 1, -1)
    size = np.ones(2 * n - 1, dtype=np.int64)
    height = np.zeros(2 * n - 1)

    def find(x):
        root = x
        while uf[root] != root:
            root = uf[root]
        while uf[x] != root:
            uf[x], x = root, uf[x]
        return root

    for m in range(len(w)):
        ra, rb = find(a[m]), find(b[m])
        node = n + m
        left[node], right[node], size[node], height[node] = ra, rb, size[ra] + size[rb], w[m]
        uf[ra] = uf[rb] = node
    root = 2 * n - 2 if n > 1 else 0
    parent, birth = [-1], [0.0]
    stability = [0.0]
    point_cluster = np.zeros(n, dtype=np.int64)
    point_lambda = np.zeros(n)

    def leaves(node):
        out, stack = [], [node]
        while stack:
            x = stack.pop()
            if x < n:
                out.append(x)
            else:
                stack += [left[x], right[x]]
        return out

    stack = [(root, 0)]
    while stack:
        node, cluster = stack.pop()
        if node < n:
            point_cluster[node], point_lambda[node] = cluster, birth[cluster] if cluster else 0.0
            continue
        lam = _lam(height[node])
        kids = [left[node], right[node]]
        big = [k for k in kids if size[k] >= min_cluster_size]
        if len(big) == 2:
            for k in kids:
                parent.append(cluster)
                birth.append(lam)
                stability.append(0.0)
                stability[cluster] += size[k] * _gap(lam, birth[cluster])
                stack.append((k, len(parent) - 1))
            continue
        for k in kids:
            if size[k] >= min_cluster_size:
                stack.append((k, cluster))
            else:
                for leaf in leaves(k):
                    point_cluster[leaf], point_lambda[leaf] = cluster, lam
                    stability[cluster] += _gap(lam, birth[cluster])
    return np.array(parent), np.array(birth), np.array(stability), point_cluster, point_lambda


def _gap(lam_leave: float, lam_birth: float) -> float:
    if math.isinf(lam_leave) and math.isinf(lam_birth):
        return 0.0
    return lam_leave - lam_birth


def excess_of_mass(parent: np.ndarray, stability: np.ndarray) -> set[int]:
    """Clusters chosen by excess of mass; the root (cluster 0) is never chosen."""
    m = len(parent)
    children = [[] for _ in range(m)]
    for c in range(1, m):
        children[parent[c]].append(c)
    best = stability.astype(float).copy()
    chosen = {c: False for c in range(m)}
    for c in range(m - 1, 0, -1):
        kids = children[c]
        if not kids:
            chosen[c] = True
            continue
        total = sum(best[k] for k in kids)
        if stability[c] >= total:
            chosen[c] = True
            best[c] = stability[c]
        else:
            best[c] = total
    selected = set()
    stack = list(children[0])
    while stack:
        c = stack.pop()
        if chosen[c]:
            selected.add(c)
        else:
            stack += children[c]
    return selected


def cluster_labels(ids: np.ndarray, edges: pd.DataFrame, min_cluster_size: int):
    """Labels (-1 noise; 0.. by smallest member id) and the birth lambda of each label."""
    if len(ids) < 2:
        return np.full(len(ids), -1), {}
    parent, birth, stability, point_cluster, _ = condense(ids, edges, min_cluster_size)
    selected = excess_of_mass(parent, stability)
    owner = {}
    for c in range(len(parent)):
        x = c
        while x > 0 and x not in selected:
            x = parent[x]
        owner[c] = x if x in selected else -1
    raw = np.array([owner[c] for c in point_cluster])
    firsts = {}
    for i in np.argsort(ids):
        if raw[i] >= 0 and raw[i] not in firsts:
            firsts[raw[i]] = len(firsts)
    labels = np.array([firsts[r] if r >= 0 else -1 for r in raw])
    births = {firsts[c]: float(birth[c]) for c in firsts}
    return labels, births
