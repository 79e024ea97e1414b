"""Vector search and clustering against exact versions over all pairs."""

import hashlib

import numpy as np

from curul.llm.centroids import cluster_vectors, squared_distances, tightened_drift
from curul.llm.prefix_forest import nearest_vectors

ODD = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [float("inf")] + [1.0] * 7]


def nearest(ids, x, query, k):
    score = (x * x[query]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -score)) if i != query]
    return [(int(ids[i]), float(score[i])) for i in order[:k]]


def table(spark, ids, x):
    rows = [(int(i), v.tolist(), "a", 1) for i, v in zip(ids, x)] + [(9000 + 20 * i, v, "b", 2) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string, cluster int")


def test_search_finds_nearly_all_neighbours_by_inner_product(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 8)) * rng.uniform(0.2, 3, size=(3000, 1))  # lengths differ, so cosine would be wrong
    x[500:900] = x[0]  # equal vectors: the smallest ids win
    ids = rng.permutation(3000)
    found = {}
    for r in nearest_vectors(table(spark, ids, x), block_rows=800, candidates=2000).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for i in np.flatnonzero(ids % 20 == 0):
        got, want = sorted(found[ids[i]]), nearest(ids, x, i, 20)
        assert [r for r, _, _ in got] == list(range(1, 21)) and ids[i] not in [v for _, v, _ in got]
        assert [(-s, v) for _, v, s in got] == sorted((-s, v) for _, v, s in got)
        hits += len({v for _, v, _ in got} & {v for v, _ in want})
    assert hits >= 0.95 * 20 * 150


def test_search_of_small_tables_is_exact(spark):
    x = np.random.default_rng(2).normal(size=(70, 8))
    ids = np.arange(70)
    found = [(r.query_id, r.rank, r.vec_id) for r in nearest_vectors(table(spark, ids, x)).collect()]
    assert sorted(found) == [(q, n + 1, v) for q in range(0, 70, 20) for n, (v, _) in enumerate(nearest(ids, x, q, 20))]
    few = nearest_vectors(table(spark, ids[:5], x[:5])).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]
    assert nearest_vectors(table(spark, ids[:0], x[:0])).count() == 0


def lloyd(ids, x, k, rounds, seed):
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())[:k]
    centroids = [[int(v) for v in x[i]] for i in first]
    for nth in range(rounds + 1):
        distances = [[sum((int(a) - b) ** 2 for a, b in zip(v, c)) for c in centroids] for v in x]
        cluster = [d.index(min(d)) for d in distances]
        if nth == rounds:
            return cluster, [min(d) for d in distances], centroids
        for c in set(cluster):
            members = [v for v, of in zip(x, cluster) if of == c]
            centroids[c] = [sum(int(v[i]) for v in members) // len(members) for i in range(len(x[0]))]


def test_clusters_equal_those_of_plain_rounds(spark):
    rng = np.random.default_rng(3)
    middle = rng.normal(size=(6, 8)) * 4
    x = middle[rng.integers(6, size=400)] + 0.2 * rng.normal(size=(400, 8))
    x[50:90] = x[3]
    ids = np.arange(400)
    # The zero vector among the odd ones has a place too.
    whole = np.vstack([np.floor(x * 256).astype(np.int64), np.zeros((1, 8), dtype=np.int64)])
    cluster, distance, centroids = lloyd([*ids, 9040], whole, 7, 5, 2)
    found = {r.vec_id: r for r in cluster_vectors(table(spark, ids, x), clusters=7, dimensions=8).collect()}
    assert set(found) == {*range(400), 9040}
    for i, name in enumerate([*range(400), 9040]):
        r = found[name]
        assert (r.cluster, r.distance, r.centroid) == (cluster[i], distance[i], centroids[cluster[i]])
        assert r.inertia == sum(distance) and r.cluster_inertia == sum(d for d, c in zip(distance, cluster) if c == cluster[i])
    assert cluster_vectors(table(spark, ids[:0], x[:0]).where("vec_id != 9040"), dimensions=8).count() == 0


def test_tightened_drift_holds_for_all_of_a_sphere_and_is_less_than_the_full_one():
    rng = np.random.default_rng(4)
    old = rng.normal(size=(5, 3)) * 10
    new = old + rng.normal(size=(5, 3))
    radius = rng.uniform(0, 6, size=5)
    found = tightened_drift(old, new, radius)
    inside = rng.normal(size=(4000, 3))
    inside *= (rng.uniform(size=(4000, 1)) ** 0.2) / np.linalg.norm(inside, axis=1, keepdims=True)
    full = np.linalg.norm(new - old, axis=1)
    for c in range(5):
        x = old[c] + radius[c] * inside
        others = [j for j in range(5) if j != c]
        nearer = max((np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1)).max() for j in others)
        assert nearer <= found[c] + 1e-9 <= max(full[others]) + 2e-9
    assert (found < np.array([max(full[np.arange(5) != c]) for c in range(5)])).any()


def test_large_integers_have_exact_distances():
    x = np.array([[1 << 25, -(1 << 25)], [3, 4]])
    assert squared_distances(x, np.array([[-(1 << 25), 1]])).tolist() == [[(1 << 26) ** 2 + ((1 << 25) + 1) ** 2], [((1 << 25) + 3) ** 2 + 9]]
