import hashlib
import math
import random

import numpy as np

from mercato.llm.centroids import choose_pivots, cluster_vectors, nearest, pivot_distances

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, cluster int"


def table(spark, vectors):
    """Vectors numbered from 0, with extra columns whose names clash with those that the operator uses inside."""
    return spark.createDataFrame([(i, v, 0, "x", 7) for i, v in enumerate(vectors)], SCHEMA)


def made_up(n, width, seed=3):
    """Loose groups of vectors with repeats, equally distant points and unusable rows."""
    rng = random.Random(seed)
    middles = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(6)]
    out = [[x + rng.gauss(0, 0.2) for x in rng.choice(middles)] for _ in range(n)]
    out += [out[0]] * 5 + [[rng.choice([-0.5, 0.5]) for _ in range(width)] for _ in range(n // 4)]
    return out + [None, [], [0.5], [None] * width, [math.nan] * width, [math.inf] * width, [1e30] * width]


def by_definition(vectors, width, k, rounds):
    """Whole-number centroids moved one by one, with every distance computed."""
    usable = lambda v: v is not None and len(v) == width and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)
    own = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in enumerate(vectors) if usable(v)}
    centroids = [own[i] for i in sorted(own, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: min((squared(v, c), j) for j, c in enumerate(centroids)) for i, v in own.items()}
    for _ in range(rounds):
        members = [[own[i] for i, (_, j) in assign().items() if j == c] for c in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = assign()
    total = sum(d for d, _ in found.values())
    inertia = [sum(d for d, j in found.values() if j == c) for c in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, j, d, inertia[j], total, digest[j]) for i, (d, j) in found.items()}


def test_clusters_follow_the_definition(spark):
    vectors = made_up(150, 5)
    got = cluster_vectors(table(spark, vectors).repartition(5), k=12, width=5, n_pivots=4)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == by_definition(vectors, 5, 12, 5)


def test_fewer_vectors_than_clusters_and_none(spark):
    few = made_up(150, 3)[:4]
    assert {tuple(r) for r in cluster_vectors(table(spark, few), width=3).collect()} == by_definition(few, 3, 40, 5)
    assert cluster_vectors(table(spark, [None]), width=3).count() == 0
    assert cluster_vectors(table(spark, few).where("false"), width=3).count() == 0


def test_repeated_rows_each_count(spark):
    rows = table(spark, made_up(20, 3))
    got = cluster_vectors(rows.unionByName(rows), width=3, k=1).collect()
    assert len(got) == 2 * len({r.vec_id for r in got}) and got[0].inertia == sum(r.distance for r in got)


def test_pivots_spare_distances_and_keep_the_nearest():
    rng = np.random.default_rng(1)
    middles = rng.integers(-900, 900, (30, 8))
    vectors = middles[rng.integers(0, 30, 5000)] + rng.integers(-9, 10, (5000, 8))
    pivots = choose_pivots(middles, 6)
    cluster, squared, computed = nearest(vectors, pivot_distances(vectors, pivots), middles, pivots)
    every = ((vectors[:, None] - middles) ** 2).sum(2)
    assert (cluster == every.argmin(1)).all() and (squared == every.min(1)).all()
    assert computed < every.size / 5
