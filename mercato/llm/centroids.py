"""Cluster vectors around centroids, with a pivot table that spares distances.

A few vectors are fixed as pivots, and every vector's distances to them are
stored once beside it. By the triangle inequality a centroid is at least as far
from a vector as their distances to any pivot differ, so each round needs
the pivots' distances to the centroids only, and computes exact distances where
that bound does not rule a centroid out. Components are whole numbers, so
distances, sums and means are exact and do not depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import read_table, stored
from mercato.session import ship_python_code

#: Scaled components beyond this would make squared distances overflow 64 bits.
LARGEST = 2**27
#: Vectors looked at together.
SLICE = 4096


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two whole-number arrays, or of each to one row."""
    off = a - b
    return np.einsum("ij,ij->i", off, off)


def choose_pivots(candidates: np.ndarray, n: int) -> np.ndarray:
    """Up to n rows, each the farthest from those chosen before it."""
    chosen, least = [0], distances(candidates, candidates[0])
    while len(chosen) < n and least.max() > 0:
        chosen.append(int(least.argmax()))
        least = np.minimum(least, distances(candidates, candidates[chosen[-1]]))
    return candidates[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances (not squared) of each vector to each pivot."""
    return np.sqrt(np.column_stack([distances(vectors, p) for p in pivots]).astype(float))


def nearest(vectors: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (the first of equally near ones), its squared distance, and how many distances were computed.

    `table` holds the vectors' distances to the pivots.
    """
    of_centroids = pivot_distances(centroids, pivots)
    bound = np.zeros((len(vectors), len(centroids)))
    for own, other in zip(table.T, of_centroids.T):
        np.maximum(bound, np.abs(own[:, None] - other), out=bound)
    # Square roots are rounded, so a bound counts only less a margin far above the rounding.
    bound = np.maximum(bound * (1 - 1e-9) - 1e-6, 0) ** 2
    cluster = bound.argmin(1)
    best, computed = distances(vectors, centroids[cluster]), len(vectors)
    first = cluster.copy()
    for k, centroid in enumerate(centroids):
        left = np.flatnonzero((bound[:, k] <= best) & (first != k))
        computed += len(left)
        found = distances(vectors[left], centroid)
        better = (found < best[left]) | ((found == best[left]) & (k < cluster[left]))
        cluster[left[better]], best[left[better]] = k, found[better]
    return cluster, best, computed


def unpacked(batches: Iterator[pd.DataFrame], width: int, pivots: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Slices of stored rows with their vectors and pivot distances."""
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            rows = batch.iloc[at : at + SLICE]
            vectors = np.frombuffer(b"".join(rows["vector"]), np.int32).reshape(-1, width).astype(np.int64)
            yield rows, vectors, np.frombuffer(b"".join(rows["pivots"]), np.float64).reshape(-1, pivots)


def whole_vectors(vectors: DataFrame, vec_id: str, vector: str, width: int, scale: int) -> DataFrame:
    """(vec_id, vector) of the usable rows, each component x as floor(scale * x)."""
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    usable = (F.size(vector) == width) & F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    return vectors.select(F.col(vec_id).alias("vec_id"), F.when(usable, whole).alias("vector")).where("vector IS NOT NULL")


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2, n_pivots: int = 16, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector: vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    Vectors with exactly `width` components, none of them null or not finite, are
    usable; others are left out, as are those with a component so large (2**27
    after scaling) that squared distances would not fit 64 bits. Component x
    counts as floor(scale * x). The first centroids are the `k` vectors with the
    smallest SHA-256 of "seed:vec_id". Each round assigns all vectors to the
    nearest centroid, the one with the smaller number where two are equally near,
    and moves every centroid to the floor of its vectors' means; one without
    vectors stays. Then vectors are assigned once more.

    `distance` is squared, the inertias are its sums over the cluster and over
    all, and `centroid_sha256` is that of the final centroid's components
    joined by commas. Repeated rows each count and get their row; a null id is
    hashed as an empty one; with fewer than `k` vectors each starts a cluster; an
    empty table gives an empty result; other columns are ignored.
    """
    ship_python_code()
    kind = vectors.schema[vec_id].dataType.simpleString()
    rows = whole_vectors(vectors, vec_id, vector, width, scale)
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r.vector for r in rows.orderBy(name, "vector").limit(k).collect()], np.int64).reshape(-1, width)
    if not len(centroids):
        return rows.select("vec_id", *(F.lit(0).cast(t).alias(c) for c, t in (("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"))), F.lit("").alias("centroid_sha256"))
    pivots = choose_pivots(centroids, n_pivots)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.iloc[at : at + SLICE]
                own = np.stack(part["vector"].to_numpy()).astype(np.int64)
                yield pd.DataFrame({"vec_id": part["vec_id"].astype(object), "vector": [x.tobytes() for x in own.astype(np.int32)], "pivots": [x.tobytes() for x in pivot_distances(own, pivots)]})

    table = stored(rows.mapInPandas(measure, f"vec_id {kind}, vector binary, pivots binary"), "pivot-table")

    def sums(current: np.ndarray) -> DataFrame:
        """For each cluster how many vectors it has and their summed components, one row per task and cluster."""

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            count, total = np.zeros(len(current), np.int64), np.zeros((len(current), width), np.int64)
            for _, own, distances_to in unpacked(batches, width, len(pivots)):
                cluster = nearest(own, distances_to, current, pivots)[0]
                count += np.bincount(cluster, minlength=len(current))
                np.add.at(total, cluster, own)
            used = np.flatnonzero(count)
            if len(used):
                yield pd.DataFrame({"cluster": used, "n": count[used], "total": list(total[used])})

        parts = table.select("vector", "pivots").mapInPandas(add, "cluster int, n long, total array<long>")
        return parts.groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.col("total")[i]).alias(f"x{i}") for i in range(width)))

    for _ in range(rounds):
        # At most k rows of `width` sums; floor division of whole numbers is exact.
        moved = {r.cluster: np.array(r[2:], np.int64) // r.n for r in sums(centroids).collect()}
        centroids = np.array([moved.get(i, c) for i, c in enumerate(centroids)])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, own, distances_to in unpacked(batches, width, len(pivots)):
            cluster, squared, _ = nearest(own, distances_to, centroids, pivots)
            yield pd.DataFrame({"vec_id": part["vec_id"].astype(object), "cluster": cluster, "distance": squared})

    assigned = stored(table.mapInPandas(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([inertia.get(i, 0) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests).alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings of the corpus in 40 clusters."""
    return cluster_vectors(read_table(spark, sf_dir, "embeddings"))
