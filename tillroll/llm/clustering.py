"""Cluster vectors of whole numbers around centroids, found with the threshold algorithm.

Every dimension has a list of the centroids in the order of their values. For a vector, all
lists are walked outward from the vector's own value, one centroid per list and step, and a
centroid met for the first time gets its exact distance. Centroids not met yet are at least
as far away in every dimension as the last one met there. Once the sum of these frontier
distances exceeds the best exact distance, no other centroid can be nearest or as near
(Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2003).

Each round reads the vectors once. Tasks add up the vectors of each cluster, so that only
one sum per task, cluster and dimension is shuffled; centroids are the only state.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that are compared with centroids at a time.
ROWS = 1000
#: Components up to this size have distances that 64-bit numbers hold; others use Python's whole numbers.
LONG, EXACT = 2**63 - 1, 1 << 26


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector, ties to the smaller number."""
    (n, dimensions), k = vectors.shape, len(centroids)
    across = np.arange(dimensions)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    above = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in across], axis=1)
    below = above - 1
    far = LONG if vectors.dtype == np.int64 else 1 << 200
    best, number = np.full(n, far, vectors.dtype), np.zeros(n, np.int32)
    met, walking = np.zeros((n, k), bool), np.arange(n)
    for _ in range(k):
        here, low, high = vectors[walking], below[walking], above[walking]
        down = np.where(low >= 0, here - lists[np.maximum(low, 0), across], far)
        up = np.where(high < k, lists[np.minimum(high, k - 1), across] - here, far)
        lower = down <= up
        new = np.zeros((len(walking), k), bool)
        new[np.arange(len(walking))[:, None], order[np.where(lower, low, high), across]] = True
        new &= ~met[walking]
        met[walking] |= new
        below[walking], above[walking] = low - lower, high + ~lower
        rows, found = np.nonzero(new)
        distances = np.full(new.shape, far, vectors.dtype)
        distances[rows, found] = ((here[rows] - centroids[found]) ** 2).sum(axis=1)
        first = distances.argmin(axis=1)
        least = distances[np.arange(len(walking)), first]
        nearer = (least < best[walking]) | (least == best[walking]) & (first < number[walking])
        best[walking[nearer]], number[walking[nearer]] = least[nearer], first[nearer]
        frontier = (np.where(lower, down, up) ** 2).sum(axis=1)
        walking = walking[(frontier <= best[walking]).astype(bool)]
        if not len(walking):
            break
    return number, best


def _found(batch: pa.RecordBatch, centroids: list[list[int]]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The batch's vectors in parts: where the part starts, its vectors, and the number and distance of their centroids."""
    whole = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, len(centroids[0]))
    large = max(map(abs, (whole.max(initial=0), whole.min(initial=0), *map(max, centroids), *map(min, centroids)))) > EXACT
    kind = object if large else np.int64
    for at in range(0, len(whole), ROWS):
        part = whole[at : at + ROWS].astype(kind)
        yield at, part, *nearest(part, np.array(centroids, kind))


def sound_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """The rows of vectors (vec_id, vector) with exactly so many components, none of them null; other columns go."""
    full = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull())
    return vectors.where(full).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The vectors of the k ids with the smallest SHA-256 of ``seed:vec_id``, in that order; null ids give none."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where("vec_id is not null").select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(k)
    return [list(r.vector) for r in chosen.collect()]  # k rows


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the mean of its vectors, rounded down per component; those without vectors stay."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sizes = np.zeros((len(centroids), len(centroids[0])), object), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, part, number, _ in _found(batch, centroids):
                order = np.argsort(number, kind="stable")
                held, starts = np.unique(number[order], return_index=True)
                totals[held] += np.add.reduceat(part[order], starts, axis=0).astype(object)
                sizes += np.bincount(number, minlength=len(centroids))
        cluster, dimension = (i.ravel() for i in np.indices(totals.shape))
        used = sizes[cluster] > 0
        yield pa.RecordBatch.from_arrays([
            pa.array(cluster[used], pa.int32()), pa.array(dimension[used], pa.int32()), pa.array(sizes[cluster][used], pa.int64()),
            pa.array([Decimal(int(t)) for t in totals.ravel()[used]], pa.decimal128(38, 0)),
        ], ["cluster", "dimension", "n", "total"])

    sums = vectors.select("vector").mapInArrow(add, "cluster int, dimension int, n long, total decimal(38,0)")
    after = [list(c) for c in centroids]
    for r in sums.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():  # one row per component
        after[r.cluster][r.dimension] = int(r.total) // r.n
    return after


def fit(vectors: DataFrame, dimensions: int, k: int, rounds: int = 5, seed: int = 0) -> list[list[int]]:
    """Centroids of vectors (vec_id, vector) after so many rounds of assigning vectors and moving centroids.

    Fewer than k vectors give fewer centroids. Repeated rows count as often as they occur.
    """
    sound = sound_vectors(vectors, dimensions)
    centroids = first_centroids(sound, k, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(sound, centroids)
    return centroids


def assign(vectors: DataFrame, dimensions: int, centroids: list[list[int]]) -> DataFrame:
    """vec_id, cluster (the centroid's place in the list) and squared distance of every sound row of vectors.

    Repeated rows and null ids stay. Rows whose vector is null, of another length or holds a null go. Distances
    beyond a long are given as the largest long. Without centroids there are no rows.
    """
    sound = sound_vectors(vectors, dimensions)
    if not centroids:
        return sound.limit(0).select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part, number, distance in _found(batch, centroids):
                ids = batch.column("vec_id").slice(at, len(part))
                yield pa.RecordBatch.from_arrays([ids, pa.array(number), pa.array(np.minimum(distance, LONG).astype(np.int64))], ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return sound.mapInArrow(place, f"vec_id {id_type}, cluster int, distance long")
