"""Exact k-means over integer vectors, with bounds that spare most distances.

Every vector keeps its nearest and second-nearest centroid, an upper bound of its distance to the first and a lower
bound of that to all others. After the centroids have moved, most bounds still prove that nothing changes. For the
other vectors the search starts at the closer of the two remembered centroids and goes through that one's neighbours, the
nearest first. It ends at a neighbour too far away to be among the two nearest, which comes closer as better
ones are found (the Shallot algorithm). Distances are compared as integers, so ties are settled exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.stage import materialize

SCALE = 256
LARGEST = 1 << 27  # components are held within this, so that squared distances fit 64 bits
SLACK = 1e-9  # relative; covers the rounding of square roots in the bounds


def integer_vectors(vectors: DataFrame, size: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(key, point)``: each vector of ``size`` finite components as the integers ``floor(SCALE * x)``.

    Others are left out. Integers beyond ``LARGEST`` either way are set to it.
    """
    value = lambda x: x.cast("double")
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(value(x)) < float("inf"), F.lit(False)))
    whole = lambda x: F.least(F.greatest(F.floor(F.least(F.greatest(value(x), F.lit(-1e9)), F.lit(1e9)) * SCALE), F.lit(-LARGEST)), F.lit(LARGEST))
    return vectors.where(usable).select(F.col(key).alias("key"), F.transform(vector, lambda x: whole(x).cast("int")).alias("point"))


class NearestSearch:
    """Finds the nearest of a few centroids for many vectors."""

    def __init__(self, centroids: np.ndarray, moved: np.ndarray | None = None) -> None:
        self.centroids = centroids
        self.moved = np.zeros(len(centroids)) if moved is None else moved
        apart = np.array([np.sqrt(((centroids - one) ** 2).sum(1, dtype=np.float64)) for one in centroids])
        np.fill_diagonal(apart, -1.0)  # every centroid comes first among its own neighbours
        self.neighbours = np.argsort(apart, 1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, 1)

    def distances(self, points: np.ndarray, centroids: np.ndarray | int) -> np.ndarray:
        """Squared distances, as integers."""
        difference = points - self.centroids[centroids]
        return np.einsum("ij,ij->i", difference, difference)

    def assign(self, points: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the two remembered centroids and the bounds, which belong to the centroids' last places, up to date."""
        upper += self.moved[first]
        lower -= self.moved.max(initial=0.0)
        open_ = np.flatnonzero(upper * (1 + SLACK) >= lower * (1 - SLACK))
        upper[open_] = np.sqrt(self.distances(points[open_], first[open_]))
        open_ = open_[upper[open_] * (1 + SLACK) >= lower[open_] * (1 - SLACK)]
        if not len(open_):
            return
        near, next_ = first[open_], second[open_]
        a, b = self.distances(points[open_], near), self.distances(points[open_], next_)
        swap = (b < a) | ((b == a) & (next_ < near))
        near, next_ = np.where(swap, next_, near), np.where(swap, near, next_)
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        for start in np.unique(near):
            group = np.flatnonzero(near == start)
            self._search(points[open_[group]], start, group, near, next_, a, b)
        first[open_], second[open_], upper[open_], lower[open_] = near, next_, np.sqrt(a), np.sqrt(b)

    def _search(self, points: np.ndarray, start: int, group: np.ndarray, near: np.ndarray, next_: np.ndarray, a: np.ndarray,
                b: np.ndarray) -> None:
        """Go through the neighbours of ``start`` for vectors that begin there; distances ``a`` and ``b`` are squared."""
        from_start = np.sqrt(a[group])
        known = next_[group].copy()  # its distance is known from before
        ball = from_start + np.sqrt(b[group])
        for other, apart in zip(self.neighbours[start][1:], self.apart[start][1:]):
            inside = np.flatnonzero(apart <= ball * (1 + SLACK))
            if not len(inside):
                break  # the next neighbours are further away still
            inside = inside[known[inside] != other]
            at = group[inside]
            found = self.distances(points[inside], other)
            first = (found < a[at]) | ((found == a[at]) & (other < near[at]))
            later = ~first & ((found < b[at]) | ((found == b[at]) & (other < next_[at])))
            to_first, to_next = at[first], at[later]
            next_[to_first], b[to_first] = near[to_first], a[to_first]
            near[to_first], a[to_first] = other, found[first]
            next_[to_next], b[to_next] = other, found[later]
            ball[inside] = from_start[inside] + np.sqrt(b[at])


STATE = "first int, second int, upper double, lower double"


def _assign(search: NearestSearch, with_distance: bool):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            points = batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(n, -1).astype(np.int64)
            if "first" in batch.schema.names:
                first, second, upper, lower = (batch.column(name).to_numpy().copy() for name in ("first", "second", "upper", "lower"))
            else:  # nothing is known yet
                first, second = np.zeros(n, np.int32), np.full(n, min(1, len(search.centroids) - 1), np.int32)
                upper, lower = np.full(n, np.inf), np.full(n, -np.inf)
            search.assign(points, first, second, upper, lower)
            columns = [batch.column("key"), batch.column("point"), pa.array(first, pa.int32()), pa.array(second, pa.int32()),
                       pa.array(upper), pa.array(lower)]
            names = ["key", "point", "first", "second", "upper", "lower"]
            if with_distance:
                columns, names = [columns[0], columns[2], pa.array(search.distances(points, first))], ["key", "cluster", "distance"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return assign


def cluster_vectors(points: DataFrame, clusters: int, rounds: int, seed: int, key: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """``(key, cluster, distance)`` for every row of ``integer_vectors``, and the final centroids.

    Centroids start as the ``clusters`` vectors whose key has the smallest SHA-256 behind ``seed:``, and fewer if
    there are fewer vectors. Each of ``rounds`` rounds assigns all vectors and replaces the centroids by
    their vectors' means, rounded down; one without vectors stays. ``distance`` is squared. Rows may repeat
    and may have equal keys. What leaves the executors is one row per cluster, whatever the input's size.
    """
    kind = points.schema["key"].dataType.simpleString()
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256)
    drawn = points.select(draw.alias("draw"), "point").orderBy("draw", "point").limit(clusters).collect()
    centroids = np.array([row["point"] for row in drawn], np.int64)
    if not len(centroids):
        return points.sparkSession.createDataFrame([], f"{key} {kind}, cluster int, distance long"), centroids
    state, moved = points, None
    for _ in range(rounds):
        search = NearestSearch(centroids, moved)
        state = materialize(state.mapInArrow(_assign(search, False), f"key {kind}, point array<int>, {STATE}"), "cluster-state")
        sums = [F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
        before, centroids = centroids, centroids.copy()
        for row in state.groupBy("first").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
            centroids[row["first"]] = [total // row["n"] for total in row[2:]]
        moved = np.sqrt(((centroids - before) ** 2).sum(1, dtype=np.float64))
    last = state.mapInArrow(_assign(NearestSearch(centroids, moved), True), f"key {kind}, cluster int, distance long")
    return last.withColumnRenamed("key", key), centroids


def embedding_clusters(spark, tables_dir: str, clusters: int = 40, rounds: int = 5, seed: int = 2, size: int = 64) -> DataFrame:
    """Cluster the embeddings, with the summed distance of every cluster and of all, and a digest of each centroid."""
    vectors = integer_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), size)
    found, centroids = cluster_vectors(vectors, clusters, rounds, seed)
    found = materialize(found, "clusters")
    names = [(i, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()) for i, centroid in enumerate(centroids.tolist())]
    sums = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(sums.values())
    described = spark.createDataFrame([(i, sums.get(i, 0), total, name) for i, name in names],
                                      "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
