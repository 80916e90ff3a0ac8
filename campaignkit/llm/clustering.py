"""Vectors grouped around centroids, in exact whole numbers.

Distances to a few pivots are measured once for every vector and kept with it. They place the
vector as the apex of a simplex over the pivots, in as many coordinates as there are pivots, and
the centroids of every round are placed the same way. The distance of two apexes is never more
than the distance of their vectors; with one apex mirrored it is never less. These bounds rule out
most centroids where the vectors form clusters, and the others are compared exactly.

A round is one pass over the vectors: every task adds up its own vectors by centroid, and only
those sums are shuffled. The centroids, a parameter's worth of rows, are all that the driver holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.frames import read, saved, with_results

MAX_PIVOTS = 8
# Components must stay below this size for squared distances to fit 64 bits (at 64 dimensions).
COMPONENT_LIMIT = 2**27
# Share of the squared distances to the pivots by which rounding may shift a bound; real errors are far smaller.
SLACK = 1e-5
SUMS = "cluster int, place int, total decimal(38,0)"


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of the rows of ``a`` from the rows of ``b`` or from one point."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


class Simplex:
    """Pivots, and where any point lies as an apex over them."""

    def __init__(self, points: np.ndarray, most: int = MAX_PIVOTS):
        self.pivots = points[:1]
        self.corners = np.zeros((1, 0))
        for point in points[1:]:
            if len(self.pivots) == most:
                break
            apex = self.place(point[None])[0]
            far = _squared(self.pivots, point).max()
            # A pivot close to the span of the earlier ones adds nothing but rounding errors.
            if apex[-1] ** 2 > 0.01 * far:
                self.pivots = np.vstack([self.pivots, point])
                self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apex])

    def place(self, points: np.ndarray) -> np.ndarray:
        """Apex coordinates, one per pivot, from the distances to all pivots; the last one is the height."""
        far = np.stack([_squared(points, p) for p in self.pivots], axis=1).astype(float)
        base = np.zeros((len(points), len(self.pivots) - 1))
        # A corner has one coordinate more than the corner before it, so that one follows from the other.
        for n, corner in enumerate(self.corners[1:]):
            along = ((corner**2).sum() + far[:, 0] - far[:, n + 1]) / 2
            base[:, n] = (along - (base[:, :n] * corner[:n]).sum(axis=1)) / corner[n]
        height = np.sqrt(np.maximum(far[:, 0] - (base**2).sum(axis=1), 0))
        return np.column_stack([base, height])


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centroids may be nearest to which vectors, by the bounds from their apexes."""
    base = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(axis=2)
    low = base + (apexes[:, None, -1] - centres[None, :, -1]) ** 2
    high = base + (apexes[:, None, -1] + centres[None, :, -1]) ** 2
    slack = SLACK * ((apexes**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)[None, :])
    return low - slack <= (high + slack).min(axis=1, keepdims=True)


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid, ties to the smaller number."""
    able = possible(apexes, centres)
    cluster = np.zeros(len(points), np.int64)
    distance = np.full(len(points), np.iinfo(np.int64).max)
    for n, centroid in enumerate(centroids):
        rows = np.flatnonzero(able[:, n])
        exact = _squared(points[rows], centroid)
        closer = exact < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = n, exact[closer]
    return cluster, distance


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _cluster_sums(simplex: Simplex, centroids: np.ndarray):
    """Per task: the number of vectors of every centroid, at place -1, and the sum of every component."""
    centres = simplex.place(centroids)
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            points = _matrix(batch, "vector")
            cluster, _ = nearest(points, _matrix(batch, "apex"), centroids, centres)
            counts += np.bincount(cluster, minlength=k)
            for n in np.unique(cluster):
                sums[n] += points[cluster == n].sum(axis=0)
        totals = np.column_stack([counts, sums])[counts > 0]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.flatnonzero(counts), dims + 1), pa.int32()),
                pa.array(np.tile(np.arange(-1, dims), len(totals)), pa.int32()),
                pa.array([Decimal(t) for t in totals.ravel().tolist()], pa.decimal128(38, 0)),
            ],
            names=["cluster", "place", "total"],
        )

    return run


def _moved(placed: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    sums = placed.select("vector", "apex").mapInArrow(_cluster_sums(simplex, centroids), SUMS)
    moved = centroids.copy()
    totals = {(r.cluster, r.place): int(r.total) for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()}
    for (n, place), total in totals.items():
        if place >= 0:
            moved[n, place] = total // totals[n, -1]
    return moved


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 digests of ``seed:id``; fewer if there are fewer."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")).cast("binary"), 256)
    rows = vectors.where("id is not null").select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """``id, cluster, distance`` of every vector after ``rounds`` rounds, and the final centroids.

    ``vectors`` has ``id`` and ``vector``, whole numbers all of one length. ``distance`` is squared.
    Ties go to the smaller centroid number. Repeated rows all count; rows without an id are
    clustered like the others but never start a centroid. Without vectors there are no centroids.
    """
    start = first_centroids(vectors, k, seed)
    if not len(start):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), []
    simplex = Simplex(start)

    def place(batch: pa.RecordBatch) -> dict[str, list]:
        points = _matrix(batch, "vector")
        if np.abs(points).max(initial=0) >= COMPONENT_LIMIT:
            raise ValueError(f"vector components must be below {COMPONENT_LIMIT}")
        return {"apex": simplex.place(points).tolist()}

    placed = saved(with_results(vectors.select("id", "vector"), "apex array<double>", lambda: place, ["id", "vector"]))
    centroids = start
    for _ in range(rounds):
        centroids = _moved(placed, simplex, centroids)
    centres = simplex.place(centroids)

    def assign(batch: pa.RecordBatch) -> dict[str, list]:
        cluster, distance = nearest(_matrix(batch, "vector"), _matrix(batch, "apex"), centroids, centres)
        return {"cluster": cluster, "distance": distance}

    return with_results(placed, "cluster int, distance long", lambda: assign, ["id"]), centroids.tolist()


def scaled_vectors(embeddings: DataFrame, dims: int = 64, scale: int = 1024) -> DataFrame:
    """``id, vector``: every component times ``scale``, rounded down to a whole number.

    Vectors of another length than ``dims``, null ones, and those that hold a null or non-finite
    component are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = F.col("embedding").isNotNull() & (F.size("embedding") == dims) & finite
    return embeddings.where(valid).select(F.col("vec_id").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def clusters_report(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its cluster, its squared distance, and figures of its cluster.

    ``cluster_inertia`` and ``inertia`` are distances summed over the cluster and over all vectors;
    ``centroid_sha256`` is the digest of the centroid's components joined by commas.
    """
    found, centroids = cluster_vectors(scaled_vectors(read(spark, root, "embeddings")))
    found = saved(found)
    sums = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    figures = [(n, total, sum(sums.values()), digests[n]) for n, total in sums.items()]
    clusters = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
