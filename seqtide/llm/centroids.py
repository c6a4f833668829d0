"""Centroid clustering of whole-number vectors, exact at any size.

A few starting centroids serve as pivots.  A vector's distances to them fix its
place over the simplex that the pivots span: coordinates within their plane, and
a height above it.  These places are computed once and kept with the vectors.
In every round the places bound each distance from below and above (the heights
point the same way, or opposite ways), so most centroids are ruled out, and only
the rest are compared by exact whole-number distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.llm.workspace import Workspace

#: Components count as this at most, so that a squared distance of 64 components fits a long.
LARGEST = 2**27

#: Vectors compared at a time.
ROWS = 2048


def _squared(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to a few points."""
    return np.stack([np.einsum("ij,ij->i", d, d) for d in (x - p for p in points)], axis=1).astype(np.float64)


def apexes(base: np.ndarray, squared: np.ndarray) -> np.ndarray:
    """Places over the simplex with corners ``base``: coordinates in its plane, then the height.

    ``squared`` holds one row of squared distances to the corners for each point.
    """
    place = np.zeros((len(squared), len(base)))
    for i in range(1, len(base)):
        along = (squared[:, 0] - squared[:, i] + base[i] @ base[i]) / 2
        place[:, i - 1] = (along - place[:, :i - 1] @ base[i, :i - 1]) / base[i, i - 1]
    place[:, -1] = np.sqrt(np.maximum(0, squared[:, 0] - np.square(place[:, :-1]).sum(axis=1)))
    return place


def simplex(points: np.ndarray, corners: int) -> tuple[np.ndarray, np.ndarray]:
    """Pivots among the points, each the one farthest from the plane of those before, and their corners."""
    chosen, base = [0], np.zeros((1, 0))
    while len(chosen) < min(corners, len(points)):
        place = apexes(base, _squared(points, points[chosen]))
        far = int(np.argmax(place[:, -1]))
        if place[far, -1] <= 1e-3 * (1 + place[:, -1].max(initial=0) + np.abs(base).max(initial=0)):
            break  # the others lie in the plane already
        base = np.vstack([np.pad(base, ((0, 0), (0, 1))), place[far]])
        chosen.append(far)
    return points[chosen], base


def possible(place: np.ndarray, over: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and centroids that may be nearest to each other, by the bounds that their places give."""
    low = sum(np.square(place[:, k, None] - over[None, :, k]) for k in range(over.shape[1]))
    high = low + 4 * place[:, -1, None] * over[None, :, -1]
    # rounding of the places is far below this share of the numbers they are made of
    slack = 1e-6 * (1 + np.square(place).sum(axis=1)[:, None] + np.square(over).sum(axis=1)[None, :])
    return np.nonzero(low - slack <= (high + slack).min(axis=1, keepdims=True))


def nearest(x: np.ndarray, place: np.ndarray, centroids: np.ndarray, over: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector, the smaller one of equals, and the squared distance."""
    number, distance = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    for lo in range(0, len(x), ROWS):
        i, j = possible(place[lo:lo + ROWS], over)
        apart = x[lo + i] - centroids[j]
        exact = np.full((len(x[lo:lo + ROWS]), len(centroids)), np.iinfo(np.int64).max)
        exact[i, j] = np.einsum("ij,ij->i", apart, apart)
        number[lo:lo + ROWS], distance[lo:lo + ROWS] = exact.argmin(axis=1), exact.min(axis=1)
    return number, distance


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _sums(centroids: np.ndarray, over: np.ndarray):
    """How many vectors of a task each centroid takes, and the sums of their components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column("x"), np.int64)
                number, _ = nearest(x, _rows(batch.column("place"), np.float64), centroids, over)
                count += np.bincount(number, minlength=len(centroids))
                np.add.at(total, number, x)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(count[some]), pa.array(total[some].tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "total"])

    return run


def _assigned(centroids: np.ndarray, over: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest(_rows(batch.column("x"), np.int64), _rows(batch.column("place"), np.float64), centroids, over)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run


def clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, pivots: int = 8,
             key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` of each usable vector.

    Vectors with ``width`` components, none null or non-finite, are turned into the
    whole numbers ``floor(scale * x)``; the others are left out.  The centroids
    start as the ``k`` vectors whose ``1:<id>`` has the smallest SHA-256, move to the
    floor of their vectors' mean ``rounds`` times, and stay where they are without
    vectors.  Equally near centroids give way to the one with the smallest number.

    Repeated rows count each time, a null id counts as an empty one, and components
    beyond ``LARGEST`` count as that.  Fewer than ``k`` vectors give fewer clusters.
    """
    spark = vectors.sparkSession
    ws = Workspace(spark)
    usable = F.coalesce(F.size(embedding) == width, F.lit(False)) & F.coalesce(
        F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    whole = F.transform(embedding, lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    rows = vectors.where(usable).select(F.col(key).cast("long").alias("vec_id"), whole.alias("x"))

    drawn = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r.x for r in rows.orderBy(drawn, "x").limit(k).collect()], np.int64).reshape(-1, width)
    if not len(centroids):
        return rows.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid", "array<long>"))))
    corners, base = simplex(centroids, pivots)

    @F.arrow_udf("array<double>")
    def place(x: pa.Array) -> pa.Array:
        got = apexes(base, _squared(_rows(x, np.int64), corners))
        return pa.ListArray.from_arrays(np.arange(len(got) + 1, dtype=np.int32) * len(base), got.ravel())

    rows = ws.save(rows.withColumn("place", place("x")))
    for _ in range(rounds):
        over = apexes(base, _squared(centroids, corners))
        sums = rows.mapInArrow(_sums(centroids, over), "cluster int, n long, total array<long>")
        moved = (sums.select("cluster", "n", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))).collect()
        centroids = centroids.copy()
        for r in moved:
            centroids[r.cluster, r.pos] = r.total // r.n
    over = apexes(base, _squared(centroids, corners))
    found = ws.save(rows.select("vec_id", "x", "place").mapInArrow(_assigned(centroids, over), "vec_id long, cluster int, distance long"))
    ws.drop(rows)

    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    fits = lambda n: min(n, 2**63 - 1)
    known = spark.createDataFrame([(c, fits(n), fits(sum(inertia.values())), centroids[c].tolist()) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with a digest of each centroid."""
    found = clusters(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
