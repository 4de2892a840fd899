"""Exact k-means clusters that skip most distance computations.

A vector's distances to its own and the next nearest centroid are stored when
they are measured.  In later rounds they bound the present distances: no
centroid has come nearer than by the way it has moved since, in a straight line
between the two rounds.  This needs the centroids of all rounds, which are few,
and is tighter than adding up the steps in between.  Where the bounds do not
settle a vector's cluster, all its distances are measured again.

Components are integers, so sums and distances are exact and every run gives
the same clusters, however Spark divides the work."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import shared_folder

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
# Squared distances of smaller components fit into 64 bits.
LARGEST = 1 << 27
# Products of components below this are exact in floating point.
EXACT_PRODUCTS = 1 << 22
# Bounds this close to each other may differ by rounding only.
MARGIN = 1e-6


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid."""
    if max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) < EXACT_PRODUCTS:
        x, c = points.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(1) for c in centroids], 1)


class Bounds:
    """How far centroids have moved since each earlier round."""

    def __init__(self, history: np.ndarray) -> None:
        self.centroids = history[-1]
        self.moved = np.sqrt(((history - self.centroids).astype(np.float64) ** 2).sum(2))
        ranked = np.sort(self.moved, axis=1)
        largest, second = ranked[:, -1:], ranked[:, -2:-1] if ranked.shape[1] > 1 else ranked[:, -1:]
        # The largest move of any other centroid.
        self.others = np.where(self.moved == largest, np.where((self.moved == largest).sum(1, keepdims=True) > 1, largest, second), largest)

    def assign(self, points: np.ndarray, cluster: np.ndarray, seen: np.ndarray, near: np.ndarray, next_: np.ndarray) -> tuple[np.ndarray, ...]:
        """The present state of points last measured in round ``seen``."""
        least = next_ - self.others[seen, cluster] - MARGIN
        unsure = np.flatnonzero(near + self.moved[seen, cluster] >= least)
        own = ((points[unsure] - self.centroids[cluster[unsure]]) ** 2).sum(1)
        unsure = unsure[np.sqrt(own) >= least[unsure]]
        cluster, seen, near, next_ = cluster.copy(), seen.copy(), near.copy(), next_.copy()
        cluster[unsure], near[unsure], next_[unsure] = self.measure(points[unsure])
        seen[unsure] = len(self.moved) - 1
        return cluster, seen, near, next_

    def measure(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest centroid, distance to it and to the next one."""
        squares = squared_distances(points, self.centroids)
        cluster, rows = squares.argmin(1), np.arange(len(points))
        near = np.sqrt(squares[rows, cluster])
        if squares.shape[1] == 1:
            return cluster, near, np.full(len(points), np.inf)
        return cluster, near, np.sqrt(np.partition(squares, 1, axis=1)[:, 1])


STATE = "point binary, cluster int, before int, seen int, near double, next double"


def _points(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, dimensions).astype(np.int64)


def _packed(column: pa.ListArray) -> pa.Array:
    """Lists of whole numbers as 32-bit binary values."""
    flat = column.flatten().to_numpy().astype(np.int32)
    return pa.array([row.tobytes() for row in flat.reshape(len(column), -1)] if len(column) else [], pa.binary())


def _round(history: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, dimensions = Bounds(history), history.shape[2]
        for batch in batches:
            first = "cluster" not in batch.schema.names
            packed = _packed(batch.column("whole")) if first else batch.column("point")
            points = _points(packed, dimensions)
            if first:
                before = np.full(len(points), -1)
                cluster, near, next_ = bounds.measure(points) if len(points) else (before, before, before)
                seen = np.zeros(len(points), np.int64)
            else:
                before, seen, near, next_ = (batch.column(n).to_numpy() for n in ("cluster", "seen", "near", "next"))
                cluster, seen, near, next_ = bounds.assign(points, before, seen, near, next_)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"), packed, pa.array(cluster, pa.int32()), pa.array(before, pa.int32()),
                    pa.array(seen, pa.int32()), pa.array(near, pa.float64()), pa.array(next_, pa.float64()),
                ],
                names=["vec_id", "point", "cluster", "before", "seen", "near", "next"],
            )

    return run


def _moves(clusters: int, dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What the vectors that changed their cluster add to the size and the sum
    of each cluster, in one row per cluster for a whole partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            points = np.column_stack([np.ones(batch.num_rows, np.int64), _points(batch.column("point"), dimensions)])
            before = batch.column("before").to_numpy()
            np.add.at(totals, batch.column("cluster").to_numpy(), points)
            np.subtract.at(totals, before[before >= 0], points[before >= 0])
        yield pa.RecordBatch.from_arrays([pa.array(range(clusters), pa.int32()), pa.array(list(totals))], names=["cluster", "totals"])

    return run


def _distances(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = centroids[batch.column("cluster").to_numpy()]
            distance = ((_points(batch.column("point"), centroids.shape[1]) - own) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
    clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: str = "2",
) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared, to the centroid),
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every vector.

    Components become whole numbers, floor(scale * x).  The first centroids are
    the ``clusters`` vectors whose ids, after ``seed`` and a colon, have the
    smallest SHA-256; with fewer vectors there are fewer clusters.  In each
    round all vectors go to the nearest centroid, the lower number if two are
    equally near, and centroids become their vectors' mean, rounded down.  A
    cluster without vectors keeps its centroid.

    Left out are null vectors, those of another length, with a null, an
    infinite or no number, or with a component so large (2**27 after scaling)
    that distances would not fit into 64 bits.  Repeated rows each count.  An
    empty table gives an empty result.  Other columns are ignored."""
    spark = vectors.sparkSession
    shared_folder(spark)
    number = F.expr(f"transform(`{embedding}`, x -> cast(floor(cast(x as double) * {scale}) as int))")
    whole = f"size(`{embedding}`) = {dimensions} and forall(`{embedding}`, x -> x is not null and abs(cast(x as double)) < {(LARGEST - 1) / scale!r}D)"
    kept = vectors.filter(whole).select(F.col(vec_id).alias("vec_id"), number.alias("whole"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(hashed, "whole").limit(clusters).select("whole").collect()
    id_type = kept.schema["vec_id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    history = np.array([[r.whole for r in first]], np.int64)
    totals = np.zeros((len(first), dimensions + 1), np.int64)
    state, held = kept, None
    for done in range(rounds + 1):
        state = state.mapInArrow(_round(history), f"vec_id {id_type}, {STATE}").persist()
        if done < rounds:
            moves = state.filter("cluster != before").mapInArrow(_moves(len(first), dimensions), "cluster int, totals array<bigint>")
            for r in moves.select("cluster", F.posexplode("totals")).groupBy("cluster", "pos").agg(F.sum("col").alias("change")).collect():
                totals[r.cluster, r.pos] += r.change
            size = totals[:, :1]
            history = np.concatenate([history, [np.where(size > 0, totals[:, 1:] // np.maximum(size, 1), history[-1])]])
        else:
            result = state.mapInArrow(_distances(history[-1]), f"vec_id {id_type}, cluster int, distance bigint").checkpoint()
        if held is not None:
            held.unpersist()
        held = state
    held.unpersist()
    inertia = {r.cluster: r.inertia for r in result.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in history[-1].tolist()]
    # One row per cluster.
    summary = spark.createDataFrame(
        [(c, i, sum(inertia.values()), digests[c]) for c, i in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return result.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
