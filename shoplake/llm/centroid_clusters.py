"""Exact k-means over integer vectors, with Shallot search for the nearest centroid.

Every vector remembers its nearest and second-nearest centroid, how far the one is
at most and how near all others are at least. After centroids moved, these bounds
settle most vectors without a look at any centroid. The others measure both
remembered centroids and start from the closer one. Only centroids in a ball around
it can be nearer than the second found so far; they are visited in order of their
distance from it, and the ball shrinks with every better one. Bounds are floating
point with room for rounding; who is nearer is decided between exact integers.

Vectors stay in their tasks. A round sends only sums per cluster to the driver, as
many numbers as the centroids have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root

# Bounds are widened by these factors, far more than rounding can move them.
MORE, LESS = 1 + 1e-9, 1 - 1e-9
# Two vectors shorter than this have a squared distance that fits 64 bits.
LONGEST = 2.0**30
STATE = "id long, vector array<int>, near int, second int, upper double, lower double, members long, total array<long>"


@dataclass(frozen=True)
class Centroids:
    """Integer centroids, the others of each in order of distance, and how far each has just moved."""

    points: np.ndarray
    order: np.ndarray
    gaps: np.ndarray
    moves: np.ndarray
    other_moves: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, before: np.ndarray | None = None) -> Centroids:
        away = np.sqrt(np.stack([squares(points, p) for p in points]).astype(np.float64))
        np.fill_diagonal(away, np.inf)
        order = np.argsort(away, axis=1, kind="stable")
        moves = np.zeros(len(points)) if before is None else np.sqrt(squares(points, before).astype(np.float64))
        others = np.array([np.delete(moves, c).max(initial=0.0) for c in range(len(points))])
        return cls(points, order, np.take_along_axis(away, order, axis=1), moves, others)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def closer(d: np.ndarray, c: np.ndarray, than_d: np.ndarray, than_c: np.ndarray) -> np.ndarray:
    """Whether centroid ``c`` at squared distance ``d`` comes before another; of equal ones the smaller number does."""
    return (d < than_d) | ((d == than_d) & (c < than_c))


def reassign(vectors: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray, centroids: Centroids) -> None:
    """Updates, in place, the remembered centroids and bounds of every vector after the centroids moved."""
    points = centroids.points
    upper[:] = (upper + centroids.moves[near]) * MORE
    lower[:] = lower * LESS - centroids.other_moves[near] * MORE
    # No other centroid is nearer than half the way to the nearest centroid's own neighbour.
    safe = np.maximum(lower, centroids.gaps[near, 0] / 2 * LESS)
    rows = np.flatnonzero(upper >= safe)
    to_near = squares(vectors[rows], points[near[rows]])
    upper[rows] = np.sqrt(to_near) * MORE
    unsettled = upper[rows] >= safe[rows]
    rows, da = rows[unsettled], to_near[unsettled]
    x, a, b = vectors[rows], near[rows], second[rows]
    db = squares(x, points[b])
    swap = closer(db, b, da, a)
    a, b, da, db = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, db, da), np.where(swap, da, db)
    start, from_start, going = a.copy(), np.sqrt(da), np.arange(len(rows))
    for step in range(len(points) - 1):
        ball = (from_start[going] + np.sqrt(db[going])) * MORE
        going = going[centroids.gaps[start[going], step] <= ball]
        if not len(going):
            break
        c = centroids.order[start[going], step]
        d = squares(x[going], points[c])
        best = closer(d, c, da[going], a[going])
        next_best = ~best & closer(d, c, db[going], b[going])
        to = going[best]
        b[to], db[to], a[to], da[to] = a[to], da[to], c[best], d[best]
        to = going[next_best]
        b[to], db[to] = c[next_best], d[next_best]
    near[rows], second[rows], upper[rows], lower[rows] = a, b, np.sqrt(da) * MORE, np.sqrt(db) * LESS


def assigned(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[np.ndarray]]]:
    """Each batch of vectors with its rows as integers, and the state of each after reassignment."""
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            state = [np.array(batch.column(name)) for name in ("near", "second", "upper", "lower")]
            reassign(vectors, *state, centroids)
            yield batch, vectors, state


def one_round(rows: DataFrame, centroids: Centroids) -> DataFrame:
    """The vectors with their new state; every task adds a row per cluster with its vectors' number and sum."""
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value
        members, totals = np.zeros(len(centroids.points), np.int64), np.zeros_like(centroids.points)
        for batch, vectors, state in assigned(batches, centroids):
            for c in np.unique(state[0]):
                own = vectors[state[0] == c]
                members[c] += len(own)
                totals[c] += own.sum(axis=0)
            columns = [batch.column("id"), batch.column("vector"), *map(pa.array, state)]
            yield table_of(*columns, pa.nulls(len(vectors), pa.int64()), pa.nulls(len(vectors), pa.list_(pa.int64())))
        filled = np.flatnonzero(members)
        empty = [pa.nulls(len(filled), t) for t in (pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.float64(), pa.float64())]
        sums = pa.array(list(totals[filled]), pa.list_(pa.int64()))
        yield table_of(*empty[:2], pa.array(filled.astype(np.int32)), *empty[2:], pa.array(members[filled]), sums)

    return rows.mapInArrow(run, STATE)


def table_of(*columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), ["id", "vector", "near", "second", "upper", "lower", "members", "total"])


def moved_points(points: np.ndarray, rows: DataFrame) -> np.ndarray:
    """The floor of each cluster's mean; empty clusters keep their centroid."""
    sums = rows.filter("total is not null").select("near", "members", F.posexplode("total").alias("at", "part"))
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("members", "part")]
    points = points.copy()
    for r in sums.groupBy("near", "at").agg(*exact).collect():
        points[r["near"], r["at"]] = int(r["part"]) // int(r["members"])
    return points


def cluster_vectors(
    vectors: DataFrame,
    *,
    clusters: int = 40,
    rounds: int = 5,
    width: int = 64,
    steps: int = 256,
    seed: int = 2,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Assigns every vector to one of ``clusters`` centroids: ``key``, cluster, distance, cluster_inertia, inertia, centroid.

    A component x counts as the integer floor(``steps`` * x). Centroids start as the
    vectors whose ``key`` hashes lowest with ``seed``; fewer vectors give fewer
    centroids. ``distance`` is squared and exact; ties go to the smaller cluster
    number. Inertias are the sums of distances in the cluster and in all, null
    where they exceed 64 bits.

    Vectors that are null, don't have ``width`` components, hold a null or
    non-finite one, or are longer than 2**30 after scaling take no part. Repeated
    rows and rows without ``key`` count like any other. An empty table gives no rows.

    Vectors are kept on the executors between rounds. A lost executor's part is
    computed again from the table and the centroids of each round.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    short = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x) < (LONGEST / steps) ** 2
    usable = vectors.filter(F.when(F.size(vector) == width, finite & short))
    rows = usable.select(F.col(key).cast("long").alias("id"), scaled.cast("array<int>").alias("vector"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    start = rows.orderBy(hashed.asc_nulls_last(), "vector").limit(clusters).collect()
    if not start:
        kind = vectors.schema[key].dataType.simpleString()
        return spark.createDataFrame([], f"{key} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    points, before = np.array([r["vector"] for r in start], np.int64), None
    first_state = [F.lit(0).alias("near"), F.lit(min(1, len(points) - 1)).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")]
    state, kept = rows.select("id", "vector", *first_state), None
    for _ in range(rounds):
        after = one_round(state, Centroids.of(points, before)).persist()
        points, before = moved_points(points, after), points
        if kept is not None:
            kept.unpersist()
        state, kept = after.filter("vector is not null"), after
    shared = spark.sparkContext.broadcast(Centroids.of(points, before))

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors, (near, *_) in assigned(batches, shared.value):
            away = squares(vectors, shared.value.points[near])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(near), pa.array(away)], ["id", "cluster", "distance"])

    found = state.mapInArrow(distances, "id long, cluster int, distance long").checkpoint()
    if kept is not None:
        kept.unpersist()
    sums = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    inertias = [(c, *(s if s < 1 << 63 else None for s in (own, sum(sums.values()))), points[c].tolist()) for c, own in sums.items()]
    table = spark.createDataFrame(inertias, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    result = found.join(F.broadcast(table), "cluster")
    return result.select(F.col("id").cast(vectors.schema[key].dataType).alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
