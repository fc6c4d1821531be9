"""Approximate nearest neighbours through stable random projections and kd-trees.

A Gaussian projection to a few dimensions keeps distances in law: the projected
squared distance of two vectors, over their true one, follows a chi-square
distribution. Candidates lie in kd-tree cells of the projected space. A query
takes them in order of projected distance and verifies their true distances,
until the test says that a candidate still unseen would, with the wanted
confidence, have been projected nearer than the search has come if it were
among the nearest.

The top of the tree cuts the candidates into cells of bounded size, one group of
rows each. A query first searches the cell it falls in. The distance found there
then tells which other cells it has to visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root

LEAF_ROWS = 64


def chi_square_share(x: np.ndarray | float, dimensions: int) -> np.ndarray | float:
    """The chi-square distribution function for an even number of dimensions."""
    half = np.minimum(np.asarray(x) / 2, 700.0)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2))


def chi_square_quantile(share: float, dimensions: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, dimensions) < share else (low, middle)
    return high


def kd_leaves(points: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree that halves the widest dimension at its median."""
    leaves, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        own = points[rows]
        middle = len(rows) // 2
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], middle)
        waiting += [rows[order[:middle]], rows[order[middle:]]]
    return leaves


def box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from a point to boxes."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=-1)


@dataclass(frozen=True)
class Cells:
    """The cells that the top of the kd-tree cuts from the projected space: planes by depth, in heap order."""

    axes: np.ndarray
    planes: np.ndarray

    def of(self, projected: np.ndarray) -> np.ndarray:
        node = np.zeros(len(projected), np.int64)
        for _ in range((len(self.axes) + 1).bit_length() - 1):
            node = 2 * node + 1 + (projected[np.arange(len(node)), self.axes[node]] > self.planes[node])
        return node - len(self.axes)


def cut_cells(projected: np.ndarray, depth: int) -> Cells:
    """Cuts the projected sample ``depth`` times, each time at the median of the widest dimension."""
    axes, planes = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
    rows = {0: np.arange(len(projected))}
    for node in range(2**depth - 1):
        own = projected[rows[node]]
        if len(own):
            axes[node] = np.argmax(np.ptp(own, axis=0))
            planes[node] = np.median(own[:, axes[node]])
        upper = own[:, axes[node]] > planes[node]
        rows[2 * node + 1], rows[2 * node + 2] = rows[node][~upper], rows[node][upper]
    return Cells(axes, planes)


def search_cell(queries: pd.DataFrame, candidates: pd.DataFrame, directions: np.ndarray, k: int, confidence: float) -> pd.DataFrame:
    """Each query's nearest verified candidates of one cell; ``bound`` is a distance within which k are already known."""
    vectors = np.stack(candidates["vector"].to_numpy()).astype(np.float64)
    ids = candidates["id"].to_numpy()
    projected = vectors @ directions
    leaves = kd_leaves(projected, LEAF_ROWS)
    low = np.stack([projected[rows].min(axis=0) for rows in leaves])
    high = np.stack([projected[rows].max(axis=0) for rows in leaves])
    found = []
    for query, vector, bound in zip(queries["id"], queries["vector"], queries["bound"], strict=True):
        vector = np.asarray(vector, np.float64)
        away = box_distances(vector @ directions, low, high)
        order = np.argsort(away)
        near_ids, near, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 2
        while done < len(order):
            limit = min(bound, near[k - 1]) if len(near) >= k else bound
            next_away = away[order[done]]
            if next_away > 0 and (limit == 0 or chi_square_share(next_away / limit**2, directions.shape[1]) >= confidence):
                break
            rows = np.concatenate([leaves[leaf] for leaf in order[done : done + step]])
            rows = rows[ids[rows] != query]
            near_ids = np.concatenate([near_ids, ids[rows]])
            near = np.concatenate([near, np.sqrt(((vectors[rows] - vector) ** 2).sum(axis=1))])
            best = np.lexsort((near_ids, near))[:k]
            near_ids, near, done, step = near_ids[best], near[best], done + step, min(2 * step, 64)
        found.append(pd.DataFrame({"query_id": query, "vec_id": near_ids, "score": near}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def deal(asked: DataFrame, candidates: DataFrame, block_queries: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with the ``block`` of their cell in which they meet.

    A cell with more than ``block_queries`` queries is split into blocks, and only
    its candidates are copied, once for each. Candidates of cells that no query
    visits are left out.
    """
    loads = asked.groupBy("cell").agg(F.ceil(F.count("*") / block_queries).cast("int").alias("blocks"))
    queries = asked.join(loads, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    copies = candidates.join(loads, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return queries.drop("blocks"), copies.drop("blocks")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    *,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    dimensions: int = 8,
    confidence: float = 0.98,
    cell_rows: int = 16_384,
    block_queries: int = 8_192,
    sample_rows: int = 100_000,
) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query``: query_id, rank, vec_id and score.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller ``key``. Every row is a candidate; only the planes that cut the cells
    come from a sample of at most ``sample_rows`` rows. Vectors that are null,
    zero, of another length than most, or hold a null or non-finite component
    take no part. Rows with equal ``key`` never find each other, and rows equal in
    ``key`` and vector count once. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(vector, lambda x: x != 0)
    rows = vectors.filter(F.col(key).isNotNull() & usable).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    sizes = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("count"))
    widths = sizes.orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, count = widths["width"], widths["count"]
    rows = rows.filter(F.size("vector") == width)
    # Of equal vectors only the first k + 1 can be among anyone's k nearest, as ties go to the smaller key.
    same = Window.partitionBy("vector").orderBy("id")
    candidates = rows.select("id", "vector").distinct().withColumn("nth", F.row_number().over(same)).filter(F.col("nth") <= k + 1).drop("nth")
    drawn = F.xxhash64("id").bitwiseAND((1 << 52) - 1) < int(min(1.0, sample_rows / count / 1.2) * (1 << 52))
    directions = np.random.default_rng(7).standard_normal((width, dimensions))

    @F.pandas_udf("array<double>")
    def project(vector: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(vector.to_numpy()) @ directions)) if len(vector) else pd.Series([], dtype=object)

    sample = rows.filter(drawn).limit(sample_rows).select(project("vector").alias("at")).toPandas()["at"]
    depth = max(0, math.ceil(math.log2(count / cell_rows)))
    cells = cut_cells(np.array(sample.tolist()).reshape(-1, dimensions), depth)

    @F.pandas_udf("int")
    def cell_of(vector: pd.Series) -> pd.Series:
        return pd.Series(cells.of(np.stack(vector.to_numpy()) @ directions)) if len(vector) else pd.Series([], dtype="int64")

    candidates = candidates.withColumn("cell", cell_of("vector")).checkpoint()
    edges = candidates.select("cell", F.posexplode(project("vector")).alias("axis", "x")).groupBy("cell", "axis").agg(F.min("x"), F.max("x")).collect()
    boxes = np.zeros((2, 2**depth, dimensions))
    for cell, axis, low, high in edges:
        boxes[:, cell, axis] = low, high
    filled = np.array(sorted({e["cell"] for e in edges}))
    queries = rows.filter("asks").select("id", "vector").distinct().withColumn("home", cell_of("vector"))

    def search(asked: DataFrame) -> DataFrame:
        asked, copies = deal(asked, candidates, block_queries)

        def visit(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
            if queries.empty or candidates.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            return search_cell(queries, candidates, directions, k, confidence)

        return asked.groupBy("cell", "block").cogroup(copies.groupBy("cell", "block")).applyInPandas(visit, "query_id long, vec_id long, score double")

    at_home = search(queries.select("id", "vector", F.col("home").alias("cell"), F.lit(float("inf")).alias("bound"))).checkpoint()
    known = at_home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.max("score")).otherwise(F.lit(float("inf"))).alias("bound"))
    reach = chi_square_quantile(confidence, dimensions)

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["vector"].to_numpy()) @ directions
                away = np.stack([box_distances(p, boxes[0, filled], boxes[1, filled]) for p in points])
                limit = batch["bound"].to_numpy()[:, None] ** 2 * reach
                row, cell = np.nonzero((away <= limit) & (filled != batch["home"].to_numpy()[:, None]))
                yield batch.iloc[row].assign(cell=filled[cell])[["id", "vector", "cell", "bound"]]

    bounded = queries.join(known, queries["id"] == known["query_id"], "left").select("id", "vector", "home", F.coalesce("bound", F.lit(float("inf"))).alias("bound"))
    away = search(bounded.mapInPandas(others, "id long, vector array<double>, cell int, bound double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = at_home.union(away).distinct().withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
