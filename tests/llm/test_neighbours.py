"""Nearest neighbours against distances to all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm.jobs import nearest_embeddings
from shoplake.llm.neighbours import chi_square_quantile, chi_square_share, deal, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, id string, vector string, cell string"


def nearest(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[float, int]]:
    return sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), n) for n, v in vectors.items() if n != query)[:k]


def table(spark, vectors):
    return spark.createDataFrame([(n, None if v is None else [None if x is None else float(x) for x in v], "a", "b", "c") for n, v in vectors], SCHEMA)


@pytest.mark.parametrize("cell_rows", [16_384, 200])
def test_recall_on_clusters(spark, cell_rows):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 32)) * 3
    vectors = {n: (centres[n % 20] + rng.standard_normal(32)).astype(np.float32).astype(float) for n in range(1500)}
    found = nearest_neighbours(table(spark, vectors.items()), F.col("vec_id") % 100 == 0, k=10, cell_rows=cell_rows).collect()
    hits = 0
    for query in range(0, 1500, 100):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(r["score"], r["vec_id"]) for r in own] == sorted((r["score"], r["vec_id"]) for r in own)
        for r in own:
            assert r["score"] == pytest.approx(np.linalg.norm(vectors[query] - vectors[r["vec_id"]]), rel=1e-12)
        hits += len({n for _, n in nearest(vectors, query, 10)} & {r["vec_id"] for r in own})
    assert hits / 150 >= 0.9


def test_unusable_vectors_and_ties(spark):
    rows = [(0, [1, 0]), (1, [1, 0]), (2, [1, 0]), (3, [0, 1]), (4, [0, 0]), (5, None), (6, [1, None]), (7, [1, float("nan")]), (8, [float("inf"), 1]), (9, [2, 0])]
    found = nearest_neighbours(table(spark, rows), F.lit(True), k=3).collect()
    by_query = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in {r["query_id"] for r in found}}
    assert by_query == {0: [1, 2, 9], 1: [0, 2, 9], 2: [0, 1, 9], 3: [0, 1, 2], 9: [0, 1, 2]}


def test_repeated_rows_count_once(spark):
    rng = np.random.default_rng(1)
    vectors = {n: rng.standard_normal(4).astype(np.float32).astype(float) for n in range(30)}
    found = nearest_neighbours(table(spark, [*vectors.items()] * 3), F.col("vec_id") < 3, k=5).collect()
    for query in range(3):
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert own == [(rank + 1, n) for rank, (_, n) in enumerate(nearest(vectors, query, 5))]


def test_only_busy_cells_are_copied(spark):
    queries = spark.createDataFrame([(n, 0) for n in range(25)] + [(n, 1) for n in range(5)], "id long, cell int")
    candidates = spark.createDataFrame([(n, n % 4) for n in range(40)], "id long, cell int")
    asked, copies = deal(queries, candidates, 10)
    assert asked.count() == 30
    assert {tuple(r) for r in copies.groupBy("cell", "block").count().collect()} == {(0, 0, 10), (0, 1, 10), (0, 2, 10), (1, 0, 10)}


def test_sample_embeddings(spark, feed):
    rows = spark.read.parquet(f"{feed}/embeddings.parquet").collect()
    vectors = {r["vec_id"]: np.array(r["embedding"], float) for r in rows if r["embedding"] and None not in r["embedding"]}
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in nearest_embeddings(spark, feed).collect()}
    expected = {(q, n): d for q in vectors if q % 100 == 0 for d, n in nearest(vectors, q, 10)}
    assert len(found) == len(expected)
    assert len(found.keys() & expected.keys()) >= 0.9 * len(expected)
    assert all(found[pair] == pytest.approx(expected[pair], rel=1e-12) for pair in found.keys() & expected.keys())


def test_few_rows_and_none(spark):
    found = nearest_neighbours(table(spark, [(0, [1, 0]), (1, [0, 1])]), F.col("vec_id") == 0).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(0, 1, 1)]
    assert nearest_neighbours(table(spark, [(0, [1, 0])]), F.lit(True)).collect() == []
    assert nearest_neighbours(table(spark, [(0, None)]), F.lit(True)).collect() == []


def test_chi_square():
    assert chi_square_share(8 * 1.0, 8) == pytest.approx(0.56653, abs=1e-5)
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.5073, abs=1e-3)
