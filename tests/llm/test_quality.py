"""Quality scores: the densities against plain formulas, and accuracy on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm.quality import STATISTICS, Discriminant, score_quality, text_statistics


def test_scores_equal_gaussian_densities():
    rng = np.random.default_rng(5)
    classes = [rng.standard_normal((n, 3)) @ rng.standard_normal((3, 3)) + shift for n, shift in ((80, 0), (40, 1))]
    model = Discriminant.from_moments(
        np.array([len(c) for c in classes]),
        np.stack([c.sum(axis=0) for c in classes]),
        np.stack([c.T @ c for c in classes]),
        to_pooled=0.2,
        to_diagonal=0.1,
    )
    own = [np.cov(c.T, bias=True) for c in classes]
    pooled = (80 * own[0] + 40 * own[1]) / 120
    density = []
    for c, covariance, n in zip(classes, own, (80, 40), strict=True):
        mixed = 0.8 * covariance + 0.2 * pooled
        shrunk = 0.9 * mixed + 0.1 * np.diag(np.diag(mixed)) + 1e-6 * np.eye(3)
        away = classes[1][:7] - c.mean(axis=0)
        density.append((n + 1) / 122 * np.exp(-0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(shrunk), away)) / np.sqrt(np.linalg.det(shrunk)))
    assert model.score(classes[1][:7]) == pytest.approx(density[1] / (density[0] + density[1]))


def test_held_out_labels(corpus, spark, feed):
    docs, _ = corpus
    labels = spark.read.parquet(f"{feed}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_quality(docs, labels, train_on=~held_out)
    rows = scores.join(labels, "doc_id").filter(held_out & F.col("quality").isNotNull()).select("score", "predicted", "quality").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert good
    assert bad
    ordered = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    assert ordered > 0.85
    assert all(r["predicted"] == int(r["score"] >= 0.3) for r in rows)


def test_awkward_rows(awkward, spark):
    labels = spark.createDataFrame([(4, 1), (5, 0), (7, 0), (7, 1), (1, None), (None, 1), (2, 3)], "doc_id long, quality int")
    rows = score_quality(awkward, labels).collect()
    assert len(rows) == awkward.count()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert len({r["score"] for r in rows if r["doc_id"] in (1, 2)}) == 1
    assert score_quality(awkward.limit(0), labels).collect() == []
    assert score_quality(awkward, labels.limit(0)).count() == awkward.count()


def test_statistics_are_finite():
    for text in ("", " ", "\n", "a", "ÄÖ 12!", "word " * 10_000):
        values = text_statistics(text)
        assert len(values) == len(STATISTICS)
        assert np.isfinite(values).all()
