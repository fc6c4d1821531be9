"""Quality scores by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics. Each class of
labelled texts has its own mean and covariance, the covariance drawn towards the
pooled one and towards its diagonal. A text's score compares its log-densities
in the two classes, from Mahalanobis distances through Cholesky factors that are
computed once.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root

STATISTICS = (
    "characters",
    "word_length",
    "distinct_words",
    "repeated_words",
    "upper_case",
    "digits",
    "sentence_marks",
    "other_marks",
    "line_length",
)


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256)
    table[np.frombuffer(characters.encode(), np.uint8)] = 1
    return table


CHARACTER_KINDS = np.stack(
    [
        _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        _bytes_in("0123456789"),
        _bytes_in(".,;:'\"?-()"),
        _bytes_in("!#$%&*+/<=>@[\\]^_`{|}~"),
    ],
    axis=1,
)


def text_statistics(text: str) -> np.ndarray:
    """The transformed statistics of one whole text, in the order of ``STATISTICS``.

    Shares go through a square root, which spreads small ones; sizes through a logarithm.
    """
    words = text.split()
    raw = np.frombuffer(text.encode(), np.uint8)
    n_words, n_bytes = max(len(words), 1), max(len(raw), 1)
    upper, digits, sentence, other = np.bincount(raw, minlength=256) @ CHARACTER_KINDS
    repeated = sum(map(operator.eq, words, islice(words, 1, None)))
    shares = np.sqrt([len(set(words)) / n_words, repeated / n_words, upper / n_bytes, digits / n_bytes, sentence / n_bytes, other / n_bytes])
    sizes = np.log1p([len(text), len(text) / n_words, len(text) / (text.count("\n") + 1)])
    return np.array([sizes[0], sizes[1], *shares, sizes[2]])


def with_statistics(docs: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """``key`` and the array ``statistics`` of every row; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_statistics(t.as_py()) for t in batch.column("text")]).reshape(-1)
            offsets = np.arange(0, len(values) + 1, len(STATISTICS), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(offsets, values)], ["key", "statistics"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(measure, f"key {kind}, statistics array<double>").withColumnRenamed("key", key)


@dataclass(frozen=True)
class Discriminant:
    """Means, Cholesky factors' inverses and log-weights of the classes 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, *, to_pooled: float, to_diagonal: float) -> Discriminant:
        """From each class's row count, sum of vectors and sum of their outer products."""
        n = np.maximum(counts, 1)[:, None]
        means = sums / n
        own = products / n[..., None] - means[:, :, None] * means[:, None, :]
        pooled = (own * counts[:, None, None]).sum(axis=0) / max(counts.sum(), 1)
        mixed = (1 - to_pooled) * own + to_pooled * pooled
        diagonal = np.stack([np.diag(np.diag(m)) for m in mixed])
        shrunk = (1 - to_diagonal) * mixed + to_diagonal * diagonal + 1e-6 * np.eye(own.shape[-1])
        factors = np.linalg.cholesky(shrunk)
        log_determinants = 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        prior = np.log((counts + 1) / (counts.sum() + 2))
        return cls(means, np.linalg.inv(factors), prior - log_determinants / 2)

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        log_density = [
            constant - 0.5 * (((vectors - mean) @ whitener.T) ** 2).sum(axis=1)
            for mean, whitener, constant in zip(self.means, self.whiteners, self.constants, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def fit_discriminant(
    statistics: DataFrame, labels: DataFrame, *, key: str = "doc_id", label: str = "quality", to_pooled: float = 0.05, to_diagonal: float = 0.05
) -> Discriminant:
    """Fits both classes to all labelled rows from sums that every task adds up for itself.

    Labels other than 0 and 1, and keys with contradicting labels, are not used.
    """
    agreed = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.min(label).alias("low"), F.max(label).alias("high"))
    agreed = agreed.filter("low = high").select("key", F.col("low").cast("int").alias("label"))
    size = len(STATISTICS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            vectors = np.asarray(batch.column("statistics").flatten()).reshape(-1, size)
            classes = np.asarray(batch.column("label"))
            for c in (0, 1):
                own = vectors[classes == c]
                total[c] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).reshape(-1)])
        at, value = np.divmod(np.arange(total.size), total.shape[1])
        yield pa.RecordBatch.from_pydict({"label": at, "at": value, "total": total.reshape(-1)})

    rows = statistics.select(F.col(key).alias("key"), "statistics").join(agreed, "key").select("statistics", "label")
    sums = rows.mapInArrow(moments, "label long, at long, total double").groupBy("label", "at").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros((2, 1 + size + size * size))
    total[sums["label"], sums["at"]] = sums["total"]
    return Discriminant.from_moments(
        total[:, 0], total[:, 1 : 1 + size], total[:, 1 + size :].reshape(2, size, size), to_pooled=to_pooled, to_diagonal=to_diagonal
    )


def score_quality(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", train_on: Column | None = None, threshold: float = 0.3) -> DataFrame:
    """``key``, score (0 to 1, higher is better) and predicted (1 from ``threshold`` on) of every whole text.

    Learns from ``labels`` (``key`` and quality), from rows that satisfy
    ``train_on`` only; labels are never part of a score. Null and empty texts are
    scored as empty. Without labels of a class, the other class is likelier.
    Other columns of ``docs`` are ignored; repeated rows are each scored.
    """
    checkpoint_root(docs.sparkSession)
    statistics = with_statistics(docs, key=key).checkpoint()
    model = fit_discriminant(statistics, labels if train_on is None else labels.filter(train_on), key=key)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(np.asarray(batch.column("statistics").flatten()).reshape(-1, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], ["key", "score", "predicted"]
            )

    kind = docs.schema[key].dataType.simpleString()
    return statistics.withColumnRenamed(key, "key").mapInArrow(score, f"key {kind}, score double, predicted int").withColumnRenamed("key", key)
