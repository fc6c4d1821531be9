"""Language identification by prediction by partial matching (PPM).

Every language gets a variable-order context tree over bytes: for each context
of up to ``order`` bytes, how often each next byte followed it. A text's code
length in a language is the number of bits those frozen statistics need for all
its bytes. A byte unseen after the longest known context pays an escape and is
coded after the next shorter one, down to eight bits for a byte never seen. The
language with the shortest code wins.

The trees are merged into tables that lead from each context to the next and
hold exact code lengths in every language, so scoring is a few lookups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
BLOCK_BYTES = 1 << 19
LEVEL_SHIFT = np.uint64(56)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and its offsets, without a copy; null texts are empty."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[ends[0] : ends[-1]], ends - ends[0]


def padded(text: str, order: int) -> Column:
    """The text behind ``order`` zero bytes, which stand for its beginning as context."""
    return F.concat(F.lit("\0" * order), F.coalesce(text, F.lit("")))


def _low_bytes(n: int) -> np.uint64:
    return np.uint64((1 << (8 * n)) - 1)


def count_grams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Counts of each language's byte n-grams of length 1 to ``order`` + 1; the length is in the key's top byte.

    Each text begins with ``order`` zero bytes, which are context only.
    """
    for batch in batches:
        languages = np.asarray(batch.column("lang").to_pylist(), dtype=object)
        for language in sorted(set(languages)):
            flat, offsets = text_bytes(batch.column("text").filter(pa.array(languages == language)))
            coded = np.ones(len(flat), bool)
            coded[offsets[:-1, None] + np.arange(order)] = False
            for start in range(0, len(flat), BLOCK_BYTES):
                at = start + np.flatnonzero(coded[start : start + BLOCK_BYTES])
                grams = np.zeros(len(at), np.uint64)
                for back in range(order + 1):
                    grams |= flat[at - back].astype(np.uint64) << np.uint64(8 * back)
                for length in range(1, order + 2):
                    keys, counts = np.unique(grams & _low_bytes(length), return_counts=True)
                    keys |= np.uint64(length) << LEVEL_SHIFT
                    yield pa.RecordBatch.from_pydict(
                        {"lang": pa.array([language] * len(keys)), "gram": keys.view(np.int64), "n": counts.astype(np.int64)}
                    )


@dataclass(frozen=True)
class ContextTrees:
    """The trees of all languages in one, a level for each context length.

    A node is a context with the byte after it; 0 is "not in the tree". ``child``
    leads from the node one byte earlier and the next byte's symbol to a node,
    ``bits`` holds a node's exact code length in each language, and ``escapes``
    what each language pays for a byte that never followed a context.
    """

    order: int
    languages: list[str]
    symbols: np.ndarray
    child: list[np.ndarray]
    bits: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def from_counts(cls, counts: pd.DataFrame, order: int) -> ContextTrees:
        """``counts`` has lang, gram and n as ``count_grams`` keys them."""
        languages = sorted(counts["lang"].unique())
        keys = counts["gram"].to_numpy(np.int64).view(np.uint64)
        length = (keys >> LEVEL_SHIFT).astype(int)
        language = np.array([languages.index(x) for x in counts["lang"]], dtype=int)
        grams = [np.unique(keys[length == n + 1] & _low_bytes(n + 1)) for n in range(order + 1)]
        nodes = [np.union1d(own, longer >> np.uint64(8)) for own, longer in zip(grams, [*grams[1:], grams[-1][:0]], strict=True)]
        symbols = np.zeros(256, np.int64)
        symbols[nodes[0].astype(int)] = np.arange(1, len(nodes[0]) + 1)
        trees = cls(order, languages, symbols, [], [], [])
        for level, own in enumerate(nodes):
            contexts = nodes[level - 1] if level else np.zeros(1, np.uint64)
            context_of = np.searchsorted(contexts, own >> np.uint64(8))
            rows = length == level + 1
            seen = np.zeros((len(own), len(languages)))
            seen[np.searchsorted(own, keys[rows] & _low_bytes(level + 1)), language[rows]] = counts["n"].to_numpy()[rows]
            total, distinct = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, context_of, seen)
            np.add.at(distinct, context_of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escapes = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
                direct = -np.log2(seen / (total + distinct)[context_of])
            shorter = trees.bits[-1][1 + np.searchsorted(nodes[level - 1], own & _low_bytes(level))] if level else 8.0
            bits = np.where(seen > 0, direct, escapes[context_of] + shorter)
            child = np.zeros((len(contexts) + 1, len(nodes[0]) + 1), np.int32)
            child[1 + context_of, symbols[(own & np.uint64(255)).astype(int)]] = np.arange(1, len(own) + 1)
            nothing = np.zeros((1, len(languages)))
            trees.child.append(child)
            trees.bits.append(np.concatenate([nothing, bits]).astype(np.float32))
            trees.escapes.append(np.concatenate([nothing, escapes]).astype(np.float32))
        return trees

    def code_lengths(self, flat: np.ndarray) -> np.ndarray:
        """Bits for each byte in every language, given the bytes before it."""
        symbols = self.symbols[flat]
        contexts, node = [np.ones(len(flat), np.int32)], self.child[0][1, symbols]
        for child in self.child[1:]:
            contexts.append(np.concatenate([[0], node[:-1]]))
            node = child[contexts[-1], symbols]
        out = self.bits[-1][node]
        left = np.flatnonzero(node == 0)
        for level in range(self.order, -1, -1):
            out[left] += self.escapes[level][contexts[level][left]]
            if level == 0:
                out[left] += 8.0
                break
            node = self.child[level - 1][contexts[level - 1][left], symbols[left]]
            out[left] += self.bits[level - 1][node]
            left = left[node == 0]
        return out

    def text_code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits for each whole text in every language; each text begins with ``order`` zero bytes."""
        flat, offsets = text_bytes(texts)
        out = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(flat), BLOCK_BYTES):
            known = min(self.order, start)
            bits = self.code_lengths(flat[start - known : start + BLOCK_BYTES])[known:]
            first, last = np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, start + len(bits), "left")
            padding = (offsets[first:last, None] + np.arange(self.order) - start).reshape(-1)
            bits[padding[(padding >= 0) & (padding < len(bits))]] = 0
            out[first:last] += np.add.reduceat(bits, np.maximum(offsets[first:last] - start, 0), axis=0, dtype=np.float64)
        return out


def fit_context_trees(
    docs: DataFrame, *, order: int = 3, sample_rows: int = 1000, key: str = "doc_id", where: Column | None = None
) -> ContextTrees:
    """Context trees from at most ``sample_rows`` whole texts of each language.

    The rows are those with the smallest hash of ``key``, so the sample is the
    same on every run. Rows with a null text or language are not used.
    """
    usable = F.col("lang").isNotNull() if where is None else F.col("lang").isNotNull() & where
    draw = (F.xxhash64(F.col(key)).bitwiseAND((1 << 52) - 1)) / float(1 << 52)
    sizes = docs.filter(usable).groupBy("lang").count().collect()
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(2.0 * sample_rows / r["count"])) for r in sizes], F.lit(1.0))
    drawn = docs.filter(usable & F.col("text").isNotNull() & (draw < share)).select("lang", padded("text", order).alias("text"), draw.alias("draw"))
    by_draw = Window.partitionBy("lang").orderBy("draw", "text")
    sample = drawn.withColumn("nth", F.row_number().over(by_draw)).filter(F.col("nth") <= sample_rows)
    counts = (
        sample.select("lang", "text")
        .repartition("lang", F.xxhash64("text") % 16)
        .mapInArrow(lambda batches: count_grams(batches, order), "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    return ContextTrees.from_counts(counts.toPandas(), order)


def identify_language(docs: DataFrame, trees: ContextTrees, *, key: str = "doc_id") -> DataFrame:
    """``key``, lang_pred and score of every row, from its whole text alone.

    ``score`` is the language's share of probability among all languages learnt.
    A text that is null or has no letter gets ``und`` and 0; so does every text
    if no language was learnt. Equal code lengths go to the first language by
    name. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            if trees.languages:
                bits = trees.text_code_lengths(batch.column("text"))
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                lettered = np.asarray(batch.column("lettered"))
                names = np.where(lettered, np.asarray(trees.languages, dtype=object)[best], UNDETERMINED)
                share = np.where(lettered, share, 0.0)
            else:
                names, share = [UNDETERMINED] * len(batch), np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(names, pa.string()), pa.array(share)], ["key", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = docs.schema[key].dataType.simpleString()
    scored = docs.select(F.col(key).alias("key"), padded("text", trees.order).alias("text"), lettered.alias("lettered"))
    return scored.mapInArrow(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
