"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Fingerprints within ``distance`` bits of each other agree on at least two of
``distance + 2`` blocks of bits, so each pair of blocks deals them out to
buckets. Within a bucket, the fingerprints' bit planes lie vertically: one
machine word holds the same bit of 64 fingerprints. Comparing all of them with
their neighbours some places on is an exclusive-or per plane, summed up in
carry-save counters, and words whose 64 distances all exceed the limit are
abandoned on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplake.llm.arrow_groups import whole_groups
from shoplake.operators.components import connected_components
from shoplake.session import checkpoint_root

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 50_000


def fingerprint(text: str, words_each: int) -> int:
    """The bits set in more than half of the hashes of a text's shingles.

    Words are what stands between ASCII white space, with A to Z in lower case.
    A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - words_each + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, shingles, SHINGLES_AT_ONCE):
        some = words[start : start + SHINGLES_AT_ONCE + words_each - 1]
        each = zip(*[some[i:] for i in range(words_each)], strict=False) if len(some) >= words_each else [some]
        hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in each], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view("<u8")[0])


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """For each bit, that bit of all fingerprints packed into words, with a spare word at the end."""
    bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    words = len(fingerprints) // BITS + 2
    padded = np.zeros((BITS, words * BITS), np.uint8)
    padded[:, : len(fingerprints)] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def near_pairs(planes: np.ndarray, bucket: np.ndarray, step: int, distance: int) -> np.ndarray:
    """Positions i whose fingerprint is within ``distance`` bits of the one at i + ``step`` in the same bucket."""
    wanted = np.zeros(planes.shape[1] * BITS, np.uint8)
    wanted[: len(bucket) - step] = bucket[:-step] == bucket[step:]
    near = np.packbits(wanted, bitorder="little").view("<u8")
    words = np.flatnonzero(near)
    near = near[words]
    whole, part = divmod(step, BITS)
    last = planes.shape[1] - 1
    counters = np.zeros((distance.bit_length(), len(words)), np.uint64)
    for n, plane in enumerate(planes):
        ahead = plane[np.minimum(words + whole, last)]
        if part:
            ahead = ahead >> np.uint64(part) | plane[np.minimum(words + whole + 1, last)] << np.uint64(BITS - part)
        carry = plane[words] ^ ahead
        for counter in counters:
            counter[:], carry = counter ^ carry, counter & carry
        near &= ~carry  # a carry out of the last counter: too far apart for good
        if n % 8 == 7:
            alive = near != 0
            if not alive.all():
                words, near, counters = words[alive], near[alive], counters[:, alive]
            if not len(words):
                return words
    at, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    apart = sum(((counter[at] >> bit.astype(np.uint64)) & np.uint64(1)).astype(int) << n for n, counter in enumerate(counters))
    return (words[at] * BITS + bit)[apart <= distance]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives linked positions, and all that share their labels, the smallest label."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        low = np.minimum(x, y)
        np.minimum.at(labels, x, low)
        np.minimum.at(labels, y, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def links_in_buckets(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links that connect what is near in each bucket, one at most for each fingerprint."""
    for rows in whole_groups(batches, "bucket"):
        bucket = rows.column("bucket").to_numpy()
        shared = np.zeros(len(bucket), bool)
        shared[1:] = bucket[1:] == bucket[:-1]
        shared[:-1] |= shared[1:]
        bucket, ids = bucket[shared], rows.column("id").to_numpy()[shared]
        if not len(bucket):
            continue
        planes = bit_planes(rows.column("print").to_numpy()[shared].view(np.uint64))
        labels = np.arange(len(bucket))
        largest = np.diff(np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))).max()
        for step in range(1, largest):
            near = near_pairs(planes, bucket, step, distance)
            _merge(labels, near, near + step)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        yield pa.RecordBatch.from_pydict({"a": ids[linked], "b": ids[labels[linked]]})


def with_fingerprints(docs: DataFrame, *, words_each: int, key: str = "doc_id") -> DataFrame:
    """``key`` and ``print``, the fingerprint as a signed long, of every whole text; null texts have no words."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words_each) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.view(np.int64))], ["key", "print"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(prints, f"key {kind}, print long").withColumnRenamed("key", key)


def near_duplicate_groups(docs: DataFrame, *, words_each: int = 3, distance: int = 2, key: str = "doc_id") -> DataFrame:
    """``key``, fingerprint (16 hex digits) and component_id of every row.

    Rows are linked if their fingerprints differ in at most ``distance`` bits;
    component_id is the smallest ``key`` that links lead to. Texts without words
    share the fingerprint 0. ``key`` is an integer; a row where it is null gets
    the component of its fingerprint. Repeated rows are each returned. Other
    columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprints(docs, words_each=words_each, key=key).checkpoint()
    distinct = prints.groupBy("print").agg(F.min(key).cast("long").alias("id"))
    blocks = distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    tables = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(masks, 2)]
    # The bucket's number mixes the pair of blocks with their bits; a clash of two buckets only adds comparisons.
    buckets = F.array(*[F.xxhash64(F.lit(n), F.col("print").bitwiseAND(F.lit(mask))) for n, mask in enumerate(tables)])
    dealt = distinct.filter(F.col("id").isNotNull()).select("id", "print", F.explode(buckets).alias("bucket"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (
        dealt.repartition(parts, "bucket")
        .sortWithinPartitions("bucket", "id")
        .mapInArrow(lambda batches: links_in_buckets(batches, distance), "a long, b long")
    )
    groups = connected_components(links, "a", "b")
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print").select(key, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
