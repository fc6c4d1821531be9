"""Removes lines that stand in many documents, with two Bloom filters to find suspects.

The first filter holds the lines seen once, the second those seen twice. They are
built from bit positions, slice by slice of the filters, and only the second is
needed afterwards. A line it doesn't hold stands in one document alone and goes no
further. The others, few in most corpora, are counted exactly by 128-bit hashes.

The filters have a fixed size. In a corpus with billions of different lines they
let more unique lines through, which costs a short record for each and changes no
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root

SLICES = 256
BLANKS = b" \t\n\v\f\r"


def line_hashes(text: bytes, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash of every line without outer blanks and in lower-case ASCII; null for shorter lines than ``min_chars``."""
    lines = [line.strip(BLANKS).lower() for line in text.split(b"\n")]
    return [xxhash.xxh3_128_digest(line) if len(line.decode(errors="replace")) >= min_chars else None for line in lines]


def places_in_filter(hashes: list[bytes], filter_bits: int) -> np.ndarray:
    """The two bits that stand for every hash."""
    return (np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2) % filter_bits).astype(np.int64)


def texts_of(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def lines_seen_twice(rows: DataFrame, min_chars: int, filter_bits: int) -> np.ndarray:
    """The filter of lines that stand in more than one document, as bits packed into bytes."""
    slice_bits = filter_bits // SLICES

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.arange(SLICES + 1) * slice_bits
        for batch in batches:
            lines = [h for text in texts_of(batch) for h in set(line_hashes(text, min_chars)) - {None}]
            bits, counts = np.unique(places_in_filter(lines, filter_bits), axis=0, return_counts=True)
            columns = [pa.array(np.arange(SLICES, dtype=np.int32))]
            for own in (bits, bits[counts > 1]):
                own = np.unique(own)
                columns.append(pa.ListArray.from_arrays(np.searchsorted(own, borders).astype(np.int32), (own % slice_bits).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, ["slice", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in zip(batch["slice"].to_pylist(), batch["once"], batch["twice"], strict=True))
        for number, own in groupby(parts, itemgetter(0)):
            once, twice = np.zeros(slice_bits, bool), np.zeros(slice_bits, bool)
            for _, *bits in own:
                new, repeated = (b.values.to_numpy() for b in bits)
                twice[new[once[new]]] = True
                twice[repeated] = True
                once[new] = True
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(twice, bitorder="little").tobytes()])], ["slice", "bits"])

    parts = rows.select("text").mapInArrow(seen, "slice int, once array<int>, twice array<int>").filter("size(once) > 0")
    merged = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice int, bits binary")
    bits = np.zeros((SLICES, slice_bits // 8), np.uint8)
    for number, part in merged.toLocalIterator():
        bits[number] = np.frombuffer(part, np.uint8)
    return bits.reshape(-1)


def suspected_lines(rows: DataFrame, twice: Broadcast, min_chars: int) -> DataFrame:
    """The lines that the filter holds: their document (``row`` and ``print``), place ``at`` and hash ``line``."""

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [(n, at, h) for n, text in enumerate(texts_of(batch)) for at, h in enumerate(line_hashes(text, min_chars)) if h]
            bits = places_in_filter([h for *_, h in lines], 8 * len(twice.value))
            held = (twice.value[bits >> 3] >> (bits & 7) & 1).all(axis=1)
            found = [lines[i] for i in np.flatnonzero(held)]
            rows = pa.array([n for n, *_ in found], pa.int64())
            columns = [batch.column("row").take(rows), batch.column("print").take(rows), pa.array([at for _, at, _ in found], pa.int32()), pa.array([h for *_, h in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "print", "at", "line"])

    return rows.mapInArrow(suspects, f"row {rows.schema['row'].dataType.simpleString()}, print long, at int, line binary")


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    key: str = "doc_id",
    filter_bits: int = 1 << 28,
    broadcast_lines: int = 1 << 18,
) -> DataFrame:
    """Drops every line found in at least ``min_documents`` documents: ``key``, kept (text), n_lines and n_dropped.

    Lines are equal if they are so without outer blanks and with A-Z in lower case.
    Those with fewer than ``min_chars`` characters always stay. With ``keep_first`` the
    first occurrence stays, in order of ``key`` and place. A null or empty text is one
    empty line. Rows equal in ``key`` and text count as one document, and all of them
    are returned. An empty table gives no rows.

    Up to ``broadcast_lines`` repeated lines are sent to every task, so texts don't
    move. If there are more, documents are joined with the places of their own.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col(key).alias("row"), F.xxhash64(text).alias("print"), text.alias("text"))
    twice = spark.sparkContext.broadcast(lines_seen_twice(rows, min_chars, filter_bits))
    suspects = suspected_lines(rows, twice, min_chars)
    first = F.min(F.struct("row", "at", "print")).alias("first")
    counts = suspects.groupBy("line").agg(F.count_distinct(F.struct("row", "print")).alias("documents"), first)
    repeated = counts.filter(F.col("documents") >= min_documents).select("line", "first").checkpoint()
    if repeated.count() <= broadcast_lines:
        known = spark.sparkContext.broadcast({bytes(r["line"]): tuple(r["first"]) for r in repeated.toLocalIterator()})
        places = rows.withColumn("gone", F.lit(None).cast("array<int>"))
    else:
        known = None
        gone = suspects.join(repeated, "line")
        if keep_first:
            gone = gone.filter(F.struct("row", "at", "print") != F.col("first"))
        gone = gone.groupBy(F.col("row").alias("r"), F.col("print").alias("p")).agg(F.collect_set("at").alias("gone"))
        places = rows.join(gone, F.col("row").eqNullSafe(F.col("r")) & (F.col("print") == F.col("p")), "left").select("row", "print", "text", "gone")

    def repeats(row: object, mark: int, text: bytes) -> list[int]:
        places = [(at, known.value.get(h)) for at, h in enumerate(line_hashes(text, min_chars))]
        return [at for at, first in places if first and not (keep_first and first == (row, at, mark))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for row, mark, text, gone in zip(batch["row"].to_pylist(), batch["print"].to_pylist(), texts_of(batch), batch["gone"].to_pylist(), strict=True):
                gone = set(repeats(row, mark, text) if known else gone or [])
                lines = text.split(b"\n")
                results.append((b"\n".join([line for at, line in enumerate(lines) if at not in gone]), len(lines), len(gone)))
            kept, n_lines, n_dropped = zip(*results, strict=True) if results else ((), (), ())
            columns = [batch["row"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [key, "kept", "n_lines", "n_dropped"])

    return places.mapInArrow(cut, f"{key} {docs.schema[key].dataType.simpleString()}, kept string, n_lines long, n_dropped long")
