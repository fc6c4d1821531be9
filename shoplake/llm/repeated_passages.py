"""Removes passages that occur earlier in the corpus, by suffix sorting.

Every string of ``length`` bytes that also starts earlier is found, in five steps:

1. In every window of ``length`` bytes the 32 bytes with the smallest hash are
   its anchor. Equal windows have equal anchors at equal places, and neighbouring
   windows mostly share one, so a text is a chain of runs: windows with one anchor.
2. Runs meet by anchor. Of equal runs all but the earliest are repeats as a whole.
   Anchors that a sample shows to have very many different runs are busy: theirs
   meet by content instead, so that no task gets all runs of a busy anchor.
3. An anchor with different runs shows texts that agree only in part, such as at
   the edges of a passage. The bytes of those runs are fetched.
4. Their suffixes are sorted, and of equal ones all but the earliest are repeats.
   Where very many runs share an anchor, each batch first sorts its own, and only
   the earliest of its equal windows meet those of other batches, window by window.
5. The bytes that repeats cover are removed from the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplake.llm.arrow_groups import whole_groups
from shoplake.llm.language_id import text_bytes
from shoplake.llm.suffix_sort import sort_suffixes
from shoplake.operators.ranking import global_position
from shoplake.session import checkpoint_root

ANCHOR = 32
BLOCK = 1 << 20
ODD_A, ODD_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * ODD_A
    return (x ^ x >> np.uint64(29)) * ODD_B


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position on, built by joining halves."""
    hashes, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < ANCHOR:
        later = np.zeros_like(hashes)
        later[:-size] = hashes[size:]
        hashes = (_mix(hashes) ^ later + np.uint64(size)) * ODD_A
        size *= 2
    return hashes ^ hashes >> np.uint64(32)


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """The minimum of each window of values."""
    size = 1
    while 2 * size <= window:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = window - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class RunFinder:
    """Cuts texts into runs: windows of ``length`` bytes that follow each other and share their anchor."""

    def __init__(self, length: int):
        self.length = length
        powers = np.full(BLOCK + length, ODD_A)
        powers[0] = 1
        self.powers = np.cumprod(powers, dtype=np.uint64)
        inverse = np.full(BLOCK + length, pow(int(ODD_A), -1, 1 << 64), np.uint64)
        inverse[0] = 1
        self.inverses = np.cumprod(inverse, dtype=np.uint64)

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Arrays of text number, anchor hash, hash of all bytes, first window's start, windows, and the anchor's distance from that start."""
        for begin in range(0, len(data), BLOCK):
            part = data[begin : begin + BLOCK + self.length - 1]
            if len(part) < self.length:
                return
            hashes = anchor_hashes(part)
            places = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(part), dtype=np.uint64)
            anchors = (_smallest(places[: len(part) - ANCHOR + 1], self.length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            windows = begin + np.arange(len(anchors))
            texts = np.searchsorted(offsets, windows, "right") - 1
            inside = windows + self.length <= offsets[texts + 1]
            begins = np.ones(len(anchors), bool)
            begins[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]) | (texts[1:] != texts[:-1])
            edges = np.append(np.flatnonzero(begins), len(anchors))
            whole = inside[edges[:-1]]
            first, last = edges[:-1][whole], edges[1:][whole]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(hashes) * self.powers[: len(hashes)], dtype=np.uint64)])
            content = (sums[last + self.length - ANCHOR] - sums[first]) * self.inverses[first] + (last - first).astype(np.uint64)
            of, at = texts[first], anchors[first]
            yield of, hashes[at].view(np.int64), content.view(np.int64), begin + first - offsets[of], last - first, at - first


def _pack(start: np.ndarray, windows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return start << 16 | windows << 8 | anchor


CROWDED = 1 << 62  # marks places of runs whose anchor has very many different runs
SEEN = 150  # different runs that a busy anchor shows in the sample
MOST_BUSY = 100_000  # other anchors have less than this part of all runs
RUN = "anchor long, content long, id long, place long"


def find_runs(batches: Iterator[pa.RecordBatch], length: int, busy: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All runs of the texts. Of equal runs in a batch only the earliest goes on; the others are repeats, marked by a negative place.

    Runs of ``busy`` anchors are marked as crowded and get a group for each content.
    """
    finder = RunFinder(length)
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        found = list(finder.runs(data, offsets))
        if not found:
            continue
        text, anchor, content, *place = (np.concatenate(c) for c in zip(*found, strict=True))
        ids, place = np.asarray(batch.column("id"))[text], _pack(*place)
        order = np.lexsort((place, ids, content, anchor))
        anchor, content, ids, place = anchor[order], content[order], ids[order], place[order]
        again = np.zeros(len(order), bool)
        again[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
        many = np.isin(anchor, busy)
        anchor, place = np.where(many, anchor ^ content, anchor), np.where(many & ~again, place | CROWDED, place)
        anchor, place = np.where(again, ids * 0x9E3779B1, anchor), np.where(again, ~place, place)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (anchor, content, ids, place))], ["anchor", "content", "id", "place"])


def busy_anchors(rows: DataFrame, length: int, crowd: int) -> np.ndarray:
    """Anchors with more than about ``crowd`` different runs, counted in a sample of the texts.

    This only decides where runs meet. Anchors that the sample misses are compared
    in one task each, with the same result.
    """
    one_in = max(crowd // SEEN, 1)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0)
    runs = sample.mapInArrow(lambda b: find_runs(b, length, np.zeros(0, np.int64)), RUN).where("place >= 0")
    kinds = runs.select("anchor", "content").distinct().groupBy("anchor").count().where(F.col("count") > crowd / one_in)
    return np.array([r["anchor"] for r in kinds.orderBy(F.desc("count")).limit(MOST_BUSY).collect()], np.int64)


def compare_runs(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[pa.RecordBatch]:
    """Repeats (negative place), and the earliest of each kind of run whose anchor has other runs too or is busy.

    Rows come sorted by anchor, content, id and place. An anchor with more than
    ``crowd`` kinds of runs is crowded. Up to so many rows are held back from batch
    to batch until that is known, so an anchor may have any number of runs.
    """
    held, let_go = np.zeros((4, 0), np.int64), 0
    for batch in chain(batches, [None]):
        rows = held if batch is None else np.concatenate([held, np.stack([np.asarray(c) for c in batch.columns])], axis=1)
        known = rows[:, rows[3] < 0]
        rows = rows[:, rows[3] >= 0]
        anchor, content = rows[:2]
        first = np.ones(rows.shape[1], bool)
        first[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
        at = np.flatnonzero(first)
        _, sizes = np.unique(anchor[at], return_counts=True)
        kinds = np.repeat(sizes, sizes)
        kinds[: sizes[:1].sum()] += let_go
        if batch is not None and len(at):
            keep = int(sizes[-1]) if kinds[-1] <= crowd else 1
            held, let_go = rows[:, at[-keep:]], int(kinds[-1]) - keep
            at, kinds = at[:-keep], kinds[:-keep]
        unclear = (kinds > 1) | (rows[3, at] >= CROWDED)
        differs = at[unclear]
        ids = np.concatenate([known[2], rows[2, ~first], rows[2, differs]])
        places = np.concatenate([known[3], ~(rows[3, ~first] & ~CROWDED), rows[3, differs] | np.where(kinds[unclear] > crowd, CROWDED, 0)])
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(places)], ["id", "place"])


def fetch_bytes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of runs that need a closer look, grouped by 66 of them, or by whole windows if crowded.

    A window has room for at least 34 bytes on one side of its anchor. They join
    the anchor in the group's hash, so that a phrase of up to 65 bytes that many
    texts hold does not gather their runs. A passage that very many texts hold
    would, so crowded runs meet by all bytes of a window, after the batch has
    found its own repeats. Those are passed on as a negative start without bytes.
    """
    side = (length - ANCHOR) // 2
    for batch in batches:
        rows, crowded = [], []
        for name, text, places in zip(*(batch.column(c) for c in ("id", "text", "places")), strict=True):
            raw = text.as_py().encode()
            for marked in places.as_py():
                place = marked & ~CROWDED
                start, windows, anchor = place >> 16, place >> 8 & 255, (place >> 16) + (place & 255)
                if marked & CROWDED:
                    crowded.append((name.as_py(), start, raw[start : start + windows - 1 + length]))
                    continue
                middle = min(max(anchor - side + 1, start), start + windows)
                if start < middle:
                    rows.append((xxh64_intdigest(raw[anchor - side : anchor + ANCHOR], 1), name.as_py(), start, raw[start : middle - 1 + length]))
                if middle < start + windows:
                    last = start + windows - 1
                    rows.append((xxh64_intdigest(raw[anchor : anchor + ANCHOR + side], 2), name.as_py(), middle, raw[middle : last + length]))
        if crowded:
            ids, starts, pieces = zip(*crowded, strict=True)
            piece, within, again = repeated_windows(np.array(ids), np.array(starts), pieces, length)
            for n, place in zip(*repeated_stretches(np.array(starts)[piece] + within, piece, again), strict=True):
                rows.append((xxh64_intdigest(str(ids[n])), ids[n], int(place), b""))
            for n, at in zip(piece[~again].tolist(), within[~again].tolist(), strict=True):
                window = pieces[n][at : at + length]
                rows.append((xxh64_intdigest(window, 3), ids[n], starts[n] + at, window))
        if rows:
            group, ids, starts, pieces = zip(*rows, strict=True)
            arrays = [pa.array(np.array(group, np.uint64).view(np.int64)), pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(pieces, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["bucket", "id", "start", "bytes"])


def repeated_windows(ids: np.ndarray, starts: np.ndarray, pieces: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the pieces: its piece, its place there, and whether an equal one starts earlier."""
    sizes = np.array([len(p) for p in pieces])
    windows = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), windows)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    order, same = sort_suffixes(data, (np.cumsum(sizes) - sizes)[piece] + within, length)
    kind = np.cumsum(~same)
    earliest = np.lexsort(((starts[piece] + within)[order], ids[piece][order], kind))
    again = np.zeros(len(order), bool)
    again[order[earliest[1:]]] = kind[1:] == kind[:-1]
    return piece, within, again


def repeated_stretches(starts: np.ndarray, piece: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces with repeated windows, and the place from the first to the last of them."""
    at = np.flatnonzero(again)
    found, first = np.unique(piece[at], return_index=True)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    return found, ~_pack(starts[at[first]], starts[at[last]] - starts[at[first]] + 1, 0)


def sort_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From the first to the last window of each piece that also starts earlier, and the repeats known before."""
    for rows in whole_groups(batches, "bucket"):
        ids, starts = rows.column("id").to_numpy(), rows.column("start").to_numpy()
        known = starts < 0
        if known.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[known]), pa.array(starts[known])], ["id", "place"])
            rows, ids, starts = rows.filter(pa.array(~known)), ids[~known], starts[~known]
        if len(ids):
            piece, within, again = repeated_windows(ids, starts, rows.column("bytes").to_pylist(), length)
            found, places = repeated_stretches(starts[piece] + within, piece, again)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(places)], ["id", "place"])


def covered(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the maximal stretches of bytes that repeated windows cover."""
    places = np.sort(~places)
    begins, ends = places >> 16, (places >> 16) + (places >> 8 & 255) - 1 + length
    reach = np.maximum.accumulate(ends)
    opens = np.ones(len(places), bool)
    opens[1:] = begins[1:] > reach[:-1]
    return begins[opens], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(places) - 1)] if len(places) else reach


def repeated_places(rows: DataFrame, length: int, crowd: int) -> DataFrame:
    """``id``, ``text`` and ``places`` (repeated windows, packed; null if none) of every row; ``id`` is unique."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    busy = busy_anchors(rows, length, crowd)
    runs = rows.mapInArrow(lambda b: find_runs(b, length, busy), RUN).repartition(parts, "anchor").sortWithinPartitions("anchor", "content", "id", "place")
    found = runs.mapInArrow(lambda b: compare_runs(b, crowd), "id long, place long").groupBy("id").agg(F.collect_list("place").alias("places")).checkpoint()
    texts = rows.repartition(parts, "id")
    unclear = found.select("id", F.filter("places", lambda p: p >= 0).alias("places")).filter(F.size("places") > 0)
    pieces = texts.join(unclear, "id").select("id", "text", "places").mapInArrow(lambda b: fetch_bytes(b, length), "bucket long, id long, start long, bytes binary")
    sorted_out = (
        pieces.repartition(parts, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda b: sort_groups(b, length), "id long, place long")
        .groupBy("id")
        .agg(F.collect_list("place").alias("more"))
    )
    clear = found.select("id", F.filter("places", lambda p: p < 0).alias("places"))
    nothing = F.array().cast("array<long>")
    repeats = clear.join(sorted_out, "id", "full").select("id", F.concat(F.coalesce("places", nothing), F.coalesce("more", nothing)).alias("places"))
    return texts.join(repeats, "id", "left").select("id", "text", "places")


def remove_repeats(docs: DataFrame, *, length: int = 100, key: str = "doc_id", crowd: int = 10_000) -> DataFrame:
    """Removes every byte of a text that is part of ``length`` bytes which also start earlier.

    Earlier means in a row with a smaller ``key``, or before in the same text.
    Strings are judged on the input, never across texts, and a null text is
    empty. Rows that repeat both key and text count as one document and get the
    same result; other rows with one key follow each other by text.

    Returns ``key``, n_bytes, n_removed, n_spans (maximal stretches removed),
    kept_sha256 and kept (the text that is left; characters cut in part go).
    ``length`` is 64 to 250. Other columns of ``docs`` are ignored. Passages whose
    surroundings differ in more than ``crowd`` ways are compared window by window,
    so that no task has to hold them all; the result is the same.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    keys = rows.groupBy("key").count().agg(F.max("count").alias("most"), F.count_if(F.col("key").isNull()).alias("nulls")).first()
    names = None
    if (keys["most"] or 0) > 1 or keys["nulls"]:
        names = global_position(rows.distinct(), [F.col("key"), F.col("text")], "id").select("key", "text", F.col("id").cast("long").alias("id"))
        unique = names.select("id", "text")
    else:
        unique = rows.select(F.col("key").cast("long").alias("id"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            out = []
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                raw = text.as_py().encode()
                begins, ends = covered(np.array(places.as_py() or [], np.int64), length)
                kept = b"".join([raw[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(raw)], strict=True)])
                out.append((len(raw), len(raw) - len(kept), len(begins), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, zip(*out, strict=True))], ["id", *CUT])

    result = repeated_places(unique, length, crowd).mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
    if names is None:
        return result.withColumn("id", F.col("id").cast(docs.schema[key].dataType)).withColumnRenamed("id", key)
    named = names.join(result, "id").drop("id")
    again = rows.join(named.withColumnsRenamed({"key": "_key", "text": "_text"}), F.col("key").eqNullSafe(F.col("_key")) & (F.col("text") == F.col("_text")))
    return again.select(F.col("key").alias(key), *CUT)


CUT = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
