"""Best-fit packing of tokenised documents into sequences of a fixed length.

Packing looks at counts, never at documents: a histogram of piece lengths (at
most one entry per possible length) is packed by best fit, longest first. The
result is a plan of slots, each a run of equal pieces in equal sequences.
Documents then take their slots by a join on length and rank within the length,
so the plan is as small for a billion documents as for a thousand.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shoplake.session import checkpoint_root

PLAN_SCHEMA = "length long, first_rank long, pieces long, first_sequence long, each long, place long"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteLevelEncoder:
    """Encodes whole texts with a byte-level vocabulary, given as the text of a ``tokenizers`` file whose ids rise with its merges.

    Only where white space meets white space does cutting a text into words need
    to look ahead; other texts are cut without, which is much faster. Looking
    ahead fails on about a million white-space characters in a row, so texts with
    very long runs of them go to the slower ``tokenizers`` library.
    """

    WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
    SPACE_RUN = re.compile(r"\s\s")
    LONG_SPACE_RUN = re.compile(r"(?<!\s)\s{100000}")

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        parts, letters = json.loads(tokenizer_json), byte_letters()
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in self.special}
        self.spaced, self.any = (
            tiktoken.Encoding(name, pat_str=self.WORDS + end, mergeable_ranks=ranks, special_tokens=self.special)
            for name, end in (("single spaces", r"|\s+"), ("any space", r"|\s+(?!\S)|\s+"))
        )

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.tokenizer_json)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(text) >= 100_000 and self.LONG_SPACE_RUN.search(text):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        encoding = self.any if self.SPACE_RUN.search(text) else self.spaced
        if any(t in text for t in self.special):
            return array("I", self.any.encode(text, allowed_special="all")).tobytes()
        return array("I", encoding.encode_ordinary(text)).tobytes()


_loaded: dict[str, ByteLevelEncoder] = {}


def _encoder(tokenizer_json: str) -> ByteLevelEncoder:
    name = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if name not in _loaded:
        _loaded[name] = ByteLevelEncoder(tokenizer_json)
    return _loaded[name]


def cut(n_ids: int, length: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first that takes what is left over."""
    first = n_ids % length or min(n_ids, length)
    return [(0, first), *((start, length) for start in range(first, n_ids, length))]


def id_type(tokenizer_json: str, end_id: int) -> str:
    """The narrowest numpy type that holds every id: two bytes for vocabularies of up to 65,536 entries, else four."""
    parts = json.loads(tokenizer_json)
    highest = max([end_id, *parts["model"]["vocab"].values(), *(t["id"] for t in parts["added_tokens"])])
    return "<u2" if highest < 1 << 16 else "<u4"


def wide_ids(kind: str) -> Callable[[Column], Column]:
    """A function that reads a column of ids packed as ``kind`` into lists of integers."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def widen(packed: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(ids, kind).astype(np.int32) for ids in packed.to_pylist()], pa.list_(pa.int32()))

    return widen


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, kind: str, *, length: int, end_id: int, key: str = "doc_id") -> DataFrame:
    """Each document's pieces with their ids packed as ``kind``, numbered within their length and the task that made them."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = _encoder(shared.value), Counter(), TaskContext.get().partitionId()
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            rows, texts = [], []
            for at, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                for piece, (start, size) in enumerate(cut(len(ids) // 4, length)):
                    rows.append((at, piece, start, size, task, seen[size]))
                    seen[size] += 1
                texts.append(ids)
            at, *columns = np.array(rows, np.int64).reshape(-1, 6).T
            # Pieces follow each other as the ids do, so the ids need no copy per piece.
            ids = np.frombuffer(b"".join(texts), "<u4").astype(kind)
            ends = (np.concatenate([[0], np.cumsum(columns[2])]) * ids.itemsize).astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            names = ["key", "piece", "start", "length", "task", "nth", "ids"]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(at)), *map(pa.array, columns), ids], names)

    key_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(pieces, f"key {key_type}, piece long, start long, length long, task long, nth long, ids binary")


@F.arrow_udf(T.LongType())
def ids_checksum(ids: pa.Array) -> pa.Array:
    """The CRC-32 of each list of ids, written as little-endian 32-bit integers."""
    return pa.array([zlib.crc32(one.values.to_numpy().astype("<i4", copy=False)) for one in ids], pa.int64())


def plan_slots(histogram: Iterable[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over counts: rows of (length, first_rank, pieces, first_sequence, each, place).

    Pieces of a length with ranks from ``first_rank`` on go to sequences from
    ``first_sequence`` on, ``each`` of them to a sequence, behind each other from
    ``place``. A length takes the fullest sequences that still have room first.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of (first sequence, sequences)
    slots, sequences = [], 0
    for length, count in sorted(histogram, reverse=True):
        rank = 0
        while rank < count:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                each = capacity // length
                free, run = capacity, (sequences, -(-(count - rank) // each))
                sequences += run[1]
            else:
                run = room[free].pop()
                if not room[free]:
                    del room[free]
            first, n = run
            each = min(free // length, count - rank)
            used = min(n, (count - rank) // each)
            slots.append((length, rank, used * each, first, each, capacity - free))
            rank += used * each
            room.setdefault(free - each * length, []).append((first, used))
            if used < n:
                room.setdefault(free, []).append((first + used, n - used))
    return slots


def pack(docs: DataFrame, tokenizer_json: str, *, length: int = 2048, end_id: int = 0, key: str = "doc_id") -> DataFrame:
    """Packs whole documents into few sequences of at most ``length`` tokens.

    A document is its text's ids and then ``end_id``; a null or empty text is
    just that. Only a document longer than a sequence is cut. Returns per piece:
    ``key``, piece, start (ids before it), length, ids, sequence_id and offset
    (its place in the sequence, without gaps), so the ids of a sequence's pieces
    in order of offset are the sequence. Other columns of ``docs`` are ignored;
    repeated rows are packed as often as they occur. Ids move in two bytes each
    where the vocabulary allows it.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    kind = id_type(tokenizer_json, end_id)
    pieces = tokenized_pieces(docs, tokenizer_json, kind, length=length, end_id=end_id, key=key).checkpoint()
    made = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = made.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    histogram = [(r["length"], r["n"]) for r in made.groupBy("length").agg(F.sum("count").alias("n")).collect()]
    plan = spark.createDataFrame(plan_slots(histogram, length), PLAN_SCHEMA)
    # One row per task and length meets the few slots of that length: which ranks of the task lie in which slot.
    spans = starts.join(made, ["length", "task"]).join(F.broadcast(plan), "length")
    spans = spans.filter((F.col("ahead") < F.col("first_rank") + F.col("pieces")) & (F.col("ahead") + F.col("count") > F.col("first_rank")))
    in_slot = F.col("ahead") + F.col("nth") - F.col("first_rank")
    placed = pieces.join(spans, ["length", "task"]).filter((in_slot >= 0) & (in_slot < F.col("pieces")))
    return placed.select(
        F.col("key").alias(key),
        "piece",
        "start",
        "length",
        wide_ids(kind)("ids").alias("ids"),
        (F.col("first_sequence") + F.floor(in_slot / F.col("each"))).alias("sequence_id"),
        (F.col("place") + in_slot % F.col("each") * F.col("length")).alias("offset"),
    )
