"""Shards along the Hilbert curve: the curve itself, even counts, and files that filters can skip."""

from __future__ import annotations

import zlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm.curve_shards import hilbert_index, shard_rows, with_places, write_shards
from shoplake.llm.jobs import curve_ordered_shards


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3)])
def test_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), axis=-1).reshape(-1, dimensions)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_even_shards(corpus):
    docs, texts = corpus
    rows = shard_rows(docs, shards=40).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    by_shard = {n: sorted(r["slot"] for r in own) for n, own in groupby(sorted(rows, key=lambda r: r["shard"]), key=lambda r: r["shard"])}
    assert sorted(by_shard) == list(range(40))
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    for r in rows:
        raw = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 16, zlib.crc32(raw))


def test_query_columns(spark, feed, corpus):
    """Shards are runs of the rows sorted by curve, checksum and id; the curve sorts by cells whose borders are the rows' own."""
    found = sorted(curve_ordered_shards(spark, feed).collect(), key=lambda r: (r["shard"], r["slot"]))
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in sorted(found, key=lambda r: (r["curve"], r["text_crc32"], r["doc_id"]))]
    assert [r["shard"] for r in found] == [n * 40 // len(found) for n in range(len(found))]
    assert {(r["law"], r["grown_shard"]) for r in found} == {("rows", None)}
    sizes = {n: (len(t.encode()) + 16, zlib.crc32(t.encode())) for n, t in corpus[1].items()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == sizes


@pytest.mark.parametrize("total", [60_000_000, 5_000_000_000])
def test_places_among_very_many_rows(spark, total):
    ranks = spark.createDataFrame([(0,), (total // 40 - 1,), (total // 40 * 39,), (total - 1,)], "rank long")
    assert [(r["shard"], r["slot"]) for r in with_places(ranks, total, 40).collect()] == [(0, 0), (0, total // 40 - 1), (39, 0), (39, total // 40 - 1)]


def test_shards_cover_small_ranges(corpus):
    docs, _ = corpus
    placed = shard_rows(docs, shards=40).join(docs, "doc_id")
    sources = docs.select("source").distinct().count()
    in_shard = placed.groupBy("shard").agg(F.count_distinct("source").alias("n")).agg(F.avg("n")).first()[0]
    assert in_shard < sources * 0.75


def test_awkward_rows(awkward):
    rows = shard_rows(awkward, shards=4).collect()
    assert len(rows) == awkward.count()
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (2, 0), (2, 1), (3, 0), (3, 1)]
    assert shard_rows(awkward.limit(0), shards=4).collect() == []


def test_written_shards_hold_all_rows(documents, spark, tmp_path):
    docs = documents([(n // 2, f"text {n}", "en", "web") for n in range(48)] + [(99, "twice", "en", "web")] * 2)
    write_shards(docs, str(tmp_path / "shards"), shards=5)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(back.drop("shard_no").collect()) == sorted(docs.collect())
    assert {r["count"] for r in back.groupBy("shard_no").count().collect()} == {10}
