"""Removal of repeated passages against a dictionary of all strings of the length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm.repeated_passages import busy_anchors, compare_runs, fetch_bytes, find_runs, remove_repeats
from shoplake.llm.suffix_sort import sort_suffixes


def without_repeats(texts: dict[int, str], length: int) -> dict[int, tuple[int, int, int, str]]:
    """Bytes, removed bytes, removed stretches and digest of the rest, by looking up every window."""
    seen, out = set(), {}
    for n in sorted(texts):
        raw = texts[n].encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - length + 1):
            window = raw[at : at + length]
            if window in seen:
                gone[at : at + length] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        out[n] = len(raw), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()
    return out


def found_in(docs, length, **options):
    rows = remove_repeats(docs, length=length, **options).collect()
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows}


@pytest.mark.parametrize("length", [64, 100, 250])
def test_mixed_passages(documents, length):
    """Invented words with shared passages, whole copies, overlaps within a text, and long runs of one letter."""
    rng = random.Random(11)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))

    passages = [words(60) for _ in range(5)]
    texts = [words(rng.randint(0, 80)) + rng.choice(passages)[rng.randint(0, 40) :] + words(rng.randint(0, 30)) for _ in range(80)]
    texts += [texts[3], texts[3][5:], "ab" * 400, "ab" * 300 + "c", "z" * 900, "", None, passages[0] * 3, "x" * length, "x" * length]
    rng.shuffle(texts)
    docs = documents(texts)
    expected = without_repeats({n: t or "" for n, t in enumerate(texts)}, length)
    assert found_in(docs, length) == expected
    assert found_in(docs, length, crowd=3) == expected


def test_sample_documents(corpus):
    docs, texts = corpus
    assert found_in(docs, 100) == without_repeats(texts, 100)


def test_common_phrase_in_different_surroundings(documents):
    phrase = "this phrase of sixty-odd bytes stands in each one of the texts "
    texts = [f"{n * 7919:x} {n} before {phrase}{n} after {n * 104729:x} " * 2 for n in range(400)]
    assert found_in(documents(texts), 100) == without_repeats(dict(enumerate(texts)), 100)


@pytest.mark.parametrize("sampled", [True, False])
def test_shared_footer_gathers_no_large_group(spark, sampled):
    """11,000 texts end alike, each after words of its own; no group of runs or bytes to compare may hold them all.

    Without the sample the runs meet in one group, but still not their bytes.
    """
    footer = "".join(random.Random(5).choices("abcdefgh ", k=120))
    texts = [f"{hashlib.sha256(str(n).encode()).hexdigest()}{footer}" for n in range(11_000)]
    docs = pa.table({"id": range(len(texts)), "text": texts})
    busy = busy_anchors(spark.createDataFrame(docs), 100, 1_000) if sampled else np.zeros(0, np.int64)
    runs = pa.Table.from_batches(find_runs(docs.to_batches(max_chunksize=1000), 100, busy))
    assert (max(Counter(runs.column("anchor").to_pylist()).values()) <= 1_500) == sampled
    runs = runs.sort_by([(c, "ascending") for c in ("anchor", "content", "id", "place")])
    places = defaultdict(list)
    for batch in compare_runs(runs.to_batches(max_chunksize=1000), 10_000):
        for n, place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if place >= 0:
                places[n].append(place)
    unclear = pa.table({"id": list(places), "text": [texts[n] for n in places], "places": list(places.values())})
    groups = Counter(b for batch in fetch_bytes(unclear.to_batches(max_chunksize=1000), 100) for b in batch.column("bucket").to_pylist())
    assert max(groups.values()) <= 200


def test_awkward_rows(awkward):
    rows = remove_repeats(awkward).collect()
    assert len(rows) == awkward.count()
    assert {r["n_removed"] for r in rows if r["doc_id"] == 7} == {70_000 - 1}
    assert {(r["n_bytes"], r["n_removed"], r["kept"]) for r in rows if r["doc_id"] in (1, 2)} == {(0, 0, "")}
    assert len({(r["n_removed"], r["kept"]) for r in rows if r["doc_id"] == 4}) == 1
    assert remove_repeats(awkward.limit(0)).collect() == []


@pytest.mark.parametrize("length", [8, 64, 101])
def test_suffix_order(length):
    rng = np.random.default_rng(2)
    data = np.concatenate([rng.integers(97, 99, 300, dtype=np.uint8), np.full(200, 97, np.uint8), rng.integers(0, 256, 300, dtype=np.uint8)])
    data = np.concatenate([data, data[100:600]])
    starts = np.arange(len(data) - length + 1)
    order, same = sort_suffixes(data, starts, length)
    raw = data.tobytes()
    suffixes = [raw[s : s + length] for s in starts[order]]
    assert sorted(order) == starts.tolist()
    assert suffixes == sorted(suffixes)
    assert same.tolist() == [False, *(a == b for a, b in zip(suffixes, suffixes[1:], strict=False))]
