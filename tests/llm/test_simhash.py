"""SimHash near-duplicates against fingerprints and links computed one by one."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shoplake.llm.simhash import bit_planes, fingerprint, near_duplicate_groups, near_pairs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text: str, size: int = 3) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = WORD.findall(lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {n: n for n in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_sample_documents(corpus):
    docs, texts = corpus
    prints = {n: plain_fingerprint(t) for n, t in texts.items()}
    groups = plain_groups(prints, 2)
    rows = near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in rows} == {n: (prints[n], groups[n]) for n in texts}


def test_near_pairs():
    rng = np.random.default_rng(8)
    prints = rng.integers(0, 2**63, 40, dtype=np.uint64).repeat(8) ^ (np.uint64(1) << rng.integers(0, 64, 320, dtype=np.uint64))
    bucket = np.arange(320) // 150
    planes = bit_planes(prints)
    for distance in (1, 2, 3, 6):
        for step in (1, 5, 64, 130):
            expected = [i for i in range(320 - step) if bucket[i] == bucket[i + step] and int(prints[i] ^ prints[i + step]).bit_count() <= distance]
            assert sorted(near_pairs(planes, bucket, step, distance).tolist()) == expected


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "Ünë two  three\x0bfour", "a b c\x1cd e", "w " * 60_000])
def test_fingerprint(text):
    assert fingerprint(text, 3) == plain_fingerprint(text)


def test_awkward_rows(awkward):
    rows = near_duplicate_groups(awkward).collect()
    assert len(rows) == awkward.count()
    assert {(r["fingerprint"], r["component_id"]) for r in rows if r["doc_id"] in (1, 2, 3)} == {("0" * 16, 1)}
    assert near_duplicate_groups(awkward.limit(0)).collect() == []
