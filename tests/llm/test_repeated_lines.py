"""Lines kept and dropped against a count of every line in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from shoplake.llm.jobs import without_repeated_lines
from shoplake.llm.repeated_lines import remove_repeated_lines


def key_of(line: str) -> str:
    stripped = re.sub(r"\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line)
    return re.sub("[A-Z]", lambda m: m[0].lower(), stripped)


def plain_lines(rows, min_documents, min_chars=1, keep_first=False):
    """(doc_id, kept text, lines, dropped lines) of every (doc_id, text)."""
    places = defaultdict(list)
    for doc_id, text in rows:
        for at, line in enumerate((text or "").split("\n")):
            places[key_of(line)].append((doc_id is not None, doc_id, at, text))
    gone = {k for k, found in places.items() if len(k) >= min_chars and len({(d, t) for _, d, _, t in found}) >= min_documents}
    kept = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stay = [ln for at, ln in enumerate(lines) if key_of(ln) not in gone or keep_first and min(places[key_of(ln)])[1:3] == (doc_id, at)]
        kept.append((doc_id, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return kept


def order(row):
    return (row[0] is not None, *row)


@pytest.mark.parametrize("broadcast_lines", [0, 1000])
@pytest.mark.parametrize("keep_first", [False, True])
def test_like_plain_count(documents, broadcast_lines, keep_first):
    shared = ["All rights reserved", "  all RIGHTS reserved\t", "Öffnungszeiten", "öffnungszeiten", "a", "", "--", "\x0bmenu\x0c", "menu ", "menu"]
    texts = ["\n".join([shared[n % 10], f"own {n}", shared[n * 7 % 10], "twice", "twice"] + ["rare"] * (n in (3, 8))) for n in range(40)]
    docs = documents([*texts, None, "", "\n\n"])
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for min_documents, min_chars in ((2, 1), (3, 1), (8, 5), (41, 1)):
        found = remove_repeated_lines(docs, min_documents=min_documents, min_chars=min_chars, keep_first=keep_first, broadcast_lines=broadcast_lines)
        assert sorted(map(tuple, found.collect())) == sorted(plain_lines(rows, min_documents, min_chars, keep_first))


@pytest.mark.parametrize("broadcast_lines", [0, 1000])
def test_awkward_rows(awkward, broadcast_lines):
    rows = [(r["doc_id"], r["text"]) for r in awkward.collect()]
    found = remove_repeated_lines(awkward, min_documents=2, broadcast_lines=broadcast_lines).collect()
    assert sorted(map(tuple, found), key=order) == sorted(plain_lines(rows, 2), key=order)
    assert remove_repeated_lines(awkward.limit(0), broadcast_lines=broadcast_lines).collect() == []


def test_full_filters_change_nothing(documents):
    texts = [f"own {n}\nshared {n % 60}\nlast {n}" for n in range(1200)]
    found = remove_repeated_lines(documents(texts), min_documents=10, filter_bits=2048).collect()
    assert sorted(map(tuple, found)) == plain_lines(list(enumerate(texts)), 10)


def test_query_columns(spark, feed, corpus):
    found = {r["doc_id"]: tuple(r) for r in without_repeated_lines(spark, feed).collect()}
    expected = plain_lines(list(corpus[1].items()), 10)
    assert any(dropped for *_, dropped in expected)
    assert found == {d: (d, n, dropped, hashlib.sha256(kept.encode()).hexdigest()) for d, kept, n, dropped in expected}
