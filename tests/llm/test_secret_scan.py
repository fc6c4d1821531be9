"""Secret scans against plain pattern matching. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from shoplake.llm.jobs import document_secrets
from shoplake.llm.secret_scan import find_secrets, redact

PATTERNS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
AWS = "AKIA" + "Q7RZ" * 4
HEX = "0a1b2c3d" * 4
PROVIDER = "ghp_" + "a1B2" * 9


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = [
        (m.start(), rank, m.end())
        for rank, (_, pattern, group, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    return sorted(found)


def base_spans(row) -> list[tuple[int, int, int]]:
    kinds = [kind for kind, *_ in PATTERNS]
    return [(s["start"], kinds.index(s["kind"]), s["end"]) for s in row["spans"] if s["base"]]


def test_sample_documents(corpus):
    docs, texts = corpus
    rows = find_secrets(docs).collect()
    assert {r["doc_id"]: base_spans(r) for r in rows} == {n: plain_spans(t) for n, t in texts.items()}
    assert any(r["spans"] for r in rows)


def test_patterns(documents):
    texts = [
        f"🙂 password = '{HEX}' and {AWS}",
        "PassWord:short token:longer_1 API_KEY=\"abc/def+1==\" apikey : x",
        "token=token=abcdef secret secret: passwd",
        f"{HEX[:23]} {HEX[:24]}g{HEX}",
        f"AKIA{AWS}{AWS.lower()}",
        "tokeN\t=abcdefg token  =  'abcdefg' token=\nabcdefg",
        "toKen=abcdefg ſecret=abcdefg toKen=abcdefg",
    ]
    rows = find_secrets(documents(texts)).collect()
    assert {r["doc_id"]: base_spans(r) for r in rows} == {n: plain_spans(t) for n, t in enumerate(texts[:-1])} | {6: [(0, 0, 13)]}


def test_owners_tell_examples_from_live_secrets(documents):
    copied = [(n, f"see {AWS} and {PROVIDER}", "en", f"site{n}") for n in range(6)]
    own = [(n, f"api_key={HEX} ghp_{'z9Y8' * 9}", "en", "mine") for n in range(10, 20)]
    docs = documents(copied + own)
    rows = {r["doc_id"]: r["spans"] for r in find_secrets(docs, example_owners=5).collect()}
    assert [(s["kind"], s["owners"], s["documents"], s["live"]) for s in rows[0]] == [("access", 6, 6, False)]
    assert [(s["kind"], s["owners"], s["documents"], s["live"]) for s in rows[10]] == [
        ("assign", 1, 10, True),
        ("hex", 1, 10, True),
        ("provider", 1, 10, True),
    ]
    cleaned = docs.join(find_secrets(docs), "doc_id").select("doc_id", redact(F.col("text"), F.col("spans")).alias("text"))
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert texts[0] == copied[0][1]
    assert texts[10] == "api_key=[secret] [secret]"


def test_one_owner_with_very_many_copies(documents):
    docs = documents([(n, f"api_key={HEX}" if n else f"api_key={HEX} {AWS}", "en", "template site") for n in range(30)])
    spans = {r["doc_id"]: r["spans"] for r in find_secrets(docs, example_documents=30).collect()}
    assert [(s["kind"], s["owners"], s["documents"], s["live"]) for s in spans[0]] == [("assign", 1, 30, False), ("hex", 1, 30, False), ("access", 1, 1, True)]


def test_query_columns(spark, feed, corpus):
    found = {r["doc_id"]: r for r in document_secrets(spark, feed).collect()}
    assert found.keys() == corpus[1].keys()
    for n, text in corpus[1].items():
        base = [f"{PATTERNS[rank][0]}:{start}:{end}" for start, rank, end in plain_spans(text)]
        r = found[n]
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(b.startswith(kind) for b in base) for kind, *_ in PATTERNS]
        assert set(base) <= set(r["spans"].split(",")) | {""}


def test_awkward_rows(awkward):
    rows = find_secrets(awkward).collect()
    assert len(rows) == awkward.count()
    assert all(r["spans"] == [] for r in rows)
    assert find_secrets(awkward.limit(0)).collect() == []
