"""Merkle fingerprints: equality, edits, and the next text in order."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from shoplake.llm.jobs import document_fingerprints
from shoplake.llm.merkle import changed_paragraphs, compare_with_edits, cut_by_content, likeness, tree


def test_edited_texts(corpus):
    docs, texts = corpus
    order = sorted(texts, reverse=True)
    expected = {}
    for n, following in zip(order, order[1:] + order[:1], strict=True):
        third = len(texts[n]) // 3
        expected[n] = len(texts[n]), texts[n][: len(texts[n]) - third] + texts[following][:third]
    rows = compare_with_edits(docs).select("doc_id", "n_chars", "edited").collect()
    assert {r["doc_id"]: (r["n_chars"], r["edited"]) for r in rows} == expected


def test_equal_and_edited_likeness(corpus):
    docs, texts = corpus
    own, edited = F.col("fingerprint"), F.col("edited_fingerprint")
    rows = compare_with_edits(docs).select("doc_id", "edited", own["root"].alias("root"), likeness(own, edited).alias("near")).collect()
    roots = {}
    for r in rows:
        assert roots.setdefault(texts[r["doc_id"]], r["root"]) == r["root"]
        assert (r["near"] == 1.0) >= (texts[r["doc_id"]] == r["edited"])
        assert 0 <= r["near"] <= 1
    assert len(set(roots.values())) == len(roots)


def test_branches_locate_edits(spark):
    lines = [f"line {n}\n" for n in range(40)]
    changed = [*lines[:20], "other\n", *lines[21:39], "end"]
    trees = spark.createDataFrame([("".join(lines), "".join(changed))], "a string, b string").select(tree(F.col("a")).alias("a"), tree(F.col("b")).alias("b"))
    row = trees.select(changed_paragraphs(F.col("a"), F.col("b")).alias("at"), likeness(F.col("a"), F.col("b")).alias("near")).first()
    assert row["at"] == [20, 39]
    assert row["near"] == pytest.approx(38 / 40)


def test_an_inserted_paragraph_changes_only_its_surroundings(spark):
    lines = [f"line {n}\n" for n in range(200)]
    texts = spark.createDataFrame([("".join(lines), "".join([*lines[:3], "new\n", *lines[3:]]))], "a string, b string")
    a, b = (tree(F.col(c)) for c in "ab")
    row = texts.select(changed_paragraphs(a, b).alias("at"), F.size(F.array_except(b["sections"], a["sections"])).alias("sections"), F.size(b["sections"]).alias("all")).first()
    assert row["at"] == [3]
    assert row["sections"] <= 2 < row["all"]


def number(text):
    return (xxhash.xxh64_intdigest(text.encode(), seed=42) + 2**63) % 2**64 - 2**63


def plain_tree(text):
    """Root, sections and paragraphs of a text; null if a piece without spaces is too long for this plain version."""
    paragraphs = []
    for paragraph in filter(None, re.split(r"(?<=\n)|(?<=[.!?] )|(?<=[。！？｡])", text)):
        pieces = [""]
        for word in re.split("(?<= )", paragraph) if len(paragraph) > 128 else [paragraph]:
            if len(paragraph) > 128 and number(word) % 6 == 0:
                pieces.append("")
            pieces[-1] += word
        paragraphs += filter(None, pieces)
    if any(len(p) > 128 for p in paragraphs):
        return None
    hashes = [number(p) for p in paragraphs]
    joined = "".join(f"{h};" if h % 16 == 0 else f"{h}," for h in hashes)
    sections = [hashlib.md5(s.encode()).hexdigest() for s in joined.split(";") if s]
    return hashlib.md5(",".join(sections).encode()).hexdigest(), sections, hashes


def plain_likeness(a, b):
    if a[0] == b[0]:
        return 1.0
    a, b = set(a[2]), set(b[2])
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


def test_query_columns(spark, feed, corpus):
    found = {r["doc_id"]: r for r in document_fingerprints(spark, feed).collect()}
    texts, order, compared = corpus[1], sorted(corpus[1], reverse=True), 0
    assert found.keys() == texts.keys()
    for n, following in zip(order, order[1:] + order[:1], strict=True):
        text, third = texts[n], len(texts[n]) // 3
        edited = text[: len(text) - third] + texts[following][:third]
        assert (found[n]["n_chars"], found[n]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, changed, after = (plain_tree(t) for t in (text, edited, texts[following]))
        if own and changed and after:
            compared += 1
            hashes = ",".join(f"{h % 2**64:X}" for h in own[2])
            assert found[n]["fingerprint"] == f"{own[0]}/{','.join(own[1])}/{hashes}"
            assert found[n]["edited_fingerprint"].startswith(changed[0])
            assert found[n]["near_edited"] == pytest.approx(plain_likeness(own, changed))
            assert found[n]["near_next"] == pytest.approx(plain_likeness(own, after))
    assert compared > 100


def one_line(seed, letters, size):
    return "".join(random.Random(seed).choices(letters, k=size))


@pytest.mark.parametrize("letters", ["0123456789abcdef", "天地玄黄宇宙洪荒日月盈昃辰宿列张", "abc def;(){}"])
def test_edits_in_one_long_line(spark, letters):
    """Invented lines without any sentence end; one has its last third replaced, one has letters put in near its start."""
    line, other = one_line(1, letters, 6000), one_line(2, letters, 2000)
    texts = spark.createDataFrame([(line, line[:4000] + other, line[:50] + "+++" + line[50:])], "a string, b string, c string")
    own, replaced, shifted = (tree(F.col(c)) for c in "abc")
    row = texts.select(likeness(own, replaced).alias("replaced"), likeness(own, shifted).alias("shifted")).first()
    assert 0.6 < row["replaced"] < 0.75
    assert 0.95 < row["shifted"] < 1


def test_long_paragraphs_keep_every_letter(spark):
    texts = [one_line(3, "abcdefgh", 70_000), one_line(4, "abcd", 300) + "\n", "x" * 1000, "天地🙂" * 100]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", cut_by_content(F.col("text")).alias("pieces")).collect()
    assert ["".join(r["pieces"]) for r in rows] == texts
    assert all(0 < len(p) <= 128 for r in rows for p in r["pieces"])


def test_full_width_sentences(spark):
    row = spark.createDataFrame([("今天天气很好。我们去公园吧！你呢？",)], "text string").select(tree(F.col("text"))["paragraphs"].alias("p")).first()
    assert len(row["p"]) == 3


def test_awkward_rows(awkward):
    rows = compare_with_edits(awkward).collect()
    assert len(rows) == awkward.count()
    assert len({r["fingerprint"]["root"] for r in rows if r["doc_id"] in (1, 2)}) == 1
    assert compare_with_edits(awkward.limit(0)).collect() == []
    assert [r["n_chars"] for r in compare_with_edits(awkward.filter("doc_id = 7")).collect()] == [70_000]
