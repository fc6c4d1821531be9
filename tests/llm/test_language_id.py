"""Language identification against a plain PPM coder and on held-out texts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplake.llm.language_id import fit_context_trees, identify_language

TEXTS = [
    (1, "the cat and the hat", "en", "a"),
    (2, "then that other cat", "en", "a"),
    (3, "der hund und die katze", "de", "a"),
    (4, "das haus und der garten", "de", "a"),
]


def code_length(text: str, training: list[str], order: int) -> float:
    """Bits for a text, one byte after the other, from counts of what followed each context."""
    follow = defaultdict(Counter)
    for known in training:
        raw = b"\0" * order + known.encode()
        for at in range(order, len(raw)):
            for size in range(order + 1):
                follow[raw[at - size : at]][raw[at]] += 1
    bits, raw = 0.0, b"\0" * order + text.encode()
    for at in range(order, len(raw)):
        for size in range(order, -1, -1):
            seen = follow[raw[at - size : at]]
            total = sum(seen.values()) + len(seen)
            if raw[at] in seen:
                bits -= math.log2(seen[raw[at]] / total)
                break
            bits -= math.log2(len(seen) / total) if seen else 0.0
        else:
            bits += 8.0
    return bits


@pytest.mark.parametrize("order", [1, 3])
def test_code_lengths_equal_a_plain_coder(documents, order):
    trees = fit_context_trees(documents(TEXTS), order=order)
    asked = ["the hund", "", "cat", "Žluťoučký", "und then the garten and more " * 5]
    found = trees.text_code_lengths(pa.array(["\0" * order + t for t in asked]))
    for text, bits in zip(asked, found, strict=True):
        expected = [code_length(text, [t for _, t, lang, _ in TEXTS if lang == own], order) for own in trees.languages]
        assert bits.tolist() == pytest.approx(expected, rel=1e-4)


def test_held_out_texts(corpus):
    docs, _ = corpus
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = fit_context_trees(docs, where=~held_out)
    found = identify_language(docs.filter(held_out), trees).join(docs, "doc_id").filter("lang is not null and lang_pred != 'und'")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100
    assert right / total > 0.95


def test_awkward_rows(awkward, documents):
    trees = fit_context_trees(documents(TEXTS))
    found = identify_language(awkward, trees).collect()
    assert len(found) == awkward.count()
    by_id = {r["doc_id"]: r for r in found}
    assert all((by_id[n]["lang_pred"], by_id[n]["score"]) == ("und", 0.0) for n in (1, 2, 3))
    assert all(0 <= r["score"] <= 1 for r in found)
    assert identify_language(awkward.limit(0), trees).collect() == []


def test_nothing_to_learn_from(documents):
    trees = fit_context_trees(documents([(1, "text", None, "a"), (2, None, "en", "a")]))
    assert {r["lang_pred"] for r in identify_language(documents(["some text", None]), trees).collect()} == {"und"}
