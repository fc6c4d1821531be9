"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplake.llm.bpe import PrefixEncoder, SpacedText, encode_and_decode


@pytest.fixture(scope="module")
def both(vocabulary):
    file = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(file)
    library.no_truncation()
    library.no_padding()
    return library, SpacedText(PrefixEncoder(file))


def check(both, text):
    library, own = both
    ids = library.encode(text, add_special_tokens=False).ids
    found, decoded = own.encode_decode(text)
    assert np.frombuffer(found, "<u4").tolist() == ids
    assert decoded == library.decode(ids, skip_special_tokens=False)


def test_sample_documents(corpus, vocabulary, both):
    docs, texts = corpus
    library, _ = both
    rows = encode_and_decode(docs, vocabulary("word_bpe_49k.json")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


@pytest.mark.parametrize(
    "text",
    ["", " ", "Don't we'll", "aaaa" * 500, "日本語 テスト", "é ﬁ Ⅷ", "a b c\x85d", "<|startoftext|>hi<|endoftext|>", "x" * 3000, "İstanbul ΣΑΣ", "a\x00b", "🙂👩‍👩‍👧"],
)
def test_unusual_texts(both, text):
    check(both, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("abetinorsé '0123.\n"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text(both, text):
    check(both, text)


def test_memory_stays_small_without_spaces(both):
    library, _ = both
    texts = SpacedText(PrefixEncoder(library.to_str()))
    for n in range(300):
        text = "".join(chr(0x4E00 + (n * 7919 + at * at) % 20000) for at in range(500))
        ids, _ = texts.encode_decode(f"{text} word{n % 3} {text}")
        assert len(ids) > 0
    assert set(texts.parts) == {"word0", "word1", "word2"}
    assert all(len(word) <= 64 for word in texts.encoder.words)


def test_awkward_rows(awkward, vocabulary):
    file = vocabulary("word_bpe_49k.json")
    rows = encode_and_decode(awkward, file, with_ids=True).collect()
    assert len(rows) == awkward.count()
    assert all((r["n_tokens"], r["ids"], r["decoded"]) == (0, [], "") for r in rows if r["doc_id"] in (1, 2, 3))
    assert encode_and_decode(awkward.limit(0), file).collect() == []
