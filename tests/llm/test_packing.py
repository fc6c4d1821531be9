"""Packing: ids as the tokenizers library gives them, whole documents, and full sequences."""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm.jobs import packed_sequences
from shoplake.llm.packing import ByteLevelEncoder, id_type, pack, plan_slots

LENGTH = 2048


def check_layout(rows, length=LENGTH):
    """Pieces lie behind each other in their sequence, without gaps or overlaps."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= length
    return len(sequences)


def best_fit(lengths, capacity):
    """Sequences that best fit needs when it places piece after piece."""
    room = []
    for length in lengths:
        fitting = [n for n, free in enumerate(room) if free >= length]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= length
        else:
            room.append(capacity - length)
    return len(room)


def test_sample_documents(spark, corpus, feed, vocabulary):
    docs, texts = corpus
    rows = pack(docs, vocabulary("byte_bpe_50k.json")).collect()
    checksums = {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in packed_sequences(spark, feed).collect()}
    assert len(checksums) == len(rows)
    library = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
    assert set(by_doc) == set(texts)
    for n, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[n], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // LENGTH)))
        assert all(r["length"] == LENGTH for r in pieces[1:])
        at = 0
        for r in pieces:
            assert r["start"] == at
            assert r["ids"] == ids[at : at + r["length"]].tolist()
            assert checksums[n, r["piece"]] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    assert check_layout(rows) <= 1.01 * -(-sum(r["length"] for r in rows) // LENGTH) + 1


@pytest.mark.parametrize("seed", range(5))
def test_plan_has_a_slot_for_every_piece(seed):
    rng = np.random.default_rng(seed)
    histogram = Counter(rng.integers(1, 101, 500).tolist())
    rows, ranks = [], defaultdict(list)
    for length, first_rank, pieces, first_sequence, each, place in plan_slots(histogram.items(), 100):
        ranks[length] += range(first_rank, first_rank + pieces)
        rows += [{"sequence_id": first_sequence + n // each, "offset": place + n % each * length, "length": length} for n in range(pieces)]
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in histogram.items()}
    assert check_layout(rows, 100) <= best_fit(sorted(histogram.elements(), reverse=True), 100)


@pytest.mark.parametrize("text", ["", " ", "a  b\n\n c\t\td ", "I'll don't 12 ab34", "é 🙂🙂  日本語", "x<|endoftext|>y", "   z", "a\x1cb \x85c"])
def test_ids_equal_the_library(vocabulary, text):
    file = vocabulary("byte_bpe_50k.json")
    ids = Tokenizer.from_str(file).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ByteLevelEncoder(file).encode(text), "<u4").tolist() == ids


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space(vocabulary, space):
    file = vocabulary("byte_bpe_50k.json")
    text = f"before{space * 1_200_000}after  <|endoftext|>"
    ids = Tokenizer.from_str(file).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ByteLevelEncoder(file).encode(text), "<u4").tolist() == ids


def test_ids_beyond_two_bytes(documents, vocabulary):
    file = json.loads(vocabulary("byte_bpe_50k.json"))
    text = "Some words, <|later|> and others."
    narrow = Tokenizer.from_str(json.dumps(file)).encode("Some words, ", add_special_tokens=False).ids
    # An added token far behind the others, made up for this test.
    file["added_tokens"].append(file["added_tokens"][0] | {"id": 70_001, "content": "<|later|>"})
    file["model"]["vocab"]["<|later|>"] = 70_001
    assert id_type(vocabulary("byte_bpe_50k.json"), 0) == "<u2"
    assert id_type(json.dumps(file), 0) == "<u4"
    assert id_type(vocabulary("byte_bpe_50k.json"), 65_536) == "<u4"
    (row,) = pack(documents([text]), json.dumps(file), end_id=80_000).collect()
    assert row["ids"][: len(narrow) + 1] == [*narrow, 70_001]
    assert row["ids"][-1] == 80_000


def test_awkward_rows(awkward, vocabulary):
    rows = pack(awkward, vocabulary("byte_bpe_50k.json")).collect()
    assert len({(r["doc_id"], r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    assert sum(r["piece"] == 0 for r in rows) == awkward.count()
    assert [r["length"] for r in rows if r["doc_id"] in (1, 2)] == [1, 1]
    check_layout(rows)
    assert pack(awkward.limit(0), vocabulary("byte_bpe_50k.json")).collect() == []
