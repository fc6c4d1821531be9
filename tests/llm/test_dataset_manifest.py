"""The manifest against trees built row by row in plain Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplake.llm.dataset_manifest import check_against_manifest
from shoplake.llm.jobs import checked_manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, **changed) -> str:
    values = [changed.get(f, row[f]) for f in FIELDS]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and for each node what stands left and right of it on each level."""
    proofs, owners = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        above, above_owners = [], []
        for begin in range(0, len(nodes), 3):
            run = nodes[begin : begin + 3]
            for at in range(len(run)):
                for n in owners[begin + at]:
                    proofs[n].append(("".join(run[:at]), "".join(run[at + 1 :])))
            above.append(sha(*run))
            above_owners.append([n for own in owners[begin : begin + 3] for n in own])
        nodes, owners = above, above_owners
    return nodes[0], proofs


def plain_manifest(rows, received):
    """(doc_id, leaf, subroot, root, proof, folded root) of every row."""
    groups = defaultdict(list)
    for r in rows:
        groups[r["source"]].append((r["doc_id"] is not None, r["doc_id"], leaf_of(r), leaf_of(r, text=received(r))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf, _ in sorted(groups[g])]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    found = []
    for g, higher in zip(names, above, strict=True):
        for (_, doc_id, leaf, changed), proof in zip(sorted(groups[g]), trees[g][1], strict=True):
            for left, right in proof + higher:
                changed = sha(left, changed, right)
            found.append((doc_id, leaf, trees[g][0], root, proof + higher, changed))
    return found


def order(row):
    return (row[0] is not None, row[0], row[1], str(row[4]))


def as_rows(found):
    return sorted(((r[0], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]], r["folded_root"]) for r in found), key=order)


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_like_plain_trees(documents, levels):
    sources = ["hot", None, "", "é", "z", "mail"]
    docs = documents([(n, f"line {n}\nend", None, "hot" if n % 3 else sources[n % 6]) for n in range(140)] + [(200 + n, "x", "en", f"own{n}") for n in range(12)])
    received = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = check_against_manifest(docs, received={"text": received}, levels=levels).collect()
    expected = plain_manifest(docs.collect(), lambda r: r["text"].replace("\n", "") if r["doc_id"] % 2 == 0 else r["text"])
    assert as_rows(found) == sorted(expected, key=order)
    assert {r["doc_id"] for r in found if not r["verified"]} == set(range(0, 140, 2))


def test_awkward_rows(awkward):
    found = check_against_manifest(awkward).collect()
    assert as_rows(found) == sorted(plain_manifest(awkward.collect(), lambda r: r["text"]), key=order)
    assert all(r["verified"] for r in found)


def test_few_rows_and_none(documents):
    (alone,) = check_against_manifest(documents(["one"])).collect()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == alone["folded_root"]
    assert check_against_manifest(documents([])).collect() == []


def test_query_columns(spark, feed, corpus):
    found = {r["doc_id"]: r for r in checked_manifest(spark, feed).collect()}

    def received(r):
        return r["text"] and r["text"].replace("\n", "") if zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0 else r["text"]

    expected = plain_manifest(corpus[0].collect(), received)
    assert len(found) == len(expected)
    for doc_id, leaf, subroot, root, proof, folded in expected:
        row = (doc_id, leaf, subroot, root, sha(*[left + right for left, right in proof]), folded, folded == root)
        assert tuple(found[doc_id]) == row
