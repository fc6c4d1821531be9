"""Small documents that every operator must take: nulls, repeats, ties, and columns named like its own."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
# Names that operators use for columns of their own.
CLASHING = ("key", "id", "row", "print", "bucket", "count", "label", "statistics", "length", "shard", "spans", "owner", "found", "places")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts or from (doc_id, text, lang, source)."""

    def build(rows):
        full = [r if isinstance(r, tuple) else (n, r, "en", "web") for n, r in enumerate(rows)]
        return spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in full], DOCUMENT)

    return build


@pytest.fixture(scope="session")
def awkward(documents):
    """Null, empty and blank texts, nulls in every other column, a repeated row, a repeated id, and clashing columns."""
    rows = [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \n\t ", "en", None),
        (4, "The same line stands twice. " * 30, "en", "web"),
        (4, "The same line stands twice. " * 30, "en", "web"),
        (5, "Grüße aus Köln 🙂, ça va? " * 20, None, "mail"),
        (5, "another text under a used id", "fr", "mail"),
        (None, "a text without an id", "en", "web"),
        (7, "x" * 70_000, "en", "web"),
    ]
    docs = documents(rows)
    return docs.selectExpr("*", *[f"'{name}' as {name}" for name in CLASHING])


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="session")
def corpus(spark, feed):
    """The sample's documents, with the texts as a plain dictionary beside them."""
    docs = spark.read.parquet(f"{feed}/documents.parquet")
    return docs, {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
