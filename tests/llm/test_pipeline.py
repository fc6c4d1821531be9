"""The corpus pipeline: every stage keeps the documents' columns and decides row by row."""

from __future__ import annotations

import corpus_pipeline as pipeline


def test_stages_on_awkward_rows(spark, awkward, feed):
    for name, stage in pipeline.STAGES[:-1]:
        assert stage(spark, awkward, feed).columns == awkward.columns, name
        assert stage(spark, awkward.limit(0), feed).collect() == [], name
    one_each = pipeline.keep_one_of_near_duplicates(spark, awkward, feed).collect()
    assert sorted(str(r["doc_id"]) for r in one_each) == ["1", "4", "5", "5", "7", "None"]
    assert pipeline.redact_secrets(spark, awkward, feed).count() == awkward.count()


def test_repeated_ids_keep_their_own_texts(spark, documents, feed):
    texts = ["the first text of the id", "another text, api_key=abcdef123 in it", "a third"]  # a made-up key
    docs = documents([(1, t, "en", "web") for t in texts])
    cleaned = [texts[0], "another text, api_key=[secret] in it", texts[2]]
    assert sorted(r["text"] for r in pipeline.redact_secrets(spark, docs, feed).collect()) == sorted(cleaned)
    assert sorted(r["text"] for r in pipeline.remove_repeated_passages(spark, docs, feed).collect()) == sorted(texts)


def test_sample_documents(spark, corpus, feed):
    _, texts = corpus
    pieces = pipeline.run(spark, feed).collect()
    assert len({r["doc_id"] for r in pieces}) > len(texts) / 2
    assert len({(r["doc_id"], r["piece"]) for r in pieces}) == len(pieces)
    assert all(len(r["ids"]) == r["length"] for r in pieces)
