"""The training-data jobs, each as ``(spark, tables_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    bpe,
    centroid_clusters,
    curve_shards,
    dataset_manifest,
    language_id,
    merkle,
    neighbours,
    packing,
    quality,
    repeated_lines,
    repeated_passages,
    secret_scan,
    simhash,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def fold(parts: int) -> Column:
    """A document's fold for held-out tests, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three folds of four; the fourth is held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(4) == 2
    trees = language_id.fit_context_trees(docs, where=~held_out)
    return language_id.identify_language(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from four folds of five; the fifth is held out."""
    docs, labels = (table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = fold(5) == 0
    return quality.score_quality(docs, labels, train_on=~held_out).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    packed = packing.pack(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), length=2048, end_id=0)
    return packed.select("doc_id", "piece", "start", "length", packing.ids_checksum("ids").alias("ids_crc32"), "sequence_id", "offset")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded with the lower-case word vocabulary."""
    return bpe.encode_and_decode(table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))


def curve_ordered_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, cut from a curve over language, source and length."""
    placed = curve_shards.shard_rows(table(spark, tables_dir, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with how many of them look live."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(name: str, test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", test)).cast("long").alias(name)

    def of_kind(kind: str) -> Callable[[Column], Column]:
        return lambda s: s["kind"] == kind

    return found.select(
        "doc_id",
        *[count(f"n_{kind}", of_kind(kind)) for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("spans", lambda s: s["base"])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("n_live", lambda s: s["live"]),
        count("n_copied", lambda s: ~s["live"]),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document."""
    trees = merkle.compare_with_edits(table(spark, tables_dir, "documents"))
    own, edited, following = (F.col(c) for c in ("fingerprint", "edited_fingerprint", "next_fingerprint"))
    return trees.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        merkle.as_text(own).alias("fingerprint"),
        merkle.as_text(edited).alias("edited_fingerprint"),
        merkle.likeness(own, edited).alias("near_edited"),
        merkle.likeness(own, following).alias("near_next"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document: three-word shingles, fingerprints two bits apart at most."""
    return simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), words_each=3, distance=2)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once each 100 bytes that also start earlier are removed."""
    return repeated_passages.remove_repeats(table(spark, tables_dir, "documents"), length=100).drop("kept")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, after five rounds."""
    found = centroid_clusters.cluster_vectors(table(spark, tables_dir, "embeddings"), clusters=40, rounds=5)
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"))


def checked_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it notices that about half of them lost their line breaks."""
    received = F.when(fold(2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    proved = dataset_manifest.check_against_manifest(table(spark, tables_dir, "documents"), received={"text": received})
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["left"], level["right"])), "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified")


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    cut = repeated_lines.remove_repeated_lines(table(spark, tables_dir, "documents"), min_documents=10)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
