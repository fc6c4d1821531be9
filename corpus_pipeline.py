"""Turns raw documents into packed training sequences, one operator per stage.

Each stage takes and returns documents with the columns of the ``documents``
table, and only the last returns sequences. Stages are written to shared storage
and read again, so a lost executor never repeats more than the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import packing, quality, repeated_passages, secret_scan, simhash
from shoplake.llm.jobs import table, vocabulary
from shoplake.session import checkpoint_root, new_work_dir


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents and the name of a column that tells their rows apart.

    That is ``doc_id``, unless an id is missing or repeated: then rows are
    numbered in order of id and text, so that none is lost or multiplied.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return docs, "doc_id"
    checkpoint_root(docs.sparkSession)
    return docs.orderBy("doc_id", "text").withColumn("_row", F.monotonically_increasing_id()).checkpoint(), "_row"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, taught by all labels, rejects."""
    rows, key = with_row_key(docs)
    labels = table(spark, sf_dir, "labels")
    if key != "doc_id":
        labels = labels.join(rows.select("doc_id", key), "doc_id").select(key, "quality")
    good = quality.score_quality(rows, labels, key=key).filter("predicted = 1").select(key)
    return rows.join(good, key, "left_semi").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    rows, key = with_row_key(docs)
    groups = simhash.near_duplicate_groups(rows, words_each=3, distance=2, key=key)
    return rows.join(groups.filter(F.col(key) == F.col("component_id")).select(key), key, "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 100 bytes and more that an earlier document holds; a document left without text goes."""
    rows, key = with_row_key(docs)
    cut = repeated_passages.remove_repeats(rows, length=100, key=key)
    left = cut.filter((F.col("n_removed") == 0) | (F.trim("kept") != "")).select(key, F.col("kept").alias("_kept"))
    return with_text(rows.drop("text").join(left, key), F.col("_kept")).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials that look live; examples that many owners share stay."""
    rows, key = with_row_key(docs)
    found = secret_scan.find_secrets(rows, key=key).filter(F.exists("spans", lambda s: s["live"])).select(key, F.col("spans").alias("_spans"))
    clean = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(secret_scan.redact(F.col("text"), F.col("_spans")))
    return with_text(rows.join(found, key, "left"), clean).select(docs.columns)


def with_text(rows: DataFrame, text: Column) -> DataFrame:
    """The rows with a new text and its length."""
    return rows.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of at most 2048 tokens."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"), length=2048, end_id=0)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces with their token ids."""
    docs = table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
