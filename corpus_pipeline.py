"""Prepare a document corpus for training, stage by stage.

Every stage gets what its predecessor kept and returns the same columns; the
last one returns the packed training sequences.  Each result is written as a
Parquet table in the shared checkpoint folder, so a lost executor costs one
stage at most.  Documents are known by their ``doc_id``; rows without one stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm import exact_copies, near_copies, packing, quality, repeated_passages
from ingestkit.session import materialize
from ingestkit.sources.tables import read_table

#: Up to so many ids go to every task; more are joined by shuffle.
BROADCAST_IDS = 1_000_000


def by_row(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with the hash of each row in place of its id."""
    return docs.select(repeated_passages.row_key().alias("doc_id"), "text")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose hash is not among the dropped ``doc_id``."""
    dropped = materialize(dropped.select(F.col("doc_id").alias("_row")).distinct(), "dropped")
    keyed = docs.withColumn("_row", repeated_passages.row_key())
    return keyed.join(F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped, "_row", "left_anti").select(*docs.columns)


def one_of_repeated_rows(docs: DataFrame) -> DataFrame:
    """One of the rows that are equal in id and text; only such rows are moved."""
    key = repeated_passages.row_key()
    repeated = materialize(docs.groupBy(key).count().where("count > 1").select(F.col("_row").alias("doc_id")), "repeated-rows")
    if repeated.isEmpty():
        return docs
    keyed = docs.withColumn("_row", key)
    some = keyed.join(repeated.withColumnRenamed("doc_id", "_row"), "_row", "left_semi").dropDuplicates(["_row"])
    return without(docs, repeated).unionByName(some.select(*docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are neither junk nor abuse."""
    return quality.judged(docs, read_table(spark, root, "labels")).where("keep").select(*docs.columns)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return one_of_repeated_rows(without(docs, exact_copies.exact_copies(by_row(docs)).where("not kept")))


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without(docs, near_copies.similar_documents(by_row(docs), percent=80, words=5).where("component_id <> doc_id"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which each passage of over 50 words that repeats is left only once."""
    return repeated_passages.remove_repeated_passages(docs, words=50)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens, placed in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", one_of_equal_texts),
    ("n-gram jaccard join", one_of_similar_texts),
    ("repeated passage removal", without_repeated_passages),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
