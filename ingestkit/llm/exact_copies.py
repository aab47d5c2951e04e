"""Find documents with equal texts by comparing short recipes instead of the texts.

Letters A-Z are lower-cased, and each text is cut into chunks where its own
bytes say so: after every position whose rolling hash ends in zeros.  A chunk
becomes a 64-bit identifier, the head of its SHA-256, and the document a recipe:
the ordered list of its identifiers.  Identifiers are verified over the whole
corpus: should two different chunks share one, the documents that hold it are
compared by the full digests instead.  Only recipes move between machines,
about 1 % of the text, however long a document is.

A null text equals an empty one.  Of equal texts, the largest ``doc_id`` stays.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.rows import flat_map
from ingestkit.session import materialize
from ingestkit.sources.tables import read_table

#: A cut follows about every 2,048th byte; a chunk has at most 64 KiB.
CUT_MASK = np.uint32(2047)
MOST_BYTES = 65_536
#: Length of a chunk's short identifier.
ID_BYTES = 8
#: Random value of each byte for the rolling hash; any fixed values do.
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunks(text: bytes) -> list[bytes]:
    """Cut a text where the hash of the last eight bytes ends in zeros."""
    if len(text) < 16:
        return [text] if text else []
    h = BYTE_VALUES[np.frombuffer(text, np.uint8)]
    for width in (1, 2, 4):
        h[width:] = h[width:] * np.uint32(0x9E3779B1 + 2 * width) + h[:-width]
    cuts = (np.flatnonzero((h >> np.uint32(15)) & CUT_MASK == 0) + 1).tolist()
    out, a = [], 0
    for b in [*cuts, len(text)]:
        while b - a > MOST_BYTES:
            out.append(text[a:a + MOST_BYTES])
            a += MOST_BYTES
        if b > a:
            out.append(text[a:b])
            a = b
    return out


def recipes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256, ids, digests) of each normalised text.

    ``digests`` holds the SHA-256 of its chunks in order, 32 bytes each, and
    ``ids`` the first 8 bytes of each.
    """

    def make():
        def one(doc_id, text):
            data = (text or "").encode().lower()  # bytes.lower() changes A-Z only
            digests = [hashlib.sha256(c).digest() for c in chunks(data)]
            yield doc_id, hashlib.sha256(data).hexdigest(), b"".join(d[:ID_BYTES] for d in digests), b"".join(digests)

        return one

    return flat_map(docs.select("doc_id", "text"), make, "doc_id long, text_sha256 string, ids binary, digests binary")


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: the copy that stays, the number of copies, and whether this one stays."""
    made = materialize(recipes(docs), "chunk-recipes")
    return group_by_recipe(made)


def group_by_recipe(made: DataFrame) -> DataFrame:
    """Group documents whose verified recipes are equal."""
    starts = F.expr("sequence(1, length(digests), 32)")
    chunk = made.where(F.length("digests") > 0).select(
        "text_sha256", F.explode(F.transform(starts, lambda i: F.substring(F.col("digests"), i, F.lit(32)))).alias("digest")
    ).withColumn("id", F.substring("digest", 1, ID_BYTES))
    clashing = chunk.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high").select("id")
    unclear = chunk.join(clashing, "id").select("text_sha256").distinct().withColumn("clash", F.lit(True))
    keyed = made.join(unclear, "text_sha256", "left").select(
        "doc_id", "text_sha256", F.when(F.col("clash"), F.col("digests")).otherwise(F.col("ids")).alias("recipe")
    )
    groups = keyed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return keyed.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact-copy group of every document."""
    return exact_copies(read_table(spark, root, "documents"))
