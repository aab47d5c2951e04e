"""Link embedding vectors that point almost the same way.

Vectors are scaled to length one and projected on random directions; each
projection is cut into steps of fixed width, and the steps of several
projections form a bucket key.  Close vectors share a bucket in at least one of
the tables with a chance of 99 % at the threshold and more above it.  Within
buckets, exact cosines in double precision decide.

* Equal vectors are folded into one with a weight before anything else.
* A bucket larger than a block is compared block against block, each pair of
  blocks on its own, so no bucket is cut short or gathered in one task.
* A pair counts in the first table that brings it together, and only counts and
  one link per vector leave a bucket, never the pairs.

Vectors that are null, zero, or hold null or non-finite components link with nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.groups import block_pairs, for_each_group, roots
from ingestkit.llm.rows import flat_map
from ingestkit.operators.components import connected_components
from ingestkit.session import materialize
from ingestkit.sources.tables import read_table

#: Tables, projections per table, and width of a step on vectors of length one.
TABLES, PROJECTIONS, STEP = 32, 10, 2.0
BLOCK_ROWS = 1024


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """(rep, weight, embedding) of every usable vector: equal ones once, under their smallest id."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    return usable.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("weight"))


def in_buckets(distinct: DataFrame) -> DataFrame:
    """Every vector once for each table and each pair of blocks it takes part in."""

    def make():
        drawn: dict[int, tuple] = {}

        def one(rep, weight, embedding):
            x = np.asarray(embedding, float)
            x /= np.abs(x).max()
            x /= np.sqrt(x @ x)
            if len(x) not in drawn:
                draw = np.random.default_rng(len(x))
                drawn[len(x)] = (draw.standard_normal((TABLES * PROJECTIONS, len(x))), draw.random(TABLES * PROJECTIONS),
                                 draw.integers(1, 1 << 62, PROJECTIONS) | 1)
            directions, shifts, mix = drawn[len(x)]
            steps = np.floor(directions @ x / STEP + shifts).astype("i8").reshape(TABLES, PROJECTIONS)
            yield rep, weight, x.tobytes(), ((steps * mix).sum(1) >> 20).astype("<i4").tobytes()

        return one

    keyed = materialize(flat_map(distinct.select("rep", "weight", "embedding"), make, "rep long, weight long, unit binary, keys binary"), "vector-keys")
    table = F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1))).alias("table")
    bucket = keyed.select("rep", F.length("unit").alias("size"), "keys", table).withColumn("key", F.expr("substring(keys, 4 * table + 1, 4)")).drop("keys")
    return block_pairs(bucket, ["table", "size", "key"], "rep", BLOCK_ROWS).join(keyed, "rep")


def bucket_links(buckets: DataFrame, threshold: float) -> DataFrame:
    """(rep, links, root): the weight of each vector's links that are new in a table, and the smallest vector they lead to."""

    def found(rows: dict[str, list]):
        rep, weight, block = (np.array(rows[c]) for c in ("rep", "weight", "block"))
        unit = np.frombuffer(b"".join(rows["unit"])).reshape(len(rep), -1)
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        if rows["x"][0] != rows["y"][0]:
            linked &= block[:, None] != block
        if not (some := linked.any(1)).any():
            return []
        keys = np.frombuffer(b"".join(rows["keys"]), "<i4").reshape(len(rep), -1)[some]
        rep, weight, linked = rep[some], weight[some], linked[np.ix_(some, some)]
        for t in range(rows["table"][0]):  # pairs that an earlier table has counted
            linked &= keys[:, t, None] != keys[:, t]
        return zip(rep.tolist(), (linked @ weight).tolist(), roots(linked, rep).tolist(), strict=True)

    return for_each_group(buckets, ["table", "size", "key"], found, "rep long, links long, root long")


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links and component of every ``vec_id, embedding`` row."""
    distinct = materialize(distinct_vectors(vectors), "distinct-vectors")
    links = materialize(bucket_links(in_buckets(distinct), threshold).groupBy("rep", "root").agg(F.sum("links").alias("links")), "vector-links")
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    parts = connected_components(links, "rep", "root").withColumnRenamed("node", "rep")
    classes = distinct.join(counts, "rep", "left").join(parts, "rep", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component")
    )
    return vectors.select("vec_id", "embedding").join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component", "vec_id")).alias("kept"),
    )


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and component of every embedding."""
    return near_vectors(read_table(spark, root, "embeddings"))
