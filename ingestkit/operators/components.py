"""Connected components of a graph given by its links.

Every round, each node passes its larger neighbours on to its smallest one, and
then does the same with its smaller neighbours.  Stars grow and chains halve,
so rounds grow with the logarithm of the longest chain, and the number of links
never grows.  Minima are combined before each shuffle and links are joined, not
gathered, so a node with very many links needs no large task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ingestkit.session import discard, materialize


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable from every node that has a link to another one.

    Links with a null end, from a node to itself, and repeated ones change nothing.
    """
    stars = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before = held = None
    while True:
        seen = Observation()
        stars = materialize(stars.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")), "stars")
        if held is not None:
            discard(held)
        held = stars
        if (now := (seen.get["n"], seen.get["x"])) == before or not now[0]:
            break
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = _nearest(both).select("u", F.least("u", "m").alias("m"))
        larger = both.join(nearest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = _nearest(larger)
        passed = larger.join(nearest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = passed.unionByName(nearest.withColumnRenamed("m", "v")).distinct()
    roots = stars.select(F.col("v").alias("node")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
