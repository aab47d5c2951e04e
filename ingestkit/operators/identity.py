"""Stored user ids that probably belong to one person.

Two ids are linked when their trimmed, lower-cased usernames are equal and
non-empty, or when first name, last name and birthdate are all present and
equal.  Groups are connected components of these links, however long a chain
of links is.  No pairs are ever formed, so a key shared by many ids costs one
row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.keys import canonical
from ingestkit.operators.components import connected_components
from ingestkit.session import materialize, use_utc
from ingestkit.sources.tables import read_table

def link_edges(stored: DataFrame) -> DataFrame:
    """(id, key) pairs for every link key shared by at least two ids."""
    uname = canonical(F.col("username"))
    by_name = stored.where(uname.isNotNull() & (uname != "")).select("id", F.concat(F.lit("u\u0001"), uname).alias("key"))
    person = F.concat_ws("\u0001", F.lit("p"), F.col("firstName"), F.col("lastName"), F.col("birthdate"))
    complete = F.col("firstName").isNotNull() & F.col("lastName").isNotNull() & F.col("birthdate").isNotNull()
    by_person = stored.where(complete).select("id", person.alias("key"))
    edges = by_name.unionByName(by_person).distinct()
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("key")
    return edges.join(shared, "key")


def connected_groups(edges: DataFrame) -> DataFrame:
    """(id, group_id): smallest id that each id of the id-key pairs reaches over shared keys.

    Every id of a key is linked with the key's smallest one, so a key costs one
    link per id; ids linked with no other are left out.
    """
    edges = materialize(edges, "components-edges")
    first = edges.groupBy("key").agg(F.min("id").alias("first"))
    groups = connected_components(edges.join(first, "key").select("id", "first"), "id", "first")
    return groups.select(F.col("node").alias("id"), F.col("component").alias("group_id"))


def person_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Ids in groups of two or more with the group's smallest id and its size."""
    use_utc(spark)
    groups = connected_groups(link_edges(read_table(spark, root, "stored_users")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").where(F.col("group_size") >= 2).select("id", "group_id", "group_size")


# SQL for DuckDB stating the same result over the same table (recursive reachability).
PERSON_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE e0 AS (
  SELECT id, 'u' || chr(1) || lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS key FROM stored_users
  WHERE username IS NOT NULL AND regexp_replace(username, '^\s+|\s+$', '', 'g') <> ''
  UNION
  SELECT id, 'p' || chr(1) || firstName || chr(1) || lastName || chr(1) || birthdate FROM stored_users
  WHERE firstName IS NOT NULL AND lastName IS NOT NULL AND birthdate IS NOT NULL),
e AS (SELECT * FROM e0 WHERE key IN (SELECT key FROM e0 GROUP BY key HAVING count(*) >= 2)),
g AS (SELECT id AS a, key AS b FROM e UNION SELECT key, id FROM e),
r(node, lbl) AS (
  SELECT id, id FROM e
  UNION
  SELECT g.b, r.lbl FROM r JOIN g ON g.a = r.node),
m AS (SELECT node AS id, min(lbl) AS group_id FROM r WHERE node IN (SELECT id FROM e) GROUP BY node)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM m
QUALIFY group_size >= 2
"""
