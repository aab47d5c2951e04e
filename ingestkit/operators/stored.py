"""Reports and repairs over the stored users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.birthdate import birthdate_date, calendar_date, is_normalizable, normalize_birthdate_col
from ingestkit.functions.keys import canonical, is_writable_key
from ingestkit.operators.keyed import KeyedTable
from ingestkit.schema import USER_COLUMNS
from ingestkit.session import new_work_dir, use_utc
from ingestkit.sources.tables import read_table


def _stored(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "stored_users")


def current_users_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Stored users per state value as written (null is its own group)."""
    return _stored(spark, root).groupBy("state").agg(F.count(F.lit(1)).alias("users"))


def birth_year(c):
    """Year of a plain calendar date, or of the date a strict timestamp normalises to."""
    d = F.coalesce(calendar_date(c), birthdate_date(c))
    return F.year(d).cast("int")


def birth_year_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored users per birth year; unreadable birthdates under null."""
    return (
        _stored(spark, root)
        .groupBy(birth_year(F.col("birthdate")).alias("birth_year"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def repaired_birthdates(stored: DataFrame) -> DataFrame:
    """Stored rows whose birthdate normalising would change, with the new value."""
    bd = F.col("birthdate")
    return stored.where(is_normalizable(bd)).withColumn("birthdate", normalize_birthdate_col(bd)).select(*USER_COLUMNS)


def stored_birthdate_repair(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite stored rows whose birthdate was kept unparsed; returns the changed rows.

    Only changed rows are written, as one batch of the keyed table whose base
    is the stored table, so the repair costs the size of the change.
    """
    stored = _stored(spark, root)
    table = KeyedTable(spark, new_work_dir(spark, "birthdate_repair"), base=stored)
    table.write_batch(repaired_birthdates(stored), table.next_batch_id())
    changed = table.batches()
    return stored.select(*USER_COLUMNS).limit(0) if changed is None else changed.select(*USER_COLUMNS)


def user_lookup_by_ids(spark: SparkSession, root: str) -> DataFrame:
    """Look up every distinct landed id in the stored table by exact key."""
    stored = _stored(spark, root).select(
        F.col("id").alias("probe"), "username", "birthdate", "createdAt", F.lit(True).alias("found")
    )
    probes = read_table(spark, root, "user_records").where(is_writable_key(F.col("id"))).select(
        F.col("id").alias("probe")
    ).distinct()
    return probes.join(stored, "probe", "left").select(
        "probe", F.coalesce(F.col("found"), F.lit(False)).alias("found"), "username", "birthdate", "createdAt"
    )


def username_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Usernames shared by several stored users ignoring case and surrounding white space."""
    return (
        _stored(spark, root)
        .where(F.col("username").isNotNull())
        .groupBy(canonical(F.col("username")).alias("username_norm"))
        .agg(F.count_distinct("id").alias("users"), F.count_distinct("username").alias("spellings"))
        .where(F.col("users") >= 2)
    )


# SQL for DuckDB stating the same results over the same tables.
def _sql():
    from ingestkit.operators.enrich import normalized_birthdate_sql
    from ingestkit.operators.quality import written_date_sql

    cols = ", ".join(USER_COLUMNS)
    year = (
        "year(coalesce(CASE WHEN regexp_matches(birthdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
        "AND left(birthdate, 4) <> '0000' AND birthdate NOT LIKE '%\n' THEN try_strptime(birthdate, '%Y-%m-%d') END, "
        f"{written_date_sql('birthdate')}))"
    )
    repair = cols.replace("birthdate", normalized_birthdate_sql("birthdate") + " AS birthdate")
    return {
        "birth_year": f"SELECT CAST({year} AS INT) AS birth_year, count(*) AS users FROM stored_users GROUP BY 1",
        "repair": f"SELECT {repair} FROM stored_users WHERE ({written_date_sql('birthdate')}) IS NOT NULL",
    }


CURRENT_USERS_BY_STATE_SQL = "SELECT state, count(*) AS users FROM stored_users GROUP BY state"
BIRTH_YEAR_DISTRIBUTION_SQL = _sql()["birth_year"]
STORED_BIRTHDATE_REPAIR_SQL = _sql()["repair"]
USER_LOOKUP_BY_IDS_SQL = """
SELECT p.probe, s.id IS NOT NULL AS found, s.username, s.birthdate, s.createdAt
FROM (SELECT DISTINCT id AS probe FROM user_records WHERE id IS NOT NULL AND id <> '') p
LEFT JOIN stored_users s ON s.id = p.probe
"""
USERNAME_COLLISIONS_SQL = """
SELECT lower(regexp_replace(username, '^\\s+|\\s+$', '', 'g')) AS username_norm,
       count(DISTINCT id) AS users, count(DISTINCT username) AS spellings
FROM stored_users WHERE username IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""
