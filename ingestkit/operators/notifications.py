"""Object-created notifications: decoded paths, redelivery filtering and run matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.functions.keys import is_writable_key
from ingestkit.functions.paths import seconds_between
from ingestkit.functions.urls import decode_sql, percent_decode, s3_path
from ingestkit.operators.quality import landed_file_list
from ingestkit.session import use_utc
from ingestkit.sources.tables import read_table


def _notifications(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "notifications")


def notification_records(notifications: DataFrame, first_only: bool = False) -> DataFrame:
    """One row per record of each notification: position, bucket, raw key and decoded path.

    Empty or null ``Records`` give no row; ``first_only`` keeps position 0,
    which is the object the trigger loads.
    """
    if first_only:
        rec = notifications.where(F.coalesce(F.size("Records") > 0, F.lit(False))).select(
            "*", F.lit(0).alias("position"), F.get(F.col("Records"), 0).alias("r")
        )
    else:
        rec = notifications.select("*", F.posexplode("Records").alias("position", "r"))
    bucket = F.col("r.s3.bucket.name")
    key = F.col("r.s3.object.key")
    return rec.select(
        "message_id",
        "received_at",
        F.col("position").cast("int").alias("position"),
        bucket.alias("bucket"),
        key.alias("raw_key"),
        s3_path(bucket, key).alias("path"),
    )


def first_delivery(notifications: DataFrame) -> DataFrame:
    """One row per message id: its earliest delivery (copies are identical)."""
    cols = [c for c in notifications.columns if c != "message_id"]
    return (
        notifications.groupBy("message_id")
        .agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_first"))
        .select("message_id", *[F.col(f"_first.{c}").alias(c) for c in cols])
    )


def notification_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every notification with its decoded path."""
    return notification_records(_notifications(spark, root))


def notification_first_paths(spark: SparkSession, root: str) -> DataFrame:
    """The one path each non-empty notification triggers: its first record's."""
    return notification_records(_notifications(spark, root), first_only=True).drop("position")


def duplicate_notification_filter(spark: SparkSession, root: str) -> DataFrame:
    """Each message once, redeliveries dropped."""
    return first_delivery(_notifications(spark, root)).select("message_id", "received_at", "Records")


def notification_run_match(spark: SparkSession, root: str) -> DataFrame:
    """For each message, the loader runs started for its first object and the start delay."""
    msgs = notification_records(first_delivery(_notifications(spark, root)), first_only=True).select(
        "message_id", "received_at", "path"
    )
    runs = (
        read_table(spark, root, "job_runs")
        .select(percent_decode(F.col("s3_object")).alias("path"), "started_on")
        .where(F.col("path").isNotNull())
    )
    # In descending time, the last run seen before a message is the first one started after it.
    later = Window.partitionBy("path").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = msgs.where(F.col("path").isNotNull()).select("*", F.col("received_at").alias("at"), F.lit(None).cast("timestamp").alias("started_on"))
    events = events.unionByName(runs.withColumn("at", F.col("started_on")), allowMissingColumns=True)
    first = events.withColumn("first_start", F.min("started_on").over(later)).where(F.col("message_id").isNotNull()).drop("at", "started_on")
    agg = first.unionByName(msgs.where(F.col("path").isNull()), allowMissingColumns=True).join(
        runs.groupBy("path").agg(F.count("started_on").alias("n")), "path", "left"
    ).withColumn("runs", F.coalesce("n", F.lit(0)))
    return agg.select(
        "message_id", "received_at", "path", "runs", "first_start",
        seconds_between(F.col("first_start"), F.col("received_at")).alias("start_delay_s"),
    )


def unresolvable_notification_paths(spark: SparkSession, root: str) -> DataFrame:
    """Notified objects whose decoded path names no landed file."""
    recs = notification_records(first_delivery(_notifications(spark, root)))
    files = landed_file_list(spark, root).select(F.col("file_path").alias("path"))
    named = recs.where(F.col("path").isNotNull()).join(files, "path", "left_anti")
    unnamed = recs.where(F.col("path").isNull())
    return named.unionByName(unnamed).select("message_id", "position", "raw_key", "path")


def unprocessed_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that no loader run processed successfully."""
    use_utc(spark)
    files = landed_file_list(spark, root)
    runs = (
        read_table(spark, root, "job_runs")
        .where(is_writable_key(F.col("s3_object")))
        .groupBy(percent_decode(F.col("s3_object")).alias("file_path"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.max((F.col("run_state") == "SUCCEEDED").cast("int")).alias("succeeded"),
            F.max_by("run_state", F.struct("started_on", "run_id")).alias("last_state"),
        )
    )
    return (
        files.join(runs, "file_path", "left")
        .where(F.coalesce(F.col("succeeded"), F.lit(0)) == 0)
        .select("file_path", "landed_at", F.coalesce(F.col("runs"), F.lit(0)).alias("runs"), "last_state")
    )


# SQL for DuckDB stating the same results over the same tables.
def _decode(c: str) -> str:
    return decode_sql(c)


_PATH_SQL = "'s3://' || r.s3.bucket.name || '/' || " + "{dec}"

NOTIFICATION_PATHS_SQL = f"""
SELECT message_id, received_at, CAST(pos - 1 AS INT) AS position, r.s3.bucket.name AS bucket,
       r.s3.object.key AS raw_key, 's3://' || r.s3.bucket.name || '/' || {_decode('r.s3.object.key')} AS path
FROM (SELECT message_id, received_at, unnest(Records) AS r, unnest(range(1, len(Records) + 1)) AS pos
      FROM notifications WHERE len(Records) > 0)
"""

NOTIFICATION_FIRST_PATHS_SQL = f"""
SELECT message_id, received_at, r.s3.bucket.name AS bucket, r.s3.object.key AS raw_key,
       's3://' || r.s3.bucket.name || '/' || {_decode('r.s3.object.key')} AS path
FROM (SELECT message_id, received_at, Records[1] AS r FROM notifications WHERE len(Records) > 0)
"""

DUPLICATE_NOTIFICATION_FILTER_SQL = """
SELECT message_id, received_at, Records FROM notifications
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
"""

FIRST_MESSAGES_SQL = f"""
SELECT message_id, received_at, 's3://' || r.s3.bucket.name || '/' || {_decode('r.s3.object.key')} AS path
FROM (SELECT message_id, min(received_at) AS received_at, first(Records[1]) AS r FROM notifications
      WHERE len(Records) > 0 GROUP BY message_id)
"""

NOTIFICATION_RUN_MATCH_SQL = f"""
WITH m AS ({FIRST_MESSAGES_SQL}),
r AS (SELECT {_decode('s3_object')} AS path, started_on FROM job_runs)
SELECT m.message_id, m.received_at, m.path, count(r.started_on) AS runs,
       min(r.started_on) FILTER (WHERE r.started_on >= m.received_at) AS first_start,
       (epoch_us(min(r.started_on) FILTER (WHERE r.started_on >= m.received_at)) - epoch_us(m.received_at)) / 1e6
         AS start_delay_s
FROM m LEFT JOIN r ON r.path = m.path GROUP BY m.message_id, m.received_at, m.path
"""

_FILES_SQL = """
SELECT file_path, min(landed_at) AS landed_at FROM (
  SELECT file_path, landed_at FROM user_records UNION ALL SELECT file_path, landed_at FROM landed_files)
GROUP BY file_path
"""

UNRESOLVABLE_NOTIFICATION_PATHS_SQL = f"""
WITH d AS (SELECT * FROM notifications QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1),
rec AS (
  SELECT message_id, CAST(pos - 1 AS INT) AS position, r.s3.object.key AS raw_key,
         's3://' || r.s3.bucket.name || '/' || {_decode('r.s3.object.key')} AS path
  FROM (SELECT message_id, unnest(Records) AS r, unnest(range(1, len(Records) + 1)) AS pos
        FROM d WHERE len(Records) > 0))
SELECT * FROM rec WHERE path IS NULL OR path NOT IN (SELECT file_path FROM ({_FILES_SQL}))
"""

UNPROCESSED_LANDED_FILES_SQL = f"""
WITH f AS ({_FILES_SQL}),
r AS (SELECT {_decode('s3_object')} AS file_path, count(*) AS runs,
             bool_or(run_state = 'SUCCEEDED') AS ok, arg_max(run_state, (started_on, run_id)) AS last_state
      FROM job_runs WHERE s3_object IS NOT NULL AND s3_object <> '' GROUP BY 1)
SELECT f.file_path, f.landed_at, coalesce(r.runs, 0) AS runs, r.last_state
FROM f LEFT JOIN r USING (file_path) WHERE NOT coalesce(r.ok, false)
"""
