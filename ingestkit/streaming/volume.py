"""Stream-side reports over the landed record feed and the notification feed.

Each report keeps its state (window counts, seen ids, seen message ids) in the
streaming checkpoint, so a stopped query resumes where it left off, and
writes micro-batch output through a replay-safe :class:`BatchFolderSink`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.keys import is_writable_key
from ingestkit.schema import NOTIFICATION_SCHEMA, RECORD_SCHEMA
from ingestkit.session import new_work_dir, use_utc
from ingestkit.sources.tables import read_table
from ingestkit.streaming.feeds import BatchFolderSink, run_to_completion, table_stream, use_disk_backed_state

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("records", T.LongType()),
    ]
)


def hourly_file_volume(records: DataFrame) -> DataFrame:
    """Records per landing hour and file, no row dropped for lateness; state is one count for each."""
    return records.groupBy(F.window("landed_at", "1 hour").alias("w"), "file_path").agg(F.count(F.lit(1)).alias("records")).select(
        F.col("w.start").alias("window_start"), "file_path", "records")


def landing_hourly_volume(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Hourly landed records and files, computed by a streaming aggregation over the feed."""
    use_utc(spark)
    use_disk_backed_state(spark)
    work = work or new_work_dir(spark, "landing_hourly_volume")
    sink = BatchFolderSink(f"{work}/out")
    stream = hourly_file_volume(table_stream(spark, root, "user_records", RECORD_SCHEMA))
    run_to_completion(stream.writeStream.outputMode("update").foreachBatch(sink), f"{work}/checkpoint")
    files = sink.read_latest(spark, HOURLY_SCHEMA, ["window_start", "file_path"])
    return files.groupBy("window_start").agg(F.sum("records").alias("records"), F.count("file_path").alias("files"))


WATERMARKED_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("records", T.LongType()),
    ]
)


def landing_volume_watermarked(spark: SparkSession, root: str, delay_seconds: int = 3600,
                               work: str | None = None) -> DataFrame:
    """Hourly record counts over the landing stream; rows too late for a closed window are dropped.

    A window closes once records of earlier micro-batches landed
    ``delay_seconds`` after its end; its state is then freed.  A backlog is one
    micro-batch, in which nothing is late.
    """
    use_utc(spark)
    use_disk_backed_state(spark)
    work = work or new_work_dir(spark, "landing_volume_watermarked")
    sink = BatchFolderSink(f"{work}/out")
    counts = (
        table_stream(spark, root, "user_records", RECORD_SCHEMA)
        .withWatermark("landed_at", f"{delay_seconds} seconds")
        .groupBy(F.window("landed_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")
    )
    run_to_completion(counts.writeStream.outputMode("update").foreachBatch(sink), f"{work}/checkpoint")
    return sink.read_latest(spark, WATERMARKED_SCHEMA, ["window_start", "window_end"])


FIRST_SEEN_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("first_landed", T.TimestampType())]
)


def hourly_new_users(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per landing hour, ids seen for the first time that the stored table did not hold.

    The stream keeps every seen id with its earliest landing in checkpointed
    state; the hourly rollup and the comparison with the stored table read
    the sink afterwards.
    """
    use_utc(spark)
    use_disk_backed_state(spark)
    work = work or new_work_dir(spark, "hourly_new_users")
    sink = BatchFolderSink(f"{work}/out")
    first_seen = (
        table_stream(spark, root, "user_records", RECORD_SCHEMA)
        .where(is_writable_key(F.col("id")))
        .groupBy("id")
        .agg(F.min("landed_at").alias("first_landed"))
    )
    run_to_completion(first_seen.writeStream.outputMode("update").foreachBatch(sink), f"{work}/checkpoint")
    firsts = sink.read_latest(spark, FIRST_SEEN_SCHEMA, ["id"])
    stored = read_table(spark, root, "stored_users").select("id")
    return (
        firsts.join(stored, "id", "left_anti")
        .groupBy(F.date_trunc("hour", "first_landed").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("record_count", T.IntegerType()),
    ]
)


def stream_notification_dedup(spark: SparkSession, root: str, expiry: str = "1 day",
                              work: str | None = None) -> DataFrame:
    """Each notification message once; seen ids are kept in state until ``expiry`` past the watermark."""
    use_utc(spark)
    use_disk_backed_state(spark)
    work = work or new_work_dir(spark, "stream_notification_dedup")
    sink = BatchFolderSink(f"{work}/out")
    once = (
        table_stream(spark, root, "notifications", NOTIFICATION_SCHEMA)
        .withWatermark("received_at", expiry)
        .dropDuplicatesWithinWatermark(["message_id"])
        .select("message_id", "received_at",
                F.coalesce(F.size("Records"), F.lit(0)).cast("int").alias("record_count"))
    )
    run_to_completion(once.writeStream.outputMode("append").foreachBatch(sink), f"{work}/checkpoint")
    return sink.read_all(spark, DEDUP_SCHEMA).drop("batch_id")


# SQL for DuckDB stating the same results over the same tables.
LANDING_HOURLY_VOLUME_SQL = """
SELECT CAST(time_bucket(INTERVAL 1 HOUR, landed_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       count(*) AS records, count(DISTINCT file_path) AS files
FROM user_records GROUP BY 1
"""

HOURLY_NEW_USERS_SQL = """
SELECT CAST(time_bucket(INTERVAL 1 HOUR, f AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start, count(*) AS new_users
FROM (SELECT id, min(landed_at) AS f FROM user_records WHERE id IS NOT NULL AND id <> '' GROUP BY id)
WHERE id NOT IN (SELECT id FROM stored_users) GROUP BY 1
"""

STREAM_NOTIFICATION_DEDUP_SQL = """
SELECT message_id, min(received_at) AS received_at, CAST(coalesce(len(first(Records)), 0) AS INT) AS record_count
FROM notifications GROUP BY message_id
"""
