"""Alarms for landed files whose loader run never started.

A start that fails is only logged and its file stays unloaded, so every
notification waits for a run of its file and raises an alarm if none comes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.urls import decode_sql, percent_decode
from ingestkit.operators.notifications import FIRST_MESSAGES_SQL, notification_records
from ingestkit.schema import NOTIFICATION_SCHEMA
from ingestkit.session import new_work_dir, use_utc
from ingestkit.sources.tables import read_table
from ingestkit.streaming.feeds import BatchFolderSink, run_to_completion, table_stream, use_disk_backed_state

RUN_START_SCHEMA = T.StructType([T.StructField("s3_object", T.StringType()), T.StructField("started_on", T.TimestampType())])

#: A tick is a message without an id.  All its columns are read from the files: were they constants, Spark would
#: infer that the runs in a batch with nothing but ticks answer no message, and drop them before they are kept.
TICK_SCHEMA = "at timestamp, message_id string, path string, file string"

ALARM_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("due_at", T.TimestampType()),
    ]
)


class MissingRunAlarm:
    """One alarm for each notification that no run answers within ``wait_seconds``.

    A run answers a message if it loads the message's first object and starts no
    earlier than the message and no later than ``wait_seconds`` after it.  Both
    feeds may come in any order between them; within one feed, rows may be up to
    ``late_seconds`` older than the newest one before them.

    Waits end by the time that both feeds have reached.  :meth:`tick` tells
    them the time, so that alarms are raised while nothing else arrives.  Waiting
    messages are kept in the checkpoint below ``work`` until answered or raised.
    """

    def __init__(self, spark: SparkSession, work: str, wait_seconds: int = 900, late_seconds: int = 3600):
        self.spark, self.work, self.wait, self.late = spark, work.rstrip("/"), wait_seconds, late_seconds
        self.sink = BatchFolderSink(f"{self.work}/alarms")
        self._add_ticks([], "ignore")  # makes the folder once

    def _add_ticks(self, instants: list[_dt.datetime], mode: str = "append") -> None:
        ticks = self.spark.createDataFrame([(t, None, None, "-") for t in instants], TICK_SCHEMA)
        ticks.coalesce(1).write.mode(mode).parquet(f"{self.work}/clock")

    def tick(self, now: _dt.datetime) -> None:
        """End all waits that are over at ``now``, when the feeds are next read; rows from before then are too late afterwards."""
        self._add_ticks([now + _dt.timedelta(seconds=self.late)])

    def _slot(self, at: Column) -> Column:
        return F.coalesce(F.floor(F.unix_micros(at) / F.lit(self.wait * 1_000_000)), F.lit(0))

    def unanswered(self, notifications: DataFrame, runs: DataFrame) -> DataFrame:
        """Messages with the start of each run that answers them, or with none once their wait is over.

        Rows meet by path and by slots as long as the wait, so a file that is notified
        all day is spread over many tasks.  Ticks pass through as messages without an id.
        The keys are never null, whichever feed is silent: the checkpoint accepts only one type of key.
        """
        clock = self.spark.readStream.schema(TICK_SCHEMA).parquet(f"{self.work}/clock")
        late = f"{self.late} seconds"
        messages = notification_records(notifications, first_only=True).select(
            "message_id", "received_at", "path",
            # a message without a path waits alone
            F.coalesce(F.concat(F.lit("="), "path"), F.concat(F.lit("-"), "message_id"), F.lit("-")).alias("file"),
        )
        messages = messages.unionByName(clock.select("message_id", F.col("at").alias("received_at"), "path", F.coalesce("file", F.lit("-")).alias("file")))
        messages = messages.withWatermark("received_at", late).dropDuplicatesWithinWatermark(["message_id"])
        starts = runs.where("s3_object IS NOT NULL").select(F.coalesce(F.concat(F.lit("="), percent_decode(F.col("s3_object"))), F.lit("-")).alias("run_file"), "started_on")
        starts = starts.unionByName(clock.select(F.coalesce("file", F.lit("-")).alias("run_file"), F.col("at").alias("started_on"))).withWatermark("started_on", late)
        # a run answers messages of its own slot and of the one before
        starts = starts.withColumn("run_slot", F.explode(F.array(self._slot(F.col("started_on")), self._slot(F.col("started_on")) - 1)))
        due = F.col("received_at") + F.expr(f"INTERVAL {self.wait} SECONDS")
        answers = (
            (F.col("file") == F.col("run_file")) & (F.col("slot") == F.col("run_slot"))
            & (F.col("started_on") >= F.col("received_at")) & (F.col("started_on") <= due)
        )
        return messages.withColumn("slot", self._slot(F.col("received_at"))).join(starts, answers, "left_outer").select(
            "message_id", "received_at", "path", due.alias("due_at"), "started_on")

    def _raise(self, batch: DataFrame, batch_id: int) -> None:
        self.sink(batch.where("message_id IS NOT NULL AND started_on IS NULL").drop("started_on"), batch_id)

    def read_feeds(self, notifications: DataFrame, runs: DataFrame) -> None:
        """Take in all that the two streams hold now and raise the alarms that are due."""
        writer = self.unanswered(notifications, runs).writeStream.outputMode("append").foreachBatch(self._raise)
        run_to_completion(writer, f"{self.work}/checkpoint")

    def alarms(self) -> DataFrame:
        """All alarms raised so far."""
        return self.sink.read_all(self.spark, ALARM_SCHEMA).drop("batch_id")


def missing_run_alarm(spark: SparkSession, root: str, wait_seconds: int = 900, work: str | None = None) -> DataFrame:
    """Notifications whose loader run never started, after every wait has run out."""
    use_utc(spark)
    use_disk_backed_state(spark)
    alarm = MissingRunAlarm(spark, work or new_work_dir(spark, "missing_run_alarm"), wait_seconds)
    feeds = lambda: (table_stream(spark, root, "notifications", NOTIFICATION_SCHEMA), table_stream(spark, root, "job_runs", RUN_START_SCHEMA))
    alarm.read_feeds(*feeds())
    last = read_table(spark, root, "notifications").agg(F.max("received_at")).first()[0]
    if last is not None:
        alarm.tick(last + _dt.timedelta(seconds=wait_seconds + 1))
        alarm.read_feeds(*feeds())
    return alarm.alarms()


# SQL for DuckDB stating the same result over the same tables.
MISSING_RUN_ALARM_SQL = f"""
WITH m AS ({FIRST_MESSAGES_SQL}),
r AS (SELECT {decode_sql('s3_object')} AS path, started_on FROM job_runs)
SELECT message_id, received_at, path, received_at + INTERVAL 900 SECONDS AS due_at FROM m
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.path = m.path AND started_on BETWEEN received_at AND received_at + INTERVAL 900 SECONDS)
"""
