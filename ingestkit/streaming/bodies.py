"""Streaming loader for raw landed files of any layout, with a ledger of what each file brought.

The ``landed_files`` table is read as a stream of whole files.  Each micro-batch is
parsed once; its records go to the keyed users table, where landing order decides
between records of one id, whichever micro-batch brought them.  So neither the grouping
of files nor a stop and restart changes the result.

The same pass counts what became of each file's records.  Whether an id was new depends on
earlier files, which may come in a later micro-batch, so only the first file of
each id is noted during the load, and the ledger settles it when it is read.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.birthdate import is_normalizable
from ingestkit.functions.keys import is_writable_key
from ingestkit.operators.enrich import enrich_users
from ingestkit.operators.keyed import KeyedTable, landing_order
from ingestkit.schema import USER_COLUMNS
from ingestkit.session import new_work_dir, use_utc
from ingestkit.sources.json_bodies import loadable, split_bodies
from ingestkit.sources.tables import read_table
from ingestkit.streaming.feeds import BatchFolderSink, run_to_completion, table_stream
from ingestkit.streaming.ingest import LoadMicroBatch

LANDED_FILE_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("landed_at", T.TimestampType()),
                                   T.StructField("size_bytes", T.LongType()), T.StructField("body", T.StringType())])
COUNTS = ["loaded", "fragments", "quarantined", "unparsed", "written"]
COUNT_SCHEMA = T.StructType(LANDED_FILE_SCHEMA.fields[:2] + [T.StructField(c, T.LongType()) for c in COUNTS])
FIRST_SCHEMA = T.StructType([T.StructField("id", T.StringType()), *LANDED_FILE_SCHEMA.fields[:2]])

log = logging.getLogger(__name__)


class LoadBodies(LoadMicroBatch):
    """``foreachBatch`` body: load a micro-batch of parsed files, and note what each of them brought."""

    def __init__(self, table: KeyedTable, checkpoint: str):
        super().__init__(table, checkpoint)
        self.counts = BatchFolderSink(f"{table.path}/ledger/counts")
        self.first = BatchFolderSink(f"{table.path}/ledger/first-files")

    def __call__(self, pieces: DataFrame, batch_id: int) -> None:
        pieces = pieces.persist(StorageLevel.DISK_ONLY)
        try:
            pieces.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
            number = self.table_batch(batch_id)
            self.table.write_batch(loadable(pieces).withColumn("_ord", landing_order()), number, order=F.col("_ord"), quarantine=True)
            record = F.col("kind") == "record"
            usable = record & F.col("id_is_text") & F.coalesce(is_writable_key(F.col("id")), F.lit(False))
            first = pieces.where(usable).groupBy("id").agg(F.min(F.struct("landed_at", "file_path")).alias("f"))
            self.first(first.select("id", "f.file_path", "f.landed_at"), batch_id)
            self.counts(pieces.groupBy("file_path", "landed_at").agg(
                F.count(F.when(record, 1)).alias("loaded"), F.count(F.when(F.col("kind") == "corrupt", 1)).alias("fragments"),
                F.count(F.when(record & ~usable, 1)).alias("quarantined"), F.count(F.when(record & F.col("unparsed"), 1)).alias("unparsed"),
                F.count_distinct(F.when(usable, F.col("id"))).alias("written")), batch_id)
        finally:
            pieces.unpersist()

    def stage_counts(self, spark: SparkSession) -> DataFrame:
        """(batch_id, loaded, fragments, quarantined, unparsed) of every micro-batch."""
        return self.counts.read_all(spark, COUNT_SCHEMA).groupBy("batch_id").agg(*[F.sum(c).alias(c) for c in COUNTS[:-1]])

    def ledger(self, spark: SparkSession) -> DataFrame:
        """One row per loaded file: its records, what became of them, and the users that it was the first to bring."""
        first = self.first.read_all(spark, FIRST_SCHEMA).groupBy("id").agg(F.min(F.struct("landed_at", "file_path")).alias("f"))
        if self.table.base is not None:
            first = first.join(self.table.base.select("id"), "id", "left_anti")
        new = first.groupBy("f.file_path").agg(F.count(F.lit(1)).alias("new_users"))
        return self.counts.read_all(spark, COUNT_SCHEMA).join(new, "file_path", "left").select(
            *COUNT_SCHEMA.names, F.coalesce("new_users", F.lit(0)).alias("new_users"))


def load_landed_files(spark: SparkSession, root: str, table: KeyedTable, checkpoint: str, seed: int | None = None, files_per_batch: int | None = None) -> LoadBodies:
    """Load what has come to the ``landed_files`` table since the last call with this ``checkpoint``.

    ``createdAt`` is the instant of the micro-batch; it is part of the streaming plan,
    so a micro-batch that is repeated after a stop keeps it.
    """
    pieces = split_bodies(table_stream(spark, root, "landed_files", LANDED_FILE_SCHEMA, files_per_batch))
    unparsed = ~(F.coalesce("birthdate_is_text", F.lit(False)) & is_normalizable(F.col("birthdate")))
    loader = LoadBodies(table, checkpoint)
    run_to_completion(enrich_users(pieces.withColumn("unparsed", unparsed), now=None, seed=seed).writeStream.foreachBatch(loader), checkpoint)
    totals = loader.stage_counts(spark).groupBy().sum(*COUNTS[:-1]).first()
    log.info("%s: %s records, %s broken fragments, %s quarantined, %s birthdates left as written", table.path, *totals)
    return loader


def new_users_table(spark: SparkSession, root: str, label: str) -> tuple[KeyedTable, str]:
    work = new_work_dir(spark, label)
    return KeyedTable(spark, f"{work}/users", base=read_table(spark, root, "stored_users"), by_landing=True), f"{work}/checkpoint"


def landed_body_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The users table after the stream has loaded every landed file."""
    use_utc(spark)
    table, checkpoint = new_users_table(spark, root, "landed_body_stream")
    load_landed_files(spark, root, table, checkpoint)
    return table.current().select(*USER_COLUMNS)


def stream_load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger that the stream leaves of every landed file."""
    use_utc(spark)
    table, checkpoint = new_users_table(spark, root, "stream_load_ledger")
    return load_landed_files(spark, root, table, checkpoint).ledger(spark)
