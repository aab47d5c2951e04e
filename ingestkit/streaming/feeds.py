"""Streaming sources and replay-safe micro-batch sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of its Parquet files.

    A table stored as a folder streams file by file; a table stored as a
    single ``<name>.parquet`` file is picked out of ``root`` by name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = f"{root.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


class BatchFolderSink:
    """``foreachBatch`` sink writing each micro-batch to ``<path>/batch_id=<n>/``.

    A replayed micro-batch overwrites its own folder, so the sink is
    idempotent; readers take the newest batch's row per key.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read_all(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Every row written by any batch, with its ``batch_id``."""
        if not _is_dir(spark, self.path):
            return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("batch_id", T.IntegerType())]))
        return spark.read.schema(schema).option("basePath", self.path).parquet(self.path)

    def read_latest(self, spark: SparkSession, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
        """Newest row per key across all batches."""
        df = self.read_all(spark, schema)
        rest = [f.name for f in schema.fields if f.name not in keys]
        return (
            df.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])
        )


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disks instead of the JVM heap.

    State such as "every id seen so far" grows with the data; the default
    store holds it all in memory.  The provider is fixed per checkpoint when a
    query first starts, so this only affects queries started afterwards.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def run_to_completion(writer, checkpoint: str):
    """Start a streaming write over everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
