"""Session settings and shared storage locations.

Jobs format and bucket timestamps in UTC, so every entry point calls
:func:`use_utc`.  Jobs that write tables or checkpoint a plan place the data
under the session's checkpoint folder (``spark.checkpoint.dir``), a shared
location that executors on every host can read.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make timestamp formatting and date bucketing use UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, shared by all executors.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``.
    Only a local-mode session with neither gets a fresh temporary folder,
    since there every executor runs on this machine; a cluster session
    without one is refused rather than given a machine-local path.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job output")
        path = tempfile.mkdtemp(prefix="ingestkit-")
    sc.setCheckpointDir(path)
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


#: Tables that :func:`materialize` has written in this process.
_written: set[str] = set()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor never forces recomputing what
    came before, at the cost of one columnar write.  Metrics observed on
    ``df`` are filled in by that write.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    _written.add(path)
    return df.sparkSession.read.parquet(path)


def discard(*tables: DataFrame) -> None:
    """Remove tables from :func:`materialize` that no later step reads; any other frame is left alone."""
    for table in tables:
        folders = {file.rpartition("/")[0] for file in table.inputFiles()}
        jvm = table.sparkSession.sparkContext._jvm
        for path in [p for p in _written if any(folder.endswith(p.removeprefix("file:")) for folder in folders)]:
            _written.remove(path)
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
