"""Columnar archive of landed records, divided by landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.schema import RECORD_COLUMNS
from ingestkit.session import new_work_dir, use_utc
from ingestkit.sources.tables import read_table


def archive_landings(records: DataFrame, path: str) -> DataFrame:
    """Write every different record once under its UTC landing day, and return the archive.

    The days that ``records`` holds are replaced as a whole and all others stay,
    so archiving a day again changes nothing.  Give each day with all its records.
    Rows are dealt by day into files of Spark's advisory partition size: small
    days become one file, and a very large day is written by several tasks.
    """
    days = records.select(*RECORD_COLUMNS, F.to_date("landed_at").alias("landing_date")).distinct()
    days.hint("rebalance", "landing_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landing_date").parquet(path)
    return records.sparkSession.read.schema(days.schema).parquet(path)


def landing_archive_build(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """All landed records as an archive by landing day, read back."""
    use_utc(spark)
    return archive_landings(read_table(spark, root, "user_records"), path or new_work_dir(spark, "landing-archive"))


# SQL for DuckDB stating the same result over the same tables.
LANDING_ARCHIVE_BUILD_SQL = f"""
SELECT DISTINCT {', '.join(RECORD_COLUMNS)}, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_date FROM user_records
"""
