"""Landing zone: write user records as JSON Lines files and read them back.

A batch lands as one folder ``<root>/users/<instant>/`` of part files, named
by the write instant as ``yyyyMMddTHHmmssSSSZ`` (no colons, which some file
systems refuse).  Every part file holds at most 5,000 records, one JSON
object per line, and null fields are written as JSON null rather than
omitted, so a reader sees every field of every record.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ingestkit.schema import USER_COLUMNS, USER_SCHEMA
from ingestkit.session import new_work_dir, use_utc
from ingestkit.sources.tables import read_table

RECORDS_PER_FILE = 5000


def landing_instant(at: _dt.datetime | None = None) -> str:
    """Folder name for a batch written at ``at`` (now when ``None``), in UTC."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    at = at.astimezone(_dt.timezone.utc)
    return at.strftime("%Y%m%dT%H%M%S") + f"{at.microsecond // 1000:03d}Z"


def land_jsonl(df: DataFrame, root: str, prefix: str = "users", at: _dt.datetime | None = None,
               records_per_file: int = RECORDS_PER_FILE) -> str:
    """Write ``df`` as JSON Lines under ``<root>/<prefix>/<instant>/`` and return that folder."""
    path = f"{root.rstrip('/')}/{prefix}/{landing_instant(at)}"
    (
        df.write.mode("errorifexists")
        .option("maxRecordsPerFile", records_per_file)
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )
    return path


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType = USER_SCHEMA, mode: str = "FAILFAST") -> DataFrame:
    """Read JSON Lines records with a fixed schema; malformed lines fail the read by default."""
    return spark.read.schema(schema).option("mode", mode).json(path)


def jsonl_landing_write(spark: SparkSession, root: str) -> DataFrame:
    """Land every landed record's twelve user columns as JSON Lines and read them back."""
    use_utc(spark)
    records = read_table(spark, root, "user_records").select(*USER_COLUMNS)
    folder = land_jsonl(records, new_work_dir(spark, "landing"))
    return read_jsonl(spark, folder)


JSONL_LANDING_WRITE_SQL = f"SELECT {', '.join(USER_COLUMNS)} FROM user_records"
