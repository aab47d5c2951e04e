"""Loader runs: validate, read, enrich and upsert into the keyed users table.

Each run is one Spark write in one pass over its input.  Record counts are
observed on that write with :class:`pyspark.sql.Observation`, so reporting
them costs no extra pass.  Records without a usable key are set aside in the
batch's quarantine part instead of being dropped silently.
"""

from __future__ import annotations

import datetime as _dt
import functools
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.birthdate import is_normalizable
from ingestkit.functions.keys import is_writable_key
from ingestkit.functions.stamps import DEFAULT_NOW, DEFAULT_SEED
from ingestkit.functions.urls import decode_sql, s3_path
from ingestkit.operators.enrich import enrich_users
from ingestkit.operators.keyed import KeyedTable, landing_order
from ingestkit.schema import PROFILE_FIELDS, USER_COLUMNS
from ingestkit.session import new_work_dir, use_utc
from ingestkit.sources.json_bodies import loadable
from ingestkit.sources.large_files import file_pieces
from ingestkit.sources.tables import read_table

INVALID_ARGUMENTS = "Invalid arguments"

log = logging.getLogger(__name__)


@dataclass
class StageCounts:
    """Record counts of one loader run."""

    loaded: int
    quarantined: int
    transformed: int
    written: int
    unreadable: int = 0
    unparsed_birthdates: int = 0

    def as_rows(self) -> list[tuple[str, int]]:
        return [
            ("loaded", self.loaded),
            ("quarantined", self.quarantined),
            ("transformed", self.transformed),
            ("written", self.written),
        ]


def check_arguments(path: str | None, table_name: str | None) -> None:
    """Refuse a null or empty path or table name before any I/O."""
    if not path or not table_name:
        raise ValueError(INVALID_ARGUMENTS)


def load_batch(
    records: DataFrame,
    table: KeyedTable,
    batch_id: int,
    order: Column,
    now: _dt.datetime | str | None = DEFAULT_NOW,
    seed: int | None = DEFAULT_SEED,
) -> StageCounts:
    """Enrich ``records`` and write them to ``table`` as one batch, in one pass.

    Rows with a null or empty ``id`` are quarantined in the batch's
    quarantine part and never reach the table.  So are rows whose ``is_record``
    is false, input that could not be read; they count as ``unreadable`` only.
    Within the batch the greatest ``order`` wins per key.  Counts are observed on
    the write itself.
    """
    intake = Observation("intake")
    valid = F.coalesce(is_writable_key(F.col("id")), F.lit(False))
    is_record = F.col("is_record") if "is_record" in records.columns else F.lit(True)
    observed = records.observe(
        intake,
        F.count(F.when(is_record, 1)).alias("loaded"),
        F.count(F.when(is_record & ~valid, 1)).alias("quarantined"),
        F.count(F.when(~is_record, 1)).alias("unreadable"),
        F.count(F.when(is_record & ~is_normalizable(F.col("birthdate")), 1)).alias("unparsed"),
    )
    written = Observation("written")
    enriched = enrich_users(observed, now=now, seed=seed)
    table.write_batch(enriched.withColumn("_load_order", order), batch_id,
                      order=F.col("_load_order"), observation=written, quarantine=True)
    got = intake.get
    loaded = int(got.get("loaded", 0) or 0)
    quarantined = int(got.get("quarantined", 0) or 0)
    counts = StageCounts(loaded, quarantined, loaded - quarantined, int(written.get.get("written", 0) or 0),
                         int(got.get("unreadable", 0) or 0), int(got.get("unparsed", 0) or 0))
    if counts.unparsed_birthdates:
        log.info("%d of %d birthdates were kept as written", counts.unparsed_birthdates, loaded)
    return counts


def ingest_file(
    spark: SparkSession,
    path: str | None,
    table_name: str | None,
    records: DataFrame,
    table_root: str,
    base: DataFrame | None = None,
    now: _dt.datetime | str | None = DEFAULT_NOW,
    seed: int | None = DEFAULT_SEED,
) -> tuple[int, KeyedTable]:
    """One loader run over the landed file ``path``.

    ``records`` holds landed records with ``file_path`` and ``line_no``; the
    run loads those of ``path`` into the table ``<table_root>/<table_name>``
    (on top of ``base``), higher ``line_no`` winning.  Returns the number of
    records read, repeats counted, and the table.
    """
    check_arguments(path, table_name)
    table = KeyedTable(spark, f"{table_root.rstrip('/')}/{table_name}", base=base)
    batch_id = table.next_batch_id()
    counts = load_batch(
        records.where(F.col("file_path") == F.lit(path)),
        table,
        batch_id,
        order=F.col("line_no"),
        now=now,
        seed=seed,
    )
    return counts.loaded, table


def ingest_json_file(
    spark: SparkSession,
    path: str | None,
    table_name: str | None,
    table_root: str,
    base: DataFrame | None = None,
    now: _dt.datetime | str | None = None,
    seed: int | None = None,
    layout: str = "auto",
) -> int:
    """The loader job on a landed JSON file of any layout and size, or a folder of them: returns the number of records read.

    With ``layout="lines"`` every file is taken as JSON Lines: a line that is not a
    whole JSON object is quarantined, and the others still count.

    Arguments are checked before any I/O.  Records land in the table
    ``<table_root>/<table_name>``; of one id's records the last one of the
    newest file wins.  Text that is not JSON and records without a text id go
    to the batch's quarantine with their file.
    """
    check_arguments(path, table_name)
    use_utc(spark)
    records = loadable(file_pieces(spark, path, layout))
    table = KeyedTable(spark, f"{table_root.rstrip('/')}/{table_name}", base=base)
    batch_id = table.next_batch_id()
    counts = load_batch(records, table, batch_id, order=landing_order(), now=now, seed=seed)
    if counts.unreadable:
        log.warning("%s: %d fragments are not JSON and went to quarantine", path, counts.unreadable)
    if counts.loaded + counts.unreadable == 0:
        # Nothing was read: leave the table exactly as it was.
        table.drop_batch(batch_id)
    return counts.loaded


def busiest_file(records: DataFrame) -> str | None:
    """The file with the most records, ties to the smallest path."""
    top = (
        records.groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("file_path"))
        .select("file_path")
        .limit(1)
        .collect()
    )
    return top[0][0] if top else None


def file_ingest_run(
    spark: SparkSession,
    root: str,
    path: str | None = None,
    table_name: str | None = "Users",
    now: _dt.datetime | str | None = DEFAULT_NOW,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Run the loader on one landed file, by default the one with most records, and return the users table afterwards."""
    check_arguments("default" if path is None else path, table_name)
    use_utc(spark)
    records = read_table(spark, root, "user_records")
    if path is None:
        path = busiest_file(records)
        check_arguments(path, table_name)
    stored = read_table(spark, root, "stored_users")
    n, table = ingest_file(spark, path, table_name, records, new_work_dir(spark, "file_ingest_run"),
                           base=stored, now=now, seed=seed)
    log.info("loaded %d records from %s into %s", n, path, table.path)
    return table.current()


def backfill(
    spark: SparkSession,
    records: DataFrame,
    base: DataFrame,
    table_path: str,
    now: _dt.datetime | str | None = DEFAULT_NOW,
    seed: int | None = DEFAULT_SEED,
) -> tuple[StageCounts, KeyedTable]:
    """Load all ``records`` in landing order on top of ``base`` as one batch."""
    table = KeyedTable(spark, table_path, base=base)
    counts = load_batch(records, table, table.next_batch_id(), landing_order(), now=now, seed=seed)
    return counts, table


def landing_backfill_ingest(spark: SparkSession, root: str, now=DEFAULT_NOW, seed: int | None = DEFAULT_SEED) -> DataFrame:
    """Every landed record, enriched, upserted in landing order; the resulting users table."""
    use_utc(spark)
    records = read_table(spark, root, "user_records")
    stored = read_table(spark, root, "stored_users")
    counts, table = backfill(spark, records, stored, new_work_dir(spark, "landing_backfill"), now, seed)
    log.info("landing backfill into %s: %s", table.path, dict(counts.as_rows()))
    return table.current()


def repeated_load_audit(spark: SparkSession, root: str, now_1: _dt.datetime | str = DEFAULT_NOW,
                        now_2: _dt.datetime | str = DEFAULT_NOW + _dt.timedelta(days=1)) -> DataFrame:
    """Load every landed record twice, as when files are uploaded anew, and show what the second load changed.

    Only the two stamps may change.  Each batch holds the one stored row of every
    id it wrote, so the two results are compared without reading the whole table.
    """
    use_utc(spark)
    records = read_table(spark, root, "user_records")
    stored = read_table(spark, root, "stored_users")
    path = new_work_dir(spark, "repeated_load")
    for now in (now_1, now_2):
        _, table = backfill(spark, records, stored, path, now, seed=None)
    if not records.take(1):  # nothing was loaded, so nothing could change
        return spark.createDataFrame([], "id string, profile_changed boolean, created_1 string, created_2 string, login_1 string, login_2 string")
    first, second = table.batch_ids()
    row = lambda batch, name: table.batches().where(F.col("batch_id") == batch).select("id", F.struct(*USER_COLUMNS).alias(name))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in PROFILE_FIELDS]
    return row(first, "a").join(row(second, "b"), "id").select(
        "id", (~functools.reduce(Column.__and__, same)).alias("profile_changed"),
        F.col("a.createdAt").alias("created_1"), F.col("b.createdAt").alias("created_2"),
        F.col("a.lastLogin").alias("login_1"), F.col("b.lastLogin").alias("login_2"),
    )


def users_table_compaction(spark: SparkSession, root: str, now=DEFAULT_NOW, seed: int | None = DEFAULT_SEED) -> DataFrame:
    """Load every landed record, then fold the table's batches into a snapshot that the table adopts.

    Reads of a keyed table grow with its number of batches; compaction writes
    the current rows once, and later reads and loads start from there.
    """
    use_utc(spark)
    records = read_table(spark, root, "user_records")
    stored = read_table(spark, root, "stored_users")
    work = new_work_dir(spark, "users_table")
    _, table = backfill(spark, records, stored, work, now, seed)
    table.compact()
    return table.current()


def ingest_stage_counts(spark: SparkSession, root: str, now=DEFAULT_NOW, seed: int | None = DEFAULT_SEED) -> DataFrame:
    """Counts loaded, quarantined, transformed and written, observed during the backfill write."""
    use_utc(spark)
    records = read_table(spark, root, "user_records")
    stored = read_table(spark, root, "stored_users")
    counts, _ = backfill(spark, records, stored, new_work_dir(spark, "stage_counts"), now, seed)
    return spark.createDataFrame(counts.as_rows(), "stage string, records bigint")


def keyed_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """All landed records as whole-row replacements of the stored rows, without enrichment."""
    use_utc(spark)
    records = read_table(spark, root, "user_records")
    stored = read_table(spark, root, "stored_users")
    table = KeyedTable(spark, new_work_dir(spark, "keyed_upsert"), base=stored)
    valid = records.where(is_writable_key(F.col("id")))
    table.write_batch(valid.withColumn("_load_order", landing_order()), 1, order=F.col("_load_order"))
    return table.current()


def notified_loads(notifications: DataFrame) -> DataFrame:
    """(path, load order) of the last load of each notified path.

    Every notification with records loads its first record's object; a path
    loaded again yields the same rows, so only its latest load matters.
    """
    first = F.get(F.col("Records"), 0)
    return (
        notifications.where(F.coalesce(F.size("Records") > 0, F.lit(False)))
        .select(
            s3_path(first["s3"]["bucket"]["name"], first["s3"]["object"]["key"]).alias("path"),
            F.struct("received_at", "message_id").alias("load"),
        )
        .where(F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.max("load").alias("load"))
    )


def notified_file_ingest(spark: SparkSession, root: str, now=DEFAULT_NOW, seed: int | None = DEFAULT_SEED) -> DataFrame:
    """Loader runs started by notifications, applied in notification order; the resulting users table."""
    use_utc(spark)
    loads = notified_loads(read_table(spark, root, "notifications"))
    records = read_table(spark, root, "user_records")
    stored = read_table(spark, root, "stored_users")
    loaded = records.join(loads, records["file_path"] == loads["path"], "inner").drop("path")
    table = KeyedTable(spark, new_work_dir(spark, "notified_ingest"), base=stored)
    load_batch(loaded, table, 1, order=F.struct(F.col("load"), F.col("line_no")), now=now, seed=seed)
    return table.current()


# SQL for DuckDB stating the same results over the same tables.
_USER_COLS = ", ".join(USER_COLUMNS)


def _merge_sql(changes: str, order: str) -> str:
    """Stored rows replaced by the last change of their id in ``order``."""
    return f"""
WITH ch AS ({changes}),
win AS (SELECT {_USER_COLS} FROM ch WHERE id IS NOT NULL AND id <> ''
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order}) = 1)
SELECT {_USER_COLS} FROM win
UNION ALL
SELECT {_USER_COLS} FROM stored_users s WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.id = s.id)
"""


def _enriched(where: str = "") -> str:
    from ingestkit.operators.enrich import enriched_select_sql

    return enriched_select_sql() + where


KEYED_UPSERT_MERGE_SQL = _merge_sql("SELECT * FROM user_records", "landed_at DESC, file_path DESC, line_no DESC")

LANDING_BACKFILL_INGEST_SQL = _merge_sql(_enriched(), "landed_at DESC, file_path DESC, line_no DESC")

USERS_TABLE_COMPACTION_SQL = LANDING_BACKFILL_INGEST_SQL

FILE_INGEST_RUN_SQL = _merge_sql(
    _enriched(
        " WHERE file_path = (SELECT file_path FROM user_records GROUP BY file_path"
        " ORDER BY count(*) DESC, file_path LIMIT 1)"
    ),
    "line_no DESC",
)

INGEST_STAGE_COUNTS_SQL = """
SELECT 'loaded' AS stage, count(*) AS records FROM user_records
UNION ALL SELECT 'quarantined', count(*) FILTER (WHERE id IS NULL OR id = '') FROM user_records
UNION ALL SELECT 'transformed', count(*) FILTER (WHERE id IS NOT NULL AND id <> '') FROM user_records
UNION ALL SELECT 'written', count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND id <> '') FROM user_records
"""


def _notified_sql() -> str:
    loads = f"""
SELECT path, arg_max(received_at, (received_at, message_id)) AS r, arg_max(message_id, (received_at, message_id)) AS m
FROM (SELECT received_at, message_id,
             's3://' || Records[1].s3.bucket.name || '/' || {decode_sql('Records[1].s3.object.key')} AS path
      FROM notifications WHERE len(Records) > 0)
WHERE path IS NOT NULL GROUP BY path"""
    changes = _enriched().replace(" FROM user_records", ", r, m FROM user_records JOIN loads ON loads.path = user_records.file_path")
    return f"WITH loads AS ({loads})" + _merge_sql(changes, "r DESC, m DESC, line_no DESC").replace("WITH ch AS", ", ch AS", 1)


NOTIFIED_FILE_INGEST_SQL = _notified_sql()
