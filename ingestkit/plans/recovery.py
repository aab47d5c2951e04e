"""Bring back what failed or careless loads lost: files never loaded, and field values replaced by nothing."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.keys import is_writable_key
from ingestkit.functions.stamps import DEFAULT_NOW, DEFAULT_SEED
from ingestkit.operators.backlog import SUCCESSFUL_LOADS_SQL, successful_loads
from ingestkit.operators.enrich import enriched_select_sql, normalize_birthdate, normalized_birthdate_sql
from ingestkit.operators.keyed import KeyedTable, landing_order
from ingestkit.plans.ingest import backfill, load_batch
from ingestkit.schema import PROFILE_FIELDS, USER_COLUMNS
from ingestkit.session import materialize, new_work_dir, use_utc
from ingestkit.sources.tables import read_table

log = logging.getLogger(__name__)

#: Profile fields that a careless record can lose; without an id it replaces nothing.
LOSABLE_FIELDS = [c for c in PROFILE_FIELDS if c != "id"]
#: The hashes of up to so many users go to every task; more are joined by shuffle.
BROADCAST_USERS = 5_000_000


def missed_files(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Landed files that no successful run has loaded."""
    return records.select("file_path").distinct().join(loads, "file_path", "left_anti")


def records_to_load(records: DataFrame, loads: DataFrame) -> DataFrame:
    """The record of each id that stands after all successful runs and then the missed files, and all records without an id.

    Runs replace rows in the order in which they ran.  A missed record gives
    way to one that landed later, so that catching up never brings back old values.
    """
    keyed = F.coalesce(is_writable_key(F.col("id")), F.lit(False))
    row = F.struct(*[F.col(c) for c in records.columns])
    marked = records.join(loads, "file_path", "left")
    best = marked.where(keyed).groupBy("id").agg(
        F.max_by(row, F.when(F.col("load").isNotNull(), F.struct("load", "line_no"))).alias("loaded"),
        F.max_by(row, F.when(F.col("load").isNull(), landing_order())).alias("missed"),
    )
    landed = lambda name: F.struct(*[F.col(f"{name}.{c}") for c in ("landed_at", "file_path", "line_no")])
    later = F.col("loaded").isNull() | (F.col("missed").isNotNull() & (landed("missed") > landed("loaded")))
    return best.select(F.when(later, F.col("missed")).otherwise(F.col("loaded")).alias("r")).select("r.*").unionByName(records.where(~keyed))


def missed_file_reload(spark: SparkSession, root: str, table_name: str = "Users", now: _dt.datetime | str | None = DEFAULT_NOW,
                       seed: int | None = DEFAULT_SEED) -> DataFrame:
    """Load the files that no successful run has loaded; the users table afterwards.

    Loading them again changes no column but the random ``lastLogin``.
    """
    use_utc(spark)
    records = read_table(spark, root, "user_records")
    loads = successful_loads(read_table(spark, root, "job_runs"), table_name)
    missed = materialize(missed_files(records, loads), "missed-files")
    table = KeyedTable(spark, new_work_dir(spark, "missed_file_reload"), base=read_table(spark, root, "stored_users"))
    counts = load_batch(records_to_load(records, loads), table, table.next_batch_id(), landing_order(), now=now, seed=seed)
    log.info("caught up on %d missed files; %d records without an id set aside", missed.count(), counts.quarantined)
    return table.current()


def of_changing_users(versions: DataFrame) -> DataFrame:
    """The versions of users that lack a field in one version and hold it in another; only they can have lost anything.

    Users are told apart by a hash, so a few others may stay.
    """
    missing = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(LOSABLE_FIELDS)), F.lit(0))
    gaps = versions.select("id", missing.alias("missing")).groupBy("id").agg(F.bit_and("missing").alias("always"), F.bit_or("missing").alias("ever"))
    users = materialize(gaps.where("always <> ever").select(F.xxhash64("id").alias("_user")), "changing-users")
    keyed = versions.withColumn("_user", F.xxhash64("id"))
    return keyed.join(F.broadcast(users) if users.count() <= BROADCAST_USERS else users, "_user", "left_semi").drop("_user")


def lost_fields(stored: DataFrame, records: DataFrame) -> DataFrame:
    """(id, field_name, value, source_file, source_line) of values that a later record without them replaced.

    A user's versions are the stored row and then the landed records.  A field is
    lost if the last version lacks it and an earlier one held it; its latest value is returned.
    """
    place = ["landed_at", "file_path", "line_no"]
    landed = records.where(is_writable_key(F.col("id"))).select(*PROFILE_FIELDS, *place, F.lit(True).alias("is_landed"))
    versions = landed.unionByName(stored.select(*PROFILE_FIELDS, F.lit(False).alias("is_landed")), allowMissingColumns=True)
    order = F.struct("is_landed", *place)
    values = normalize_birthdate(of_changing_users(versions)).groupBy("id").agg(
        F.max("is_landed").alias("any_landed"),
        F.max_by(F.struct(*LOSABLE_FIELDS), order).alias("last"),
        *[F.max_by(F.struct(F.col(c).alias("value"), "file_path", "line_no"), F.when(F.col(c).isNotNull(), order)).alias(c) for c in LOSABLE_FIELDS],
    )
    fields = F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"last.{c}").isNull().alias("lost"), F.col(c).alias("had")) for c in LOSABLE_FIELDS])
    return values.where("any_landed").select("id", F.explode(fields).alias("f")).where("f.lost AND f.had IS NOT NULL").select(
        "id", F.col("f.name").alias("field_name"), F.col("f.had.value").alias("value"),
        F.col("f.had.file_path").alias("source_file"), F.col("f.had.line_no").alias("source_line"),
    )


def restore_fields(table: KeyedTable, lost: DataFrame) -> None:
    """Write lost values into the rows of ``table``; their other values stay, and so do fields that hold a value by now."""
    found = lost.groupBy("id").agg(*[F.max(F.when(F.col("field_name") == c, F.col("value"))).alias(f"_{c}") for c in LOSABLE_FIELDS])
    rows = table.current().join(found, "id")
    table.write_batch(rows.select(*[F.coalesce(c, f"_{c}").alias(c) if c in LOSABLE_FIELDS else F.col(c) for c in USER_COLUMNS]), table.next_batch_id())


def lost_field_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed record, then put back the profile values that this lost; returns these values."""
    use_utc(spark)
    records, stored = read_table(spark, root, "user_records"), read_table(spark, root, "stored_users")
    _, table = backfill(spark, records, stored, new_work_dir(spark, "lost_field_recovery"))
    lost = materialize(lost_fields(stored, records), "lost-fields")
    restore_fields(table, lost)
    return lost


# SQL for DuckDB stating the same results over the same tables.
_LAST_LANDED = "QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1"

MISSED_FILE_RELOAD_SQL = f"""
WITH u AS ({enriched_select_sql()} WHERE id <> ''),
r AS ({SUCCESSFUL_LOADS_SQL}),
l AS (SELECT u.* FROM u JOIN r ON path = file_path
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY started_on DESC, run_id DESC, line_no DESC) = 1),
m AS (SELECT * FROM u WHERE file_path NOT IN (SELECT path FROM r) {_LAST_LANDED}),
w AS (SELECT * FROM (SELECT * FROM l UNION ALL SELECT * FROM m) {_LAST_LANDED})
SELECT {', '.join(USER_COLUMNS)} FROM w
UNION ALL SELECT {', '.join(USER_COLUMNS)} FROM stored_users WHERE id NOT IN (SELECT id FROM w)
"""

_VALUES = " UNION ALL ".join(
    f"SELECT id, '{c}' AS field_name, {normalized_birthdate_sql(c) if c == 'birthdate' else c} AS value, file_path, line_no, landed_at FROM v"
    for c in LOSABLE_FIELDS
)

LOST_FIELD_RECOVERY_SQL = f"""
WITH v AS (SELECT * FROM user_records WHERE id <> ''
           UNION ALL BY NAME SELECT * FROM stored_users WHERE id IN (SELECT id FROM user_records)),
n AS (SELECT *, row_number() OVER (PARTITION BY id, field_name ORDER BY landed_at DESC NULLS LAST, file_path DESC, line_no DESC) AS back FROM ({_VALUES})),
lost AS (SELECT id, field_name FROM n WHERE back = 1 AND value IS NULL)
SELECT id, field_name, value, file_path AS source_file, line_no AS source_line
FROM n SEMI JOIN lost USING (id, field_name) WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, field_name ORDER BY back) = 1
"""
