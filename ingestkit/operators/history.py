"""Versions and changes of users across the stored table and the landed records.

Landing order is (landed_at, file_path, line_no).  Exact repeated rows share
(file_path, line_no) and count once.  Ordering within an id uses
:func:`rank_within_key`, so a hot id does not land in a single task.  The next
version is then found by an equi-join on (id, rank), the previous one by a window
over short stretches of an id's versions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.functions.keys import is_writable_key
from ingestkit.functions.paths import name_instant
from ingestkit.operators.keyed import landing_order, upsert_merge
from ingestkit.operators.sequence import global_rank_and_running_sum, in_key_ranges, rank_within_key
from ingestkit.schema import PROFILE_FIELDS, USER_COLUMNS
from ingestkit.session import new_work_dir, use_utc
from ingestkit.sources.tables import read_table

DEFAULT_AS_OF = _dt.datetime(2024, 2, 15, tzinfo=_dt.timezone.utc)
#: Versions of one id that a task compares in a row; an id with more of them is spread over several tasks.
STRETCH = 1_000


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, root, "user_records"), read_table(spark, root, "stored_users")


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Writable records, each landed line once, projected to ``columns`` (all when ``None``).

    Copies of a line are identical in every column, so a plain ``distinct``
    (a hash aggregate with partial combining) removes them.
    """
    valid = records.where(is_writable_key(F.col("id")))
    if columns is not None:
        valid = valid.select(*columns)
    return valid.distinct()


def point_in_time_users(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The users table as it stood at ``as_of``: stored rows plus records landed by then."""
    records, stored = _tables(spark, root)
    cut = F.lit(as_of).cast("timestamp")
    return upsert_merge(stored, records.where(F.col("landed_at") <= cut))


def upsert_effect_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many ids the merge of all landed records inserts, changes, leaves equal or leaves untouched.

    One aggregation over stored rows and landed records grouped by id yields,
    per id, the stored row, the winning row and whether any record touched
    it, so the comparison needs no join.
    """
    records, stored = _tables(spark, root)
    row = F.struct(*[F.col(c) for c in USER_COLUMNS])
    base = stored.select("id", row.alias("row"), F.lit(0).alias("src"),
                         F.lit(None).cast("struct<landed_at:timestamp,file_path:string,line_no:bigint>").alias("ord"))
    changes = records.where(is_writable_key(F.col("id"))).select(
        "id", row.alias("row"), F.lit(1).alias("src"), landing_order().alias("ord")
    )
    per_id = base.unionByName(changes).groupBy("id").agg(
        F.max_by("row", F.struct("src", "ord")).alias("after"),
        F.max(F.when(F.col("src") == 0, F.col("row"))).alias("before"),
        F.max("src").alias("touched"),
    )
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("touched") == 0, "untouched")
        .when(F.col("before").eqNullSafe(F.col("after")), "same")
        .otherwise("changed")
    )
    counts = per_id.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("ids"))
    labels = spark.createDataFrame([("inserted",), ("changed",), ("same",), ("untouched",)], "outcome string")
    return labels.join(counts, "outcome", "left").select("outcome", F.coalesce(F.col("ids"), F.lit(0)).alias("ids"))


def user_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per landed id: first and last landing, distinct records and files, and whether it was stored."""
    records, stored = _tables(spark, root)
    seen = records.where(is_writable_key(F.col("id"))).groupBy("id").agg(
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.count_distinct("file_path", "line_no").alias("records"),
        F.count_distinct("file_path").alias("files"),
    )
    known = stored.select("id", F.lit(True).alias("in_stored"))
    return seen.join(known, "id", "left").select(
        "id", "first_landed", "last_landed", "records", "files",
        F.coalesce(F.col("in_stored"), F.lit(False)).alias("in_stored"),
    )


def _first_files(records: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(file, id) pairs of writable records, and per id its first file and whether it was stored."""
    pairs = records.where(is_writable_key(F.col("id"))).select("file_path", "landed_at", "id").distinct()
    first = pairs.groupBy("id").agg(F.min(F.struct("landed_at", "file_path")).alias("first"))
    known = stored.select("id", F.lit(True).alias("stored"))
    first = first.join(known, "id", "left")
    return pairs, first


def _file_list(records: DataFrame) -> DataFrame:
    return records.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))


def new_vs_returning_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per file, ids new to the table and ids already known (stored or in an earlier file).

    An id is new in exactly one file, its first unless it was stored, so new
    ids are counted per first file and returning ids are the rest of each
    file's distinct ids; no per-id join of files is needed.
    """
    records, stored = _tables(spark, root)
    pairs, first = _first_files(records, stored)
    distinct_per_file = pairs.groupBy("file_path").agg(F.count(F.lit(1)).alias("ids"))
    new_per_file = (
        first.where(F.col("stored").isNull())
        .groupBy(F.col("first.file_path").alias("file_path"))
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    return (
        _file_list(records)
        .join(distinct_per_file, "file_path", "left")
        .join(new_per_file, "file_path", "left")
        .select(
            "file_path",
            "landed_at",
            F.coalesce(F.col("new_ids"), F.lit(0)).alias("new_ids"),
            (F.coalesce(F.col("ids"), F.lit(0)) - F.coalesce(F.col("new_ids"), F.lit(0))).alias("returning_ids"),
        )
    )


def running_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Size of the users table after each landed file, files loaded in landing order."""
    records, stored = _tables(spark, root)
    _, first = _first_files(records, stored)
    new_per_file = (
        first.where(F.col("stored").isNull())
        .groupBy(F.col("first.file_path").alias("file_path"))
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    files = _file_list(records).join(new_per_file, "file_path", "left").fillna(0, ["new_ids"])
    ranked = global_rank_and_running_sum(files, ["landed_at", "file_path"], "new_ids", "file_rank", "added")
    stored_ids = stored.count()
    return ranked.select(
        "file_path", "landed_at", "file_rank", (F.lit(stored_ids) + F.col("added")).alias("table_ids")
    )


def _versions(records: DataFrame, stored: DataFrame, fields: list[str]) -> DataFrame:
    """Stored rows as version 0 and each distinct landed record as the next version of its id.

    Only ``fields`` (besides id and provenance) are carried through the ranking.
    """
    cols = ["id", *[f for f in fields if f != "id"], "file_path", "line_no", "landed_at"]
    order = ["landed_at", "file_path", "line_no"]
    landed = rank_within_key(distinct_records(in_key_ranges(records, "id", order), cols), "id", order, "version", ranged=True)
    base = stored.select(
        "id",
        *[f for f in fields if f != "id"],
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(0).cast("bigint").alias("version"),
    )
    return landed.select(*base.columns).unionByName(base)


def version_history(records: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per version of each id with its validity interval."""
    v = _versions(records, stored, [])
    nxt = v.select("id", (F.col("version") - 1).alias("version"), F.col("landed_at").alias("valid_to"),
                   F.lit(False).alias("_has_next"))
    return v.join(nxt, ["id", "version"], "left").select(
        "id",
        "version",
        "file_path",
        "line_no",
        F.col("landed_at").alias("valid_from"),
        "valid_to",
        F.col("_has_next").isNull().alias("is_current"),
    )


def user_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every user, written partitioned by the month it became valid."""
    records, stored = _tables(spark, root)
    path = new_work_dir(spark, "user_version_history")
    hist = version_history(records, stored).withColumn(
        "valid_month", F.coalesce(F.date_format("valid_from", "yyyy-MM"), F.lit("stored"))
    )
    hist.write.partitionBy("valid_month").parquet(path)
    return spark.read.parquet(path).drop("valid_month")


def user_change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct landed record: insert, update or same against the id's previous version.

    The last version of a stretch is also sent to the next one, where it is only compared with.
    """
    records, stored = _tables(spark, root)
    v = _versions(records, stored, PROFILE_FIELDS)
    own, following = (F.floor((F.col("version") + n) / STRETCH) for n in (0, 1))
    before = Window.partitionBy("id", "_stretch").orderBy("version")
    cur = (
        v.withColumn("_stretch", F.explode(F.sequence(own, following)))
        .select("*", F.lag("version").over(before).alias("_p_version"), *[F.lag(c).over(before).alias(f"_p_{c}") for c in PROFILE_FIELDS])
        .where((F.col("version") >= 1) & (F.col("_stretch") == own))
    )
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in PROFILE_FIELDS]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    kind = (
        F.when(F.col("_p_version").isNull(), "insert")
        .when(F.size(changed) > 0, "update")
        .otherwise("same")
    )
    return cur.select(
        "file_path",
        "line_no",
        "id",
        kind.alias("change_kind"),
        F.when(kind == "update", changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )


def landing_order_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose winning record differs between landing-time order and name-instant order."""
    records, _ = _tables(spark, root)
    ni = name_instant(F.col("file_path"))
    by_name = F.struct(ni.isNull().alias("unnamed"), ni.alias("ni"), F.col("file_path"), F.col("line_no"))
    pos = F.struct(F.col("file_path").alias("file"), F.col("line_no").alias("line"))
    w = records.where(is_writable_key(F.col("id"))).groupBy("id").agg(
        F.max_by(pos, landing_order()).alias("a"), F.max_by(pos, by_name).alias("b")
    )
    return w.where(F.col("a") != F.col("b")).select(
        "id", F.col("a.file").alias("file_a"), F.col("a.line").alias("line_a"),
        F.col("b.file").alias("file_b"), F.col("b.line").alias("line_b"),
    )


# SQL for DuckDB stating the same results over the same tables.
_COLS = ", ".join(USER_COLUMNS)


def _merge(where: str) -> str:
    return f"""
WITH win AS (SELECT {_COLS} FROM user_records WHERE id IS NOT NULL AND id <> '' {where}
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1)
SELECT {_COLS} FROM win UNION ALL
SELECT {_COLS} FROM stored_users s WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.id = s.id)"""


POINT_IN_TIME_USERS_SQL = _merge("AND landed_at <= TIMESTAMPTZ '2024-02-15 00:00:00+00'")

UPSERT_EFFECT_SUMMARY_SQL = f"""
WITH m AS ({_merge('')}),
t AS (SELECT DISTINCT id FROM user_records WHERE id IS NOT NULL AND id <> ''),
c AS (
  SELECT CASE WHEN s.id IS NULL THEN 'inserted' WHEN t.id IS NULL THEN 'untouched'
              WHEN ({' AND '.join(f'm.{c} IS NOT DISTINCT FROM s.{c}' for c in USER_COLUMNS)}) THEN 'same'
              ELSE 'changed' END AS outcome
  FROM m LEFT JOIN stored_users s ON s.id = m.id LEFT JOIN t ON t.id = m.id)
SELECT o.outcome, count(c.outcome) AS ids
FROM (VALUES ('inserted'), ('changed'), ('same'), ('untouched')) o(outcome) LEFT JOIN c USING (outcome)
GROUP BY o.outcome
"""

USER_FIRST_LAST_SEEN_SQL = """
SELECT r.id, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(DISTINCT (file_path, line_no)) AS records, count(DISTINCT file_path) AS files,
       bool_or(s.id IS NOT NULL) AS in_stored
FROM user_records r LEFT JOIN stored_users s ON s.id = r.id
WHERE r.id IS NOT NULL AND r.id <> '' GROUP BY r.id
"""

NEW_VS_RETURNING_PER_FILE_SQL = """
WITH files AS (SELECT file_path, min(landed_at) AS landed_at FROM user_records GROUP BY file_path),
p AS (SELECT DISTINCT file_path, landed_at, id FROM user_records WHERE id IS NOT NULL AND id <> ''),
f AS (SELECT id, arg_min(file_path, (landed_at, file_path)) AS first_file FROM p GROUP BY id),
n AS (SELECT p.file_path, count(*) AS ids,
             count(*) FILTER (WHERE f.first_file = p.file_path AND s.id IS NULL) AS new_ids
      FROM p JOIN f USING (id) LEFT JOIN stored_users s ON s.id = p.id GROUP BY p.file_path)
SELECT files.file_path, files.landed_at, coalesce(n.new_ids, 0) AS new_ids,
       coalesce(n.ids - n.new_ids, 0) AS returning_ids
FROM files LEFT JOIN n USING (file_path)
"""

RUNNING_DISTINCT_USERS_SQL = """
WITH files AS (SELECT file_path, min(landed_at) AS landed_at FROM user_records GROUP BY file_path),
ranked AS (SELECT *, row_number() OVER (ORDER BY landed_at, file_path) AS file_rank FROM files),
ids AS (SELECT DISTINCT r.id, f.file_rank FROM user_records r JOIN ranked f USING (file_path)
        WHERE r.id IS NOT NULL AND r.id <> '' AND r.id NOT IN (SELECT id FROM stored_users)),
firsts AS (SELECT id, min(file_rank) AS fr FROM ids GROUP BY id)
SELECT f.file_path, f.landed_at, f.file_rank,
       (SELECT count(*) FROM stored_users) + (SELECT count(*) FROM firsts WHERE fr <= f.file_rank) AS table_ids
FROM ranked f
"""

_VERSIONS_SQL = """
WITH d AS (SELECT * FROM user_records WHERE id IS NOT NULL AND id <> ''
           QUALIFY row_number() OVER (PARTITION BY file_path, line_no) = 1),
v AS (
  SELECT id, firstName, lastName, username, company, birthdate, streetAddress, city, state, zip,
         file_path, line_no, landed_at,
         row_number() OVER (PARTITION BY id ORDER BY landed_at, file_path, line_no) AS version FROM d
  UNION ALL
  SELECT id, firstName, lastName, username, company, birthdate, streetAddress, city, state, zip,
         NULL, NULL, NULL, 0 FROM stored_users)
"""

USER_VERSION_HISTORY_SQL = _VERSIONS_SQL + """
SELECT id, version, file_path, line_no, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current
FROM v
"""

USER_CHANGE_CAPTURE_SQL = _VERSIONS_SQL + f"""
, c AS (SELECT v.*, lag(version) OVER w AS pv,
        {', '.join(f'lag({c}) OVER w AS p_{c}' for c in PROFILE_FIELDS)}
        FROM v WINDOW w AS (PARTITION BY id ORDER BY version))
SELECT file_path, line_no, id,
       CASE WHEN pv IS NULL THEN 'insert' WHEN len(ch) > 0 THEN 'update' ELSE 'same' END AS change_kind,
       CASE WHEN pv IS NULL THEN []::VARCHAR[] ELSE ch END AS changed_fields
FROM (SELECT *, list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in PROFILE_FIELDS)}],
                            lambda x: x IS NOT NULL) AS ch FROM c) WHERE version >= 1
"""

LANDING_ORDER_CONFLICTS_SQL = """
WITH r AS (SELECT *, CAST(try_strptime(nullif(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1),
             '([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z)', 1), ''),
             '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) AS ni
           FROM user_records WHERE id IS NOT NULL AND id <> ''),
w AS (SELECT id, arg_max((file_path, line_no), (landed_at, file_path, line_no)) AS a,
             arg_max((file_path, line_no), (ni IS NULL, ni, file_path, line_no)) AS b FROM r GROUP BY id)
SELECT id, a[1] AS file_a, a[2] AS line_a, b[1] AS file_b, b[2] AS line_b FROM w WHERE a <> b
"""
