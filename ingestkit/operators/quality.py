"""Data-quality reports over the landed record feed.

Each report is one scan of ``user_records`` followed by grouped aggregates.
Aggregates run partially before their shuffle, so skewed groups (a bulk file,
a monitoring id that owns a large share of rows) are combined per partition
before they move.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.birthdate import (
    BIRTHDATE_PATTERN,
    birthdate_date,
    is_normalizable,
    utc_date,
)
from ingestkit.functions.keys import canonical, is_blank, is_unwritable_key, is_writable_key
from ingestkit.functions.paths import name_instant, seconds_between
from ingestkit.schema import RECORD_COLUMNS, USER_COLUMNS
from ingestkit.session import use_utc
from ingestkit.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "user_records")


def _not_writable():
    return is_unwritable_key(F.col("id"))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, empty strings and blank strings per user column, in one pass."""
    df = _records(spark, root)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in USER_COLUMNS:
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
            F.count(F.when(F.col(c) == "", 1)).alias(f"{c}__empties"),
            F.count(F.when(is_blank(F.col(c)), 1)).alias(f"{c}__blanks"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows").alias("rows"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__empties").alias("empties"),
            F.col(f"{c}__blanks").alias("blanks"),
        )
        for c in USER_COLUMNS
    ])
    return wide.select(F.inline(rows))


def zip_class(c):
    return (
        F.when(c.isNull(), "null")
        .when(c.rlike(r"^[0-9]{5}\z"), "five")
        .when(c.rlike(r"^[0-9]{5}-[0-9]{4}\z"), "plus4")
        .when(c.rlike(r"^[0-9]{1,4}\z"), "short")
        .otherwise("other")
    )


def zip_format_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records per zip-code shape: five, plus4, short, null, other."""
    return (
        _records(spark, root)
        .groupBy(zip_class(F.col("zip")).alias("zip_class"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def duplicate_ids_within_file(spark: SparkSession, root: str) -> DataFrame:
    """Ids on more than one line of the same file."""
    return (
        _records(spark, root)
        .where(is_writable_key(F.col("id")))
        .groupBy("file_path", "id")
        .agg(
            F.count_distinct("line_no").alias("lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .where(F.col("lines") >= 2)
    )


def exact_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Rows read more than once, identical in every column."""
    return (
        _records(spark, root)
        .groupBy(*RECORD_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("file_path", "line_no", "id", "copies")
    )


def empty_key_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows that cannot be written because their id is null or empty."""
    return _records(spark, root).where(_not_writable()).select(*RECORD_COLUMNS)


def birthdate_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per file: records and records whose birthdate stays unparsed."""
    return (
        _records(spark, root)
        .groupBy("file_path")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(~is_normalizable(F.col("birthdate")), 1)).alias("unparsed"),
        )
    )


def birthdate_zone_day_shift(spark: SparkSession, root: str) -> DataFrame:
    """Records whose written birth date differs from the UTC date of the written instant."""
    bd = F.col("birthdate")
    return (
        _records(spark, root)
        # A value written in UTC ('Z') never shifts; skip it before the grammar check.
        .where(bd.isNotNull() & ~bd.endswith("Z"))
        .select("file_path", "line_no", "id", "birthdate",
                birthdate_date(bd).alias("written_date"), utc_date(bd).alias("utc_date"))
        .where(F.col("written_date").isNotNull() & (F.col("written_date") != F.col("utc_date")))
    )


def file_record_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per file: size, distinct lines and users, bad keys and lateness against its name."""
    ok = is_writable_key(F.col("id"))
    prof = _records(spark, root).groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("line_no").alias("lines"),
        F.count_distinct(F.when(ok, F.col("id"))).alias("distinct_ids"),
        F.count(F.when(_not_writable(), 1)).alias("bad_ids"),
    )
    return prof.select(
        "file_path", "landed_at", "records", "lines", "distinct_ids", "bad_ids",
        name_instant(F.col("file_path")).alias("name_instant"),
    ).withColumn("lateness_s", seconds_between(F.col("landed_at"), F.col("name_instant")))


def landed_file_list(spark: SparkSession, root: str) -> DataFrame:
    """Each file of the record feed or the raw landed files, once, with when it landed."""
    recs = read_table(spark, root, "user_records").select("file_path", "landed_at")
    files = read_table(spark, root, "landed_files").select("file_path", "landed_at")
    return recs.unionByName(files).groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))


def late_landed_files(spark: SparkSession, root: str, limit: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Files that landed more than ``limit`` after the instant in their name."""
    use_utc(spark)
    return (
        landed_file_list(spark, root)
        .withColumn("name_instant", name_instant(F.col("file_path")))
        .withColumn("lateness_s", seconds_between(F.col("landed_at"), F.col("name_instant")))
        .where(F.col("lateness_s") > F.lit(limit.total_seconds()))
        .select("file_path", "name_instant", "landed_at", "lateness_s")
    )


def hot_id_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` ids with most records, with their share of all records."""
    df = _records(spark, root)
    total = df.count()
    top = (
        df.where(is_writable_key(F.col("id")))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.asc("id"))
        .limit(k)
    )
    # The ranking window sees at most k rows.
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("records"), F.asc("id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "id",
        "records",
        (F.col("records") / F.lit(float(total) if total else None)).alias("share"),
    )


def per_file_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per file as one load: loaded, quarantined, transformed and written counts."""
    ok = is_writable_key(F.col("id"))
    return (
        _records(spark, root)
        .groupBy("file_path")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("loaded"),
            F.count(F.when(_not_writable(), 1)).alias("quarantined"),
            F.count_distinct(F.when(ok, F.col("id"))).alias("written"),
        )
        .select("file_path", "landed_at", "loaded", "quarantined",
                (F.col("loaded") - F.col("quarantined")).alias("transformed"), "written")
    )


def key_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Keys that differ only by case or surrounding white space."""
    use_utc(spark)
    recs = (
        read_table(spark, root, "user_records")
        .where(is_writable_key(F.col("id")))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stored = read_table(spark, root, "stored_users").where(is_writable_key(F.col("id"))).select(
        "id", F.lit(1).cast("bigint").alias("n")
    )
    per_id = recs.unionByName(stored).groupBy("id").agg(F.sum("n").alias("n"))
    return (
        per_id.groupBy(canonical(F.col("id")).alias("canonical_id"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("records"))
        .where(F.col("variants") >= 2)
    )


# SQL for DuckDB stating the same results over the same tables.
_PAT = BIRTHDATE_PATTERN.replace("'", "''")
_WRITTEN_DATE_SQL = (
    f"CASE WHEN regexp_matches(@C@, '{_PAT}') AND regexp_extract(@C@, '{_PAT}', 1) <> '0000' THEN "
    f"try_cast(regexp_extract(@C@, '{_PAT}', 1) || '-' || lpad(regexp_extract(@C@, '{_PAT}', 2), 2, '0') || '-' "
    f"|| lpad(trim(regexp_extract(@C@, '{_PAT}', 3)), 2, '0') AS DATE) END"
)
_OFFSET_SQL = (
    f"(CASE WHEN regexp_extract(@C@, '{_PAT}', 7) = 'Z' THEN 0 ELSE "
    f"(CASE WHEN left(regexp_extract(@C@, '{_PAT}', 7), 1) = '-' THEN -1 ELSE 1 END) * ("
    f"CAST(substr(replace(regexp_extract(@C@, '{_PAT}', 7), ':', ''), 2, 2) AS INT) * 3600 + "
    f"CAST(substr(replace(regexp_extract(@C@, '{_PAT}', 7), ':', ''), 4, 2) AS INT) * 60 + "
    f"coalesce(TRY_CAST(nullif(substr(replace(regexp_extract(@C@, '{_PAT}', 7), ':', ''), 6, 2), '') AS INT), 0)) END)"
)
_UTC_DATE_SQL = (
    f"CAST(({_WRITTEN_DATE_SQL}) + to_days(CAST(floor((CAST(regexp_extract(@C@, '{_PAT}', 4) AS INT) * 3600 + "
    f"CAST(regexp_extract(@C@, '{_PAT}', 5) AS INT) * 60 + CAST(regexp_extract(@C@, '{_PAT}', 6) AS INT) - "
    f"{_OFFSET_SQL}) / 86400.0) AS INT)) AS DATE)"
)


def written_date_sql(c: str) -> str:
    return _WRITTEN_DATE_SQL.replace("@C@", c)


def utc_date_sql(c: str) -> str:
    return _UTC_DATE_SQL.replace("@C@", c)


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS empties, "
    f"count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^\\s+$')) AS blanks FROM user_records"
    for c in USER_COLUMNS
)

ZIP_FORMAT_AUDIT_SQL = """
SELECT zip_class, count(*) AS records FROM (
  SELECT CASE WHEN zip IS NULL THEN 'null'
              WHEN regexp_matches(zip, '^[0-9]{5}$') THEN 'five'
              WHEN regexp_matches(zip, '^[0-9]{5}-[0-9]{4}$') THEN 'plus4'
              WHEN regexp_matches(zip, '^[0-9]{1,4}$') THEN 'short'
              ELSE 'other' END AS zip_class
  FROM user_records) GROUP BY zip_class
"""

DUPLICATE_IDS_WITHIN_FILE_SQL = """
SELECT file_path, id, count(DISTINCT line_no) AS lines, min(line_no) AS first_line, max(line_no) AS last_line
FROM user_records WHERE id IS NOT NULL AND id <> ''
GROUP BY file_path, id HAVING count(DISTINCT line_no) >= 2
"""

EXACT_DUPLICATE_RECORDS_SQL = f"""
SELECT file_path, line_no, id, count(*) AS copies FROM user_records
GROUP BY ALL HAVING count(*) >= 2
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(RECORD_COLUMNS)).replace(
    "SELECT file_path, line_no, id, count(*)", "SELECT file_path, line_no, id, count(*)"
)

EMPTY_KEY_QUARANTINE_SQL = f"SELECT {', '.join(RECORD_COLUMNS)} FROM user_records WHERE id IS NULL OR id = ''"

BIRTHDATE_PARSE_FAILURES_SQL = f"""
SELECT file_path, min(landed_at) AS landed_at, count(*) AS records,
       count(*) FILTER (WHERE ({written_date_sql('birthdate')}) IS NULL) AS unparsed
FROM user_records GROUP BY file_path
"""

BIRTHDATE_ZONE_DAY_SHIFT_SQL = f"""
SELECT * FROM (
  SELECT file_path, line_no, id, birthdate, {written_date_sql('birthdate')} AS written_date,
         {utc_date_sql('birthdate')} AS utc_date
  FROM user_records) WHERE written_date IS NOT NULL AND written_date <> utc_date
"""

_NAME_INSTANT_SQL = (
    "CAST(try_strptime(nullif(regexp_extract(regexp_extract({p}, '([^/]*)$', 1), "
    "'([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z)', 1), ''), "
    "'%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP)"
)


def name_instant_sql(p: str) -> str:
    return _NAME_INSTANT_SQL.format(p=p)


def _lateness_sql(later: str, earlier: str) -> str:
    return f"(epoch_us(CAST({later} AS TIMESTAMP)) - epoch_us({earlier})) / 1e6"


FILE_RECORD_PROFILE_SQL = f"""
SELECT file_path, landed_at, records, lines, distinct_ids, bad_ids, name_instant,
       {_lateness_sql('landed_at', 'name_instant')} AS lateness_s
FROM (
  SELECT file_path, min(landed_at) AS landed_at, count(*) AS records, count(DISTINCT line_no) AS lines,
         count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND id <> '') AS distinct_ids,
         count(*) FILTER (WHERE id IS NULL OR id = '') AS bad_ids,
         {name_instant_sql('file_path')} AS name_instant
  FROM user_records GROUP BY file_path)
"""

LATE_LANDED_FILES_SQL = f"""
SELECT file_path, name_instant, landed_at, lateness_s FROM (
  SELECT file_path, landed_at, {name_instant_sql('file_path')} AS name_instant,
         {_lateness_sql('landed_at', name_instant_sql('file_path'))} AS lateness_s
  FROM (SELECT file_path, min(landed_at) AS landed_at FROM (SELECT file_path, landed_at FROM user_records UNION ALL SELECT file_path, landed_at FROM landed_files) GROUP BY file_path))
WHERE lateness_s > 3600
"""

HOT_ID_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY records DESC, id) AS INT) AS rank, id, records,
       records / (SELECT count(*) FROM user_records) AS share
FROM (SELECT id, count(*) AS records FROM user_records WHERE id IS NOT NULL AND id <> '' GROUP BY id)
QUALIFY rank <= 20
"""

PER_FILE_INGEST_COUNTS_SQL = """
SELECT file_path, min(landed_at) AS landed_at, count(*) AS loaded,
       count(*) FILTER (WHERE id IS NULL OR id = '') AS quarantined,
       count(*) FILTER (WHERE id IS NOT NULL AND id <> '') AS transformed,
       count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND id <> '') AS written
FROM user_records GROUP BY file_path
"""

KEY_VARIANT_GROUPS_SQL = """
WITH per_id AS (
  SELECT id, sum(n) AS n FROM (
    SELECT id, count(*) AS n FROM user_records WHERE id IS NOT NULL AND id <> '' GROUP BY id
    UNION ALL SELECT id, 1 FROM stored_users WHERE id <> '') GROUP BY id)
SELECT lower(regexp_replace(id, '^\\s+|\\s+$', '', 'g')) AS canonical_id, count(*) AS variants, sum(n) AS records
FROM per_id GROUP BY 1 HAVING count(*) >= 2
"""
