"""Record enrichment: birthdate normalising and the two processing stamps.

All three steps are plain column expressions, so together they compile into
one whole-stage-codegen projection with no shuffle and no Python.
"""

from __future__ import annotations

import datetime as _dt
import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.birthdate import normalize_birthdate_col
from ingestkit.functions.stamps import (
    DEFAULT_SEED,
    format_stamp,
    instant,
    last_login_at,
)


def map_fields(df: DataFrame, fields: Mapping[str, Column], keep_on_null: bool = False) -> DataFrame:
    """Set or overwrite fields with one-to-one column expressions.

    Other columns pass through under their names and in their places.  With
    ``keep_on_null`` an expression that yields null keeps the old value, which
    is how a fallible transformation leaves a record unchanged on failure.
    """
    updates = {}
    for name, expr in fields.items():
        if keep_on_null and name in df.columns:
            expr = F.coalesce(expr, F.col(name))
        updates[name] = expr
    return df.withColumns(updates)


def normalize_birthdate(df: DataFrame, column: str = "birthdate") -> DataFrame:
    """Cut strict ISO timestamps in ``column`` down to their written date.

    A missing or non-string column leaves the frame unchanged.
    """
    if column not in df.columns or not isinstance(df.schema[column].dataType, T.StringType):
        return df
    return map_fields(df, {column: normalize_birthdate_col(F.col(column))})


def stamp_created_at(df: DataFrame, now: _dt.datetime | str | None = None) -> DataFrame:
    """Set ``createdAt`` to the processing instant, overwriting earlier values."""
    return map_fields(df, {"createdAt": format_stamp(instant(now))})


def record_identity(df: DataFrame, key: str = "id") -> Column:
    """What a record's random draw depends on: its key, or its file position without one."""
    ident = F.col(key) if key in df.columns else F.lit(None).cast("string")
    if {"file_path", "line_no"} <= set(df.columns):
        position = F.concat(F.lit("\u0000"), F.col("file_path"), F.lit(":"), F.col("line_no").cast("string"))
        ident = F.coalesce(ident, position)
    return ident


def random_last_login(
    df: DataFrame,
    now: _dt.datetime | str | None = None,
    seed: int | None = DEFAULT_SEED,
    key: str = "id",
) -> DataFrame:
    """Set ``lastLogin`` to 60 s .. 48 h + 60 s before the processing instant.

    The offset is a hash of ``seed`` and the record's identity, so it is the
    same for the same seed and key whatever the partitioning.  Records with
    no identity at all draw from ``rand``.  Without a seed every run draws anew:
    from its processing instant, which a replayed micro-batch keeps, or from a
    random seed where ``now`` is given.
    """
    if seed is None:
        seed = F.unix_micros(instant(now)) if now is None else secrets.randbits(62)
    ident = record_identity(df, key)
    ts = last_login_at(instant(now), seed, ident)
    fallback = F.timestamp_micros(
        F.unix_micros(instant(now)) - (F.lit(60_000_000) + (F.rand(seed if isinstance(seed, int) else None) * F.lit(172_800_000_000)).cast("bigint"))
    )
    return map_fields(df, {"lastLogin": format_stamp(F.coalesce(ts, fallback))})


def enrich_users(
    df: DataFrame,
    now: _dt.datetime | str | None = None,
    seed: int | None = DEFAULT_SEED,
    key: str = "id",
) -> DataFrame:
    """Normalise ``birthdate``, stamp ``createdAt`` and draw ``lastLogin``.

    One row out per row in; no column is dropped or renamed.  Both stamps
    share one instant.
    """
    out = normalize_birthdate(df)
    out = stamp_created_at(out, now)
    return random_last_login(out, now, seed, key)


def count_unparsed_birthdates(df: DataFrame, observation, column: str = "birthdate") -> DataFrame:
    """Attach an observed count of values that normalising leaves unchanged.

    ``observation`` is a :class:`pyspark.sql.Observation` or a metric name;
    the count is filled in by whatever action later runs on the frame.
    """
    from ingestkit.functions.birthdate import is_normalizable

    unparsed = F.count(F.when(~is_normalizable(F.col(column)), 1)).alias("unparsed_birthdates")
    return df.observe(observation, F.count(F.lit(1)).alias("records"), unparsed)


# SQL for DuckDB stating the same results over the same tables; tests compare
# the jobs with it.  {bd} is the column to normalise.
NORMALIZED_BIRTHDATE_SQL = r"""
CASE WHEN regexp_matches({bd}, '{pat}')
      AND regexp_extract({bd}, '{pat}', 1) <> '0000'
      AND try_cast(regexp_extract({bd}, '{pat}', 1) || '-' || lpad(regexp_extract({bd}, '{pat}', 2), 2, '0')
                   || '-' || lpad(trim(regexp_extract({bd}, '{pat}', 3)), 2, '0') AS DATE) IS NOT NULL
     THEN regexp_extract({bd}, '{pat}', 1) || '-' || lpad(regexp_extract({bd}, '{pat}', 2), 2, '0')
                   || '-' || lpad(trim(regexp_extract({bd}, '{pat}', 3)), 2, '0')
     ELSE {bd} END
"""

STAMP_SQL = "strftime(TIMESTAMP '2024-04-01 00:00:00', '%Y-%m-%dT%H:%M:%S.%f')"

LAST_LOGIN_SQL = (
    "strftime(TIMESTAMP '2024-04-01 00:00:00' - to_microseconds(60000000 + "
    "(('0x' || substr(md5('42:' || coalesce({id}, chr(0) || file_path || ':' || CAST(line_no AS VARCHAR))), 1, 15))::BIGINT"
    " % 172800000000)), '%Y-%m-%dT%H:%M:%S.%f')"
)


def normalized_birthdate_sql(column: str) -> str:
    from ingestkit.functions.birthdate import BIRTHDATE_PATTERN

    return NORMALIZED_BIRTHDATE_SQL.format(bd=column, pat=BIRTHDATE_PATTERN.replace("'", "''"))


def enriched_select_sql(table: str = "user_records", birthdate: bool = True, created: bool = True,
                        last_login: bool = True, extra: str = ", file_path, line_no, landed_at") -> str:
    bd = normalized_birthdate_sql("birthdate") if birthdate else "birthdate"
    ca = STAMP_SQL if created else "createdAt"
    ll = LAST_LOGIN_SQL.format(id="id") if last_login else "lastLogin"
    return (
        "SELECT id, firstName, lastName, username, company, "
        f"{bd} AS birthdate, streetAddress, city, state, zip, {ca} AS createdAt, {ll} AS lastLogin{extra} "
        f"FROM {table}"
    )
