"""Percent-decoding of object keys and paths, applied exactly once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_decode(c: Column) -> Column:
    """Decode ``%XX`` escapes once; keep ``+`` and stray ``%`` as written.

    Every ``%`` is first escaped as ``%25`` and then valid ``%25XX`` pairs are
    restored, so a ``%`` not followed by two hex digits survives decoding;
    ``+`` is escaped as ``%2B`` so it does not turn into a space.  Bytes that
    are not valid UTF-8 decode to U+FFFD.
    """
    s = F.regexp_replace(c, "%", "%25")
    s = F.regexp_replace(s, "%25([0-9A-Fa-f]{2})", "%$1")
    s = F.regexp_replace(s, r"\+", "%2B")
    return F.try_url_decode(s)


def s3_path(bucket: Column, key: Column) -> Column:
    """``s3://<bucket>/<decoded key>``; null when either part is null."""
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), percent_decode(key))


# DuckDB statement of the same decoding, used by the SQL statements of the jobs.
_DECODE_SQL = (
    "url_decode(replace(regexp_replace(regexp_replace({c}, '%', '%25', 'g'), "
    "'%25([0-9A-Fa-f]{{2}})', '%\\1', 'g'), '+', '%2B'))"
)


def decode_sql(c: str) -> str:
    return _DECODE_SQL.format(c=c)
