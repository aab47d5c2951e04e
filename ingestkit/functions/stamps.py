"""Processing-time stamps: ``createdAt`` and the drawn ``lastLogin``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of both stamps: local time with six fraction digits, no offset.
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# lastLogin lies this many microseconds before the processing instant:
# at least 60 s, below 48 h + 60 s.
MIN_OFFSET_MICROS = 60_000_000
OFFSET_RANGE_MICROS = 172_800_000_000

DEFAULT_NOW = _dt.datetime(2024, 4, 1, tzinfo=_dt.timezone.utc)
DEFAULT_SEED = 42


def instant(now: _dt.datetime | str | None) -> Column:
    """A timestamp literal for ``now``; the query's current time when ``None``.

    Naive datetimes are read as UTC.
    """
    if now is None:
        return F.current_timestamp()
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    micros = int((now - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) / _dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def format_stamp(ts: Column) -> Column:
    """Format a timestamp as 26-character text in the session time zone."""
    return F.date_format(ts, STAMP_FORMAT)


def draw_offset_micros(seed: int | Column, identity: Column) -> Column:
    """Uniform offset in [60 s, 48 h + 60 s) from a hash of seed and identity.

    The first 15 hex digits of ``md5('<seed>:<identity>')`` give a 60-bit
    number, so the draw depends only on the seed and the record's identity,
    never on partitioning or row order.
    """
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    digest = F.md5(F.concat(seed.cast("string"), F.lit(":"), identity))
    h = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return F.lit(MIN_OFFSET_MICROS) + F.pmod(h, F.lit(OFFSET_RANGE_MICROS))


def last_login_at(now: Column, seed: int | Column, identity: Column) -> Column:
    """Timestamp ``now`` minus the drawn offset."""
    return F.timestamp_micros(F.unix_micros(now) - draw_offset_micros(seed, identity))
