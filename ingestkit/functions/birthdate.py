"""Strict ISO-timestamp birthdates and their written date.

A birthdate is normalised only when the whole text is a timestamp with a
fraction and an offset; it then becomes the calendar date as written, in the
value's own offset (no zone conversion).  Anything else stays unchanged, so
normalising is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: year, month and day (one or two digits, or a space and one
# digit), 'T' or 't', hour 0-23, minute and second 0-59 in one or two digits,
# '.', one to six fraction digits, then 'Z' or a signed offset written as
# hh:mm, hh:mm:ss, hh:mm:ss.ffffff, hhmm, hhmmss or hhmmss.ffffff.  Groups 1-3
# capture the date, groups 4-7 the time and offset.
BIRTHDATE_PATTERN = (
    r"^([0-9]{4})-(1[0-2]|0?[1-9])-(3[01]|[12][0-9]|0?[1-9]| [1-9])[Tt]"
    r"(2[0-3]|[01]?[0-9]):([0-5]?[0-9]):([0-5]?[0-9])\.[0-9]{1,6}"
    r"(Z|[+-](?:[01][0-9]|2[0-3])(?::[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?|[0-5][0-9](?:[0-5][0-9](?:\.[0-9]{1,6})?)?))\z"
)

# A value that already is a plain date.
PLAIN_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _parts(c: Column) -> tuple[Column, Column, Column]:
    """Year, month and day text of a value already known to match the grammar.

    The grammar is checked once with ``rlike``; the parts are then cut out
    with plain string functions, which cost far less than one regex
    evaluation per group.
    """
    date_text = F.substring_index(F.translate(c, "t", "T"), "T", 1)
    year = F.substring_index(date_text, "-", 1)
    month = F.substring_index(F.substring_index(date_text, "-", 2), "-", -1)
    day = F.trim(F.substring_index(date_text, "-", -1))
    return year, month, day


def birthdate_date(c: Column) -> Column:
    """The written date of a strict timestamp as DATE, else null.

    The date must exist and its year must not be 0000.
    """
    matches = F.coalesce(c.rlike(BIRTHDATE_PATTERN), F.lit(False))
    year, month, day = _parts(c)
    y, m, d = year.try_cast("int"), month.try_cast("int"), day.try_cast("int")
    first = F.make_date(F.when(matches & (y > 0), y), F.when(matches, m), F.lit(1))
    return F.when(d <= F.dayofmonth(F.last_day(first)), F.date_add(first, d - 1))


def normalize_birthdate_col(c: Column) -> Column:
    """Written date as yyyy-MM-dd when ``c`` is a strict timestamp, else ``c`` unchanged."""
    year, month, day = _parts(c)
    written = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(birthdate_date(c).isNotNull(), written).otherwise(c)


def is_normalizable(c: Column) -> Column:
    """True when normalising changes the value; never null."""
    return birthdate_date(c).isNotNull()


def _micros(clock: Column) -> Column:
    """Microseconds of a time written as hour, minute, optional second and fraction, with ':' between them."""
    part = lambda i: F.coalesce(F.get(F.split(F.substring_index(clock, ".", 1), ":"), i).try_cast("bigint"), F.lit(0))
    fraction = F.when(F.contains(clock, F.lit(".")), F.rpad(F.substring_index(clock, ".", -1), 6, "0").try_cast("bigint")).otherwise(F.lit(0))
    return ((part(0) * 60 + part(1)) * 60 + part(2)) * 1_000_000 + fraction


def offset_micros(c: Column) -> Column:
    """Offset of a strict timestamp east of UTC, in microseconds."""
    z = F.regexp_extract(c, r"(Z|[+-][0-9:.]+)\z", 1)
    clock = F.regexp_replace(F.substring(z, 2, 100), r"^([0-9]{2})([0-9]{2})([0-9]{2}(?:\.[0-9]+)?)?\z", "$1:$2:$3")
    return F.when(z == "Z", F.lit(0)).otherwise(F.when(F.startswith(z, F.lit("-")), F.lit(-1)).otherwise(F.lit(1)) * _micros(clock))


def utc_date(c: Column) -> Column:
    """UTC calendar date of the instant written by a strict timestamp."""
    d = birthdate_date(c)
    clock = F.regexp_extract(c, r"[Tt]([0-9:.]+)", 1)
    day_shift = F.floor((_micros(clock) - offset_micros(c)) / F.lit(86_400_000_000)).try_cast("int")
    return F.when(d.isNotNull(), F.date_add(d, day_shift))


def calendar_date(c: Column) -> Column:
    """Date of a value that is exactly yyyy-MM-dd naming a real date from year 0001."""
    plain = F.coalesce(c.rlike(PLAIN_DATE_PATTERN), F.lit(False))
    return F.when(plain & (F.substring(c, 1, 4) != "0000"), F.try_to_date(c, "yyyy-MM-dd"))
