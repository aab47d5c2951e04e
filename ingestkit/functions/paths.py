"""Facts read from landed file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO instant with milliseconds and a literal Z, as producers name files.
NAME_INSTANT_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z)"


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def name_instant(path: Column) -> Column:
    """First ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text in the file name, as a UTC timestamp."""
    text = F.regexp_extract(file_name(path), NAME_INSTANT_PATTERN, 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as DOUBLE, microsecond exact."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
