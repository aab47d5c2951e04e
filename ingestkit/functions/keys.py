"""Predicates and canonical forms for user keys and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a value.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ALL_SPACE = r"(?U)^\s+\z"


def is_writable_key(c: Column) -> Column:
    """A key the users table accepts: not null and not the empty string."""
    return c.isNotNull() & (c != "")


def is_unwritable_key(c: Column) -> Column:
    """A key the users table refuses: null or the empty string (never null itself)."""
    return c.isNull() | (c == "")


def strip_space(c: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def canonical(c: Column) -> Column:
    """Trimmed and lower-cased form used to spot near-identical keys and names."""
    return F.lower(strip_space(c))


def is_blank(c: Column) -> Column:
    """Non-empty text made only of white space."""
    return c.rlike(_ALL_SPACE)
