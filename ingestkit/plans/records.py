"""Record-level jobs over the landed ``user_records`` feed.

Each job keeps one row per input row (repeats included) and changes only the
fields its step owns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from ingestkit.functions.stamps import DEFAULT_NOW, DEFAULT_SEED
from ingestkit.operators.enrich import (
    count_unparsed_birthdates,
    enrich_users,
    enriched_select_sql,
    normalize_birthdate,
    random_last_login,
    stamp_created_at,
)
from ingestkit.schema import RECORD_COLUMNS
from ingestkit.session import use_utc
from ingestkit.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "user_records").select(*RECORD_COLUMNS)


def normalized_records(spark: SparkSession, root: str, observation: Observation | str = "birthdate_unparsed") -> DataFrame:
    """Landed records with birthdate normalised; the unparsed count is observed on the run."""
    return normalize_birthdate(count_unparsed_birthdates(_records(spark, root), observation))


def created_at_stamped_records(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """Landed records with createdAt set to ``now``."""
    return stamp_created_at(_records(spark, root), now)


def last_login_drawn_records(spark: SparkSession, root: str, now=DEFAULT_NOW, seed: int = DEFAULT_SEED) -> DataFrame:
    """Landed records with lastLogin drawn before ``now``."""
    return random_last_login(_records(spark, root), now, seed)


def enriched_records(spark: SparkSession, root: str, now=DEFAULT_NOW, seed: int = DEFAULT_SEED) -> DataFrame:
    """Landed records with all three enrichment steps applied."""
    return enrich_users(_records(spark, root), now, seed)


BIRTHDATE_NORMALIZE_SQL = enriched_select_sql(created=False, last_login=False)
CREATED_AT_STAMP_SQL = enriched_select_sql(birthdate=False, last_login=False)
LAST_LOGIN_DRAW_SQL = enriched_select_sql(birthdate=False, created=False)
USER_ENRICH_SQL = enriched_select_sql()
