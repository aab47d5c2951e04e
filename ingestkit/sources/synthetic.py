"""Synthetic user records with the producer's ten string fields.

Every field is a pure function of (seed, row number, field name): a 32-digit
MD5 digest supplies the draws, so the output does not depend on partitioning
and ``spark.range`` spreads generation over all executors with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.schema import PROFILE_FIELDS

# Syllables and words of our own from which names and places are assembled.
SYLLABLES = ["bel", "cor", "dan", "eth", "fen", "gil", "hal", "ist", "jor", "kem", "lin", "mor", "nis", "ol",
             "pra", "quin", "ros", "sha", "tam", "ul", "ven", "wil", "xan", "yor", "zel"]
COMPANY_SUFFIXES = ["Inc", "Labs", "Works", "Holdings", "Cooperative", "and Sons", "Partners", "Group"]
STREET_SUFFIXES = ["Street", "Road", "Avenue", "Lane", "Way", "Court", "Loop", "Terrace", "Crossing"]
CITY_SUFFIXES = ["ville", " Springs", " Harbor", " Falls", "ton", ""]
STATE_SUFFIXES = [" North", " Isles", "ia", ""]


def _draw(seed: int, field: str, n: Column) -> Column:
    """A 60-bit non-negative draw for (seed, field, row)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), n.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def _pick(words: list[str], draw: Column, shift: int = 0) -> Column:
    idx = F.pmod(F.shiftright(draw, shift), F.lit(len(words))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(w) for w in words]), idx)


def _word(seed: int, field: str, n: Column, parts: int = 2) -> Column:
    d = _draw(seed, field, n)
    return F.initcap(F.concat(*[_pick(SYLLABLES, d, 5 * i) for i in range(parts)]))


def synthetic_users(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` user records with UUID ids and independent, deterministic field draws."""
    r = F.col("id")
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("id"), r.cast("string")))
    uuid = F.concat_ws(
        "-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
        F.concat(F.lit("4"), F.substring(digest, 14, 3)), F.substring(digest, 17, 4), F.substring(digest, 21, 12)
    )
    # Birth instants between 1940-01-01 and 2006-12-31, UTC, millisecond precision.
    lo, span = -946771200000, 2114380800000
    birth_ms = F.lit(lo) + F.pmod(_draw(seed, "birthdate", r), F.lit(span))
    birth = F.date_format(F.timestamp_millis(birth_ms), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    user_draw = _draw(seed, "username", r)
    cols = {
        "id": uuid,
        "firstName": _word(seed, "firstName", r),
        "lastName": _word(seed, "lastName", r, 3),
        "username": F.concat(F.lower(_word(seed, "username", r)), F.pmod(user_draw, F.lit(10000)).cast("string")),
        "company": F.concat_ws(" ", _word(seed, "company", r), _pick(COMPANY_SUFFIXES, _draw(seed, "company2", r))),
        "birthdate": birth,
        "streetAddress": F.concat_ws(
            " ", (F.pmod(_draw(seed, "street", r), F.lit(99999)) + 1).cast("string"),
            _word(seed, "street2", r), _pick(STREET_SUFFIXES, _draw(seed, "street3", r))),
        "city": F.concat(_word(seed, "city", r), _pick(CITY_SUFFIXES, _draw(seed, "city2", r))),
        "state": F.concat(_word(seed, "state", r), _pick(STATE_SUFFIXES, _draw(seed, "state2", r))),
        "zip": F.lpad(F.pmod(_draw(seed, "zip", r), F.lit(100000)).cast("string"), 5, "0"),
    }
    return spark.range(n).select(*[cols[f].alias(f) for f in PROFILE_FIELDS])


def synthetic_users_like_stored(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many synthetic users as the stored table holds, e.g. to load-test the loader at table scale."""
    from ingestkit.sources.tables import read_table

    n = read_table(spark, root, "stored_users").count()
    return synthetic_users(spark, n, seed)
