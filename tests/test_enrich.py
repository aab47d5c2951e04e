"""Enrichment steps on hand-built records."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ingestkit.functions.birthdate import offset_micros
from ingestkit.operators.enrich import enrich_users, normalize_birthdate, random_last_login

NOW = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)

BIRTHDATE_CASES = [
    ("1990-01-01T23:30:00.000-05:00", "1990-01-01"),
    ("1990-01-01T00:30:00.000+0900", "1990-01-01"),
    ("2000-02-29T00:00:00.1Z", "2000-02-29"),
    ("1990-01-01T00:00:00.123456Z", "1990-01-01"),
    ("1990-1-2T3:4:5.6Z", "1990-01-02"),
    ("1990-01-02t03:04:05.6Z", "1990-01-02"),
    ("1990-01-01T00:00:00.0+05:30:15", "1990-01-01"),
    ("1990-01-01T00:00:00.0+053015", "1990-01-01"),
    ("1990-01-01T00:00:00.0+053015.25", "1990-01-01"),
    ("1990-01-01T00:00:00.0+0530.25", None),
    ("1990-01-01T00:00:00.0+053015.1234567", None),
    ("1990-01- 2T00:00:00.0Z", "1990-01-02"),
    ("1990-01-01T10:00:00Z", None),
    ("1990-01-01T10:00:00.000", None),
    ("1990-01-01T10:00:00.1234567Z", None),
    ("1900-02-29T00:00:00.000Z", None),
    ("1990-01-01T24:00:00.000Z", None),
    ("1990-12-31T23:59:60.000Z", None),
    ("1990-01-01T10:00:00.000z", None),
    ("1990-01-01T10:00:00.000+05", None),
    ("1990-01-01T10:00:00.000+24:00", None),
    ("1990-01-01T10:00:00.000+05:3015", None),
    ("0000-01-01T00:00:00.000Z", None),
    ("1990-01-01", None),
    ("unknown", None),
    ("", None),
    (" 1990-01-01T00:00:00.000Z", None),
    ("1990-01-01T00:00:00.000Z\n", None),
    (None, None),
]


def test_enriching_keeps_every_row_and_all_other_fields(spark):
    """Made-up records: repeats, missing and odd ids, old stamps and a nested field."""
    schema = "id string, birthdate string, createdAt string, lastLogin string, tags struct<a:int,b:array<string>>, zip string"
    rows = [
        ("u1", "1990-12-31T23:59:59.5-0330", "old", "old", (1, ["x", None]), "01234"),
        ("u1", "1990-12-31T23:59:59.5-0330", "old", "old", (1, ["x", None]), "01234"),
        ("U1 ", "soon", None, None, None, ""),
        (None, None, None, "old", (None, []), None),
        ("", "2024-02-30T00:00:00.0Z", None, None, None, " "),
    ]
    out = enrich_users(spark.createDataFrame(rows, schema), now=NOW, seed=42)
    assert out.columns == ["id", "birthdate", "createdAt", "lastLogin", "tags", "zip"]
    got = out.collect()
    assert [(r["id"], r["birthdate"], r["tags"], r["zip"]) for r in got] == [
        (i, "1990-12-31" if i == "u1" else b, tags, z) for i, b, _, _, tags, z in rows]
    assert {r["createdAt"] for r in got} == {"2024-02-01T00:00:00.000000"}
    assert got[0]["lastLogin"] == got[1]["lastLogin"]
    for r in got:
        if r["id"] is not None:
            assert 60 <= (NOW.replace(tzinfo=None) - dt.datetime.fromisoformat(r["lastLogin"])).total_seconds() < 172860


@pytest.mark.parametrize("text,expected", BIRTHDATE_CASES)
def test_birthdate_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "birthdate string")
    got = normalize_birthdate(df).first()["birthdate"]
    assert got == (text if expected is None else expected)


def test_normalize_is_idempotent_and_ignores_other_types(spark):
    df = spark.createDataFrame([(t,) for t, _ in BIRTHDATE_CASES], "birthdate string")
    once = normalize_birthdate(df)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, normalize_birthdate(once).collect()))
    ints = spark.createDataFrame([(1,)], "birthdate int")
    assert normalize_birthdate(ints).first()["birthdate"] == 1
    other = spark.createDataFrame([("x",)], "name string")
    assert normalize_birthdate(other).columns == ["name"]


def _python_normalize(text: str) -> str:
    """The same rule written with the standard library, for cross-checking."""
    try:
        if not text.isascii() or text[:4] == "0000" or not text[:1].isdigit():
            return text
        d = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z")
        return f"{d.year:04d}-{d.month:02d}-{d.day:02d}"
    except ValueError:
        return text


stamps = st.builds(
    lambda y, mo, d, h, mi, s, frac, z: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}.{frac}{z}",
    st.integers(1, 9999), st.integers(1, 12), st.integers(1, 31), st.integers(0, 23), st.integers(0, 59),
    st.integers(0, 59), st.from_regex(r"[0-9]{1,6}", fullmatch=True),
    st.sampled_from(["Z", "+00:00", "-05:00", "+0930", "+23:59", "-12:00:30", "+01:02:03.5", "-010203.000001"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(stamps, min_size=20, max_size=60))
def test_normalize_agrees_with_strptime(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "birthdate string")
    got = [r["birthdate"] for r in normalize_birthdate(df).collect()]
    assert got == [_python_normalize(v) for v in values]


def test_last_login_ignores_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("id"))
    a = {r["id"]: r["lastLogin"] for r in random_last_login(df.repartition(7), NOW, 5).collect()}
    b = {r["id"]: r["lastLogin"] for r in random_last_login(df.coalesce(1), NOW, 5).collect()}
    assert a == b
    offsets = [(NOW.replace(tzinfo=None) - dt.datetime.fromisoformat(v)).total_seconds() for v in a.values()]
    assert min(offsets) >= 60 and max(offsets) < 172860
    # Spread over the whole range: every eighth of it is hit.
    assert len({int((o - 60) // 21600) for o in offsets}) == 8


@pytest.mark.parametrize("offset,micros", [
    ("Z", 0), ("+05:30", 19_800_000_000), ("-0130", -5_400_000_000), ("+053015", 19_815_000_000),
    ("-053015.25", -19_815_250_000), ("+05:30:15.000001", 19_815_000_001)])
def test_offsets_are_read_in_every_form(spark, offset, micros):
    df = spark.createDataFrame([(f"1990-01-01T00:00:00.0{offset}",)], "b string")
    assert df.select(offset_micros(F.col("b"))).first()[0] == micros


def test_enrichment_is_one_stage_without_python(spark):
    df = spark.createDataFrame([("u1", "1990-01-01T00:00:00.0Z")], "id string, birthdate string")
    plan = enrich_users(df, now=NOW)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
