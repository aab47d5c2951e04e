"""Object keys decoded once, and notification records resolved to paths."""

import urllib.parse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ingestkit.functions.urls import percent_decode
from ingestkit.operators.notifications import first_delivery, notification_records
from ingestkit.schema import NOTIFICATION_SCHEMA

KEYS = [
    ("users/2024-01-02T03%3A04%3A05.678Z.json", "users/2024-01-02T03:04:05.678Z.json"),
    ("a+b.json", "a+b.json"),
    ("a%2Bb.json", "a+b.json"),
    ("a%20b.json", "a b.json"),
    ("caf%C3%A9.json", "café.json"),
    ("100%.json", "100%.json"),
    ("a%3A%zz", "a:%zz"),
    ("a%253A", "a%3A"),
    ("%FF%41", "�A"),
    ("%%41", "%A"),
]


@pytest.mark.parametrize("key,expected", KEYS)
def test_decode_cases(spark, key, expected):
    df = spark.createDataFrame([(key,)], "k string")
    assert df.select(percent_decode(df["k"]).alias("d")).first()["d"] == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ab+%:/é 0123456789ABCDEFzZ", max_size=12), min_size=10, max_size=40))
def test_decode_agrees_with_unquote(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r["d"] for r in df.select(percent_decode(df["k"]).alias("d")).collect()]
    assert got == [urllib.parse.unquote(k, errors="replace") for k in keys]


def _note(mid, t, keys):
    recs = None if keys is None else [{"eventName": "ObjectCreated:Put", "eventTime": None,
                                       "s3": {"bucket": {"name": "landing"}, "object": {"key": k, "size": 1, "sequencer": "0"}}}
                                      for k in keys]
    return (mid, t, recs)


def test_records_first_only_and_redeliveries(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    rows = [_note("m1", t0, ["a%3Ab.json", "tmp/x"]), _note("m2", t0, []), _note("m3", t0, None),
            _note("m1", t0, ["a%3Ab.json", "tmp/x"])]
    df = spark.createDataFrame(rows, NOTIFICATION_SCHEMA)
    every = notification_records(df).collect()
    assert sorted((r["message_id"], r["position"], r["path"]) for r in every) == [
        ("m1", 0, "s3://landing/a:b.json"), ("m1", 0, "s3://landing/a:b.json"),
        ("m1", 1, "s3://landing/tmp/x"), ("m1", 1, "s3://landing/tmp/x")]
    first = notification_records(first_delivery(df), first_only=True).collect()
    assert [(r["message_id"], r["path"]) for r in first] == [("m1", "s3://landing/a:b.json")]
    assert first_delivery(df).count() == 3
