"""Erased users are gone from landed files and the users table, and all other records stay as written."""

import datetime as dt

import pytest

from ingestkit.operators.keyed import KeyedTable
from ingestkit.plans.erasure import erase_from_files, erase_users
from ingestkit.session import new_work_dir


def landed(spark, bodies):
    rows = [(f"f{i}", dt.datetime(2024, 1, 1), len((b or "").encode()), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, size_bytes bigint, body string")


def test_files_and_table(spark):
    # made-up users; " A1 " and "a1" are the same person
    bodies = ['{"id": " A1 ", "x": 1.0}\n{"id": "b2"}\n{"id": 7}\n', '[{"id": "b2", "id": "a1"}, {"name": "no id"}]', '{"id": "b2"}\n{"id": "a', "", None]
    users = spark.createDataFrame([("a1", "one"), ("A1", "two"), ("b2", "three"), ("7", "four")], "id string, city string")
    table = KeyedTable(spark, new_work_dir(spark, "erasure-test"), base=users, columns=["id", "city"])
    table.write_batch(spark.createDataFrame([("a1 ", "late"), ("c3", "late")], "id string, city string"), 1)
    requests = spark.createDataFrame([("a1",), ("7",), ("7",), (None,)], "id string")
    found = {r.file_path: (r.erased, r.fragments, r.kept, r.body, r.size_bytes) for r in erase_users(landed(spark, bodies), table, requests).collect()}
    assert found == {"f0": (2, 0, 1, '{"id": "b2"}', 12), "f1": (1, 0, 1, '[{"name": "no id"}]', 19), "f2": (0, 1, 1, '{"id": "b2"}', 12),
                     "f3": (0, 0, 0, "", 0), "f4": (0, 0, 0, None, 0)}
    assert sorted(r.id for r in table.current().collect()) == ["b2", "c3"]


def test_erasing_again_changes_nothing(spark, odd_tables):
    files = spark.read.parquet(f"{odd_tables}/landed_files.parquet")
    requests = spark.read.parquet(f"{odd_tables}/stored_users.parquet").where("id LIKE '%1'")
    once = erase_from_files(files, requests)
    again = erase_from_files(once, requests).collect()
    assert {r.file_path: r.body for r in once.collect()} == {r.file_path: r.body for r in again}
    assert sum(r.erased + r.fragments for r in again) == 0 < once.groupBy().sum("erased").first()[0]
    assert erase_from_files(files.limit(0), requests).count() == 0
