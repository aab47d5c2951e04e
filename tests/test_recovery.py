"""Catching up on missed files and putting lost values back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ingestkit.operators.keyed import KeyedTable
from ingestkit.plans import recovery
from ingestkit.schema import RECORD_SCHEMA, USER_COLUMNS, USER_SCHEMA
from ingestkit.session import new_work_dir
from tests.compare import diff

LOADS = "file_path string, load struct<started_on: timestamp, run_id: string>"


def _user(**fields):
    return tuple({**dict.fromkeys(USER_COLUMNS), **fields}[c] for c in USER_COLUMNS)


def _record(file, line, day, **fields):
    return _user(**fields) + (file, line, dt.datetime(2024, 1, day))


@pytest.mark.parametrize("job, sql", [
    (recovery.missed_file_reload, recovery.MISSED_FILE_RELOAD_SQL),
    (recovery.lost_field_recovery, recovery.LOST_FIELD_RECOVERY_SQL),
])
def test_jobs_match_sql(spark, tables, duck, odd_tables, duck_odd, job, sql):
    assert diff(job(spark, tables), duck, sql) == ""
    assert diff(job(spark, odd_tables), duck_odd, sql) == ""


def test_missed_records_do_not_replace_newer_ones(spark):
    records = spark.createDataFrame([
        _record("missed", 0, 2, id="a", city="missed"), _record("loaded", 0, 3, id="a", city="newer"),
        _record("missed", 1, 2, id="b", city="missed"), _record("old", 0, 1, id="b", city="older"),
        _record("missed", 2, 2, id="c", city="first"), _record("missed", 3, 2, id="c", city="second"),
        _record("missed", 4, 2, id="", city="no id"), _record("old", 1, 1, city="no id"),
    ], RECORD_SCHEMA)
    day = dt.datetime(2024, 2, 1)
    loads = spark.createDataFrame([("loaded", (day, "1")), ("old", (day, "2")), ("gone", (day, "3"))], LOADS)
    assert [r.file_path for r in recovery.missed_files(records, loads).collect()] == ["missed"]
    found = recovery.records_to_load(records, loads)
    assert found.columns == records.columns
    assert sorted((r.id or "", r.city) for r in found.collect()) == [("", "no id"), ("", "no id"), ("a", "newer"), ("b", "missed"), ("c", "second")]
    assert recovery.records_to_load(records.limit(0), loads).count() == 0


def test_lost_values_come_from_the_latest_version_that_had_them(spark):
    stored = spark.createDataFrame([_user(id="a", city="stored", zip="1", company="x"), _user(id="untouched")], USER_SCHEMA)
    records = spark.createDataFrame([
        _record("f", 0, 1, id="a", zip="2", state="", birthdate="2000-01-02T03:04:05.000Z"), _record("g", 0, 2, id="a", company="y"),
        _record("g", 1, 2, id="b", city="kept"), _record("g", 1, 2, id="b", city="kept"), _record("g", 2, 2, city="no id"),
    ], RECORD_SCHEMA)
    lost = recovery.lost_fields(stored, records)
    assert sorted(tuple(r) for r in lost.drop("id").collect()) == sorted([
        ("birthdate", "2000-01-02", "f", 0), ("city", "stored", None, None), ("state", "", "f", 0), ("zip", "2", "f", 0)], key=str)

    table = KeyedTable(spark, new_work_dir(spark, "restored"), base=stored)
    table.write_batch(records.where("file_path = 'g' AND id IS NOT NULL"), table.next_batch_id(), order=F.col("line_no"))
    for _ in range(2):  # a second time changes nothing
        recovery.restore_fields(table, lost)
        rows = {r.id: r for r in table.current().collect()}
        assert (rows["a"].city, rows["a"].zip, rows["a"].state, rows["a"].company) == ("stored", "2", "", "y")
        assert rows["b"].city == "kept" and len(rows) == 3


def test_only_users_with_changing_gaps_are_searched(spark):
    users = [_user(id="a", city="Oslo"), _user(id="a"), _user(id="b", city="Rome"), _user(id="b", city="Lima"), _user(id="c"), _user(id="d", zip="1"), _user(id="d", city="x")]
    found = recovery.of_changing_users(spark.createDataFrame(users, USER_SCHEMA))
    assert {(r.id, r.city, r.zip) for r in found.collect()} == {("a", "Oslo", None), ("a", None, None), ("d", None, "1"), ("d", "x", None)}
