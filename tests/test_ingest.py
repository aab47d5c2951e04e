"""Loader runs: argument checks, returned counts and observed stage counts."""

import datetime as dt

import pytest

from ingestkit.operators.keyed import KeyedTable
from ingestkit.plans.ingest import backfill, check_arguments, ingest_file
from ingestkit.schema import RECORD_SCHEMA, USER_COLUMNS
from ingestkit.session import new_work_dir

T0 = dt.datetime(2024, 1, 1)


def _rec(i, path, line, at=T0, **fields):
    row = dict.fromkeys(USER_COLUMNS)
    row.update(id=i, birthdate="1971-03-08T04:05:06.789Z", **fields)
    return tuple(row[c] for c in USER_COLUMNS) + (path, line, at)


@pytest.mark.parametrize("path,table", [(None, None), (None, "Users"), ("", "Users"), ("s3://b/k", None), ("s3://b/k", "")])
def test_invalid_arguments(spark, path, table):
    with pytest.raises(ValueError, match="^Invalid arguments$"):
        check_arguments(path, table)
    with pytest.raises(ValueError, match="^Invalid arguments$"):
        ingest_file(spark, path, table, records=None, table_root="/nonexistent")


def test_file_run_returns_records_read(spark):
    rows = [_rec(f"u{i}", "s3://b/users/f1.json", i) for i in range(5)] + [_rec("u0", "s3://b/users/f2.json", 0)]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    n, table = ingest_file(spark, "s3://b/users/f1.json", "Users", records, new_work_dir(spark, "run"))
    assert n == 5
    out = table.current()
    assert out.count() == 5 and set(out.columns) == set(USER_COLUMNS)
    assert {r["birthdate"] for r in out.collect()} == {"1971-03-08"}


def test_backfill_counts_observed_on_the_write(spark):
    rows = [_rec("a", "f1", 0), _rec("a", "f1", 1, firstName="later"), _rec("b", "f1", 2), _rec("", "f1", 3),
            _rec(None, "f1", 4), _rec("a", "f0", 9, dt.datetime(2023, 12, 31), firstName="older")]
    records = spark.createDataFrame(rows + rows[:1], RECORD_SCHEMA)
    base = spark.createDataFrame([("z",) + (None,) * 11], ", ".join(f"{c} string" for c in USER_COLUMNS))
    counts, table = backfill(spark, records, base, new_work_dir(spark, "bf"))
    assert counts.as_rows() == [("loaded", 7), ("quarantined", 2), ("transformed", 5), ("written", 2)]
    got = {r["id"]: r["firstName"] for r in table.current().collect()}
    assert got == {"a": "later", "b": None, "z": None}
    assert isinstance(table, KeyedTable)
