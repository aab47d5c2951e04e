"""Whole-row upserts into the keyed table, replays and key checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ingestkit.operators.keyed import KeyedTable, upsert_merge
from ingestkit.session import new_work_dir

COLS = ["id", "city", "zip"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_batches_replace_whole_rows_and_replay(spark):
    table = KeyedTable(spark, new_work_dir(spark, "keyed"), columns=COLS)
    b0 = spark.createDataFrame([("a", "Oslo", "01"), ("b", "Lima", "02")], "id string, city string, zip string")
    table.write_batch(b0, 0)
    # Batch 1 lacks the zip column; line order decides between the two "c" rows.
    b1 = spark.createDataFrame([("b", "Kyiv", 0), ("c", "Pune", 1), ("c", "Rome", 2)], "id string, city string, line long")
    table.write_batch(b1, 1, order=F.col("line"))
    expected = [("a", "Oslo", "01"), ("b", "Kyiv", None), ("c", "Rome", None)]
    assert _rows(table.current()) == expected
    table.write_batch(b1, 1, order=F.col("line"))
    assert _rows(table.current()) == expected
    bad = spark.createDataFrame([("", "X", "1"), (None, "Y", "2")], "id string, city string, zip string")
    with pytest.raises(Exception, match="null or empty key"):
        table.write_batch(bad, 2)
    assert table.batch_ids() == [0, 1]
    assert _rows(table.current()) == expected


def test_merge_keeps_untouched_and_ignores_bad_keys(spark):
    base = spark.createDataFrame([("a", "Oslo", "01"), ("b", "Lima", "02")], "id string, city string, zip string")
    changes = spark.createDataFrame(
        [("b", None, "9", 2), ("b", "Kyiv", None, 1), ("", "Nowhere", "0", 3), (None, "Null", "0", 4),
         ("B", "Upper", "3", 5), (" b", "Padded", "4", 6)],
        "id string, city string, zip string, n long",
    )
    out = upsert_merge(base, changes, columns=COLS, order=F.col("n"))
    assert _rows(out) == [(" b", "Padded", "4"), ("B", "Upper", "3"), ("a", "Oslo", "01"), ("b", None, "9")]


def _frame(spark, *rows):
    return spark.createDataFrame(rows, "id string, city string, zip string")


def test_the_table_adopts_its_snapshots(spark):
    table = KeyedTable(spark, new_work_dir(spark, "compact"), base=_frame(spark, ("a", "Oslo", "01"), ("b", "Lima", "02")), columns=COLS)
    table.write_batch(_frame(spark, ("b", "Kyiv", "9"), ("c", "Pune", "3")), 1)
    before = table.current()
    expected = [("a", "Oslo", "01"), ("b", "Kyiv", "9"), ("c", "Pune", "3")]
    assert table.compact() == 1 and table.batch_ids() == []
    assert _rows(before) == _rows(table.current()) == expected  # a reader from before the switch sees every row once, too
    table.write_batch(_frame(spark, ("a", "Rome", "7")), 2)
    assert table.batch_ids() == [2]
    fresh = KeyedTable(spark, table.path, columns=COLS)  # the base is in the snapshot now
    assert _rows(fresh.current()) == [("a", "Rome", "7"), *expected[1:]]
    assert fresh.compact() == 2 and _rows(table.current()) == [("a", "Rome", "7"), *expected[1:]]


def test_loads_that_overlap_a_compaction_are_kept(spark, monkeypatch):
    table = KeyedTable(spark, new_work_dir(spark, "overlap"), columns=COLS)
    table.write_batch(_frame(spark, ("a", "Oslo", "01")), 1)
    late = KeyedTable(spark, table.path, columns=COLS)
    steps = iter([0, 1])  # it begins before the switch and ends after it
    monkeypatch.setattr(late, "snapshot", lambda: next(steps))
    assert table.compact() == 1
    late.write_batch(_frame(spark, ("b", "Lima", "02")), 2)
    assert _rows(table.current()) == [("a", "Oslo", "01"), ("b", "Lima", "02")]
    assert table.compact() == 2 and table.compact() == 3
    assert _rows(table.current()) == [("a", "Oslo", "01"), ("b", "Lima", "02")]
    steps = iter([0, 3, 3])  # two snapshots behind when it ends
    monkeypatch.setattr(late, "snapshot", lambda: next(steps))
    late.write_batch(_frame(spark, ("c", "Pune", "03")), 3)
    assert _rows(table.current()) == [("a", "Oslo", "01"), ("b", "Lima", "02"), ("c", "Pune", "03")]


def _leaves(plan):
    found, stack = [], [plan]
    while stack:
        node = stack.pop()
        name = node.getClass().getSimpleName()
        stack += [node.executedPlan()] if name == "AdaptiveSparkPlanExec" else [node.plan()] if name.endswith("QueryStageExec") else []
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "FileSourceScanExec":
            found.append(node)
    return found


def test_merging_does_not_shuffle_the_snapshot_and_lookups_skip_files(spark):
    table = KeyedTable(spark, new_work_dir(spark, "bucketed"), columns=COLS)
    many = spark.range(40_000).select(F.md5(F.col("id").cast("string")).alias("id"), F.lit("Oslo").alias("city"), F.lit("1").alias("zip"))
    table.write_batch(many, 1)
    table.compact(buckets=16)
    key = many.first()["id"]
    found = table.lookup([key, "missing"])
    assert list(map(tuple, found.collect())) == [(key, "Oslo", "1")]
    read = sum(scan.metrics().apply("numOutputRows").value() for scan in _leaves(found._jdf.queryExecution().executedPlan()))
    assert 0 < read < 40_000 / 4
    table.write_batch(many.limit(100), 2)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = table.current()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    snapshot_side = plan.split("SortMergeJoin")[1].split("Exchange")[0]
    assert "FileScan" in snapshot_side and "SelectedBucketsCount: 16 out of 16" in snapshot_side


def test_rows_of_a_single_batch_are_not_grouped_again(spark):
    table = KeyedTable(spark, new_work_dir(spark, "single"), columns=COLS, base=_frame(spark, ("a", "Oslo", "01"), ("b", "Lima", "02")))
    grouped = lambda: "Aggregate" in table.current()._jdf.queryExecution().optimizedPlan().toString()
    rows = [("b", "Kyiv", None, 2), ("b", "Rome", "7", 1), ("c", None, None, 1), ("", "Nowhere", "0", 3), (None, "Null", "0", 4), ("b", "Kyiv", None, 2)]
    batch = spark.createDataFrame(rows, "id string, city string, zip string, n long")
    table.write_batch(batch, 1, order=F.col("n"), quarantine=True)
    assert not grouped()
    assert _rows(table.current()) == [("a", "Oslo", "01"), ("b", "Kyiv", None), ("c", None, None)]
    table.write_batch(_frame(spark, ("c", "Pune", "3")), 2)
    assert grouped()
    assert _rows(table.current()) == [("a", "Oslo", "01"), ("b", "Kyiv", None), ("c", "Pune", "3")]


def test_landing_order_decides_whatever_batch_comes_last(spark):
    table = KeyedTable(spark, new_work_dir(spark, "by-landing"), columns=COLS, by_landing=True, base=_frame(spark, ("a", "Base", ""), ("z", "Base", "")))
    schema = "id string, city string, landed_at timestamp, file_path string, line_no long"
    day = lambda n: dt.datetime(2024, 1, n)
    table.write_batch(spark.createDataFrame([("a", "new", day(3), "f", 1), ("b", "old", day(1), "f", 1)], schema), 1, order=F.col("line_no"))
    for n in range(2):
        table.write_batch(spark.createDataFrame([("a", "old", day(2), "f", 9), ("b", "new", day(1), "f", 2)], schema), 2 + n, order=F.col("line_no"))
        assert _rows(table.current()) == [("a", "new", None), ("b", "new", None), ("z", "Base", "")]
        table.compact()


def test_a_snapshot_counts_once_it_is_complete_and_batches_are_not_listed_for_it(spark, monkeypatch):
    table = KeyedTable(spark, new_work_dir(spark, "keyed-notes"), columns=COLS)
    table.write_batch(spark.createDataFrame([("a", "Oslo", "01")], "id string, city string, zip string"), 1)
    table.compact()
    jvm, fs = table._fs()
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{table.path}/notes/2.json")).close()  # as of a compaction that goes on
    monkeypatch.setattr(table, "_numbers", None)
    assert table.snapshot() == 1
