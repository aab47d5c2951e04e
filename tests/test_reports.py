"""Jobs without a SQL statement, checked by brute force, bounds or round trips."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from ingestkit.operators.anomaly import hourly_volume, landing_volume_anomaly
from ingestkit.operators.approx import approx_birth_year_quantiles, approx_distinct_ids_daily, approx_hot_ids
from ingestkit.operators.identity import connected_groups
from ingestkit.operators.sampling import audit_sample, per_file_review_sample
from ingestkit.plans.ingest import notified_file_ingest
from ingestkit.functions.birthdate import birthdate_date
from ingestkit.sources.landing import land_jsonl, landing_instant, read_jsonl
from ingestkit.sources.synthetic import synthetic_users
from ingestkit.sources.tables import read_table
from ingestkit.session import new_work_dir
from ingestkit.schema import USER_COLUMNS, USER_SCHEMA
from ingestkit.streaming.volume import landing_volume_watermarked


def test_hot_ids_within_bounds(spark, tables):
    recs = read_table(spark, tables, "user_records")
    n = recs.count()
    exact = {r["id"]: r["c"] for r in recs.where("id IS NOT NULL AND id <> ''").groupBy("id").agg(F.count("*").alias("c")).collect()}
    got = {r["id"]: r["est_records"] for r in approx_hot_ids(spark, tables).collect()}
    assert {i for i, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[i] >= 0.005 * n and abs(exact[i] - e) <= 0.005 * n for i, e in got.items())


def test_distinct_ids_daily_within_five_percent(spark, tables):
    recs = read_table(spark, tables, "user_records").where("id IS NOT NULL AND id <> ''")
    exact = {r["d"]: r["c"] for r in recs.groupBy(F.to_date("landed_at").alias("d")).agg(F.count_distinct("id").alias("c")).collect()}
    got = {r["landing_date"]: r["approx_ids"] for r in approx_distinct_ids_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_birth_quantiles_rank_error(spark, tables):
    dates = sorted(r["d"] for r in read_table(spark, tables, "user_records")
                   .select(birthdate_date(F.col("birthdate")).alias("d")).where("d IS NOT NULL").collect())
    m = len(dates)
    for r in approx_birth_year_quantiles(spark, tables).collect():
        lo = sum(1 for d in dates if d < r["birth_date"])
        hi = sum(1 for d in dates if d <= r["birth_date"])
        target = r["q"] * m
        assert lo - 0.01 * m <= target <= hi + 0.01 * m


def test_audit_sample_size_and_reproducible(spark, tables):
    n = read_table(spark, tables, "user_records").count()
    a = audit_sample(spark, tables, 0.05, seed=7)
    k = a.count()
    assert abs(k - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, audit_sample(spark, tables, 0.05, seed=7).collect()))


def test_review_sample_per_file(spark, tables):
    recs = read_table(spark, tables, "user_records")
    lines = {r["file_path"]: r["n"] for r in recs.groupBy("file_path").agg(F.count_distinct("line_no").alias("n")).collect()}
    s = per_file_review_sample(spark, tables, k=5, seed=3)
    per_file = Counter(r["file_path"] for r in s.collect())
    assert per_file == {f: min(5, n) for f, n in lines.items()}
    assert s.groupBy("file_path", "line_no").count().where("count > 1").count() == 0
    source = set(map(repr, recs.select(*s.columns).collect()))
    assert set(map(repr, s.collect())) <= source
    assert sorted(map(repr, s.collect())) == sorted(map(repr, per_file_review_sample(spark, tables, 5, 3).collect()))


def test_components_follow_chains(spark):
    # a-b share a username key, b-c a person key, c-d another; e-f separate; g alone.
    edges = spark.createDataFrame(
        [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("c", "k3"), ("d", "k3"), ("e", "k4"), ("f", "k4")],
        "id string, key string",
    )
    got = {r["id"]: r["group_id"] for r in connected_groups(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e"}


def test_jsonl_round_trip_keeps_values(spark):
    # Made-up values with awkward characters.
    values = [("x", " padded ", "line\nbreak", "é vs é", " sep", "", None, "tab\t", '"q"', "\\", "00501", "z")]
    df = spark.createDataFrame(values, USER_SCHEMA)
    root = new_work_dir(spark, "land")
    folder = land_jsonl(df, root, at=dt.datetime(2024, 1, 2, 3, 4, 5, 678000))
    assert folder.endswith("/users/20240102T030405678Z")
    assert [tuple(r) for r in read_jsonl(spark, folder).collect()] == values
    text = spark.read.text(folder).first()["value"]
    assert '"city":null' in text.replace(" ", "") or "null" in text
    assert landing_instant(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)) == "20240102T000000000Z"


def test_synthetic_users_shape(spark):
    a = synthetic_users(spark, 20000, seed=1)
    assert a.columns == USER_COLUMNS[:10]
    assert a.select("id").distinct().count() == 20000
    row = a.first()
    assert all(isinstance(row[c], str) and row[c] for c in a.columns)
    assert a.where(~F.col("birthdate").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")).count() == 0
    b = synthetic_users(spark, 20000, seed=1).repartition(3)
    assert a.exceptAll(b).count() == 0


def test_anomaly_flags_a_spike(spark, tmp_path):
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(hours=h), ) for h in range(24 * 28) for _ in range(10)]
    rows += [(base + dt.timedelta(days=14, hours=5),)] * 500
    df = spark.createDataFrame(rows, "landed_at timestamp")
    assert hourly_volume(df).count() == 24 * 28
    df.withColumn("id", F.lit("x")).write.parquet(f"{tmp_path}/user_records.parquet")
    flagged = [r["window_start"] for r in landing_volume_anomaly(spark, str(tmp_path)).where("is_anomaly").collect()]
    assert flagged == [base + dt.timedelta(days=14, hours=5)]


def test_watermark_drops_rows_older_than_a_closed_window(spark, tmp_path):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from ingestkit.schema import RECORD_SCHEMA

    folder = f"{tmp_path}/user_records.parquet"
    t = dt.datetime(2024, 1, 1, 12)

    def rec(at):
        return tuple([None] * 12) + ("f", 0, at.replace(tzinfo=dt.timezone.utc))

    # Each file arrives after the stream has taken the one before; Spark's filter for late rows lags one batch.
    hours = lambda n: dt.timedelta(hours=n)
    os.makedirs(folder)
    for i, rows in enumerate([[rec(t), rec(t + hours(3))], [rec(t + hours(3))], [rec(t - hours(1)), rec(t + hours(2.5))]]):
        cols = list(zip(*rows))
        arrays = [pa.array(c, pa.string()) for c in cols[:13]]
        arrays += [pa.array(cols[13], pa.int64()), pa.array(cols[14], pa.timestamp("us", tz="UTC"))]
        pq.write_table(pa.Table.from_arrays(arrays, names=RECORD_SCHEMA.fieldNames()), f"{folder}/b{i}.parquet")
        result = landing_volume_watermarked(spark, str(tmp_path), work=f"{tmp_path}/work")
    out = {r["window_start"]: r["records"] for r in result.collect()}
    # The last file's 11:00 row lies in a window that closed before the watermark
    # (15:00 - 1 hour) and is dropped; its 14:30 row is not.
    assert out == {t: 1, t + hours(3): 2, t + hours(2): 1}


def test_watermark_keeps_everything_in_one_batch(spark, tables):
    out = landing_volume_watermarked(spark, tables)
    recs = read_table(spark, tables, "user_records")
    # One table file is one micro-batch, so nothing is late and the counts are exact.
    exact = {r["h"]: r["c"] for r in recs.groupBy(F.date_trunc("hour", "landed_at").alias("h")).agg(F.count("*").alias("c")).collect()}
    assert {r["window_start"]: r["records"] for r in out.collect()} == exact


def test_notified_ingest_loads_only_first_records(spark, tables):
    out = notified_file_ingest(spark, tables)
    assert out.count() == out.select("id").distinct().count()
    stored = read_table(spark, tables, "stored_users")
    assert out.count() >= stored.count()
    assert set(out.columns) == set(USER_COLUMNS)
