"""Load reports on small inputs made up for each test."""

import datetime as dt

from pyspark.sql import functions as F

from ingestkit.functions.birthdate import utc_date
from ingestkit.operators.anomaly import every_hour, incident_hours, volume_scores
from ingestkit.operators.enrich import map_fields, random_last_login
from ingestkit.operators.quantiles import nearest_rank_quantiles
from ingestkit.plans.archive import archive_landings
from ingestkit.plans.ingest import repeated_load_audit
from ingestkit.schema import RECORD_COLUMNS, RECORD_SCHEMA
from ingestkit.session import new_work_dir

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_a_planted_spike_and_outage_stand_out_of_a_sparse_feed(spark):
    hour = dt.timedelta(hours=1)
    # made-up feed: files from 8 to 17 o'clock only, about 1,000 records an hour
    usual = {i: 1000 + 37 * (i % 11) for i in range(24 * 56) if 8 <= i % 24 < 18}
    spike, outage = 24 * 20 + 10, range(24 * 30 + 9, 24 * 30 + 16)
    landed = {i: 20_000 if i == spike else n for i, n in usual.items() if i not in outage}
    counts = spark.createDataFrame([(START + i * hour, n) for i, n in landed.items()], "window_start timestamp, records long")
    rows = volume_scores(every_hour(counts)).where("is_anomaly").select(F.unix_seconds("window_start")).collect()
    flagged = {int(r[0] - START.timestamp()) // 3600 for r in rows}
    assert {spike, *outage} <= flagged
    assert len(flagged) <= 1 + 7 + 3


def test_incident_hours_end_before_the_closing_instant(spark):
    at = lambda h, m=0: START + dt.timedelta(hours=h, minutes=m)
    rows = [("outage", at(1, 30), at(3), None), ("outage", at(5), at(5), False), ("outage", at(6), at(7), True), ("late file", at(8), at(9), False)]
    reports = spark.createDataFrame(rows, "kind string, started_at timestamp, ended_at timestamp, withdrawn boolean")
    assert sorted(r[0].hour for r in incident_hours(reports).collect()) == [1, 2]


def test_quantiles_of_mostly_equal_values(spark):
    values = [7.0] * 5000 + [float(i) for i in range(100)]
    found = nearest_rank_quantiles(spark.createDataFrame([("a", v) for v in values], "g string, v double"), "g", "v", [0.01, 0.5, 0.999])
    values.sort()
    assert {r["q"]: r["v"] for r in found.collect()} == {0.01: values[50], 0.5: 7.0, 0.999: values[5094]}


def test_fractions_of_an_offset_can_shift_the_day(spark):
    texts = ["2000-01-01T00:00:00.1+00:00:00.5", "2000-01-01T00:00:00.5+00:00:00.5", "2000-01-01T23:30:00.0-0030", "2000-01-01T0:5:0.0+000501"]
    rows = spark.createDataFrame([(t,) for t in texts], "b string").select(utc_date(F.col("b")).cast("string")).collect()
    assert [r[0] for r in rows] == ["1999-12-31", "2000-01-01", "2000-01-02", "1999-12-31"]


def test_without_a_seed_every_run_draws_anew(spark):
    users = spark.createDataFrame([(str(i),) for i in range(50)], "id string")
    draw = lambda **how: [r["lastLogin"] for r in random_last_login(users, START, **how).orderBy("id").collect()]
    assert draw(seed=5) == draw(seed=5)
    assert draw(seed=None) != draw(seed=None)


def test_a_second_load_changes_only_the_stamps(spark, odd_tables):
    rows = repeated_load_audit(spark, odd_tables).collect()
    assert rows and not any(r["profile_changed"] for r in rows)
    times = [(dt.datetime.fromisoformat(r["created_1"]) - dt.datetime.fromisoformat(r["login_1"]),
              dt.datetime.fromisoformat(r["created_2"]) - dt.datetime.fromisoformat(r["login_2"])) for r in rows]
    assert all(60 <= x.total_seconds() < 172_860 for pair in times for x in pair)
    assert sum(a == b for a, b in times) <= len(times) / 1000


def test_failed_fields_keep_their_value(spark):
    df = spark.createDataFrame([("1", "a"), ("x", "b")], "n string, other string")
    kept = map_fields(df, {"n": F.concat(F.col("n").try_cast("int").cast("string"), F.lit("0"))}, keep_on_null=True)
    assert [tuple(r) for r in kept.collect()] == [("10", "a"), ("x", "b")]


def test_archiving_a_day_again_changes_nothing(spark):
    def record(i, day):
        return tuple({"id": str(i), "file_path": "f", "line_no": i, "landed_at": START + dt.timedelta(days=day)}.get(c) for c in RECORD_COLUMNS)

    records = spark.createDataFrame([record(1, 0), record(1, 0), record(2, 1), record(3, 1)], RECORD_SCHEMA)
    path = new_work_dir(spark, "archive")
    first = sorted(map(tuple, archive_landings(records, path).select("line_no", "landing_date").collect()))
    again = archive_landings(records.where("line_no > 1"), path)
    assert first == sorted(map(tuple, again.select("line_no", "landing_date").collect()))
    assert [x[0] for x in first] == [1, 2, 3]
    assert archive_landings(records.limit(0), new_work_dir(spark, "archive")).count() == 0
