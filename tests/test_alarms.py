"""Alarms for landed files without a loader run: edges of the wait, order of the feeds, restarts."""

import datetime as dt
import os

import pytest

from ingestkit.schema import NOTIFICATION_SCHEMA
from ingestkit.session import new_work_dir
from ingestkit.streaming.alarms import MISSING_RUN_ALARM_SQL, RUN_START_SCHEMA, MissingRunAlarm, missing_run_alarm
from ingestkit.streaming.feeds import table_stream, use_disk_backed_state
from tests.compare import diff

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _at(minutes):
    return START + dt.timedelta(minutes=minutes)


def _message(name, minutes, key):
    record = ("ObjectCreated:Put", None, (("landing",), (key, 1, None)))
    return (name, _at(minutes), [record])


# Messages and runs made up for the test.
MESSAGES = [
    [_message("on time", 0, "a.json"), _message("at the last moment", 0, "b%20b.json"), _message("too late", 0, "c.json")],
    [_message("on time", 0, "a.json"), _message("run before", 20, "d.json"), _message("no key", 21, None), ("empty", _at(22), [])],
    [_message("second try", 40, "c.json"), _message("never", 41, "e.json")] + [_message(f"busy {i}", 41 + i % 9, "busy.json") for i in range(60)],
]
RUNS = [
    [("s3://landing/a.json", _at(1)), ("s3://landing/b%20b.json", _at(15)), ("s3://landing/c.json", _at(15.1))],
    [("s3://landing/d.json", _at(19.9)), (None, _at(20))],
    [("s3://landing/c.json", _at(40)), ("s3://landing/busy.json", _at(45))],
]
LEFT_ALONE = {"too late", "run before", "no key", "never"} | {f"busy {i}" for i in range(60) if i % 9 > 4}


def _land(spark, folder, part, rows, schema):
    path = f"{folder}/part={part}"
    spark.createDataFrame(rows, schema).drop("part").coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (1_000_000 + part, 1_000_000 + part))


@pytest.mark.parametrize("order", ["messages first", "runs first", "together"])
def test_alarms_do_not_depend_on_the_order_of_the_feeds_or_on_restarts(spark, order):
    use_disk_backed_state(spark)
    root = new_work_dir(spark, "feeds").removeprefix("file:")
    for name in ("notifications", "job_runs"):
        os.makedirs(f"{root}/{name}.parquet")
    steps = {
        "messages first": [[("m", 0), ("m", 1), ("m", 2)], [("r", 0), ("r", 1), ("r", 2)]],
        "runs first": [[("r", 0), ("r", 1), ("r", 2)], [("m", 0), ("m", 1), ("m", 2)]],
        "together": [[("m", 0), ("r", 0)], [("m", 1), ("r", 1), ("m", 2), ("r", 2)]],
    }[order]
    work = new_work_dir(spark, "alarm")

    def read():
        # a new object for each step, as after a restart of the job
        alarm = MissingRunAlarm(spark, work, late_seconds=60)
        alarm.read_feeds(table_stream(spark, root, "notifications", NOTIFICATION_SCHEMA, 1), table_stream(spark, root, "job_runs", RUN_START_SCHEMA, 1))
        return alarm

    for step in steps:
        for feed, i in step:
            if feed == "m":
                _land(spark, f"{root}/notifications.parquet", i, MESSAGES[i], NOTIFICATION_SCHEMA)
            else:
                _land(spark, f"{root}/job_runs.parquet", i, RUNS[i], RUN_START_SCHEMA)
        read()
    before = {r.message_id for r in read().alarms().collect()}
    assert before < LEFT_ALONE and "never" not in before
    MissingRunAlarm(spark, work).tick(_at(70))
    found = read().alarms().collect()
    assert len(found) == len({r.message_id for r in found})
    assert {r.message_id for r in found} ^ LEFT_ALONE == set()
    assert all(r.due_at - r.received_at == dt.timedelta(minutes=15) for r in found)
    assert {r.path for r in found if r.message_id in ("no key", "never")} == {None, "s3://landing/e.json"}


def test_alarms_match_sql(spark, tables, duck, odd_tables, duck_odd):
    assert diff(missing_run_alarm(spark, tables), duck, MISSING_RUN_ALARM_SQL) == ""
    assert diff(missing_run_alarm(spark, odd_tables), duck_odd, MISSING_RUN_ALARM_SQL) == ""
