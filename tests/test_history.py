"""Changes of users across the stored table and landed records."""

import datetime as dt

from ingestkit.operators.history import STRETCH, user_change_capture
from ingestkit.schema import RECORD_SCHEMA, USER_SCHEMA
from ingestkit.session import new_work_dir


def write_tables(spark, records, stored):
    """Made-up records (id, city, file, line) and stored users (id, city); all other fields are null."""
    folder, day = new_work_dir(spark, "changes"), dt.datetime(2024, 1, 1)
    rows = [{"id": i, "city": city, "file_path": file, "line_no": line, "landed_at": day} for i, city, file, line in records]
    spark.createDataFrame([tuple(r.get(c) for c in RECORD_SCHEMA.names) for r in rows], RECORD_SCHEMA).write.parquet(f"{folder}/user_records.parquet")
    users = [tuple({"id": i, "city": city}.get(c) for c in USER_SCHEMA.names) for i, city in stored]
    spark.createDataFrame(users, USER_SCHEMA).write.parquet(f"{folder}/stored_users.parquet")
    return folder


def test_changes_of_an_id_with_very_many_versions(spark):
    n = 2 * STRETCH + 5
    hot = [("hot", f"town {i // 2}", "f", i) for i in range(n)]
    others = [("a", "Oslo", "g", 0), ("a", None, "g", 1), ("a", None, "g", 2), ("b", "Lima", "g", 3), ("", "x", "g", 4), (None, "x", "g", 5)]
    folder = write_tables(spark, hot + others + hot[:50] + others, [("hot", "town 0"), ("b", "Lima"), ("c", "Rome")])
    got = {(r.file_path, r.line_no): (r.change_kind, r.changed_fields) for r in user_change_capture(spark, folder).collect()}
    wanted = {("f", i): ("same", []) if i % 2 or not i else ("update", ["city"]) for i in range(n)}
    assert got == wanted | {("g", 0): ("insert", []), ("g", 1): ("update", ["city"]), ("g", 2): ("same", []), ("g", 3): ("same", [])}


def test_rows_cross_the_network_once_to_meet_their_previous_version(spark, tables):
    """Neither side of a join: only the window that compares neighbours and the one that ranks them deal out whole rows."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = str(user_change_capture(spark, tables)._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
