"""Where the loader falls behind: files waiting to be loaded, and users whose stored profile is stale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.functions.keys import is_writable_key
from ingestkit.functions.urls import decode_sql, percent_decode
from ingestkit.operators.keyed import landing_order
from ingestkit.schema import PROFILE_FIELDS
from ingestkit.session import materialize, use_utc
from ingestkit.sources.tables import read_table


def next_full_hour(ts: Column) -> Column:
    """The first full hour at or after ``ts``."""
    return F.date_trunc("hour", ts + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND"))


def file_waits(records: DataFrame, runs: DataFrame) -> DataFrame:
    """(landed, since, until, files, records): files by the full hours at which they wait, ``until`` null if never loaded."""
    files = records.groupBy("file_path").agg(F.min("landed_at").alias("landed"), F.count_distinct("line_no").alias("records"))
    done = runs.where(F.col("run_state") == "SUCCEEDED").select(percent_decode(F.col("s3_object")).alias("file_path"), "completed_on")
    loaded = files.join(done, "file_path").where(F.col("completed_on") >= F.col("landed")).groupBy("file_path").agg(F.min("completed_on").alias("loaded"))
    return files.join(loaded, "file_path", "left").groupBy(
        next_full_hour(F.col("landed")).alias("since"), next_full_hour(F.col("loaded")).alias("until")
    ).agg(F.min("landed").alias("landed"), F.count(F.lit(1)).alias("files"), F.sum("records").alias("records"))


def load_backlog_hourly(spark: SparkSession, root: str) -> DataFrame:
    """For every full hour: landed files and records not loaded yet, and since when the oldest of them waits.

    Files are first counted by the hours between which they wait, so the windows
    below hold rows by hours, not by files.  Of these groups only one that waits
    longer than all earlier landed ones can ever be the oldest, and the hours in
    which each is the oldest do not overlap.
    """
    use_utc(spark)
    waits = materialize(file_waits(read_table(spark, root, "user_records"), read_table(spark, root, "job_runs")), "file-waits")
    hour = F.expr("INTERVAL 1 HOUR")
    span = waits.agg(F.min("since").alias("lo"), F.max("since").alias("hi")).where("lo IS NOT NULL")
    grid = span.select(F.explode(F.sequence("lo", "hi", hour)).alias("as_of"))
    comes = waits.select(F.col("since").alias("as_of"), "files", "records")
    goes = waits.select(F.col("until").alias("as_of"), (-F.col("files")).alias("files"), (-F.col("records")).alias("records"))
    changes = comes.unionByName(goes).groupBy("as_of").agg(F.sum("files").alias("files"), F.sum("records").alias("records"))

    # beyond the last hour shown, all ends are alike
    last = span.select((F.col("hi") + hour).alias("end"))
    earlier = Window.orderBy("landed", F.desc("stop")).rowsBetween(Window.unboundedPreceding, -1)
    longest = waits.join(F.broadcast(last)).withColumn("stop", F.least(F.coalesce("until", "end"), "end")).withColumn("before", F.max("stop").over(earlier))
    first = F.greatest("since", F.coalesce("before", "since"))
    oldest = longest.where(first < F.col("stop")).select("landed", F.explode(F.sequence(first, F.col("stop") - hour, hour)).alias("as_of"))

    so_far = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(changes, "as_of", "left").join(oldest, "as_of", "left").select(
        "as_of",
        F.coalesce(F.sum("files").over(so_far), F.lit(0)).alias("waiting_files"),
        F.coalesce(F.sum("records").over(so_far), F.lit(0)).alias("waiting_records"),
        F.col("landed").alias("oldest_landed"),
    )


def successful_loads(runs: DataFrame, table_name: str) -> DataFrame:
    """(file_path, load): the files that runs loaded into a table, with the place in time of each one's last load."""
    done = runs.where((F.col("run_state") == "SUCCEEDED") & (F.col("table_name") == table_name) & is_writable_key(F.col("s3_object")))
    return done.groupBy(percent_decode(F.col("s3_object")).alias("file_path")).agg(F.max(F.struct("started_on", "run_id")).alias("load"))


def users_stale_after_runs(spark: SparkSession, root: str, table_name: str = "Users") -> DataFrame:
    """Users whose profile after all successful runs is not their latest landed one, with the place of both records.

    A run loads the same rows each time, so only the last run of a path counts.
    """
    use_utc(spark)
    loads = successful_loads(read_table(spark, root, "job_runs"), table_name)
    records = read_table(spark, root, "user_records").where(is_writable_key(F.col("id")))
    row = F.struct("file_path", "line_no", F.struct(*PROFILE_FIELDS).alias("profile"))
    both = records.join(loads, "file_path", "left").groupBy("id").agg(
        F.max_by(row, F.when(F.col("load").isNotNull(), F.struct("load", "line_no"))).alias("loaded"),
        F.max_by(row, landing_order()).alias("latest"),
    )
    return both.where(F.col("loaded").isNull() | ~F.col("loaded.profile").eqNullSafe(F.col("latest.profile"))).select(
        "id",
        F.col("loaded.file_path").alias("loaded_file"), F.col("loaded.line_no").alias("loaded_line"),
        F.col("latest.file_path").alias("latest_file"), F.col("latest.line_no").alias("latest_line"),
    )


# SQL for DuckDB stating the same results over the same tables.
LOAD_BACKLOG_HOURLY_SQL = f"""
WITH f AS (SELECT file_path, min(landed_at) AS landed, count(DISTINCT line_no) AS n FROM user_records GROUP BY 1),
r AS (SELECT {decode_sql('s3_object')} AS path, completed_on FROM job_runs WHERE run_state = 'SUCCEEDED'),
w AS (SELECT file_path, landed, n, min(completed_on) AS loaded
      FROM f LEFT JOIN r ON path = file_path AND completed_on >= landed GROUP BY ALL),
h AS (SELECT unnest(generate_series(date_trunc('hour', min(landed) + INTERVAL '3599.999999 seconds'),
                                    date_trunc('hour', max(landed) + INTERVAL '3599.999999 seconds'), INTERVAL 1 HOUR)) AS as_of FROM f)
SELECT as_of, count(file_path) AS waiting_files, coalesce(sum(n), 0)::BIGINT AS waiting_records, min(landed) AS oldest_landed
FROM h LEFT JOIN w ON landed <= as_of AND (loaded IS NULL OR loaded > as_of) GROUP BY as_of
"""

_PROFILE = ", ".join(PROFILE_FIELDS)

SUCCESSFUL_LOADS_SQL = f"""
SELECT {decode_sql('s3_object')} AS path, started_on, run_id FROM job_runs
WHERE run_state = 'SUCCEEDED' AND table_name = 'Users' AND s3_object <> ''"""

USERS_STALE_AFTER_RUNS_SQL = f"""
WITH u AS (SELECT *, row({_PROFILE}) AS p FROM user_records WHERE id <> ''),
r AS ({SUCCESSFUL_LOADS_SQL}),
l AS (SELECT id, file_path, line_no, p FROM u JOIN r ON path = file_path
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY started_on DESC, run_id DESC, line_no DESC) = 1),
n AS (SELECT id, file_path, line_no, p FROM u
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1)
SELECT n.id, l.file_path AS loaded_file, l.line_no AS loaded_line, n.file_path AS latest_file, n.line_no AS latest_line
FROM n LEFT JOIN l ON l.id = n.id WHERE l.id IS NULL OR l.p IS DISTINCT FROM n.p
"""
