"""Operational reports over loader runs (``job_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.keys import is_writable_key, strip_space
from ingestkit.functions.paths import seconds_between
from ingestkit.functions.urls import decode_sql, percent_decode
from ingestkit.operators.quantiles import nearest_rank_quantiles
from ingestkit.plans.ingest import INVALID_ARGUMENTS
from ingestkit.session import use_utc
from ingestkit.sources.tables import read_table

FAILED_STATES = ["FAILED", "TIMEOUT", "STOPPED"]


def _runs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "job_runs")


def run_outcome_daily(spark: SparkSession, root: str) -> DataFrame:
    """Runs per UTC start date and final state."""
    return (
        _runs(spark, root)
        .groupBy(F.to_date("started_on").alias("run_date"), "run_state")
        .agg(F.count(F.lit(1)).alias("runs"))
    )


def error_head(c):
    """First line of an error message, surrounding white space removed."""
    return strip_space(F.regexp_extract(c, r"^([^\r\n]*)", 1))


def run_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs that did not succeed, grouped by state and first line of the error."""
    return (
        _runs(spark, root)
        .where(F.col("run_state").isin(FAILED_STATES))
        .groupBy("run_state", F.when(F.col("error_message").isNotNull(), error_head(F.col("error_message"))).alias("error_head"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min("started_on").alias("first_started"),
            F.max("started_on").alias("last_started"),
        )
    )


def run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact p50, p90, p99 and maximum of finished run durations per state."""
    done = _runs(spark, root).where(F.col("completed_on").isNotNull()).select(
        "run_state", seconds_between(F.col("completed_on"), F.col("started_on")).alias("duration")
    )
    qs = nearest_rank_quantiles(done, "run_state", "duration", [0.5, 0.9, 0.99])
    wide = qs.groupBy("run_state").agg(
        F.first("n").alias("runs"),
        F.max(F.when(F.col("q") == 0.5, F.col("duration"))).alias("p50"),
        F.max(F.when(F.col("q") == 0.9, F.col("duration"))).alias("p90"),
        F.max(F.when(F.col("q") == 0.99, F.col("duration"))).alias("p99"),
    )
    top = done.groupBy("run_state").agg(F.max("duration").alias("max_s"))
    return wide.join(top, "run_state").select("run_state", "runs", "p50", "p90", "p99", "max_s")


def run_retry_chains(spark: SparkSession, root: str) -> DataFrame:
    """Per input path: runs, highest attempt, final state and first and last start."""
    return (
        _runs(spark, root)
        .where(is_writable_key(F.col("s3_object")))
        .groupBy(percent_decode(F.col("s3_object")).alias("path"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.max("attempt").alias("max_attempt"),
            F.max_by("run_state", F.struct("started_on", "run_id")).alias("final_state"),
            F.min("started_on").alias("first_started"),
            F.max("started_on").alias("last_started"),
        )
    )


def run_argument_check(spark: SparkSession, root: str) -> DataFrame:
    """Each run's arguments checked as the loader checks them, and the file its path names."""
    valid = F.coalesce(is_writable_key(F.col("s3_object")) & is_writable_key(F.col("table_name")), F.lit(False))
    return _runs(spark, root).select(
        "run_id",
        valid.alias("valid"),
        F.when(valid, percent_decode(F.col("s3_object"))).alias("path"),
        F.when(~valid, F.lit(INVALID_ARGUMENTS)).alias("message"),
    )


# SQL for DuckDB stating the same results over the same tables.
RUN_OUTCOME_DAILY_SQL = """
SELECT CAST(started_on AT TIME ZONE 'UTC' AS DATE) AS run_date, run_state, count(*) AS runs
FROM job_runs GROUP BY 1, 2
"""

RUN_ERROR_SUMMARY_SQL = """
SELECT run_state,
       CASE WHEN error_message IS NOT NULL
            THEN regexp_replace(regexp_extract(error_message, '^([^\\r\\n]*)', 1), '^\\s+|\\s+$', '', 'g') END AS error_head,
       count(*) AS runs, min(started_on) AS first_started, max(started_on) AS last_started
FROM job_runs WHERE run_state IN ('FAILED', 'TIMEOUT', 'STOPPED') GROUP BY 1, 2
"""

RUN_DURATION_QUANTILES_SQL = """
SELECT run_state, count(*) AS runs, quantile_disc(d, 0.5) AS p50, quantile_disc(d, 0.9) AS p90,
       quantile_disc(d, 0.99) AS p99, max(d) AS max_s
FROM (SELECT run_state, (epoch_us(completed_on) - epoch_us(started_on)) / 1e6 AS d
      FROM job_runs WHERE completed_on IS NOT NULL)
GROUP BY run_state
"""

RUN_RETRY_CHAINS_SQL = f"""
SELECT {decode_sql('s3_object')} AS path, count(*) AS runs, max(attempt) AS max_attempt,
       arg_max(run_state, (started_on, run_id)) AS final_state,
       min(started_on) AS first_started, max(started_on) AS last_started
FROM job_runs WHERE s3_object IS NOT NULL AND s3_object <> '' GROUP BY 1
"""

RUN_ARGUMENT_CHECK_SQL = f"""
SELECT run_id, v AS valid, CASE WHEN v THEN {decode_sql('s3_object')} END AS path,
       CASE WHEN NOT v THEN 'Invalid arguments' END AS message
FROM (SELECT *, coalesce(s3_object <> '' AND table_name <> '', false) AS v FROM job_runs)
"""
