"""Hours whose landing volume departs from a learned daily and weekly pattern.

Two things are learned apart, as a feed may land files in some hours only:
how likely an hour of the week is to have a landing at all, and how many records
land when it has one.  Volumes are compared on the log scale by medians, so
the abnormal hours themselves hardly shift the pattern.

* An hour with records is scored by its distance from the usual volume, in
  robust standard deviations.
* Empty hours are scored by the chance of the whole run of empty hours that they
  belong to, put on the same scale: a quiet night is normal, the same silence at
  noon is not.

All windows run over one row per hour, whatever the number of records.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.session import materialize, use_utc
from ingestkit.sources.tables import read_table

THRESHOLD = 3.5
#: Weeks of the daily pattern that count with each hour of the week, and the most certain that a landing can be.
PRIOR_WEEKS, SUREST = 3, 0.99
#: Least spread of log volumes, so that a very even feed is not flagged for trifles.
LEAST_SPREAD = 0.25

log = logging.getLogger(__name__)


def every_hour(counts: DataFrame) -> DataFrame:
    """``window_start, records`` for every hour from the first to the last one, 0 where nothing landed."""
    span = counts.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).where("lo IS NOT NULL")
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("window_start"))
    return grid.join(counts, "window_start", "left").select("window_start", F.coalesce("records", F.lit(0)).alias("records"))


def hourly_volume(records: DataFrame) -> DataFrame:
    """Records landed in every hour between the first and last landing."""
    return every_hour(records.groupBy(F.date_trunc("hour", "landed_at").alias("window_start")).agg(F.count(F.lit(1)).alias("records")))


def volume_scores(hours: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``expected``, ``score`` and ``is_anomaly`` of every ``window_start, records`` row of a gapless hour grid."""
    median = lambda c: F.percentile_approx(c, 0.5, 10_000)
    everywhere, of_day, of_week = Window.partitionBy(), Window.partitionBy("hod"), Window.partitionBy("dow", "hod")
    busy = F.col("records") > 0
    volume = F.when(busy, F.log1p("records"))
    share = F.avg(busy.cast("int"))
    n = F.count(F.lit(1)).over(of_week)
    known = hours.withColumns({"dow": F.dayofweek("window_start"), "hod": F.hour("window_start")}).withColumns({
        "chance": F.least((share.over(of_week) * n + share.over(of_day) * PRIOR_WEEKS) / (n + PRIOR_WEEKS), F.lit(SUREST)),
        "daily": median(volume).over(of_day),
    })
    known = known.withColumn("usual", F.col("daily") + F.coalesce(median(volume - F.col("daily")).over(Window.partitionBy("dow")), F.lit(0.0)))
    known = known.withColumn("off", volume - F.col("usual"))
    known = known.withColumn("spread", F.greatest(1.4826 * median(F.abs("off")).over(everywhere), F.lit(LEAST_SPREAD)))
    known = known.withColumn("run", F.sum(busy.cast("int")).over(Window.orderBy("window_start")))
    silence = F.sum(F.when(~busy, -F.log(1 - F.col("chance")))).over(Window.partitionBy("run"))
    scored = known.withColumn("score", F.when(busy, F.col("off") / F.col("spread")).otherwise(-F.sqrt(2 * silence)))
    return scored.select(
        "window_start", "records",
        F.coalesce(F.col("chance") * F.expm1("usual"), F.lit(0.0)).alias("expected"),
        "score", (F.abs("score") > threshold).alias("is_anomaly"),
    )


def landing_volume_anomaly(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every landing hour of the record feed with its expected volume, score and anomaly flag."""
    use_utc(spark)
    return volume_scores(materialize(hourly_volume(read_table(spark, root, "user_records")), "hourly-volume"), threshold)


def incident_hours(reports: DataFrame) -> DataFrame:
    """Hours that a valid report of an outage or a bulk re-export touches."""
    valid = reports.where(
        F.col("kind").isin("outage", "bulk re-export") & ~F.coalesce("withdrawn", F.lit(False)) & (F.col("ended_at") > F.col("started_at"))
    )
    first, last = F.date_trunc("hour", "started_at"), F.date_trunc("hour", F.col("ended_at") - F.expr("INTERVAL '0.000001' SECOND"))
    return valid.select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("window_start")).distinct()


def landing_volume_anomaly_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every hour of the partner feed with the reported truth and the flag, whose precision and recall are logged."""
    use_utc(spark)
    landed = read_table(spark, root, "partner_landings").distinct()
    counts = landed.groupBy(F.date_trunc("hour", "landed_at").alias("window_start")).agg(F.sum("records").alias("records"))
    flagged = volume_scores(materialize(every_hour(counts), "hourly-volume"))
    abnormal = incident_hours(read_table(spark, root, "incident_reports")).withColumn("reported", F.lit(True))
    labelled = flagged.join(abnormal, "window_start", "left").select(
        "window_start", "records", F.coalesce("reported", F.lit(False)).alias("abnormal"), F.coalesce("is_anomaly", F.lit(False)).alias("flagged")
    )
    seen = Observation("flag quality")
    count = lambda c: F.count(F.when(c, 1))
    result = materialize(labelled.observe(
        seen, count(F.col("abnormal") & F.col("flagged")).alias("hits"), count(F.col("flagged")).alias("flagged"), count(F.col("abnormal")).alias("abnormal")
    ), "labelled-hours")
    got = seen.get
    log.info("precision %.3f, recall %.3f", got["hits"] / max(1, got["flagged"]), got["hits"] / max(1, got["abnormal"]))
    return result
