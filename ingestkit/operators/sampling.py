"""Reproducible samples of landed records for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.schema import RECORD_COLUMNS
from ingestkit.session import use_utc
from ingestkit.sources.tables import read_table

DEFAULT_SEED = 42


def audit_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each landed row independently with probability ``fraction`` (Bernoulli sample).

    The draw is a hash of the seed, the file, the line and, for repeats of a
    line, the number of the copy, so the same seed and rows give the same
    sample however the table is stored and split.
    """
    use_utc(spark)
    rows = read_table(spark, root, "user_records").select(*RECORD_COLUMNS)
    copies = rows.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    each = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), "file_path", "line_no", "_copy"), F.lit(1 << 30)) / float(1 << 30)
    return each.where(draw < fraction).select(*RECORD_COLUMNS)


def per_file_review_sample(spark: SparkSession, root: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to ``k`` random distinct lines of every landed file.

    Each line gets a priority hashed from the seed and its position, and the
    ``k`` lowest win per file.  Spark applies the per-file limit before the
    shuffle as well as after it, so a bulk file sends at most ``k`` rows per
    input partition.  Copies of a line share its priority and rank; only one
    of them is kept.
    """
    use_utc(spark)
    df = read_table(spark, root, "user_records").select(*RECORD_COLUMNS)
    priority = F.xxhash64(F.lit(seed), F.col("file_path"), F.col("line_no"))
    w = Window.partitionBy("file_path").orderBy(priority, F.col("line_no"))
    picked = df.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= k)
    return picked.dropDuplicates(["file_path", "line_no"]).select(*RECORD_COLUMNS)
