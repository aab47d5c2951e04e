"""Approximate answers with stated error bounds, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.birthdate import birthdate_date
from ingestkit.functions.keys import is_writable_key
from ingestkit.session import use_utc
from ingestkit.sources.tables import read_table

BIRTH_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_distinct_ids_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct landed ids per UTC day from HyperLogLog++ sketches (relative std ``rsd``)."""
    use_utc(spark)
    return (
        read_table(spark, root, "user_records")
        .where(is_writable_key(F.col("id")))
        .groupBy(F.to_date("landed_at").alias("landing_date"))
        .agg(F.approx_count_distinct("id", rsd).alias("approx_ids"))
    )


def approx_birth_year_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of parsable landed birth dates; rank error at most 1/``accuracy`` of the count."""
    use_utc(spark)
    dates = read_table(spark, root, "user_records").select(birthdate_date(F.col("birthdate")).alias("d"))
    q = dates.where(F.col("d").isNotNull()).agg(F.percentile_approx("d", BIRTH_QUANTILES, accuracy).alias("v"))
    levels = F.array(*[F.lit(x) for x in BIRTH_QUANTILES])
    return q.select(F.inline(F.arrays_zip(levels.alias("q"), F.col("v").alias("birth_date")))).select(
        F.col("q").cast("double").alias("q"), F.col("birth_date").cast("date").alias("birth_date")
    )


def _misra_gries(counters: int):
    """Per-partition frequent-item summary: at most ``counters`` ids with lower-bound counts."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        for pdf in batches:
            c = pdf["id"].value_counts()
            counts = c if counts is None else counts.add(c, fill_value=0)
            if len(counts) > 4 * counters:
                counts = _shrink(counts, counters)
        if counts is not None and len(counts):
            counts = _shrink(counts, counters)
            yield pd.DataFrame({"id": counts.index.astype(object), "n": counts.values.astype("int64")})

    return summarize


def _shrink(counts: pd.Series, counters: int) -> pd.Series:
    """Keep the largest ``counters`` counts minus the next largest (the Misra-Gries merge step)."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def approx_hot_ids(spark: SparkSession, root: str, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Ids with at least ``support`` of all landed records, from merged Misra-Gries summaries.

    Each partition keeps at most k = 2/``error`` counters, so memory is
    bounded; summed summaries undercount by at most N/(k+1) < ``error``*N/2.
    Ids whose estimate reaches ``support`` minus that bound are reported, so
    every id at ``support`` appears and none below ``support - error`` does.
    """
    use_utc(spark)
    counters = int(2 / error)
    recs = read_table(spark, root, "user_records")
    total = recs.count()
    ids = recs.where(is_writable_key(F.col("id"))).select("id")
    partial = ids.mapInPandas(_misra_gries(counters), "id string, n long")
    # Summed summaries undercount each id by at most N/(k+1); at most k rows per partition remain.
    reduced = partial.groupBy("id").agg(F.sum("n").alias("est"))
    threshold = (support - error / 2) * total
    return reduced.where(F.col("est") >= F.lit(threshold)).select("id", F.col("est").cast("bigint").alias("est_records"))
