"""Exact nearest-rank quantiles per group without gathering a group in one task.

The q-quantile of n values is the value of rank ceil(q * n) in ascending
order.  A first pass draws approximate quantiles with a known rank error and
brackets each answer between two of them; a second pass counts the values
below each bracket and ranks only the few values inside it.  Equal values are
counted first and ranked as one, so no task ever holds more than a bracket's
worth of different values, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def nearest_rank_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    qs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Rows (group, q, value, n): exact nearest-rank quantiles of ``value`` per ``group``.

    Null values are ignored.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    margin = 2.0 / accuracy
    levels = []
    for q in qs:
        levels += [max(0.0, q - margin), min(1.0, q + margin)]
    stats = vals.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", levels, accuracy).alias("bounds"),
    )
    brackets = stats.select(
        "g",
        "n",
        F.array(*[
            F.struct(
                F.lit(float(q)).alias("q"),
                F.col("bounds")[2 * i].alias("lo"),
                F.col("bounds")[2 * i + 1].alias("hi"),
                F.greatest(F.lit(1), F.ceil(F.lit(float(q)) * F.col("n")).cast("bigint")).alias("k"),
            )
            for i, q in enumerate(qs)
        ]).alias("br"),
    )
    counted = vals.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    per_q = counted.join(brackets, "g").select("g", "n", "v", "c", F.explode("br").alias("b"))
    below = per_q.groupBy("g", F.col("b.q").alias("q")).agg(
        F.coalesce(F.sum(F.when(F.col("v") < F.col("b.lo"), F.col("c"))), F.lit(0)).alias("below"),
        F.first("b.k").alias("k"),
        F.first("n").alias("n"),
    )
    inside = per_q.where((F.col("v") >= F.col("b.lo")) & (F.col("v") <= F.col("b.hi"))).select(
        "g", F.col("b.q").alias("q"), "v", "c"
    )
    w = Window.partitionBy("g", "q").orderBy("v")
    ranked = inside.withColumn("r", F.sum("c").over(w))
    rank = F.col("k") - F.col("below")
    return (
        ranked.join(below, ["g", "q"])
        .where((F.col("r") >= rank) & (F.col("r") - F.col("c") < rank))
        .select(F.col("g").alias(group), "q", F.col("v").alias(value), "n")
    )


def nearest_rank_sql(value: str, q: float) -> str:
    """DuckDB expression for the nearest-rank quantile of ``value``."""
    return f"quantile_disc({value}, {q})"


