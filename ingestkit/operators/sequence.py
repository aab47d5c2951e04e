"""Ranks and running totals that stay balanced under skewed keys.

A window partitioned by key sends every row of a key to one task, so a key
holding a third of the data would stall a whole stage.  These helpers
range-partition on (key, order) instead: Spark samples the sort key, so one
hot key is cut into several ranges, each ranked locally.  Only the first key
of a range can have begun in an earlier one, so the counts that shift ranks
are about one row per range.

The range-partitioned frame is written once as a table in the session's
checkpoint folder: range boundaries come from sampling, so every later
branch must read the same partitioned copy to agree on which range a row
belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.session import materialize


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def in_key_ranges(df: DataFrame, key: str, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """Deal the rows into ranges of (key, order).  Copies of a row meet there, so ``distinct`` needs no shuffle afterwards."""
    return df.repartitionByRange(partitions or _partitions(df), F.col(key), *order)


def rank_within_key(df: DataFrame, key: str, order: Sequence[Column | str], name: str = "rank",
                    partitions: int | None = None, ranged: bool = False) -> DataFrame:
    """Add ``name``: 1-based position of each row within its key in ``order``.

    Rows must be distinct in (key, order); ties get distinct ranks in an
    arbitrary order.  Rows with a null key are left out.  With ``ranged`` the rows
    already lie as :func:`in_key_ranges` deals them.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    dealt = df if ranged else in_key_ranges(df, key, order, partitions)
    ranged = materialize(dealt.where(F.col(key).isNotNull()).withColumn("_pid", F.spark_partition_id()), "ranked")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", key).orderBy(*order_cols))
    )
    first_keys = ranged.groupBy("_pid").agg(F.min(key).alias(key)).select(key).distinct()
    counts = ranged.join(F.broadcast(first_keys), key, "left_semi").groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    return (
        local.join(F.broadcast(offsets), ["_pid", key], "left")
        .withColumn(name, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def global_rank_and_running_sum(df: DataFrame, order: Sequence[Column | str], value: str,
                                rank_name: str = "rank", sum_name: str = "running",
                                partitions: int | None = None) -> DataFrame:
    """Add a global 1-based rank in ``order`` and the running sum of ``value``.

    The frame is range-partitioned on ``order``; each range is ranked and
    summed locally and shifted by the totals of the ranges before it (one row
    per range, so that step is tiny).
    """
    n = partitions or _partitions(df)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = materialize(df.repartitionByRange(n, *order_cols).withColumn("_pid", F.spark_partition_id()), "ranked")
    w = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_lr", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols))).withColumn(
        "_ls", F.sum(value).over(w)
    )
    totals = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_pn"), F.sum(value).alias("_ps"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_ro"),
        F.coalesce(F.sum("_ps").over(before), F.lit(0)).alias("_so"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_name, (F.col("_lr") + F.col("_ro")).cast("bigint"))
        .withColumn(sum_name, F.col("_ls") + F.col("_so"))
        .drop("_pid", "_lr", "_ls", "_ro", "_so")
    )
