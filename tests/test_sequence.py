"""Skew-safe ranking against a plain window, with one key owning a third of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ingestkit.operators.sequence import global_rank_and_running_sum, in_key_ranges, rank_within_key


def test_rank_within_key_matches_window(spark):
    n = 6000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        (F.col("id") * 7919 % n).alias("t"),
        F.col("id").alias("u"),
    )
    got = rank_within_key(df, "k", ["t", "u"], "r", partitions=16)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("t", "u")))
    assert got.count() == n
    assert got.select("k", "u", "r").exceptAll(want.select("k", "u", "r")).count() == 0


def test_ranks_of_rows_dealt_before(spark):
    """Copies count once, a null key is left out, and a key that owns most rows spans several ranges."""
    rows = [(None, 1), ("", 1), ("a", None), ("a", 2)] + [("hot", i) for i in range(500)] + [("z", 5)]
    df = spark.createDataFrame(rows + rows[:100], "k string, t long")
    dealt = in_key_ranges(df, "k", ["t"], partitions=16).distinct()
    assert str(dealt._jdf.queryExecution().executedPlan()).count("Exchange") == 1
    got = {(r.k, r.t): r.r for r in rank_within_key(dealt, "k", ["t"], "r", ranged=True).collect()}
    assert got == {("", 1): 1, ("a", None): 1, ("a", 2): 2, ("z", 5): 1} | {("hot", i): i + 1 for i in range(500)}


def test_global_rank_and_running_sum(spark):
    df = spark.range(1, 501).select((F.col("id") * 37 % 501).alias("o"), F.lit(2).alias("v"))
    out = global_rank_and_running_sum(df, ["o"], "v", "r", "s", partitions=7).orderBy("o").collect()
    assert [r["r"] for r in out] == list(range(1, 501))
    assert [r["s"] for r in out] == [2 * i for i in range(1, 501)]
