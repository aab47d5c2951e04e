"""Delete runs of lines that have already occurred earlier in the corpus.

A run is ``RUN_LINES`` or more lines in a row, or fewer with more than ``RUN_WORDS``
words, white space at their ends and blank lines aside.  Runs of few lines are
compared whole.  For the others, of each window of that many line hashes the smallest is a
fingerprint, so every run holds one.  Fingerprints that occur more than once
are joined by position and extended line by line in both directions: a line
goes if a run that covers it occurred before, in a smaller ``doc_id`` or
further up.  The first occurrence stays, as do shorter repeats.

Only DataFrame functions are used.  A null text stays null; rows that repeat an
id count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.session import materialize
from ingestkit.sources.tables import read_table

RUN_LINES = 3
#: Removed at both ends of a line before it is compared.
WHITE_SPACE = " \t\r\f\v"
#: Fewer lines are a run as well when they have more words than this.
RUN_WORDS = 50


def line_hashes(docs: DataFrame) -> DataFrame:
    """(doc_id, lines): number, hash and words of every line that is not blank, for documents with any."""
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("i"), F.trim(line, F.lit(WHITE_SPACE)).alias("line")))
    lines = F.transform(F.filter(numbered, lambda x: x["line"] != ""), lambda x: F.struct(x["i"].alias("i"), F.xxhash64(x["line"]).alias("h"), F.size(F.split(x["line"], r"\s+")).alias("words")))
    return docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), lines.alias("lines")).where(F.size("lines") > 0)


def wordy_runs(lines: DataFrame) -> DataFrame:
    """(doc_id, run): the runs of fewer than ``RUN_LINES`` lines that have enough words."""
    n_words = lambda run: F.aggregate(run, F.lit(0), lambda n, line: n + line["words"])

    def of(n: int) -> Column:
        runs = F.transform("lines", lambda _, k: F.slice("lines", k + 1, n))
        return F.filter(runs, lambda run: (F.size(run) == n) & (n_words(run) > RUN_WORDS))

    return lines.select("doc_id", F.explode(F.concat(*map(of, range(1, RUN_LINES)))).alias("run"))


def fingerprints(lines: Column) -> Column:
    """Places, from 1, of the window minima in a list of line hashes."""
    starts = F.sequence(F.lit(1), F.size(lines) - RUN_LINES + 1)
    places = lambda at: F.transform(F.sequence(at, at + RUN_LINES - 1), lambda k: F.struct(F.element_at(lines, k.cast("int"))["h"].alias("h"), k.alias("k")))
    return F.array_distinct(F.transform(starts, lambda at: F.array_min(places(at))["k"]))


def runs_around(lines: Column, k: Column) -> Column:
    """The runs of ``RUN_LINES`` lines that hold the line at ``k``."""
    first, last = F.greatest(F.lit(1), k - RUN_LINES + 1), F.least(k, F.size(lines) - RUN_LINES + 1)
    return F.transform(F.sequence(first, last), lambda at: F.slice(lines, at.cast("int"), RUN_LINES))


def without_lines(lines: Column, gone: Column) -> Column:
    """The stretches of lines between those whose numbers, from 0 and ascending, are in ``gone``."""
    before = lambda k: F.when(k == 0, -1).otherwise(F.get(gone, k - 1))
    after = lambda k: F.coalesce(F.get(gone, k), F.size(lines))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), lambda k: F.slice(lines, before(k) + 2, after(k) - before(k) - 1)))


def repeated_line_numbers(docs: DataFrame) -> DataFrame:
    """(doc_id, gone): numbers of the lines that belong to a run seen before."""
    lines = materialize(line_hashes(docs), "line-hashes")
    several = lines.where(F.size("lines") >= RUN_LINES).select("doc_id", F.transform("lines", lambda x: F.struct(x["i"].alias("i"), x["h"].alias("h"))).alias("lines"))
    # a row for each fingerprint holds the lines around it only, not the whole document
    around = F.transform(fingerprints(F.col("lines")), lambda k: F.struct(F.element_at("lines", k.cast("int"))["h"].alias("print"), runs_around(F.col("lines"), k).alias("runs")))
    prints = several.select("doc_id", F.explode(around).alias("f")).select("doc_id", "f.*")
    common = prints.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("print")
    named = [F.col("doc_id"), F.xxhash64(F.col("run.h")).alias("run"), F.col("run.i").alias("numbers")]
    runs = prints.join(common, "print").select("doc_id", F.explode("runs").alias("run")).select(*named)
    runs = materialize(runs.unionByName(wordy_runs(lines).select(*named)).distinct(), "line-runs")
    place = F.struct("doc_id", F.col("numbers")[0].alias("i"))
    earliest = runs.groupBy("run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = runs.join(earliest, "run").where(place > F.col("first"))
    return later.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("numbers")))).alias("gone"))


def delete_repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_removed): every document without lines of earlier runs."""
    gone = repeated_line_numbers(docs).withColumnRenamed("doc_id", "_id")
    split = docs.select("doc_id", "text", F.split("text", "\n").alias("lines"))
    return split.join(gone, F.coalesce("doc_id", F.lit(-1)) == F.col("_id"), "left").select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(without_lines(F.col("lines"), F.col("gone")), "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without repeated runs of lines."""
    return delete_repeated_runs(read_table(spark, root, "documents"))
