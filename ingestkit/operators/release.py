"""Release user activity by age and region so that nobody can be told apart from at least nine others.

Users are divided by birth year and zip code.  A group is cut at a year or a zip code, as near to its
middle as can be, for as long as both sides keep enough users.  So no group is larger than it has to be,
users equal in both values stay together, and no two groups overlap.

Only the number of users of each year and zip code is needed for that, which no table size
raises above the number of such pairs.  Each pass cuts all groups at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.functions.birthdate import calendar_date
from ingestkit.operators.stored import birth_year
from ingestkit.session import materialize, new_work_dir, use_utc
from ingestkit.sources.tables import read_table

#: Least number of users in a group.
GROUP_USERS = 10
#: A group is known by the year and the zip code that it lies above; no two have the same.
GROUP = ["above_year", "above_zip"]


def with_cuts(cells: DataFrame, k: int) -> DataFrame:
    """The cells with the ``cut`` of their group: the last ``year`` or the last ``zip`` of its lower side, or null where it can't be cut."""
    group = Window.partitionBy(*GROUP)
    total = F.sum("users").over(group)

    def at(value: str):
        below = F.sum("users").over(group.orderBy(value))
        ends = [(F.col(c) if c == value else F.lit(None).cast(t)).alias(c) for c, t in (("year", "int"), ("zip", "string"))]
        return F.when((below >= k) & (total - below >= k), F.struct(F.abs(2 * below - total).alias("uneven"), *ends))

    possible = cells.withColumns({"_year_cut": at("year"), "_zip_cut": at("zip")})
    return possible.withColumn("cut", F.min(F.least("_year_cut", "_zip_cut")).over(group)).drop("_year_cut", "_zip_cut")


def group_cells(cells: DataFrame, k: int) -> DataFrame:
    """(year, zip, year_from, year_to, zip_from, zip_to, group_size) of every ``year, zip, users`` row; no rows if there are fewer than ``k`` users."""
    left = materialize(cells.withColumns({"above_year": F.lit(-1), "above_zip": F.lit("")}), "release-cells")
    done = left.limit(0)
    while not left.isEmpty():
        higher = lambda value, above: F.when(F.col(value) > F.col(f"cut.{value}"), F.col(f"cut.{value}")).otherwise(F.col(above)).alias(above)
        step = materialize(with_cuts(left, k).select("year", "zip", "users", higher("year", "above_year"), higher("zip", "above_zip"),
                                                     F.col("cut").isNotNull().alias("was_cut")), "release-cells")
        done = done.unionByName(step.where("not was_cut").drop("was_cut"))
        left = step.where("was_cut").drop("was_cut")
    sizes = done.groupBy(*GROUP).agg(F.min("year").alias("year_from"), F.max("year").alias("year_to"), F.min("zip").alias("zip_from"),
                                     F.max("zip").alias("zip_to"), F.sum("users").alias("group_size")).where(F.col("group_size") >= k)
    return done.join(sizes, GROUP).select("year", "zip", "year_from", "year_to", "zip_from", "zip_to", "group_size")


def anonymous_groups(stored: DataFrame, k: int = GROUP_USERS) -> DataFrame:
    """(id, year_from, year_to, zip_from, zip_to, group_size, last_login_date) of every user with a birth year and a zip code."""
    zip5 = F.when(F.col("zip").rlike("^[0-9]{5}"), F.substring("zip", 1, 5))
    users = stored.select("id", birth_year(F.col("birthdate")).alias("year"), zip5.alias("zip"), calendar_date(F.substring("lastLogin", 1, 10)).alias("last_login_date"))
    users = users.where("year IS NOT NULL AND zip IS NOT NULL")
    groups = group_cells(users.groupBy("year", "zip").agg(F.count(F.lit(1)).alias("users")), k)
    return users.join(groups, ["year", "zip"]).select("id", "year_from", "year_to", "zip_from", "zip_to", "group_size", "last_login_date")


def anonymous_user_release(spark: SparkSession, root: str) -> DataFrame:
    """Write the release, which holds no ids; returns its rows with the id of each user, for those who check it."""
    use_utc(spark)
    rows = materialize(anonymous_groups(read_table(spark, root, "stored_users")), "release-with-ids")
    rows.drop("id").write.parquet(new_work_dir(spark, "user_release"))
    return rows
