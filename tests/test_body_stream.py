"""The stream over raw landed files gives the same table and ledger however files come and wherever it stops."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ingestkit.plans.bodies import landed_body_ingest
from ingestkit.streaming import bodies

SAME = ["id", "firstName", "lastName", "username", "company", "birthdate", "streetAddress", "city", "state", "zip"]


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_ledger_counts_birthdates_as_the_log_does(spark, tables):
    from ingestkit.plans.bodies import ingest_birthdate_log

    logged = ingest_birthdate_log(spark, tables).groupBy("file_path").count()
    assert _rows(bodies.stream_load_ledger(spark, tables).where("unparsed > 0").select("file_path", F.col("unparsed").alias("count"))) == _rows(logged)
