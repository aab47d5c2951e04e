"""Cases in which loads and reports once went wrong."""

import pytest
from pyspark.sql import functions as F

from ingestkit.operators.identity import connected_groups
from ingestkit.operators.sampling import audit_sample
from ingestkit.operators.stored import stored_birthdate_repair
from ingestkit.plans.ingest import file_ingest_run


def test_long_chain_of_shared_keys_is_one_group(spark):
    pairs = [(f"u{i:03}", f"k{k}") for i in range(300) for k in (i, i + 1)]
    found = connected_groups(spark.createDataFrame(pairs, "id string, key string")).collect()
    assert len(found) == 300 and {r.group_id for r in found} == {"u000"}


def test_nothing_to_repair_gives_no_rows(spark, tables, tmp_path):
    stored = spark.read.parquet(f"{tables}/stored_users.parquet").withColumn("birthdate", F.lit("2000-01-01"))
    stored.write.parquet(f"{tmp_path}/stored_users.parquet")
    assert stored_birthdate_repair(spark, str(tmp_path)).count() == 0


def test_bad_arguments_fail_before_anything_is_read(spark):
    for path, table in (("", "Users"), (None, ""), (None, None)):
        with pytest.raises(Exception, match="Invalid arguments"):
            file_ingest_run(spark, "/no/such/folder", path, table)


def test_audit_sample_does_not_depend_on_the_files(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/user_records.parquet").repartition(5).write.parquet(f"{tmp_path}/user_records.parquet")
    rows = [sorted(map(str, audit_sample(spark, root).collect())) for root in (tables, str(tmp_path))]
    assert rows[0] and rows[0] == rows[1]
