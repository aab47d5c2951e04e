"""Physical plans keep the properties the jobs rely on at scale."""

from ingestkit.operators import quality, sampling
from ingestkit.operators.keyed import upsert_merge
from ingestkit.plans.records import enriched_records
from ingestkit.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_merge_shuffles_once_after_partial_aggregation(spark, tables):
    merged = upsert_merge(read_table(spark, tables, "stored_users"), read_table(spark, tables, "user_records"))
    plan = _plan(merged)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan


def test_reports_read_only_needed_columns(spark, tables):
    plan = _plan(quality.birthdate_parse_failures(spark, tables))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "firstName" not in scan and "company" not in scan
    assert "birthdate" in scan and "file_path" in scan


def test_key_filters_reach_the_scan(spark, tables):
    plan = _plan(quality.empty_key_quarantine(spark, tables))
    assert "PushedFilters: [Or(IsNull(id),EqualTo(id,))]" in plan


def test_per_file_sample_limits_before_the_shuffle(spark, tables):
    plan = _plan(sampling.per_file_review_sample(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_enrichment_is_a_single_codegen_stage(spark, tables):
    plan = _plan(enriched_records(spark, tables))
    assert "Exchange" not in plan and "Python" not in plan
