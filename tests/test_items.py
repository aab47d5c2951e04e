"""Items keep every field of the latest record under its own name."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ingestkit.plans.bodies import landed_body_ingest
from ingestkit.plans.items import dynamic_field_ingest, item_table, load_items
from ingestkit.schema import PROFILE_FIELDS
from ingestkit.session import new_work_dir


def _load(spark, *bodies):
    landed = [(f"f{i}", dt.datetime(2024, 1, 1 + i), b) for i, b in enumerate(bodies)]
    table = item_table(spark, new_work_dir(spark, "items"))
    load_items(spark.createDataFrame(landed, "file_path string, landed_at timestamp, body string"), table)
    return table


def test_names_numbers_and_repeated_fields(spark):
    # Made-up records; some fields are odd or broken on purpose.
    old = '{"id": "a", "gone": 1}\n{"id": "b", "kept": true}'
    new = (r'{"id": "a", "firstName": "A", "firstname": "b", "zip": 0501.50e1, "n": 1.50E+3, "x": 1, "x": null, "no": null, "": "", '
           r'"deep": { "k" : [ 1.0, "é\/\n" ], "e": {} }, "birthdate": "1990-01-01T23:30:00.0-0500", "createdAt": "old"}').replace("0501.50e1", "501.50")
    other = '[{"id": "c", "birthdate": {"text": "1990-01-01T23:30:00.0Z"}}, {"id": 7, "zip": 1}, {"id": ""}, {"zip": 2}, 5, {"id": "d", ]'
    table = _load(spark, old, new, other)
    items = {r.id: {f.name: f.value for f in r.fields} for r in table.current().collect()}
    assert items == {
        "a": {"firstName": "A", "firstname": "b", "zip": "501.50", "n": "1.50E+3", "x": None, "no": None, "": "",
              "deep": '{"k":[1.0,"é/\\n"],"e":{}}', "birthdate": "1990-01-01"},
        "b": {"kept": "true"},
        "c": {"birthdate": '{"text":"1990-01-01T23:30:00.0Z"}'}}
    assert {r.createdAt for r in table.current().collect()} == {"2024-04-01T00:00:00.000000"}
    bad = table.quarantined().collect()
    assert {r.file_path for r in bad} == {"f2"}
    assert sorted(r.fragment or r.id for r in bad) == sorted(['{"id":7,"zip":1}', "", '{"zip":2}', "5", '{"id": "d", ]'])


@pytest.mark.parametrize("name", ["odd_tables", "tables"])
def test_agrees_with_the_load_of_fixed_columns(spark, request, name):
    root = request.getfixturevalue(name)
    found = dynamic_field_ingest(spark, root)
    assert found.groupBy("id", "field_name").count().where("count > 1").count() == 0
    fields = F.array(*[F.struct(F.lit(c).alias("field_name"), F.col(c).alias("value")) for c in PROFILE_FIELDS[1:]])
    fixed = landed_body_ingest(spark, root).join(found.select("id").distinct(), "id").select("id", F.inline(fields)).where("value is not null")
    got = found.where(F.col("field_name").isin(PROFILE_FIELDS) & F.col("value").isNotNull())
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, fixed.collect()))
    names = {r.field_name for r in found.select("field_name").distinct().collect()}
    assert {"firstName", "firstname"} <= names and not {"id", "createdAt", "lastLogin"} & names
    nested = found.where("field_name = 'address' and value is not null").limit(50).collect()
    assert all(json.dumps(json.loads(r.value), ensure_ascii=False, separators=(",", ":")) == r.value for r in nested)
