"""Load landed files without a fixed schema: every user keeps all fields that the latest record carried.

Producers add, rename and misspell fields.  A table of fixed columns would drop them, so
here a row is an *item*: the id, the two stamps, and the record's other fields as a list of
names with their values.  Names that differ only in case are different fields, numbers stay
as written, and JSON null is told from a field that is absent.  A record replaces the
whole item of its id, so fields it lacks disappear.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ingestkit.functions.birthdate import normalize_birthdate_col
from ingestkit.functions.stamps import DEFAULT_NOW, DEFAULT_SEED
from ingestkit.operators.enrich import enrich_users
from ingestkit.operators.keyed import KeyedTable, landing_order
from ingestkit.session import new_work_dir, use_utc
from ingestkit.sources.json_bodies import field_text, is_text, safe_text, split_body
from ingestkit.sources.tables import read_table

FIELD = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType()), T.StructField("is_text", T.BooleanType())])
#: ``id`` is null where a record has no text id and where text is no record; both keep what was read in ``fragment``.
ITEM_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("id", "fragment", "file_path")]
    + [T.StructField("line_no", T.LongType()), T.StructField("landed_at", T.TimestampType()), T.StructField("fields", T.ArrayType(FIELD))])
#: Fields with a column of their own.
SET_APART = ("id", "createdAt", "lastLogin")
OUT_ROWS = 5_000


def body_items(landed_files: DataFrame) -> DataFrame:
    """One item for each record of every body, and one row for each fragment that is not JSON."""
    arrow = to_arrow_schema(ITEM_SCHEMA)

    def items(path, at, body) -> Iterator[dict]:
        for i, (kind, value) in enumerate(split_body(body or "")[1]):
            item = {"file_path": path, "landed_at": at, "line_no": i, "fields": []}
            if kind == "record" and isinstance(value, dict) and is_text(value.get("id")):
                item["id"] = safe_text(value["id"])
                item["fields"] = [{"name": safe_text(k), "value": field_text(v), "is_text": is_text(v)} for k, v in value.items() if k not in SET_APART]
            else:
                item["fragment"] = safe_text(value) if kind == "corrupt" else field_text(value)
            yield item

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                for item in items(*row):
                    out.append(item)
                    if len(out) == OUT_ROWS:
                        yield pa.RecordBatch.from_pylist(out, arrow)
                        out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, arrow)

    return landed_files.select("file_path", "landed_at", "body").mapInArrow(run, ITEM_SCHEMA)


def with_written_date(field: Column) -> Column:
    """The field as it is, but for a birthdate text, which is cut down to its written date."""
    value = F.when((field["name"] == "birthdate") & field["is_text"], normalize_birthdate_col(field["value"])).otherwise(field["value"])
    return F.struct(field["name"].alias("name"), value.alias("value"), field["is_text"].alias("is_text"))


def load_items(landed_files: DataFrame, table: KeyedTable, now=DEFAULT_NOW, seed: int | None = DEFAULT_SEED) -> None:
    """Load every body into a table of items in landing order; what has no text id goes to its quarantine with the file."""
    items = enrich_users(body_items(landed_files), now=now, seed=seed).withColumn("fields", F.transform("fields", with_written_date))
    table.write_batch(items.withColumn("_ord", landing_order()), table.next_batch_id(), order=F.col("_ord"), quarantine=True)


def item_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, columns=["id", "createdAt", "lastLogin", "fields"])


def dynamic_field_ingest(spark: SparkSession, root: str, now=DEFAULT_NOW, seed: int | None = DEFAULT_SEED) -> DataFrame:
    """(id, field_name, value) of every item after all landed files are loaded."""
    use_utc(spark)
    table = item_table(spark, new_work_dir(spark, "items"))
    load_items(read_table(spark, root, "landed_files"), table, now, seed)
    return table.current().select("id", F.explode("fields").alias("f")).select("id", F.col("f.name").alias("field_name"), "f.value")
