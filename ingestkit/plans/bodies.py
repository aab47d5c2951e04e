"""Jobs over raw landed bodies: scan, quarantine, layout check, schema drift and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.birthdate import is_normalizable
from ingestkit.functions.stamps import DEFAULT_NOW, DEFAULT_SEED
from ingestkit.operators.enrich import enrich_users
from ingestkit.operators.keyed import KeyedTable
from ingestkit.schema import PROFILE_FIELDS, USER_COLUMNS
from ingestkit.session import materialize, new_work_dir, use_utc
from ingestkit.sources.json_bodies import body_pieces, files_of, fragments_of, records_of
from ingestkit.sources.tables import read_table


def _pieces(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return body_pieces(read_table(spark, root, "landed_files"))


def json_body_scan(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """One row per JSON record of every landed body, with file and position.

    Bodies are parsed once; fragments that are not valid JSON go to the
    quarantine table at ``quarantine`` (a fresh folder under the shared
    checkpoint folder by default), so no record is lost silently.
    """
    pieces = materialize(_pieces(spark, root), "body-pieces")
    write_quarantine(fragments_of(pieces), quarantine or new_work_dir(spark, "corrupt_fragments"))
    return records_of(pieces).select("file_path", "position", *PROFILE_FIELDS)


def write_quarantine(fragments: DataFrame, path: str) -> None:
    """Persist corrupt fragments with their file so nothing is dropped silently."""
    fragments.select("file_path", "fragment_index", "fragment").write.mode("overwrite").parquet(path)


def corrupt_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every fragment of the landed bodies that is not valid JSON, written to a quarantine table."""
    path = new_work_dir(spark, "corrupt_fragments")
    write_quarantine(fragments_of(_pieces(spark, root)), path)
    return spark.read.parquet(path)


def file_layout_detect(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: layout, records found, whether any fragment is corrupt, and its size."""
    return files_of(_pieces(spark, root)).select("file_path", "layout", "records", "corrupt", "size_bytes")


def field_presence_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per file and top-level field name: how many of the file's records carry it."""
    pieces = _pieces(spark, root)
    per_field = (
        records_of(pieces)
        .select("file_path", F.explode(F.array_distinct("keys")).alias("field_name"))
        .groupBy("file_path", "field_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    totals = files_of(pieces).select("file_path", F.col("records").alias("file_records"))
    return per_field.join(totals, "file_path").select("file_path", "field_name", "records", "file_records")


def birthdate_log(records: DataFrame) -> DataFrame:
    """Records whose birthdate stays as written, with the cause."""
    cause = F.when(~F.array_contains("keys", "birthdate"), "absent").when(F.col("birthdate_is_text"), "format").otherwise("not text")
    left = ~(F.coalesce("birthdate_is_text", F.lit(False)) & is_normalizable(F.col("birthdate")))
    return records.where(left).select("file_path", "position", "id", "birthdate", cause.alias("cause"))


def load_bodies(spark: SparkSession, root: str, now=DEFAULT_NOW, seed: int | None = DEFAULT_SEED) -> KeyedTable:
    """Parse every landed body, quarantine what cannot load, enrich and upsert the rest.

    Corrupt fragments and records whose id is absent, null, empty or not a
    string go to quarantine folders next to the table; the other records
    replace the stored rows of their ids in landing order (landed_at,
    file_path, position).  Birthdates that stay as written are logged.
    """
    pieces = materialize(_pieces(spark, root), "body-pieces")
    stored = read_table(spark, root, "stored_users")
    table = KeyedTable(spark, new_work_dir(spark, "landed_body_ingest"), base=stored)
    write_quarantine(fragments_of(pieces), f"{table.path}/_quarantine/fragments")
    recs = records_of(pieces)
    birthdate_log(recs).write.mode("overwrite").parquet(f"{table.path}/_log/birthdates")
    usable = F.col("id_is_text") & F.coalesce(F.col("id") != "", F.lit(False))
    recs.where(~usable).select("file_path", "position", *PROFILE_FIELDS).write.mode("overwrite").parquet(
        f"{table.path}/_quarantine/records"
    )
    good = recs.where(usable).select(
        *PROFILE_FIELDS,
        F.lit(None).cast("string").alias("createdAt"),
        F.lit(None).cast("string").alias("lastLogin"),
        "file_path",
        F.col("position").alias("line_no"),
        "landed_at",
    )
    enriched = enrich_users(good, now=now, seed=seed)
    order = F.struct("landed_at", "file_path", "line_no")
    table.write_batch(enriched.withColumn("_ord", order), 1, order=F.col("_ord"))
    return table


def landed_body_ingest(spark: SparkSession, root: str, now=DEFAULT_NOW, seed: int | None = DEFAULT_SEED) -> DataFrame:
    """The users table after loading every landed body."""
    return load_bodies(spark, root, now, seed).current().select(*USER_COLUMNS)


def ingest_birthdate_log(spark: SparkSession, root: str) -> DataFrame:
    """The log that loading every landed body leaves of birthdates it could not convert."""
    return spark.read.parquet(f"{load_bodies(spark, root).path}/_log/birthdates")
