"""Erase users who asked for it from the landed files and from the users table.

A later reload of the landed files would bring erased users back, so the files are written anew
as well.  Ids that differ only in case or in white space at their ends name the same person.
Text that is no valid record goes too, as nobody can tell whose data it holds.

Both steps write new data beside the old: remove the old files and the table's earlier
folders when nothing reads them any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.keys import canonical
from ingestkit.operators.keyed import KeyedTable
from ingestkit.session import materialize
from ingestkit.sources.json_bodies import body_pieces, records_of, written_pieces


def body_without(body: str | None, gone: set[int]) -> tuple[int, int, int, str | None]:
    """(records erased, fragments erased, records kept, new text) of a body that loses the records at some positions.

    Records that stay keep their text.  A body that loses nothing stays as it is.
    """
    layout, pieces = written_pieces(body or "")
    records = [text for kind, _, text in pieces if kind == "record"]
    kept = [text for i, text in enumerate(records) if i not in gone]
    erased, fragments = len(records) - len(kept), len(pieces) - len(records)
    if erased + fragments == 0:
        return 0, 0, len(kept), body
    if layout == "lines" or not kept:
        return erased, fragments, len(kept), "\n".join(kept)
    return erased, fragments, len(kept), "[" + ",\n".join(kept) + "]"


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):  # a body can be large, so each is sent on by itself
            row = batch.slice(i, 1)
            erased, fragments, kept, body = body_without(row["body"][0].as_py(), set(row["gone"][0].as_py() or ()))
            values = {"erased": pa.array([erased], pa.int64()), "fragments": pa.array([fragments], pa.int64()),
                      "kept": pa.array([kept], pa.int64()), "body": pa.array([body], pa.string())}
            yield pa.RecordBatch.from_arrays([row["file_path"], row["landed_at"], row["size_bytes"], *values.values()],
                                             names=["file_path", "landed_at", "size_bytes", *values])


def erase_from_files(landed_files: DataFrame, requests: DataFrame) -> DataFrame:
    """The landed files without the users in ``requests`` (``id``), with the number of records and fragments erased and of records kept."""
    files = landed_files.select(F.xxhash64("file_path", "body").cast("string").alias("file"), "file_path", "landed_at", "size_bytes", "body")
    records = records_of(body_pieces(files.drop("file_path").withColumnRenamed("file", "file_path")))
    asked = requests.select(canonical(F.col("id")).alias("person")).distinct()
    found = records.select(F.col("file_path").alias("file"), "position", canonical(F.col("id")).alias("person")).join(asked, "person", "left_semi")
    gone = found.groupBy("file").agg(F.collect_set("position").alias("gone"))
    types = "file_path string, landed_at timestamp, size_bytes bigint, erased bigint, fragments bigint, kept bigint, body string"
    new = files.join(gone, "file", "left").select("file_path", "landed_at", "size_bytes", "body", "gone").mapInArrow(_rewrite, types)
    changed = F.col("erased") + F.col("fragments") > 0
    return new.withColumn("size_bytes", F.when(changed, F.octet_length("body")).otherwise(F.col("size_bytes")).cast("bigint"))


def erase_from_table(table: KeyedTable, requests: DataFrame) -> None:
    """Switch ``table`` to a snapshot without the users in ``requests`` (``id``)."""
    asked = requests.select(canonical(F.col("id")).alias("person"))
    ids = table.current().select("id").withColumn("person", canonical(F.col("id"))).join(asked, "person", "left_semi")
    table.compact(without=ids)


def erase_users(landed_files: DataFrame, table: KeyedTable, requests: DataFrame) -> DataFrame:
    """Erase users everywhere; returns the landed files as written anew.

    The files come first: a load that runs meanwhile can then bring nobody back for good.
    """
    files = materialize(erase_from_files(landed_files, requests), "landed-files")
    erase_from_table(table, requests)
    return files
