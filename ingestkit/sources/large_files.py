"""Read JSON files of any size by path, each in as many tasks as it has splits.

JSON Lines files are cut at line ends.  A file that holds one array, or objects in a
row, is cut after every ``}`` instead.  Such a brace may stand in a text or inside a
record, so a task can't tell alone where a record ends.  Each split is therefore first
summed up in three numbers: whether its quotes change from outside to inside a text,
and by how much its brackets change the depth in either case.  Running sums over these
summaries, one row for each split, tell every split the state in which it begins, and
all of them are then read in parallel.  Only a record that lies across a boundary is
put together from its parts afterwards.

The pieces have the columns that :func:`ingestkit.sources.json_bodies.loadable` needs.
``idx`` is the place of a record in its file: its number in files of one split, and a
number that still rises from record to record in larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ingestkit.schema import PROFILE_FIELDS
from ingestkit.session import materialize
from ingestkit.sources.json_bodies import (
    WHITE_SPACE,
    body_pieces,
    first_line_is_object,
    is_text,
    json_value,
    json_values,
    new_decoder,
    profile_texts,
    safe_text,
)
from ingestkit.sources.json_files import LOCAL_PATH_OPTIONS, body_columns

LOADED_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("landed_at", T.TimestampType()), T.StructField("kind", T.StringType()),
     T.StructField("idx", T.LongType()), T.StructField("fragment", T.StringType()), T.StructField("id_is_text", T.BooleanType())]
    + [T.StructField(f, T.StringType()) for f in PROFILE_FIELDS]
)
OUT_ROWS = 5_000
#: Rows whose quotes and brackets are counted at once.
COUNTED_ROWS = 500
#: Files from this size on are read in parallel; reading smaller ones whole saves the extra passes.
LARGE_FILE_BYTES = 4 << 20

#: What a task is told about a row of text: its file, the byte where its split begins, and the text.
ROW = ["file_path", "landed_at", "start", "value"]


def split_rows(spark: SparkSession, paths: str | Sequence[str], separator: str, least_bytes: int | None = None) -> DataFrame:
    """The text between separators in file order, with the byte at which its split begins."""
    rows = spark.read.options(**LOCAL_PATH_OPTIONS).option("lineSep", separator).text([paths] if isinstance(paths, str) else list(paths))
    if least_bytes is not None:
        rows = rows.where(F.col("_metadata.file_size") >= least_bytes)
    return rows.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("start"), "value")


def piece(file_path, landed_at, idx: int, text: str, value) -> tuple:
    """One output row: a record, or text that is none."""
    if isinstance(value, dict):
        return (file_path, landed_at, "record", idx, None, is_text(value.get("id")), *profile_texts(value))
    return (file_path, landed_at, "corrupt", idx, safe_text(text), False, *[None] * len(PROFILE_FIELDS))


def repeated_values(column: pa.Array) -> list:
    """The values of a column that has few different ones; each is converted once."""
    found = column.dictionary_encode()
    values = [*found.dictionary.to_pylist(), None]
    return [values[i] for i in found.indices.fill_null(-1).to_pylist()]


def by_split(make: Callable[..., Callable[[int, str], Iterable[tuple]]], schema: T.StructType, at_end: bool = False):
    """An Arrow function that starts ``make(*columns)`` for each split and gives it the rows of that split, numbered from 0.

    All columns but the last hold for the whole split.  With ``at_end`` the function is called once more, with None, after the last row.
    """
    arrow = to_arrow_schema(schema)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, read, k, out = None, None, 0, []
        for batch in batches:
            *whole, texts = batch.columns
            for *now, text in zip(*map(repeated_values, whole), texts.to_pylist()):
                if now != split:
                    if read and at_end:
                        out.extend(read(k, None))
                    split, read, k = now, make(*now), 0
                out.extend(read(k, text))
                k += 1
                if len(out) >= OUT_ROWS:
                    yield batch_of(out)
                    out = []
        if read and at_end:
            out.extend(read(k, None))
        if out:
            yield batch_of(out)

    return run


def line_pieces(rows: DataFrame) -> DataFrame:
    """Every line that is a whole JSON object as a record, and every other one that is not blank as a corrupt fragment."""

    def make(file_path, landed_at, start):
        decoder = new_decoder()

        def read(k: int, line: str):
            if start == k == 0:
                line = line.removeprefix("﻿")
            line = line.removesuffix("\r")
            if line.strip(WHITE_SPACE):
                yield piece(file_path, landed_at, start + k, line, json_value(line, decoder))

        return read

    return rows.select(*ROW).mapInArrow(by_split(make, LOADED_SCHEMA), LOADED_SCHEMA)


#: All bytes but the signs that tell where a JSON record ends.
NO_STRUCTURE = bytes(set(range(256)) - set(b'"[]{}'))


def balance(text: str) -> tuple[int, int, int]:
    """Whether a text has an odd number of quotes, and the change of depth if it begins outside and inside a string."""
    signs = text.replace("\\\\", "").replace('\\"', "").encode().translate(None, NO_STRUCTURE)
    parts = signs.replace(b'""', b"").split(b'"')  # two quotes with no bracket between them change nothing
    sides = [b"".join(parts[side::2]) for side in (0, 1)]
    return (len(parts) - 1) % 2, *(s.count(b"[") + s.count(b"{") - s.count(b"]") - s.count(b"}") for s in sides)


SUMMARY_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("start", T.LongType()), T.StructField("first", T.StringType())]
                              + [T.StructField(c, T.LongType()) for c in ("odd", "outside", "inside")])


def split_summaries(rows: DataFrame) -> DataFrame:
    """One row for each split of files that are cut after every closing brace: its first sign, quotes and brackets."""

    def make(file_path, start):
        state, depth, first = [0, 1], [0, 0], None
        held: list[str] = []

        def read(_: int, text: str | None):
            nonlocal first
            if text is not None:
                first = first or text.removeprefix("﻿").strip(WHITE_SPACE)[:1]
                held.append(text)
                if len(held) < COUNTED_ROWS:
                    return ()
            odd, *change = balance("".join(t + "}" for t in held))
            held.clear()
            for s in (0, 1):
                depth[s] += change[state[s]]
                state[s] ^= odd
            return [(file_path, start, first, state[0], *depth)] if text is None else ()

        return read

    return materialize(rows.select("file_path", "start", "value").mapInArrow(by_split(make, SUMMARY_SCHEMA, at_end=True), SUMMARY_SCHEMA), "split-summaries")


def split_states(sums: DataFrame) -> DataFrame:
    """(file_path, start, within, depth, base): the state in which every split begins, and the depth at which the file's records lie."""
    before = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    within = sums.withColumn("within", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    change = F.when(F.col("within") == 0, F.col("outside")).otherwise(F.col("inside"))
    return within.withColumn("change", change).select(
        "file_path", "start", "within", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("depth"),
        F.when(F.first("first").over(Window.partitionBy("file_path").orderBy("start")) == "[", 1).otherwise(0).alias("base"))


def value_pieces(rows: DataFrame, sums: DataFrame) -> DataFrame:
    """Records of files that hold an array or objects in a row; ``rows`` are cut after every closing brace, ``sums`` are their summaries.

    A value that is not a JSON object is a corrupt fragment; the others still count.
    """
    rows = rows.join(F.broadcast(split_states(sums)), ["file_path", "start"])
    partial = T.StructType([*LOADED_SCHEMA.fields, T.StructField("opens", T.BooleanType())])
    none = [None] * len(PROFILE_FIELDS)

    def make(file_path, landed_at, start, within, depth, base):
        held: list[str] = []
        began, whole = 0, within == 0 and depth <= base

        def read(k: int, text: str | None):
            nonlocal within, depth, began, whole
            if text is None:
                if held:  # the last record goes on in the next split
                    yield file_path, landed_at, "part", start + began, "".join(held), None, *none, whole
                return
            if not held:
                began = k
            held.append(text + "}")
            odd, *change = balance(held[-1])
            depth += change[within]
            within ^= odd
            if within == 0 and depth <= base:
                record = "".join(held)
                held.clear()
                if whole:
                    for row in values_in(file_path, landed_at, start + began, record):
                        yield *row, None
                else:  # the end of a record from an earlier split
                    yield file_path, landed_at, "part", start + began, record, None, *none, False
                whole = True

        return read

    columns = ["file_path", "landed_at", "start", "within", "depth", "base", "value"]
    found = materialize(rows.select(*columns).mapInArrow(by_split(make, partial, at_end=True), partial), "records-and-parts")
    # at most two parts come from a split
    number = F.sum(F.col("opens").cast("int")).over(Window.partitionBy("file_path").orderBy("idx"))
    parts = found.where("kind = 'part'").withColumn("number", number).groupBy("file_path", "landed_at", "number").agg(
        F.min("idx").alias("start"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("idx", "fragment"))), lambda p: p["fragment"]), "").alias("value"))

    def make_joined(file_path, landed_at, start):
        return lambda k, text: values_in(file_path, landed_at, start, text)

    joined = parts.select(*ROW).mapInArrow(by_split(make_joined, LOADED_SCHEMA), LOADED_SCHEMA)
    return found.where("kind <> 'part'").drop("opens").unionByName(joined)


def values_in(file_path, landed_at, idx: int, text: str) -> Iterator[tuple]:
    """The values of a stretch of a document that ends after one of them."""
    inner = text.removeprefix("﻿").strip(WHITE_SPACE + ",")
    while inner.startswith("]"):  # one array ends and another one may begin
        inner = inner.removeprefix("]").strip(WHITE_SPACE + ",")
    for opening in ("", "["):
        if inner.startswith(opening) and (values := json_values(inner.removeprefix(opening).lstrip(WHITE_SPACE))) is not None:
            for value in values:
                yield piece(file_path, landed_at, idx, text, value)
            return
    if inner.removesuffix("}").strip(WHITE_SPACE + "[]"):  # brackets alone end or begin an array
        yield piece(file_path, landed_at, idx, inner, None)


def file_pieces(spark: SparkSession, paths: str | Sequence[str], layout: str = "auto", large_bytes: int = LARGE_FILE_BYTES) -> DataFrame:
    """Records and corrupt fragments of the JSON files at ``paths``.

    ``layout="lines"`` takes all files as JSON Lines.  Otherwise each file's own layout
    counts: files below ``large_bytes`` are read whole, larger ones split by split.
    """
    if layout == "lines":
        return line_pieces(split_rows(spark, paths, "\n"))
    texts = spark.read.options(**LOCAL_PATH_OPTIONS).text([paths] if isinstance(paths, str) else list(paths), wholetext=True)
    small = body_pieces(texts.where(F.col("_metadata.file_size") < large_bytes).select(*body_columns()), large_bytes + 1).where("kind <> 'file'").select(*LOADED_SCHEMA.names)
    rows = split_rows(spark, paths, "}", large_bytes)
    sums = split_summaries(rows)
    if sums.isEmpty():
        return small
    no_array = sums.where("start = 0 AND first <> '['").select("file_path")
    if no_array.isEmpty():
        return small.unionByName(value_pieces(rows, sums))
    lines = split_rows(spark, paths, "\n", large_bytes).join(F.broadcast(no_array), "file_path", "left_semi")
    heads = lines.where((F.col("start") == 0) & (F.regexp_replace("value", "^﻿?\\s+", "") != "")).withColumn("k", F.monotonically_increasing_id())
    kinds = materialize(heads.groupBy("file_path").agg(F.min_by("value", "k").alias("first_line")).mapInPandas(first_line_is_object, "file_path string, is_lines boolean"), "large-layouts")
    by_line = F.broadcast(kinds.where("is_lines"))
    return small.unionByName(line_pieces(lines.join(by_line, "file_path", "left_semi"))).unionByName(
        value_pieces(rows.join(by_line, "file_path", "left_anti"), sums))
