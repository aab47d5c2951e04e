"""Compare all members of a group with each other without emitting pairs or gathering large groups.

A group larger than a block is dealt into blocks, and every pair of blocks is a
unit of work of its own, so a task never holds more than two blocks of one
group, however large the group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from ingestkit.llm.rows import as_batch


def block_pairs(rows: DataFrame, group: list[str], member: str, block_rows: int) -> DataFrame:
    """Rows of groups with two members or more, once for each pair of blocks ``x <= y`` that theirs takes part in."""
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
    blocks = F.ceil(F.col("n_rows") / block_rows).cast("int")
    dealt = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumns(
        {"x": F.least("block", "other"), "y": F.greatest("block", "other")}
    ).drop("n_rows", "other")


def for_each_group(rows: DataFrame, group: list[str], found: Callable[[dict[str, list]], Iterable[tuple]], schema: str, least: int = 2) -> DataFrame:
    """Rows that ``found`` yields for the columns of each unit of work of :func:`block_pairs` with ``least`` rows or more."""
    unit = [*group, "x", "y"]
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            new = np.ones(len(table), bool)
            new[1:] = np.any([v[1:] != v[:-1] for v in (np.asarray(table[c].to_pylist()) for c in unit)], axis=0)
            starts = np.flatnonzero(new).tolist()
            yield from results(table, starts)
            rest = table.slice(starts[-1])
        if rest is not None:
            yield from results(rest, [0, len(rest)])

    def results(table: pa.Table, starts: list[int]) -> Iterator[pa.RecordBatch]:
        columns, out = {c: table[c].to_pylist() for c in table.column_names} if len(starts) > 1 else {}, []
        for a, b in zip(starts, starts[1:]):
            if b - a >= least:
                out.extend(found({c: v[a:b] for c, v in columns.items()}))
        if out:
            yield as_batch(out, arrow)

    return rows.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(run, schema)


def roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each member reaches over a matrix of links."""
    root = ids
    while True:
        near = np.minimum(root, np.where(linked, root, np.iinfo("i8").max).min(1))
        if (near == root).all():
            return root
        root = near
