"""Run a plain Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

#: Rows that are held as Python values at once, on their way in and out.
IN_ROWS, OUT_ROWS = 500, 2_000


def flat_map(df: DataFrame, make: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """Rows that a function yields for each row of ``df``.

    ``make`` runs once per task and returns the function, so state such as a
    word cache lives as long as the task.  The function gets the row's columns
    in order and yields tuples in the order of ``schema`` (a DDL string).
    A function object with a method ``rest`` yields its last rows there.
    Output is sent on in batches, so memory does not grow with the partition.
    """
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f, out = make(), []
        for batch in batches:
            for at in range(0, len(batch), IN_ROWS):
                for row in zip(*(c.to_pylist() for c in batch.slice(at, IN_ROWS).columns), strict=True):
                    out.extend(f(*row))
                    if len(out) >= OUT_ROWS:
                        yield as_batch(out, arrow)
                        out = []
        out.extend(getattr(f, "rest", tuple)())
        if out:
            yield as_batch(out, arrow)

    return df.mapInArrow(run, schema)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
