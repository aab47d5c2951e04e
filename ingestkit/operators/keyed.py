"""Keyed users table: whole-row upserts, latest-wins, replay-safe batches.

A record replaces the whole stored row of its key; fields it lacks become
null and nothing is ever deleted.  Every load writes a batch folder of its own,
``batch_id=<n>/``, holding at most one row per key under ``part=rows/`` and any
records set aside for a bad key under ``part=quarantine/``.  Writing a batch
overwrites only its own folder, so a replayed batch changes nothing and a write
costs the size of the batch.  Batch numbers are instants, so loads started by
different jobs get folders of their own and the later load wins.

:meth:`KeyedTable.compact` folds the batches into a snapshot that the table adopts
at once, while loads and reads go on:

* Snapshot ``k`` counts as soon as it is complete.  Loads then write below
  ``loads-<k>/``, so readers list only the batches since the last snapshot or two,
  however many there were before.
* A note beside each snapshot names the batches folded into it.  A load that began
  before the switch and ended after it is not among them, and readers still find it.
* A snapshot is bucketed by key and sorted, with a Bloom filter on the key.  Newer rows are
  merged into it without shuffling it, and a lookup reads only where a key can be.

Picking the winner per key is a grouped ``max_by``: Spark aggregates partially
before the shuffle, so a hot key that owns a large share of the rows sends at
most one row per input partition across the network instead of all of them.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.keys import is_writable_key
from ingestkit.schema import USER_COLUMNS

BATCH_COLUMN = "batch_id"


def landing_order() -> Column:
    """Order in which landed records apply: landed_at, then file_path, then line_no."""
    return F.struct(
        F.col("landed_at").alias("landed_at"),
        F.col("file_path").alias("file_path"),
        F.col("line_no").alias("line_no"),
    )


def latest_per_key(df: DataFrame, key: str, order: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    Rows whose key is null form no group and are dropped; callers quarantine
    them first.
    """
    columns = [c for c in (columns or df.columns) if c != key]
    row = F.struct(*[F.col(c) for c in columns])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(row, order).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])
    )


def upsert_merge(
    base: DataFrame,
    changes: DataFrame,
    key: str = "id",
    columns: Sequence[str] = USER_COLUMNS,
    order: Column | None = None,
) -> DataFrame:
    """Apply ``changes`` to ``base`` as whole-row replacements, latest order winning.

    ``changes`` rows with a null or empty key are ignored; base rows lose to
    any change of their key; keys in neither stay as they are.
    """
    order = landing_order() if order is None else order
    typed_order = order.alias("_ord")
    ch = changes.where(is_writable_key(F.col(key))).select(*[F.col(c) for c in columns], F.lit(1).alias("_src"), typed_order)
    ord_type = ch.schema["_ord"].dataType
    b = base.select(*[F.col(c) for c in columns], F.lit(0).alias("_src"), F.lit(None).cast(ord_type).alias("_ord"))
    both = b.unionByName(ch)
    return latest_per_key(both, key, F.struct("_src", "_ord"), columns)


def _checked_keys(df: DataFrame, key: str) -> DataFrame:
    """Fail the job on a null or empty key instead of writing it."""
    col = F.col(key)
    guarded = F.when(is_writable_key(col), col).otherwise(
        F.raise_error(F.concat(F.lit("null or empty key in column "), F.lit(key)))
    )
    return df.withColumn(key, guarded)


#: Where a row came from; ``fragment`` is the text of input that could not be read as a record.
PROVENANCE_TYPES = {"file_path": "string", "line_no": "bigint", "landed_at": "timestamp", "fragment": "string"}
PROVENANCE = list(PROVENANCE_TYPES)
ROWS, QUARANTINE = "rows", "quarantine"


class KeyedTable:
    """A users table kept as a base of one row per key plus replay-safe batch folders.

    The base is the newest snapshot or, before there is one, the frame ``base``.
    Of several batches' rows for a key the newest batch's wins or, with
    ``by_landing``, the row that comes last in landing order, whatever batch brought it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "id", base: DataFrame | None = None,
                 columns: Sequence[str] = USER_COLUMNS, by_landing: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.base = base
        self.columns = list(columns)
        self.by_landing = by_landing

    # Where things are

    def _loads(self, snapshot: int) -> str:
        """Folder of the batches written while ``snapshot`` was the newest one."""
        return f"{self.path}/loads-{snapshot}" if snapshot else self.path

    def batch_path(self, batch_id: int, snapshot: int = 0) -> str:
        return f"{self._loads(snapshot)}/{BATCH_COLUMN}={batch_id}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self, folder: str, pattern: str) -> list[int]:
        """Numbers at the end of the names of the folders in ``folder`` that hold a file, ascending, found by one listing."""
        jvm, fs = self._fs()
        escaped = re.sub(r"([\[\]{}*?\\])", r"\\\1", folder)
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{escaped}/{pattern}"))
        return sorted(int(re.split("[=-]", status.getPath().getParent().getName())[-1]) for status in found or ())

    def snapshot(self) -> int:
        """Number of the newest complete snapshot, 0 before the first.

        Each has a note, and only notes are listed, as the folder beside them may hold very many batches.
        """
        jvm, fs = self._fs()
        notes = jvm.org.apache.hadoop.fs.Path(f"{self.path}/notes")
        names = [s.getPath().getName().removesuffix(".json") for s in fs.listStatus(notes)] if fs.exists(notes) else []
        done = lambda k: fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/snapshot-{k}/_SUCCESS"))
        return next((k for k in sorted((int(n) for n in names if n.isdigit()), reverse=True) if done(k)), 0)

    def _note(self, snapshot: int) -> dict:
        """What is noted of a snapshot: its buckets and the batches folded into it."""
        if not snapshot:
            return {"folded": []}
        jvm, fs = self._fs()
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{self.path}/notes/{snapshot}.json"))
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _live(self, snapshot: int) -> list[tuple[int, int]]:
        """(snapshot, batch) of the committed batches that ``snapshot`` does not hold; loads may lag behind by one snapshot."""
        folded = set(self._note(snapshot)["folded"])
        return [(k, i) for k in sorted({max(0, snapshot - 1), snapshot}) for i in self._numbers(self._loads(k), f"{BATCH_COLUMN}=*/_SUCCESS") if i not in folded]

    def batch_ids(self) -> list[int]:
        """Committed batches since the newest snapshot, ascending."""
        return sorted({i for _, i in self._live(self.snapshot())})

    def next_batch_id(self) -> int:
        """A number above every committed batch: the present instant in nanoseconds."""
        return max([time.time_ns(), *(i + 1 for i in self.batch_ids()[-1:])])

    # Writing

    def write_batch(self, df: DataFrame, batch_id: int, order: Column | None = None,
                    observation: Observation | None = None, quarantine: bool = False) -> None:
        """Deduplicate ``df`` by key (greatest ``order`` wins) and write it as batch ``batch_id``.

        A null or empty key fails the batch, or with ``quarantine`` sends the
        record (exact copies kept) to the batch's quarantine part.  The winning
        row keeps its provenance columns when ``df`` has them.
        """
        present = [c for c in self.columns if c in df.columns]
        if order is None:
            order = F.xxhash64(*[F.col(c) for c in present])
        # Every batch carries the full table schema (absent fields as nulls), so
        # readers never need to merge footers across thousands of batch files.
        df = df.withColumns({c: F.lit(None).cast("string") for c in self.columns if c not in df.columns})
        df = df.withColumns({c: F.lit(None).cast(t) for c, t in PROVENANCE_TYPES.items() if c not in df.columns})
        kept = self.columns + [c for c in PROVENANCE if c not in self.columns]
        if not quarantine:
            df = _checked_keys(df, self.key)
        ok = F.coalesce(is_writable_key(F.col(self.key)), F.lit(False))
        row = F.struct(*[F.col(c) for c in kept])
        # Writable rows group by key; a bad-key row groups with its exact copies only.
        group = F.struct(
            F.when(ok, F.col(self.key)).alias("k"),
            F.when(~ok, row).alias("bad"),
        )
        agg = (
            df.withColumn("_ord", order)
            .groupBy(group.alias("_g"))
            .agg(F.max_by(row, F.col("_ord")).alias("_row"), F.count(F.lit(1)).alias("_n"))
        )
        is_bad = F.col("_g.k").isNull()
        out = agg.select(
            "_row",
            F.when(is_bad, F.lit(QUARANTINE)).otherwise(F.lit(ROWS)).alias("part"),
            F.explode(F.array_repeat(F.lit(True), F.when(is_bad, F.col("_n")).otherwise(F.lit(1)).cast("int"))).alias("_c"),
        ).select(*[F.col(f"_row.{c}").alias(c) for c in kept], "part")
        if observation is not None:
            out = out.observe(observation, F.count(F.when(F.col("part") == ROWS, 1)).alias("written"))
        snapshot = self.snapshot()
        out.write.mode("overwrite").partitionBy("part").parquet(self.batch_path(batch_id, snapshot))
        while (newest := self.snapshot()) > snapshot + 1:  # readers no longer look there
            late = self.spark.read.parquet(self.batch_path(batch_id, snapshot))
            late.write.mode("overwrite").partitionBy("part").parquet(self.batch_path(batch_id, newest))
            snapshot = newest

    def drop_batch(self, batch_id: int) -> None:
        """Remove the folders of a batch that this table wrote, e.g. an empty load."""
        jvm, fs = self._fs()
        for snapshot, i in self._live(self.snapshot()):
            if i == batch_id:
                fs.delete(jvm.org.apache.hadoop.fs.Path(self.batch_path(i, snapshot)), True)

    def compact(self, buckets: int | None = None, without: DataFrame | None = None) -> int:
        """Fold all committed batches into a new snapshot, which the table adopts, and return its number.

        Loads and reads may go on meanwhile.  One compaction may run at a time.
        The keys in ``without`` are left out: the table no longer holds their rows.
        """
        before = self.snapshot()
        live, number = self._live(before), before + 1
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows = self._merged(before, live, self._kept())
        if without is not None:
            rows = rows.join(without.select(self.key), self.key, "left_anti")
        jvm, fs = self._fs()
        note = fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.path}/notes/{number}.json"), True)
        note.write(bytearray(json.dumps({"buckets": buckets, "folded": [i for _, i in live]}).encode()))
        note.close()
        writer = rows.repartition(buckets, self.key).write.format("parquet").mode("errorifexists")
        writer = writer.option(f"parquet.bloom.filter.enabled#{self.key}", "true").option("path", f"{self.path}/snapshot-{number}")
        writer.bucketBy(buckets, self.key).sortBy(self.key).saveAsTable(self._table_name(number))
        return number

    # Reading

    def _kept(self) -> list[str]:
        return self.columns + [c for c in PROVENANCE if c not in self.columns]

    def _table_name(self, snapshot: int) -> str:
        return f"keyed_{hashlib.md5(self.path.encode()).hexdigest()}_{snapshot}"

    def _base(self, snapshot: int) -> DataFrame | None:
        """Rows of a snapshot, known to Spark as bucketed; before the first one, those of the given base."""
        if not snapshot:
            return self.base
        path, name = f"{self.path}/snapshot-{snapshot}", self._table_name(snapshot)
        if not self.spark.catalog.tableExists(name):
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING parquet CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) "
                           f"INTO {self._note(snapshot)['buckets']} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)

    def _read(self, live: Sequence[tuple[int, int]], part: str) -> DataFrame | None:
        """One part of some batches, with their numbers."""
        found = None
        for snapshot in sorted({k for k, _ in live}):
            having = set(self._numbers(self._loads(snapshot), f"{BATCH_COLUMN}=*/part={part}"))
            if paths := [f"{self.batch_path(i, k)}/part={part}" for k, i in live if k == snapshot and i in having]:
                rows = self.spark.read.option("basePath", self._loads(snapshot)).parquet(*paths)
                found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
        return found

    def batches(self) -> DataFrame | None:
        """Table rows of all committed batches since the newest snapshot, with their batch id."""
        return self._read(self._live(self.snapshot()), ROWS)

    def quarantined(self) -> DataFrame | None:
        """Records that these batches set aside for a null or empty key."""
        return self._read(self._live(self.snapshot()), QUARANTINE)

    def _merged(self, snapshot: int, live: Sequence[tuple[int, int]], columns: list[str], only: Column | None = None) -> DataFrame:
        """One row per key over a snapshot and some batches, of the keys that ``only`` picks."""
        only = F.lit(True) if only is None else only
        base, new = self._base(snapshot), self._read(live, ROWS)
        with_all = lambda df: df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(PROVENANCE_TYPES.get(c, "string")).alias(c) for c in dict.fromkeys([*columns, *PROVENANCE])],
                                        (F.col(BATCH_COLUMN) if BATCH_COLUMN in df.columns else F.lit(0)).cast("bigint").alias("_b")).where(only)
        if base is None and new is None:
            return self.spark.createDataFrame([], ", ".join(f"`{c}` {PROVENANCE_TYPES.get(c, 'string')}" for c in columns))
        if new is None:
            return with_all(base).select(*columns)
        if self.by_landing:
            both = with_all(new) if base is None else with_all(base).unionByName(with_all(new))
            return latest_per_key(both, self.key, F.struct(landing_order().alias("landed"), "_b"), columns)
        # one batch holds every key once, so only several need grouping
        changed = with_all(new).select(*columns) if len(live) == 1 else latest_per_key(with_all(new), self.key, F.col("_b"), columns)
        if base is None:
            return changed
        # a base has every key once, so it needs no grouping: rows with a newer one just give way
        return with_all(base).join(changed.select(self.key), self.key, "left_anti").select(*columns).unionByName(changed)

    def current(self) -> DataFrame:
        """One row per key: the newest one in the batches, else the base row."""
        snapshot = self.snapshot()
        return self._merged(snapshot, self._live(snapshot), self.columns)

    def lookup(self, keys: Sequence[str]) -> DataFrame:
        """The current rows of some keys."""
        snapshot = self.snapshot()
        return self._merged(snapshot, self._live(snapshot), self.columns, F.col(self.key).isin(list(keys)))
