"""Mine hard negatives: vectors of other labels that lie almost as close to an anchor as its positives.

Components become whole numbers, so all scores are exact inner products.  Anchors
are laid out in tiles against tiles of candidates, and every two tiles are
multiplied by Strassen's recursion, which needs seven products of half the size
instead of eight.

* Candidates stay where they are read.  Anchors go to the tasks in portions of
  bounded size, one portion after the other.
* A task keeps only the best few candidates of each anchor; such short lists merge
  in any order, so nothing but them is shuffled.
* Positives come first.  Their scores set the windows in which negatives are searched.

Rows without an id, a label or a vector, and vectors with a component that is null, not
finite or ``LARGEST`` or more in size take no part.  Shorter vectors count as filled up
with zeros.  A row that repeats another counts once; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.session import materialize

#: Whole numbers to one unit of a component.
SCALE = 256
#: Components from this size on are faults; below it, sums over 16,384 of them fit 63 bits.
LARGEST = float(1 << 16)
#: Matrices with a side of this length or less are multiplied directly.
LEAF = 32
#: Anchors and candidates in one tile, and bytes of the anchors that go to all tasks at once.
TILE_ANCHORS, TILE_ROWS, PORTION_BYTES = 256, 2_048, 32 << 20


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two ``int64`` matrices, filled up with zeros to even sides where they are halved."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return direct(a, b)
    if m % 2 or k % 2 or n % 2:
        return multiply(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1, p2 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11)
    p3, p4 = multiply(a11, b12 - b22), multiply(a22, b21 - b11)
    p5, p6, p7 = multiply(a11 + a12, b22), multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product in doubles, which are faster, where every partial sum is a whole number that they hold exactly."""
    if a.size and b.size and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.astype(float)).astype("i8")
    return a @ b


def whole_numbers(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """A row of scaled, rounded down components for each vector; those beyond ``width`` meet only zeros and are left out."""
    flat, sizes = vectors.flatten().to_numpy(zero_copy_only=False).astype(float), vectors.value_lengths().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(sizes), width), "i8")
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = column < width
    out[row[held], column[held]] = np.floor(SCALE * flat[held])
    return out


class ShortLists:
    """The best candidates of each slot: higher scores first, ties by smaller id."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.least = np.full(slots, np.iinfo("i8").min)
        self.rows = np.zeros((3, 0), "i8")

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take candidates in; those below the last one of a full list are best left out beforehand."""
        rows = np.hstack([self.rows, np.stack([slot, score, ids])])
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        if rows.shape[1]:
            rows = rows[:, np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(0)]]
        start = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - start
        self.rows = rows[:, place < self.size]
        last = rows[:, place == self.size - 1]
        self.least[last[0]] = last[1]


def best_candidates(rows: DataFrame, slots: dict[str, np.ndarray], matrix: np.ndarray, same_label: bool, size: int) -> DataFrame:
    """(slot, score, vec_id): for each slot the ``size`` best rows of the anchor's label, or of other labels.

    A slot has the ``row`` of its anchor in ``matrix``, its ``id`` and ``label``, and the ``low`` and ``high`` end of the scores wanted.
    """
    shared = rows.sparkSession.sparkContext.broadcast((slots, matrix))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, matrix = shared.value
        lists = ShortLists(len(slots["row"]), size)
        for batch in batches:
            for at in range(0, len(batch), TILE_ROWS):
                part = batch.slice(at, TILE_ROWS)
                ids, labels = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                candidates = whole_numbers(part.column(2), matrix.shape[1]).T
                for first in range(0, len(matrix), TILE_ANCHORS):
                    a, b = np.searchsorted(slots["row"], (first, first + TILE_ANCHORS))
                    scores = multiply(matrix[first:first + TILE_ANCHORS], candidates)[slots["row"][a:b] - first]
                    low = np.maximum(slots["low"][a:b], lists.least[a:b])
                    fits = (scores >= low[:, None]) & (scores <= slots["high"][a:b, None])
                    fits &= (slots["label"][a:b, None] == labels) == same_label
                    fits &= slots["id"][a:b, None] != ids
                    slot, column = np.nonzero(fits)
                    lists.add(slot + a, scores[slot, column], ids[column])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in lists.rows], ["slot", "score", "vec_id"])

    found = rows.select("vec_id", "label", "embedding").mapInArrow(search, "slot long, score long, vec_id long").distinct()
    place = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= size)


def usable(vectors: DataFrame) -> DataFrame:
    fault = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(fault, F.lit(True)))


def hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column] = lambda vec_id: vec_id % 100 == 0,
                   positives: int = 5, negatives: int = 5, closeness: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) over ``vec_id, label, embedding`` rows.

    Each anchor's ``positives`` closest rows of its label are its positives.  For each of
    them, the ``negatives`` closest rows of other labels follow that score no more than the
    positive and at least ``closeness`` hundredths of it.
    """
    spark, rows = vectors.sparkSession, usable(vectors)
    anchors = materialize(rows.where(is_anchor(F.col("vec_id"))).dropDuplicates(["vec_id"]), "anchors")
    n, width = anchors.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    parts = []
    portions = -(-n * max(1, width or 0) * 8 // PORTION_BYTES)
    for portion in range(portions):
        here = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == portion).toArrow().combine_chunks()
        if not len(here):
            continue
        ids, labels = here["vec_id"].to_numpy(), here["label"].to_numpy()
        matrix = whole_numbers(here["embedding"].combine_chunks())
        any_score = np.iinfo("i8")
        slots = {"row": np.arange(len(ids)), "id": ids, "label": labels, "low": np.full(len(ids), any_score.min), "high": np.full(len(ids), any_score.max)}
        found = best_candidates(rows, slots, matrix, True, positives).orderBy("slot", "place").toArrow()
        if not len(found):
            continue
        row, high = found["slot"].to_numpy(), found["score"].to_numpy()
        slots = {"row": row, "id": ids[row], "label": labels[row], "low": -(-closeness * high // 100), "high": high}
        pairs = pa.table({"slot": np.arange(len(row)), "anchor_id": ids[row], "positive_id": found["vec_id"], "positive_score": high})
        windows = best_candidates(rows, slots, matrix, False, negatives).join(F.broadcast(spark.createDataFrame(pairs)), "slot")
        parts.append(materialize(windows.select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
                                                "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    if not parts:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
