"""Link documents whose sets of word shingles are nearly equal.

Two documents link when their Jaccard similarity reaches a threshold, exactly.

* Similar sets differ in few shingles, ``d`` at most for their size.  The hash order of
  all shingles is cut vertically into more than ``d`` fragments, so at least one fragment
  is equal in both sets.  Sets are joined by such fragments, not by single shingles, so a
  common phrase brings no strangers together.
* Sets that share a fragment meet in the group of its leader, their smallest set id,
  with sets of their size only.  Groups are compared inside tasks, large ones block by
  block; only one link per set leaves a task, never the pairs.
* To compare, the order is cut into a few fragments.  Overlaps are counted
  fragment by fragment and summed for each pair.  The first fragment alone shows
  most pairs to be too different; only sets with a closer partner take part with all
  fragments.

Equal sets are one node, whatever the number of documents.  Texts without words
have an empty set and link with nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.groups import block_pairs, for_each_group, roots
from ingestkit.llm.rows import flat_map
from ingestkit.llm.shingles import WORDS_PER_SHINGLE, mix, shingle_set
from ingestkit.operators.components import connected_components
from ingestkit.session import discard, materialize
from ingestkit.sources.tables import read_table

#: Similarity of a link, in hundredths.
PERCENT = 85
#: Fragments in which overlaps are counted, a power of two.
FRAGMENTS = 8
#: Low bits of a fragment's key that name its size class.
CLASS_BITS = 8
#: Sets of a group in one block, and up to how many sets share a shingle that is counted pair by pair.
BLOCK_SETS, FEW = 512, 8
#: Up to so many ids go to every task; more are joined by shuffle.
BROADCAST_IDS = 1_000_000


def class_width(percent: int) -> float:
    """Logarithm of the ratio of sizes in a class: linked sets are in the same one or in neighbouring ones."""
    return -1.001 * math.log(percent / 100)


@lru_cache(maxsize=4096)
def most_differences(size_class: int, percent: int) -> int:
    """Shingles that only one of two linked sets has, where neither is larger than the class allows."""
    largest = math.floor(math.exp((size_class + 1) * class_width(percent)) + 1e-6)
    return 2 * largest * (100 - percent) // (100 + percent)


def fragment_keys(shingles: np.ndarray, size_class: int, percent: int) -> np.ndarray:
    """Keys of fragments, of which two linked sets share one at least.

    With ``d`` differences and ``d + 1 + spare`` fragments, so many are equal that one of them
    holds shingles, unless both sets leave more than ``spare`` empty.  A set that does so gives the
    fragments of another cut as well, until one spreads it well enough.
    """
    d = most_differences(size_class, percent)
    if not d:
        return np.zeros(0, np.uint64)  # only equal sets can link
    spare = 2 + d // 10
    parts, keys, cut = np.uint64(d + 1 + spare), [], 0
    while True:
        spread = np.sort(mix(shingles + np.uint64(cut))) if cut else shingles
        part = (spread >> np.uint64(32)) * parts >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        keys.append(mix(np.add.reduceat(mix(spread), first) + np.uint64(cut)))
        if parts - len(first) <= spare:
            break
        cut += 1
    low = np.uint64((1 << CLASS_BITS) - 1)
    return np.concatenate(keys) & ~low | np.uint64(size_class) & low


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, set, n, part): id and size of each document's set, and its first fragment."""

    def make():
        def one(doc_id, text):
            shingles = shingle_set(text, words)
            if not (n := len(shingles)):
                yield doc_id, None, 0, None
                return
            yield doc_id, set_id(shingles), n, short_fragment(shingles).tobytes()

        return one

    return flat_map(docs.select("doc_id", "text"), make, "doc_id long, set long, n int, part binary")


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sets_by_leader(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """(leader, size, set): sets that share a fragment, named after one of them, in every size class that can hold a link.

    Keys go from the texts straight to the task that compares them, which reads them in order and
    holds no group.  The last bit of a key tells a set of the next smaller class; two of those
    meet in their own class, so a group needs another set to begin with.
    """

    def make():
        def one(text):
            shingles = shingle_set(text, words)
            if len(shingles):
                name, size_class = set_id(shingles), math.floor(math.log(len(shingles)) / class_width(percent))
                for smaller in (0, 1):
                    keys = fragment_keys(shingles, size_class + smaller, percent) << np.uint64(1) | np.uint64(smaller)
                    yield from ((key, name) for key in keys.astype("i8").tolist())

        return one

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, leader, able = None, 0, False
        for batch in batches:
            key, name = (c.to_numpy() for c in batch.columns)
            if not len(key):
                continue
            group = key >> 1
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            leaders, starts = name[first], (key[first] & 1) == 0
            if group[0] == last:
                leaders[0], starts[0] = leader, able
            last, leader, able = group[-1], leaders[-1], starts[-1]
            sizes = np.diff(np.r_[first, len(key)])
            leaders, starts = np.repeat(leaders, sizes), np.repeat(starts, sizes)
            pairs = starts & (leaders != name)
            found = np.stack([leaders[pairs], group[pairs] & (1 << CLASS_BITS) - 1, name[pairs]])
            found = np.unique(np.hstack([found, np.stack([found[0], found[1], found[0]])]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1], pa.int32()), pa.array(found[2])], ["leader", "size", "set"])

    rows = flat_map(docs.select("text"), make, "key long, set long")
    return rows.repartition(F.shiftright("key", 1)).sortWithinPartitions("key", "set").mapInArrow(lead, "leader long, size int, set long").distinct()


def fragment(shingles: np.ndarray, i: int) -> np.ndarray:
    """The i-th of equal ranges of the hash order."""
    width = (1 << 64) // FRAGMENTS
    return shingles[np.searchsorted(shingles, np.uint64(i * width)):np.searchsorted(shingles, np.uint64((i + 1) * width - 1), "right")]


def short_fragment(shingles: np.ndarray) -> np.ndarray:
    """The first fragment in 32 bits a shingle.

    Shingles that fall together can only hide a difference of two sets, never make one,
    so sets that differ too much here do so in full.
    """
    return np.unique((fragment(shingles, 0) >> np.uint64(64 - 32 - FRAGMENTS.bit_length() + 1)).astype("<u4"))


def overlaps(parts: list[bytes], kind: str = "<u8") -> np.ndarray:
    """Number of common shingles of every two of some sorted fragments."""
    m, width = len(parts), np.dtype(kind).itemsize
    size = [len(p) // width for p in parts]
    shingles, owner = np.frombuffer(b"".join(parts), kind), np.repeat(np.arange(m), size)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    total = np.zeros(m * m)
    starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]]) if len(shingles) else np.zeros(0, int)
    counts = np.diff(np.r_[starts, len(shingles)])
    few = np.repeat(counts <= FEW, counts)
    rare, who = shingles[few], owner[few]
    for k in range(1, FEW):  # a shingle of few sets: its pairs one by one
        if len(same := np.flatnonzero(rare[k:] == rare[:-k])):
            total += np.bincount(who[same] * m + who[same + k], minlength=m * m)
    total = total.reshape(m, m)
    total += total.T
    common = np.repeat(np.cumsum(counts > FEW) - 1, counts)[~few]  # of many sets: a product of matrices, in slices
    who, width = owner[~few], max(1, 4_000_000 // m)
    for low in range(0, int(common[-1]) + 1 if len(common) else 0, width):
        a, b = np.searchsorted(common, (low, low + width))
        has = np.zeros((m, width), "f4")
        has[who[a:b], common[a:b] - low] = 1
        total += has @ has.T
    np.fill_diagonal(total, size)
    return total.astype("i8")


def needed(n: np.ndarray, percent: int) -> np.ndarray:
    """Overlap that a link of two sets needs by their sizes; more than either has if it can't be."""
    least = -(-percent * (n[:, None] + n) // (100 + percent))
    least[least > np.minimum(n[:, None], n)] = np.iinfo("i4").max
    return least


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS_PER_SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every ``doc_id, text`` row."""
    docs = docs.select("doc_id", "text")
    made = materialize(shingle_sets(docs, words), "shingle-sets")
    named = made.where("n > 0")
    sets = materialize(named.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("part").alias("part")), "distinct-sets")
    sized = materialize(sets_by_leader(docs, percent, words), "sets-by-leader")

    def maybe_close(rows: dict[str, list]):
        n = np.array(rows["n"])
        held = np.array([len(p) // 4 for p in rows["part"]])
        least = needed(n, percent)
        apart = held[:, None] + held - 2 * overlaps(rows["part"], "<u4")
        close = apart <= n[:, None] + n - 2 * least
        np.fill_diagonal(close, False)
        return ((rows["leader"][i], rows["size"][i], rows["set"][i]) for i in np.flatnonzero(close.any(1)).tolist())

    first = block_pairs(sized, ["leader", "size"], "set", BLOCK_SETS).join(sets.select("set", "n", "part"), "set")
    close = materialize(for_each_group(first, ["leader", "size"], maybe_close, "leader long, size int, set long").distinct(), "close-sets")

    ids = materialize(sets.join(close.select("set").distinct(), "set").select("set", "doc_id"), "close-documents")
    texts = docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id")

    def make():
        def one(name, text):
            yield name, shingle_set(text, words).tobytes()

        return one

    whole = materialize(flat_map(texts.select("set", "text"), make, "set long, shingles binary"), "whole-sets")

    def links(rows: dict[str, list]):
        whole = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        total = sum(overlaps([fragment(s, i).tobytes() for s in whole]) for i in range(FRAGMENTS))
        linked = total >= needed(np.array([len(s) for s in whole]), percent)
        np.fill_diagonal(linked, False)
        ids = np.array(rows["set"])
        return ((a, b) for a, b in zip(ids.tolist(), roots(linked, ids).tolist(), strict=True) if a != b)

    second = block_pairs(close, ["leader", "size"], "set", BLOCK_SETS).join(whole, "set")
    parts = connected_components(for_each_group(second, ["leader", "size"], links, "a long, b long")).withColumnRenamed("node", "set")
    discard(sized, close, whole)
    lowest = sets.join(parts, "set").select("set", "doc_id", "component")
    smallest = lowest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = sets.select("set", F.col("doc_id").alias("first_id")).join(lowest.join(smallest, "component").select("set", "component_id"), "set", "left")
    return made.join(alone, "set", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "first_id", "doc_id").alias("component_id")
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy component of every document."""
    return similar_documents(read_table(spark, root, "documents"))
