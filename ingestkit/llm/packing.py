"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces, the first of which
may be shorter; every other document stays whole.  Piece lengths lie between 1
and the sequence length, so the packing is worked out on the *histogram* of
lengths, whose size does not grow with the corpus:

* pieces above a third of a sequence fit at most twice, so they are matched
  greedily: the longest takes the longest partner that still fits;
* shorter pieces go, longest first, into the smallest gap that holds them, and
  open a new sequence when none does.

The plan says, for the n-th piece of each length, which sequence and offset it
gets.  Pieces are numbered within their length by the tasks that tokenise them,
so no sort, no large group and no row of text ever moves.

A null or empty text is a document of one token, the end-of-document id.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from bisect import insort
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.llm.rows import flat_map
from ingestkit.llm.word_bpe import byte_symbols
from ingestkit.session import materialize
from ingestkit.sources.tables import read_table

SEQUENCE_TOKENS = 1024
#: Id that ends every document.
END_OF_DOCUMENT = 2
#: Entries of a worker's word cache before it starts afresh, and characters of the longest one; together they bound its memory.
CACHE_WORDS, CACHED_CHARACTERS = 400_000, 60
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Run(NamedTuple):
    """Pieces ``first .. first + count - 1`` of one length: one per sequence from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def pack(counts: dict[int, int], capacity: int) -> list[Run]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity`` tokens."""
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    runs: list[Run] = []
    gaps: list[tuple[int, int, int]] = []  # (free tokens, first sequence, sequences), ascending
    sequences = 0

    def place(length: int, n: int, sequence: int, free: int) -> None:
        runs.append(Run(length, used[length], n, sequence, capacity - free))
        used[length] += n
        left[length] -= n

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        while n := left[length]:
            partner = next((x for x in large if left[x] and x + length <= capacity and (x != length or n > 1)), 0)
            if partner:
                n = n // 2 if partner == length else min(n, left[partner])
            place(length, n, sequences, capacity)
            if partner:
                place(partner, n, sequences, capacity - length)
            if free := capacity - length - partner:
                insort(gaps, (free, sequences, n))
            sequences += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while n := left[length]:
            at = next((i for i, gap in enumerate(gaps) if gap[0] >= length), None)
            if at is None:
                fit = capacity // length
                free, first, there = capacity, sequences, -(-n // fit)
                sequences += there
            else:
                free, first, there = gaps.pop(at)
            n = min(n, there)
            place(length, n, first, free)
            if free > length:
                insort(gaps, (free - length, first, n))
            if there > n:
                insort(gaps, (free, first + n, there - n))
    return runs


class WordIds(dict):
    """Little-endian ids of `` word`` for every word between two single spaces."""

    def __init__(self, spec: dict):
        super().__init__()
        symbols = {c: b for b, c in enumerate(byte_symbols())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.library = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return np.asarray(self.library.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes | None:
        # a cut before a space is exact only between two characters that are no white space
        ids = None if not word or word[0].isspace() or word[-1].isspace() else self.encode(f" {word}")
        if len(word) <= CACHED_CHARACTERS:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > CACHE_WORDS:
            self.clear()
        first, *words = text.split(" ")
        found = [self[w] for w in words]
        if None in found or first[-1:].isspace():
            return self.encode(text)
        return self.encode(first) + b"".join(found)


@functools.lru_cache(maxsize=1)
def cached_ids(spec: str) -> WordIds:
    """The cache of a worker process; its later tasks go on with it."""
    return WordIds(json.loads(spec))


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids): the pieces of every ``doc_id, text`` row."""
    return _pieces(docs, vocabulary, capacity, keep_ids=True).drop("task", "number")


def _pieces(docs: DataFrame, vocabulary: str, capacity: int, keep_ids: bool) -> DataFrame:
    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        words, task, number = cached_ids(spec.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = np.asarray([END_OF_DOCUMENT], "<u4").tobytes()

        def one(doc_id, text) -> Iterable[tuple]:
            ids = words.of(text or "") + end
            total = len(ids) // 4
            cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                own = ids[4 * a:4 * b]
                row = doc_id, piece, a, b - a, zlib.crc32(own), task, number[b - a]
                number[b - a] += 1
                yield (*row, np.frombuffer(own, "<i4").tolist()) if keep_ids else row

        return one

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
    return flat_map(docs.select("doc_id", "text"), make, schema + ", ids array<int>" * keep_ids)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset``; with ``keep_ids`` also their token ids."""
    pieces = materialize(_pieces(docs, vocabulary, capacity, keep_ids), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.max("number").alias("last"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = by_task.select("length", "task", F.coalesce(F.sum(F.col("last") + 1).over(before), F.lit(0)).alias("shift"))
    # one row per length, at most `capacity` of them
    histogram = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum(F.col("last") + 1).alias("n")).collect()}
    runs = sorted(pack(histogram, capacity))
    keys = np.array([(r.length, r.first) for r in runs], "i8").reshape(-1, 2)
    starts = keys[:, 0] << 44 | keys[:, 1]

    def make():
        def place(length, rank, *row):
            run = runs[np.searchsorted(starts, length << 44 | rank, "right") - 1]
            yield (*row, run.sequence + rank - run.first, run.offset)

        return place

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    numbered = pieces.join(shifts, ["length", "task"]).select(F.col("length").alias("_length"), (F.col("number") + F.col("shift")).alias("_rank"), *columns)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return flat_map(numbered, make, schema + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Sequence and offset of every piece of every document."""
    return pack_documents(read_table(spark, root, "documents"), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
