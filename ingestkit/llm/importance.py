"""Draw the documents whose word runs are distributed like those of a target set.

Features are all runs of one to three words, hashed by CRC-32 into a fixed number
of buckets.  A document's weight is the sum of its features' log ratios between
target and corpus; Gumbel noise drawn from its id turns the highest sums into a
random draw without replacement that is the same in every run.

* The most frequent words and all pairs of them go to every task as CRC-32 states,
  tables of fixed size.  All other runs are hashed directly, so buckets are exact
  whatever words the tables hold.
* Tasks hand on one count for each bucket, so totals cost the same for any corpus.
* Scores are ranked by ranges, never in one task.

Letters A-Z are lower-cased; a word is a run of ASCII letters, digits and all
characters beyond ASCII.  A null or empty text has no features.  Repeated rows are
documents of their own with equal scores; a row without an id draws its noise from
an empty one.  Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.rows import flat_map
from ingestkit.operators.sequence import global_rank_and_running_sum
from ingestkit.session import materialize
from ingestkit.sources.tables import read_table

BUCKETS = 10_000
#: Frequent words that go to every task; the table of their pairs has the square of that.
HEAD_WORDS = 1_024
#: Different words that a task counts before it forgets the rare ones.
COUNTED_WORDS = 400_000

#: Lower-cases A-Z and turns every ASCII character outside words into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def frequent_words(docs: DataFrame) -> list[bytes]:
    """The words that occur most often, as far as tasks of bounded memory can tell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
                if len(seen) > COUNTED_WORDS:
                    seen = Counter(dict(seen.most_common(COUNTED_WORDS // 4)))
        if seen:
            words, counts = zip(*seen.most_common(2 * HEAD_WORDS))
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.binary()), "n": pa.array(counts, pa.int64())})

    found = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r.word) for r in found.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).collect()]


class RunHasher:
    """CRC-32 of all runs of one to three words of a text."""

    def __init__(self, head: list[bytes]):
        self.place = {word: i for i, word in enumerate(head)}
        self.states = np.array([crc32(word) for word in head], "i8")
        spaced = [b" " + word for word in head]
        self.pairs = np.array([[crc32(word, state) for word in spaced] for state in self.states.tolist()], "u4").reshape(len(head), len(head))

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0, "i8")
        spaced, tail = [b" " + word for word in words], len(self.place)
        at = np.fromiter((self.place.get(word, tail) for word in words), "i8", len(words))
        known = at < tail
        one = np.zeros(len(words), "i8")
        one[known] = self.states[at[known]]
        for i in np.flatnonzero(~known).tolist():
            one[i] = crc32(words[i])
        both = known[1:] & known[:-1]
        two = np.zeros(len(words) - 1, "i8")
        two[both] = self.pairs[at[:-1][both], at[1:][both]]
        rest = np.flatnonzero(~both)
        two[rest] = list(map(crc32, (spaced[i + 1] for i in rest.tolist()), one[rest].tolist()))
        three = np.fromiter(map(crc32, spaced[2:], two.tolist()), "i8", max(0, len(words) - 2))
        return np.concatenate([one, two, three])


def bucket_totals(texts: DataFrame, hasher) -> np.ndarray:
    """Number of features in every bucket; ``hasher`` is a broadcast :class:`RunHasher`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, "i8")
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(hasher.value(words_of(text.as_py())) % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})

    totals = np.zeros(BUCKETS, "i8")
    for bucket, n in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], "i8")


def noise(seed: int, doc_id: int | None) -> int:
    """Thousandths of a Gumbel variate drawn from a document's id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs``.

    ``percent`` of the documents with ``least_words`` words or more are drawn and
    ranked from 1 by falling score, ties by smaller ``doc_id``; the others have no rank.
    """
    sc = docs.sparkSession.sparkContext
    hasher = sc.broadcast(RunHasher(frequent_words(docs)))
    gain = sc.broadcast(gains(bucket_totals(docs, hasher), bucket_totals(target, hasher)))

    def make():
        def one(doc_id, text):
            words = words_of(text)
            features = hasher.value(words) % BUCKETS
            weight = int(gain.value[features].sum())
            yield doc_id, len(words), len(features), weight, weight + noise(seed, doc_id)

        return one

    scored = materialize(flat_map(docs.select("doc_id", "text"), make, "doc_id long, n_words long, n_features long, weight long, score long"), "scored-documents")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = global_rank_and_running_sum(scored.where(able), [F.desc("score"), F.asc("doc_id")], "n_words")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank).unionByName(scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents for likeness to the benchmark texts, and the rank of those drawn."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
