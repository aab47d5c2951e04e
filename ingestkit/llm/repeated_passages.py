"""Remove passages that occur more than once in the corpus.

**By bytes** (:func:`passage_digests`): every copy of a string of ``LENGTH`` bytes goes.

A byte goes when some string of ``length`` bytes that covers it also starts at
another place, in the same document or another one; matches never cross documents.

* Every ``length`` bytes of a text hold at least one anchor, a short string
  chosen by its content.  Equal strings hold equal anchors at the same distance.
* The surroundings of an anchor are all strings that can hold it.  Where two
  surroundings are equal, all of it repeats, and only hashes have moved.
* Different surroundings of the same anchor, the edges of repeated passages, are
  laid below each other, and each column of string hashes shows the equal ones.
  An anchor with very many different surroundings is counted string by string.

A null text counts as empty.  Repeated rows repeat each other's strings.

**By words** (:func:`remove_repeated_passages`): of passages of more than a given number of
words, one copy stays.

* Windows of that many words and one more are compared.  Each holds an anchor, a run of
  words chosen by its content, so the words around an anchor that occurs once are left out.
* The others are dealt into shards by their anchor, which brings equal windows together.
  Every shard sorts its suffixes by induction; windows are equal where neighbours in that
  order share enough words.  An anchor with very many different surroundings is compared
  by hashes of whole windows.
* The first of equal windows keeps its words, in an order of the rows by hash; the words
  of the others go.  In a text that repeats itself at once, the first window stays whole.

Null texts stay null.  Rows that are equal in ``doc_id`` and ``text`` count as one and keep the same text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.anchors import anchors, window_minima
from ingestkit.llm.groups import for_each_group
from ingestkit.llm.rows import flat_map
from ingestkit.llm.shingles import BYTE_VALUES, mix, powers, span_hashes, word_edges, word_hashes
from ingestkit.llm.suffix_arrays import common_prefixes, suffix_array
from ingestkit.session import discard, materialize
from ingestkit.sources.tables import read_table

#: Bytes of a repeated string, where no other length is asked for.
LENGTH = 400
#: Words of an anchor, where passages are compared by words.
ANCHOR_WORDS = 12
#: An anchor with more different surroundings is counted string by string.
MOST_KINDS = 10_000
#: Stretches of words in one suffix array, about.
SHARD_STRETCHES = 500


def gram(length: int) -> int:
    """Bytes of an anchor."""
    return length * 8 // 25


def starts(length: int) -> int:
    """Strings that can hold one anchor start at so many places."""
    return length - gram(length) + 1


def row_key() -> Column:
    """Names a row by a 64-bit hash of its id and text, as ids may be null or repeat."""
    return F.xxhash64("doc_id", "text").alias("_row")


def anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """(_row, at, anchor, around): places of anchors with hashes of the anchor and its surroundings."""

    def make():
        def one(row, text):
            data = (text or "").encode()
            if len(data) >= length:
                at, anchor, sums = anchors(data, gram(length), length)
                low, high = np.maximum(0, at - starts(length) + 1), np.minimum(len(data), at + length)
                around = mix(span_hashes(sums, low, high) + (at - low).astype(np.uint64))
                yield row, at.tolist(), anchor.astype("i8").tolist(), around.astype("i8").tolist(), (at - low).tolist(), (high - at).tolist()

        return one

    schema = "_row long, at array<int>, anchor array<long>, around array<long>, before array<int>, after array<int>"
    rows = materialize(flat_map(docs.select(row_key(), "text"), make, schema), "anchors")
    return rows.select("_row", F.explode(F.arrays_zip("at", "anchor", "around", "before", "after")).alias("a")).select("_row", "a.*")


def string_hashes(rows: dict[str, list], length: int) -> np.ndarray:
    """Hash of the string at each start, a row for each surroundings; starts outside a text get a value of their own."""
    n, places = len(rows["bytes"]), starts(length)
    width = places - 1 + length
    grid = np.zeros((n, width), np.uint8)
    first = places - 1 - np.array(rows["before"])
    last = places - 1 + np.array(rows["after"]) - length
    for i, (a, data) in enumerate(zip(first.tolist(), rows["bytes"])):
        grid[i, a:a + len(data)] = np.frombuffer(data, np.uint8)
    sums = np.zeros((n, width + 1), np.uint64)
    np.cumsum(BYTE_VALUES[grid] * powers(width)[0], 1, out=sums[:, 1:])
    hashes = sums[:, length:] - sums[:, :places]
    start = np.arange(places)
    outside = (start < first[:, None]) | (start > last[:, None])
    return np.where(outside, mix(np.arange(n, dtype=np.uint64))[:, None], hashes)


def repeated_starts(length: int, rows: dict[str, list]) -> Iterable[tuple]:
    """(anchor, around, start, end) relative to the anchor, for the runs of bytes of each surroundings that repeat in another."""
    hashes, places = string_hashes(rows, length), starts(length)
    order = np.argsort(hashes, 0)
    ordered = np.take_along_axis(hashes, order, 0)
    same = np.zeros((len(hashes) + 1, places), bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    twice = np.zeros((len(hashes), places + 2), "i1")
    np.put_along_axis(twice[:, 1:-1], order, same[1:] | same[:-1], 0)
    edges = np.diff(twice, axis=1)
    for i in np.flatnonzero(twice.any(1)).tolist():
        for a, b in zip(np.flatnonzero(edges[i] == 1).tolist(), np.flatnonzero(edges[i] == -1).tolist()):
            yield rows["anchor"][i], rows["around"][i], a - places + 1, b - places + length


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(_row, _spans): start and end of the repeated strings of every row that has any, overlapping ones included."""
    at = anchor_table(docs, length)
    first = F.min(F.struct("_row", "at")).alias("first")
    kinds = at.groupBy("anchor", "around", "before", "after").agg(F.count(F.lit(1)).alias("copies"), first)
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("copies").alias("places")).where("places > 1").drop("places")
    kinds = materialize(kinds.join(several, "anchor"), "surroundings")

    wanted = kinds.where("kinds > 1").select("first._row", F.struct("first.at", "anchor", "around", "before", "after", "kinds").alias("k"))
    texts = docs.select(row_key(), "text").join(wanted.groupBy("_row").agg(F.collect_list("k").alias("k")), "_row").dropDuplicates(["_row"])

    def make():
        def one(text, wanted):
            data = text.encode()
            for k in wanted:
                yield k["anchor"], k["around"], k["before"], k["after"], k["kinds"], data[k["at"] - k["before"]:k["at"] + k["after"]]

        return one

    around = materialize(flat_map(texts.select("text", "k"), make, "anchor long, around long, before int, after int, kinds long, bytes binary"), "edges")
    span = "anchor long, around long, start int, end int"
    few = around.where(F.col("kinds") <= MOST_KINDS).withColumns({"x": F.lit(0), "y": F.lit(0)})

    def make_strings():
        places = starts(length)

        def one(anchor, around, before, after, data):
            hashes = string_hashes({"bytes": [data], "before": [before], "after": [after]}, length)[0].astype("i8").tolist()
            return ((anchor, around, i - places + 1, hashes[i]) for i in range(places - 1 - before, places + after - length))

        return one

    strings = flat_map(around.where(F.col("kinds") > MOST_KINDS).drop("kinds"), make_strings, "anchor long, around long, start int, string long")
    common = strings.groupBy("anchor", "start", "string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    many = strings.join(common, ["anchor", "start", "string"]).select("anchor", "around", "start", (F.col("start") + length).alias("end"))
    whole = kinds.where((F.col("copies") > 1) & (F.col("before") + F.col("after") >= length)).select(
        "anchor", "around", (-F.col("before")).alias("start"), F.col("after").alias("end"))
    found = materialize(for_each_group(few, ["anchor"], partial(repeated_starts, length), span).unionByName(many).unionByName(whole), "repeats")
    places = at.select("_row", "at", "anchor", "around").join(found, ["anchor", "around"])
    return places.groupBy("_row").agg(F.collect_set(F.struct((F.col("at") + F.col("start")).alias("a"), (F.col("at") + F.col("end")).alias("b"))).alias("_spans"))


def merged(spans: list[dict] | None) -> list[list[int]]:
    """Overlapping and touching spans as one, in order."""
    runs: list[list[int]] = []
    for a, b in sorted((s["a"], s["b"]) for s in spans or ()):
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], b)
        else:
            runs.append([a, b])
    return runs


def without(data: bytes, runs: list[list[int]]) -> bytes:
    ends = [0, *(b for _, b in runs)]
    return b"".join(data[a:b] for a, b in zip(ends, [*(a for a, _ in runs), len(data)]))


def passage_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed, the SHA-256 of what is left, and that text itself.

    A character that loses a byte is not in the text.
    """

    def make():
        def one(doc_id, text, spans):
            data, runs = (text or "").encode(), merged(spans)
            kept = without(data, runs)
            yield doc_id, len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")

        return one

    docs = docs.select("doc_id", "text", row_key())
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"
    return flat_map(docs.join(repeated_spans(docs, length), "_row", "left").select("doc_id", "text", "_spans"), make, schema)


class WordRuns:
    """Hashes of runs of words of one text."""

    def __init__(self, text: str):
        self.data = text.encode()
        self.words = word_hashes(self.data)
        self.sums = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(self.words * powers(len(self.words))[0], out=self.sums[1:])

    def hashes(self, start: np.ndarray, size: int) -> np.ndarray:
        return span_hashes(self.sums, start, start + size)

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of chosen runs of ``ANCHOR_WORDS``, one at least in every ``window`` words."""
        size = min(ANCHOR_WORDS, window)
        found = self.hashes(np.arange(len(self.words) - size + 1), size)
        at = window_minima(found, window - size + 1)
        return at, found[at]


def word_anchors(docs: DataFrame, window: int) -> DataFrame:
    """(_row, at, anchor, around, before, after): places of anchors, with a hash of the words around that windows with the anchor can hold."""

    def make():
        size = min(ANCHOR_WORDS, window)

        def one(row, text):
            runs = WordRuns(text)
            if (n := len(runs.words)) >= window:
                at, found = runs.anchors(window)
                low, high = np.maximum(0, at + size - window), np.minimum(n, at + window)
                around = runs.hashes(low, high - low)
                yield row, at.tolist(), found.astype("i8").tolist(), around.astype("i8").tolist(), (at - low).tolist(), (high - at).tolist()

        return one

    schema = "_row long, at array<int>, anchor array<long>, around array<long>, before array<int>, after array<int>"
    rows = materialize(flat_map(docs, make, schema), "word-anchors")
    return rows.select("_row", F.inline(F.arrays_zip("at", "anchor", "around", "before", "after")))


def first_windows(window: int, rows: dict[str, list]) -> Iterable[tuple]:
    """(anchor, around, before, low, high, first_row, shift) for runs of windows that occur more than once in some stretches of words.

    The windows start ``low`` to ``high`` words after the anchor.  If the first window equal to each is in the stretch's own row,
    that is ``first_row``, and the first window's anchor stands at ``shift``; else no copy in these places comes first.
    Equal windows are neighbours in the suffix array of all stretches.
    """
    before, copies, row, at = (np.array(rows[c]) for c in ("before", "copies", "_row", "at"))
    size = before + np.array(rows["after"])
    n, ends = len(size), np.cumsum(size + 1) - 1
    text = np.zeros(ends[-1] + 1, int)
    text[ends] = np.arange(n)[::-1]  # every stretch ends with a symbol of its own
    is_word = np.ones(len(text), bool)
    is_word[ends] = False
    text[is_word] = np.unique(word_hashes(b" ".join(rows["words"])), return_inverse=True)[1] + n

    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order)[order] < window)
    owner = np.searchsorted(ends, order)
    whole = ends[owner] - order >= window
    start, group, owner = order[whole], group[whole], owner[whole]
    offset = start - (ends - size)[owner] - before[owner]
    place = at[owner] + offset
    by_place = np.lexsort((place, row[owner], group))
    sorted_groups = group[by_place]
    first = by_place[np.searchsorted(sorted_groups, group)]
    own = row[owner[first]] == row[owner]
    shift = np.where(own, place[first] - offset, -1 - window)
    again = np.flatnonzero((copies[owner] > 1) | (shift != at[owner]))
    again = again[np.argsort(start[again])]
    start, owner, offset, own, shift = (v[again] for v in (start, owner, offset, own, shift))
    new = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(shift) != 0))[:len(start)])
    last = np.append(new[1:], len(start))[:len(new)] - 1
    for i, a, b in zip(owner[new].tolist(), new.tolist(), last.tolist()):
        yield rows["anchor"][i], rows["around"][i], rows["before"][i], int(offset[a]), int(offset[b]), rows["_row"][i] if own[a] else None, int(shift[a])


def later_windows(docs: DataFrame, window: int) -> DataFrame:
    """(_row, _spans): the words, from ``a`` to before ``b``, of all windows that an earlier one equals."""
    docs = docs.where("text IS NOT NULL").select(row_key(), "text")
    places = word_anchors(docs, window)
    kinds = places.groupBy("anchor", "around", "before", "after").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("_row", "at")).alias("first"))
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("copies").alias("places")).where("places > 1").drop("places")
    wanted = kinds.join(several, "anchor").groupBy("first._row").agg(
        F.collect_list(F.struct("first.at", "anchor", "around", "before", "after", "copies", "kinds")).alias("k"))

    def make():
        def one(row, text, wanted):
            data = text.encode()
            edges = word_edges(data)
            for k in wanted:
                yield row, *k.values(), data[edges[2 * (k["at"] - k["before"])]:edges[2 * (k["at"] + k["after"]) - 1]]

        return one

    columns = "_row long, at int, anchor long, around long, before int, after int, copies long"
    texts = docs.join(wanted, "_row").dropDuplicates(["_row"])
    stretches = materialize(flat_map(texts, make, columns + ", kinds long, words binary"), "stretches")
    shards = stretches.count() // SHARD_STRETCHES + 1
    few = stretches.where(F.col("kinds") <= MOST_KINDS).withColumns({"shard": F.pmod(F.xxhash64("anchor"), F.lit(shards)), "x": F.lit(0), "y": F.lit(0)})
    run = "anchor long, around long, before int, low int, high int, first_row long, shift int"
    found = for_each_group(few, ["shard"], partial(first_windows, window), run, least=1)

    def make_windows():
        def one(row, at, anchor, around, before, after, copies, words):
            start = np.arange(before + after - window + 1)
            hashes = WordRuns(words.decode()).hashes(start, window).astype("i8").tolist()
            return ((anchor, around, before, i - before, row, at + i - before, copies, h) for i, h in enumerate(hashes))

        return one

    many = stretches.where(F.col("kinds") > MOST_KINDS).select("_row", "at", "anchor", "around", "before", "after", "copies", "words")
    windows = flat_map(many, make_windows, "anchor long, around long, before int, low int, _row long, start int, copies long, hash long")
    first = windows.groupBy("hash").agg(F.min(F.struct("_row", "start")).alias("first"), F.sum("copies").alias("n")).where("n > 1")
    many = windows.join(first, "hash").select(
        "anchor", "around", "before", "low", F.col("low").alias("high"), F.col("first._row").alias("first_row"), (F.col("first.start") - F.col("low")).alias("shift"))
    found = materialize(found.unionByName(many), "first-windows")
    discard(stretches)

    same = F.col("_row").eqNullSafe(F.col("first_row"))
    later = places.join(found, ["anchor", "around", "before"]).where(~same | (F.col("at") > F.col("shift")))
    inside = F.when(same, F.greatest(F.lit(0), window - F.col("at") + F.col("shift"))).otherwise(0)
    span = F.struct((F.col("at") + F.col("low") + inside).alias("a"), (F.col("at") + F.col("high") + window).alias("b"))
    return later.groupBy("_row").agg(F.collect_set(span).alias("_spans"))


def remove_repeated_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """The rows of ``docs``; of passages of more than ``words`` words that repeat, one copy stays in ``text``."""
    others = [c for c in docs.columns if c != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others, "text").schema)
    whole = F.struct(*[F.col(c) for c in (*others, "text")]).alias("_whole")  # so that no name clashes

    def make():
        def one(row, spans):
            *other, text = row.values()
            if spans:
                data = text.encode()
                start = np.append(word_edges(data)[::2], len(data))
                text = without(data, [[int(start[a]), int(start[b])] for a, b in merged(spans)]).decode()
            yield *other, text

        return one

    spans = materialize(later_windows(docs, words + 1), "repeated-words")
    return flat_map(docs.select(row_key(), whole).join(spans, "_row", "left").select("_whole", "_spans"), make, schema).select(*docs.columns)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that repeat."""
    return passage_digests(read_table(spark, root, "documents"))
