"""Identify the language of a text by how well each language explains its words.

Every language has a probability for each piece of a fixed public vocabulary.  A
word can be cut into pieces in many ways; its chance in a language is the sum over
all of them, which a forward pass over its characters finds without listing them.
Probabilities are learned by expectation maximisation: the share of each piece in
all ways to cut the words of the language's own texts.

* Learning takes the texts of about ``TRAINING_DOCUMENTS`` labelled documents of each
  language, or all if it has fewer, drawn by a hash.  Texts are counted where they lie; only word counts move.
* Prediction is one pass without a shuffle.  The chances of a word are kept for the
  rest of the task, in a cache of bounded size.

Words are runs of letters in lower case.  A text without a letter and a null text are
``und``, with score 0, as is every text if there is nothing to learn from.  Other columns
are ignored, and rows that repeat are predicted alike.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.rows import flat_map
from ingestkit.session import materialize
from ingestkit.sources.tables import read_table

#: Documents of each language to learn from, languages learned at most (the most frequent ones), and rounds of learning.
TRAINING_DOCUMENTS, LANGUAGES, ROUNDS = 2_000, 200, 3
#: Longer words are scored in stretches of this length, so chances stay within the range of a double.
STRETCH = 32
#: Words and bytes of a task's cache, words that are cut at once, and characters of a text that are read at once.
CACHE_WORDS, CACHE_BYTES, WORDS_AT_ONCE, TEXT_PORTION = 400_000, 64 << 20, 20_000, 1 << 20
#: Marks the beginning of a word, as in the vocabulary.
START = "▁"
UNKNOWN = 0
#: Longer pieces tell languages apart no better.
PIECE_LENGTH = 6
#: Added to the count of every piece.
SMOOTHING = 0.05
#: Any large odd number; it tells runs of characters apart.
RUN_BASE = np.uint64(0x9E3779B97F4A7C15)

LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def words_of(text: str) -> list[str]:
    found = LETTERS.findall(text.lower())
    if max(map(len, found), default=0) <= STRETCH:
        return found
    return [word[i:i + STRETCH] for word in found for i in range(0, len(word), STRETCH)]


def run_keys(codes: np.ndarray) -> Iterator[np.ndarray]:
    """64-bit keys of all runs of one character, of two, and so on."""
    keys = codes.astype(np.uint64)
    while len(keys):
        yield keys
        keys = keys[:-1] * RUN_BASE + codes[-len(keys) + 1:] if len(keys) > 1 else keys[:0]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


@functools.lru_cache(maxsize=1)
def piece_keys(vocabulary: tuple[str, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys of the pieces of each length, with their numbers, which count from 1."""
    held: dict[int, list[tuple[int, int]]] = {}
    for number, piece in enumerate(vocabulary, 1):
        *_, key = run_keys(code_points(piece))
        held.setdefault(len(piece), []).append((int(key[0]), number))
    out = []
    for length in range(1, max(held, default=0) + 1):
        keys, numbers = zip(*sorted(held.get(length, [(0, UNKNOWN)])))
        out.append((np.array(keys, np.uint64), np.array(numbers, "i4")))
    return out


def read_vocabulary(path: str) -> tuple[str, ...]:
    """The lower-case pieces of up to ``PIECE_LENGTH`` letters in a sentencepiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    return tuple(sorted(p for p in found if len(p) <= PIECE_LENGTH and p == p.lower() and (p == START or p.removeprefix(START).isalpha())))


class Lattice:
    """All places where a piece fits into some words; one character always does, if need be as an unknown one."""

    def __init__(self, words: list[str], vocabulary: tuple[str, ...]):
        self.size = np.array([len(word) + 1 for word in words], "i4")
        codes, owner = code_points("".join(START + word for word in words)), np.repeat(np.arange(len(words), dtype="i4"), self.size)
        place = np.arange(len(codes), dtype="i4") - np.repeat(np.cumsum(self.size) - self.size, self.size).astype("i4")
        found = []
        for length, (keys, (known, numbers)) in enumerate(zip(run_keys(codes), piece_keys(vocabulary)), 1):
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            piece = np.where(known[at] == keys, numbers[at], UNKNOWN)
            fits = np.flatnonzero((length == 1) | (piece != UNKNOWN) & (place[:len(keys)] + length <= self.size[owner[:len(keys)]]))
            found.append(np.stack([owner[fits], place[fits], place[fits] + length, piece[fits]]))
        self.word, self.start, self.end, self.piece = np.hstack(found) if found else np.zeros((4, 0), "i4")

    def summed(self, chance: np.ndarray, backward: bool = False) -> np.ndarray:
        """Chance of each beginning (or each end) of every word over all ways to cut it, by its length; ``chance`` has a row for each place."""
        start, end = (self.size[self.word] - self.end, self.size[self.word] - self.start) if backward else (self.start, self.end)
        longest = int(self.size.max(initial=0))
        total = np.zeros((longest + 1, len(self.size), chance.shape[1]))
        total[0] = 1
        order = np.argsort(end.astype("i8") * len(self.size) + self.word)
        for length, here in enumerate(np.split(order, np.searchsorted(end[order], np.arange(1, longest + 1)))):
            if len(here):
                word = self.word[here]
                first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
                total[length, word[first]] = np.add.reduceat(total[start[here], word] * chance[here], first)
        return total

    def log_chances(self, table: np.ndarray) -> np.ndarray:
        """Log chance of every word in every language."""
        return np.log(self.summed(table[self.piece])[self.size, np.arange(len(self.size))])

    def expected(self, table: np.ndarray, language: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """How often each piece occurs in each language, given the language and the copies of every word."""
        chance = table[self.piece, language[self.word]][:, None]
        ahead, back = self.summed(chance), self.summed(chance, backward=True)
        whole = ahead[self.size, np.arange(len(self.size))][self.word]
        share = ahead[self.start, self.word] * chance * back[self.size[self.word] - self.end, self.word] / whole
        return np.bincount(self.piece * table.shape[1] + language[self.word], share[:, 0] * copies[self.word], table.size).reshape(table.shape)


def training_texts(labelled: DataFrame) -> DataFrame:
    """(lang, text) of the documents to learn from."""
    known = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES)
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    return labelled.join(F.broadcast(known), "lang").where(share * F.col("n") < TRAINING_DOCUMENTS).select("lang", "text")


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, n) over all texts."""

    def make():
        def one(lang, text):
            seen: Counter[str] = Counter()
            for at in range(0, len(text), TEXT_PORTION):
                seen.update(words_of(text[at:at + TEXT_PORTION]))
            return ((lang, word, n) for word, n in seen.items())

        return one

    return flat_map(texts, make, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame, vocabulary: tuple[str, ...]) -> tuple[list[str], np.ndarray]:
    """The languages of ``doc_id, text, lang`` rows, and the probability of every piece in each of them."""
    counts = materialize(word_counts(training_texts(labelled)), "word-counts")
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    size = len(vocabulary) + 1
    table = np.full((size, len(languages)), 1 / size)
    sc = labelled.sparkSession.sparkContext
    for _ in range(ROUNDS if languages else 0):
        shared = sc.broadcast((vocabulary, languages, table))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, languages, table = shared.value
            total, number = np.zeros(table.shape), {name: i for i, name in enumerate(languages)}
            for batch in batches:
                for at in range(0, len(batch), WORDS_AT_ONCE):
                    lang, word, n = (c.to_pylist() for c in batch.slice(at, WORDS_AT_ONCE).columns)
                    total += Lattice(word, vocabulary).expected(table, np.array([number[x] for x in lang]), np.array(n, float))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"place": pa.array(used, pa.int64()), "n": total.ravel()[used]})

        sums = counts.select("lang", "word", "n").mapInArrow(expect, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        table = np.full(table.size, SMOOTHING)
        table[sums["place"].to_numpy()] += sums["n"].to_numpy()
        table = table.reshape(size, -1)
        table /= table.sum(0)
    return languages, table


def portions(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The words of all texts in lists of bounded size, with the number of the text that each is from."""
    rows: list[int] = []
    sizes: list[int] = []
    held: list[str] = []
    for row, text in enumerate(texts):
        text = text.as_py() or ""
        for at in range(0, len(text), TEXT_PORTION):
            words = words_of(text[at:at + TEXT_PORTION])
            for i in range(0, len(words), WORDS_AT_ONCE):
                rows.append(row)
                sizes.append(len(words[i:i + WORDS_AT_ONCE]))
                held += words[i:i + WORDS_AT_ONCE]
                if len(held) >= WORDS_AT_ONCE:
                    yield np.repeat(rows, sizes), held
                    rows, sizes, held = [], [], []
    if held:
        yield np.repeat(rows, sizes), held


class KnownWords:
    """Log chances of words in every language; those seen last are kept, in bounded memory."""

    def __init__(self, vocabulary: tuple[str, ...], table: np.ndarray):
        self.vocabulary, self.table = vocabulary, table
        self.room = max(WORDS_AT_ONCE * 2, min(CACHE_WORDS, CACHE_BYTES // (8 * max(1, table.shape[1]))))
        self.number: dict[str, int] = {}
        self.known = np.zeros((self.room, table.shape[1]))

    def log_chances(self, words: list[str]) -> np.ndarray:
        new = [word for word in dict.fromkeys(words) if word not in self.number]
        if len(self.number) + len(new) > self.room:
            self.number.clear()
            new = list(dict.fromkeys(words))
        if new:
            first = len(self.number)
            self.known[first:first + len(new)] = Lattice(new, self.vocabulary).log_chances(self.table)
            self.number.update(zip(new, range(first, first + len(new))))
        return self.known[np.fromiter(map(self.number.__getitem__, words), "i8", len(words))]


def predict(docs: DataFrame, languages: list[str], vocabulary: tuple[str, ...], table: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score) of every ``doc_id, text`` row; the score is the language's share of the text's chance."""
    shared = docs.sparkSession.sparkContext.broadcast((languages, vocabulary, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, vocabulary, table = shared.value
        known = KnownWords(vocabulary, table)
        for batch in batches:
            total, has_words = np.zeros((len(batch), len(languages))), np.zeros(len(batch), bool)
            for rows, words in portions(batch.column(1)):
                found = known.log_chances(words)
                first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
                total[rows[first]] += np.add.reduceat(found, first)
                has_words[rows] = True
            names, score = pa.array(["und"] * len(batch)), np.zeros(len(batch))
            if languages:
                names = pa.array(np.where(has_words, np.array(languages, object)[total.argmax(1)], "und"), pa.string())
                score = np.where(has_words, 1 / np.exp(total - total.max(1, keepdims=True)).sum(1), 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), names, pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by the CRC-32 of their id; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def identify_languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every ``doc_id, text, lang`` row; labels of held-out rows are not looked at."""
    names = read_vocabulary(vocabulary)
    labelled = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out())
    languages, table = learn(labelled, names)
    return predict(docs, languages, names, table).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, root, "documents"), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
