"""Encode texts with a word-level byte-pair vocabulary and decode them again.

Text is normalised (NFC, lower case), split into words, numbers and symbol
runs, and each such word is merged on its own: its symbols form a doubly linked
list, and a heap holds the merge rank of every neighbouring pair.  The lowest
rank merges first; heap entries whose symbols have since changed are skipped.
Decoding concatenates the vocabulary strings, one space between them, as the
vocabulary file names no decoder.

A null text counts as empty: no tokens, and an empty decoded text.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import unicodedata

import regex
from pyspark.sql import DataFrame, SparkSession

from ingestkit.llm.rows import flat_map
from ingestkit.sources.tables import read_table

#: Entries of a worker's word cache before it starts afresh, and characters of the longest one; together they bound its memory.
CACHE_WORDS, CACHED_CHARACTERS = 400_000, 60
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(other)) for b in range(256)]


class WordBpe:
    """A vocabulary with its merge ranks; calling it with a text gives ids and token strings."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.symbols = byte_symbols()

    def merge(self, word: str) -> list[str]:
        """Token strings of one word."""
        text = [self.symbols[b] for b in word.encode()]
        text[-1] += self.end
        n = len(text)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(rank, i, text[i], text[i + 1]) for i in range(n - 1) if (rank := self.ranks.get((text[i], text[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if text[i] != left or j >= n or text[j] != right:
                continue  # stale: one of the two has merged meanwhile
            text[i], text[j] = left + right, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := self.ranks.get((text[i], text[k]))) is not None:
                    heapq.heappush(queue, (rank, i, text[i], text[k]))
            if (h := before[i]) >= 0 and (rank := self.ranks.get((text[h], text[i]))) is not None:
                heapq.heappush(queue, (rank, h, text[h], text[i]))
        return [t for t in text if t]

    def tokens(self, text: str) -> list[str]:
        """Token strings of a text; strings of special tokens in it stay whole."""
        out: list[str] = []
        for part in self.cut.split(text):
            if part in self.special:
                out.append(part)
                continue
            # one letter at a time, as the vocabulary's normaliser does: no final form of sigma
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in WORDS.findall(part):
                out += self.merge(word)
        return out

    def id(self, token: str) -> int:
        return self.special[token] if token in self.special else self.ids[token]


class Pieces(dict):
    """Number of tokens, ids and decoded text for every piece of text between two spaces."""

    def __init__(self, bpe: WordBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> tuple[int, str, str]:
        tokens = self.bpe.tokens(piece)
        made = (len(tokens), " ".join(str(self.bpe.id(t)) for t in tokens), " ".join(tokens))
        if len(piece) <= CACHED_CHARACTERS:
            self[piece] = made
        return made


@functools.lru_cache(maxsize=1)
def cached_pieces(spec: str) -> Pieces:
    """The cache of a worker process; its later tasks go on with it."""
    return Pieces(WordBpe(json.loads(spec)))


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, decoded): space-joined decimal ids and the decoded text of every ``doc_id, text`` row."""
    return _mapped(docs, vocabulary, "doc_id long, n_tokens long, ids string, decoded string", lambda ids, text: (ids, text))


def digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of tokens and SHA-256 of the ids and the decoded text of every ``doc_id, text`` row."""
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return _mapped(docs, vocabulary, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                   lambda ids, text: (sha(ids), sha(text)))


def _mapped(docs: DataFrame, vocabulary: str, schema: str, finish) -> DataFrame:
    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        pieces = cached_pieces(spec.value)

        def one(doc_id, text):
            if len(pieces) > CACHE_WORDS:
                pieces.clear()
            # no word, number or symbol run spans a space, so pieces merge independently
            found = [p for p in map(pieces.__getitem__, (text or "").split(" ")) if p[0]]
            yield (doc_id, sum(p[0] for p in found), *finish(" ".join([p[1] for p in found]), " ".join([p[2] for p in found])))

        return one

    return flat_map(docs.select("doc_id", "text"), make, schema)


def word_token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count, id digest and decoded-text digest of every document."""
    return digests(read_table(spark, root, "documents"), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
