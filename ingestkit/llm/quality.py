"""Tell usable documents from junk and abuse without a fully labelled corpus.

Simple labellers look at every document and vote *bad*, *fine* or nothing; where
a table of human labels exists, those are taken as true.  Expectation
maximisation over the counts of vote patterns, a table of bounded size for any
corpus, estimates how far each labeller can be trusted, and with it the
probability that a document is bad.  These probabilities train a linear scorer
on hashed word features, on a bounded sample.  The scorer judges all documents.

Junk and abuse are two such models.  A document is kept if neither score
reaches one half.  Null and empty texts are kept: nothing speaks against them.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.rows import flat_map
from ingestkit.llm.shingles import SPACE, prefix_sums, span_hashes
from ingestkit.session import materialize
from ingestkit.sources.tables import read_table

#: Different documents that train the scorers, the first by a hash of id and text.
TRAINING_DOCUMENTS = 12_000
FEATURES = 1 << 17
EPOCHS = 80
#: A document with a human label counts so many times when labellers are judged.
HUMAN_WEIGHT = 20
MARKS = b"*$%#&!|~^_=<>{}[]\\@"
#: Words that insult a person.
INSULTS = frozenset(b"clown fool idiot imbecile jerk loser moron pig rat scum trash".split())
SLURRING = frozenset(b"disgusting dumb filthy pathetic stupid ugly vile worthless".split())
BAD, FINE, NONE = 1, 0, -1

_is_mark = np.isin(np.arange(256), [*MARKS])


def between(value: float, fine: float, bad: float) -> int:
    """A vote by two limits; values between them say nothing."""
    return BAD if value > bad else FINE if value < fine else NONE


def votes(text: bytes) -> tuple[list[int], list[int]]:
    """Votes on junk and on abuse."""
    data, words = np.frombuffer(text, np.uint8), text.split()
    if not words:
        return [NONE] * 4, [NONE] * 3
    upper = int(((data >= 65) & (data <= 90)).sum())
    letters = upper + int(((data >= 97) & (data <= 122)).sum())
    junk = [
        between(_is_mark[data].mean(), 0.01, 0.03),
        between(upper / max(1, letters), 0.2, 0.5) if letters > 20 else NONE,
        between(sum(map(bytes.__eq__, words, words[1:])) / len(words), 0.1, 0.3) if len(words) > 9 else NONE,
        between(1 - len(set(words)) / len(words), 0.5, 0.8) if 50 <= len(words) < 2_000 else NONE,
    ]
    lower = {w.strip(b".,;:!?\"'()") for w in text.lower().split()}
    people, traits = len(lower & INSULTS), len(lower & SLURRING)
    return junk, [between(people, 1, 1), between(traits, 1, 1), BAD if people and traits else FINE]


def features(text: bytes, own_votes: Iterable[int]) -> np.ndarray:
    """Hashed words, word beginnings and endings; the first places hold the votes."""
    own = [3 * i + v for i, v in enumerate(own_votes) if v != NONE]
    if not text:
        return np.array(own, "i4")
    lower = text.lower()
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = SPACE[np.frombuffer(lower, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    sums = prefix_sums(lower)
    hashed = [span_hashes(sums, start, end), span_hashes(sums, start, np.minimum(end, start + 4)) + np.uint64(1), span_hashes(sums, np.maximum(start, end - 2), end) + np.uint64(2)]
    places = np.bincount((np.concatenate(hashed) % np.uint64(FEATURES - 64)).astype("i8"), minlength=0)
    return np.r_[own, np.flatnonzero(places) + 64].astype("i4")


def trust(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> dict[tuple[int, ...], float]:
    """Probability of *bad* for every vote pattern, by expectation maximisation over their counts.

    The last vote of a pattern is a human label: where there is one it is taken as true.
    """
    if not patterns:
        return {}
    votes, n = np.array(list(patterns)), np.array(list(patterns.values()), float)
    human, votes = votes[:, -1], votes[:, :-1]
    n = np.where(human == NONE, n, n * HUMAN_WEIGHT)
    bad, cast = votes == BAD, votes != NONE
    settle = lambda p: np.where(human == NONE, p, np.where(human == BAD, 0.99, 0.01))
    p = settle(np.where(bad.any(1), 0.9, 0.05))
    for _ in range(rounds):
        share = (n @ p + 0.1) / (n.sum() + 1)
        hit = ((n * p) @ bad + 0.5) / ((n * p) @ cast + 1)
        slip = ((n * (1 - p)) @ bad + 0.01) / ((n * (1 - p)) @ cast + 1)
        slip = np.minimum(slip, hit * 0.5)  # a labeller votes bad more often where it is true
        odds = np.log(share / (1 - share)) + np.where(bad, np.log(hit / slip), cast * np.log((1 - hit + 1e-6) / (1 - slip + 1e-6))).sum(1)
        p = settle(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return dict(zip(patterns, p.tolist()))


def scores(flat: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of a document's weights, those of words scaled by the number of its words; the last weight is a constant."""
    value = np.where(flat < 64, 1.0, np.repeat(4 / np.sqrt(np.maximum(sizes, 1)), sizes)) * weights[flat]
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), value, len(sizes)) + weights[-1]


def train(documents: list[np.ndarray], probability: np.ndarray) -> np.ndarray:
    """Weights of a logistic scorer for uncertain labels."""
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    if not documents:
        return weights.astype("f4")
    sizes, flat = np.array([len(d) for d in documents]), np.concatenate(documents)
    value = np.where(flat < 64, 1.0, np.repeat(4 / np.sqrt(np.maximum(sizes, 1)), sizes))
    for _ in range(EPOCHS):
        off = 1 / (1 + np.exp(-np.clip(scores(flat, sizes, weights), -30, 30))) - probability
        step = np.append(np.bincount(flat, value * np.repeat(off, sizes), FEATURES), off.sum()) / len(sizes) + 1e-6 * weights
        squares += step * step
        weights -= 0.5 * step / np.sqrt(squares)
    return weights.astype("f4")


def fit(docs: DataFrame, labels: DataFrame | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the junk and the abuse scorer for ``doc_id, text`` rows; ``labels`` may add ``doc_id, quality, toxic``."""

    def make():
        def one(doc_id, text):
            junk, abuse = votes((text or "").encode())
            yield doc_id, junk, abuse

        return one

    cast = flat_map(docs.select("doc_id", "text"), make, "doc_id long, junk array<int>, abuse array<int>")
    row = F.xxhash64("doc_id", "text").alias("_row")
    chosen = docs.select(row).distinct().orderBy("_row").limit(TRAINING_DOCUMENTS)
    known = docs.select("doc_id", "text", row).join(F.broadcast(chosen), "_row").groupBy("_row").agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"))
    if labels is None:
        human = {"h_junk": F.lit(NONE), "h_abuse": F.lit(NONE)}
    else:
        labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        known = materialize(known, "training-documents")
        cast, known = cast.join(labels, "doc_id", "left"), known.join(labels, "doc_id", "left")
        human = {"h_junk": F.coalesce(1 - F.col("quality"), F.lit(NONE)).cast("int"), "h_abuse": F.coalesce("toxic", F.lit(NONE)).cast("int")}
    counts = cast.withColumns(human).select(F.concat("junk", F.array("h_junk")).alias("junk"), F.concat("abuse", F.array("h_abuse")).alias("abuse")).groupBy("junk", "abuse").count().collect()
    trusted = []
    for kind in ("junk", "abuse"):
        patterns: dict[tuple[int, ...], int] = {}
        for r in counts:
            patterns[tuple(r[kind])] = patterns.get(tuple(r[kind]), 0) + r["count"]
        trusted.append(trust(patterns))

    def make_features():
        def one(text, h_junk, h_abuse):
            data = (text or "").encode()
            junk, abuse = votes(data)
            yield features(data, junk + abuse).tolist(), trusted[0].get((*junk, h_junk), 0.0), trusted[1].get((*abuse, h_abuse), 0.0)

        return one

    sample = known.withColumns(human).select("text", "h_junk", "h_abuse")
    rows = flat_map(sample.repartition(16), make_features, "features array<int>, junk double, abuse double").toArrow()
    found = [np.asarray(x.values, "i4") for x in rows["features"]]
    return tuple(train(found, rows[k].to_numpy()) for k in ("junk", "abuse"))


def judged(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """All columns of ``docs`` with ``junk_score``, ``abuse_score`` and ``keep``."""
    weights = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    columns = [c for c in docs.columns if c not in ("junk_score", "abuse_score", "keep")]

    def make():
        at = columns.index("text")

        def one(*row):
            data = (row[at] or "").encode()
            junk, abuse = votes(data)
            own = features(data, junk + abuse)
            found = [1 / (1 + np.exp(-float(np.clip(scores(own, np.array([len(own)]), w)[0], -30, 30)))) if data else 0.0 for w in weights.value]
            yield (*row, *found, max(found) < 0.5)

        return one

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    return flat_map(docs.select(*columns), make, schema + ", junk_score double, abuse_score double, keep boolean")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Junk and abuse score of every document, and whether it is kept."""
    return judged(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels")).drop("text")
