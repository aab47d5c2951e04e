import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from ingestkit.llm import importance


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_force(docs, target):
    made = [(i, *features(t)) for i, t in docs]
    corpus, wanted = Counter(b for _, _, f in made for b in f), Counter(b for t in target for b in features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for i, n, f in made:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in f)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:5 * len(able) // 100])}
    return sorted((i, f, w, s, rank.get(i)) for i, _, f, w, s in rows)


@pytest.mark.parametrize("head", [1, 7, 1_024])
def test_equals_brute_force(spark, monkeypatch, head):
    monkeypatch.setattr(importance, "HEAD_WORDS", head)
    draw = random.Random(4)
    words = ["the", "The", "of", "naïve", "ÉTÉ", "x1", "日本", "a_b", "it's"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(draw.choice(words) + draw.choice(["", "", ",", "\n", "\x00", "\xa0"]) for _ in range(n))
    docs = [(i, text(draw.randrange(60))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, " .,\t"), (203, "one"), (204, "One two"), (205, text(5_000)), (206, docs[0][1]), (-7, docs[0][1])]
    target = [text(30) for _ in range(9)] + [None, ""]
    frame = spark.createDataFrame([(*d, 1, "a") for d in docs], "doc_id long, text string, score int, rank string")
    got = importance.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:4]) == brute_force(docs, target)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (1, "a b"), (1, "a b")], "doc_id long, text string")
    none = docs.where("false")
    assert importance.resample(none, none).count() == 0
    rows = importance.resample(docs, none).collect()
    assert sorted(r.n_features for r in rows) == [0, 3, 3, 3] and {r["rank"] for r in rows} == {None}
