import random
import re

import numpy as np
import pytest

from ingestkit.llm import near_copies as nc


def shingles(text, size=4):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and (n := len(sets[a] & sets[b])) and 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    moved = True
    while moved:
        moved = False
        for a, b in linked:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                moved = True
    return sorted((i, len(sets[i]), label[i]) for i in sets)


def made_up():
    """Made-up texts: chains and crowds of edited copies, shared passages, and odd rows."""
    draw = random.Random(2)
    words = [f"w{i}" for i in range(4_000)]
    rows, passage = [], [draw.choice(words) for _ in range(60)]
    for group in range(25):
        text = [draw.choice(words) for _ in range(draw.randrange(4, 240))]
        for _ in range(draw.choice((1, 2, 3, 12))):
            rows.append(" ".join(text))
            for _ in range(draw.randrange(3)):
                text[draw.randrange(len(text))] = draw.choice(words)
        rows.append(" ".join(passage + text[:draw.randrange(40)]))
    rows += [None, "", " \t\n", "One", "one ", "one two three", "ONE\ttwo\x0bthree", "é É", "É é", "a\xa0b c d e", rows[0].upper(), rows[0]]
    order = list(range(len(rows)))
    draw.shuffle(order)
    return list(zip(order, rows))


def test_equals_brute_force(spark):
    rows = made_up()
    assert sorted(map(tuple, nc.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == brute_force(rows)


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_a_fragment(percent):
    draw = np.random.default_rng(5)
    for n in [*range(1, 60), 99, 250, 1_000]:
        for _ in range(30):
            a = np.unique(draw.integers(0, 1 << 64, n, dtype=np.uint64))
            gone = draw.integers(0, n // 5 + 1)
            b = np.unique(np.r_[draw.permutation(a)[gone:], draw.integers(0, 1 << 64, draw.integers(0, n // 5 + 1), dtype=np.uint64)])
            if not len(b) or len(a) == len(b) == len(np.intersect1d(a, b)) or 100 * len(np.intersect1d(a, b)) < percent * len(np.union1d(a, b)):
                continue
            low, high = sorted(int(np.floor(np.log(len(s)) / nc.class_width(percent))) for s in (a, b))
            assert high - low <= 1
            assert set(nc.fragment_keys(a, high, percent)) & set(nc.fragment_keys(b, high, percent))


def test_null_and_repeated_ids(spark):
    text = " ".join(map(str, range(50)))
    rows = [(None, text), (None, ""), (3, text), (3, text), (3, "else"), (5, text + " 50"), (7, None)]
    got = nc.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(None, 47, 3), (None, 0, None), (3, 47, 3), (3, 47, 3), (3, 1, 3), (5, 48, 3), (7, 0, 7)]))


def test_empty_table(spark):
    assert nc.similar_documents(spark.createDataFrame([], "doc_id long, text string, n int")).count() == 0
