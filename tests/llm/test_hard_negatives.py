import math
import random

import numpy as np
import pytest

from ingestkit.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def brute_force(rows, every):
    whole = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) and abs(x) < 65_536 for x in vector):
            whole[i] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = []
    for a in (i for i in whole if i % every == 0):
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        for p, b in [r for r in ranked if whole[r[1]][0] == whole[a][0]][:5]:
            close = [(n, c) for n, c in ranked if whole[c][0] != whole[a][0] and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(a, b, k + 1, c, -p, -n) for k, (n, c) in enumerate(close[:5])]
    return sorted(out)


def made_up(n, size, seed=1):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        vector = [draw.gauss(0, 0.2) + (k % 3 == i % 3) * 0.2 for k in range(size)]
        rows.append((i, draw.randrange(4), rows[draw.randrange(i)][2] if i and draw.random() < 0.3 else vector))
    return rows


@pytest.mark.parametrize("leaf,tile", [(2, 5), (32, 2_048)])
def test_equals_brute_force(spark, monkeypatch, leaf, tile):
    monkeypatch.setattr(hn, "LEAF", leaf)
    monkeypatch.setattr(hn, "TILE_ROWS", tile)
    monkeypatch.setattr(hn, "TILE_ANCHORS", tile)
    monkeypatch.setattr(hn, "PORTION_BYTES", 4_000)
    rows = made_up(300, 37)
    bad = [(300, 1, None), (310, None, [1.0]), (320, 1, [1.0, None]), (330, 1, [float("nan")]), (340, 1, [float("-inf")]), (None, 1, [1.0]),
           (350, 1, [1e9]), (360, 1, []), (370, 2, [0.5, -0.25]), (380, 3, [0.0] * 37), (390, 9, [1.0] * 37)]
    frame = spark.createDataFrame([(*r, "x") for r in [*rows, *bad, rows[0], rows[10]]], SCHEMA).repartition(5)
    got = hn.hard_negatives(frame, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows + bad, 10)


def test_products_are_exact():
    draw = np.random.default_rng(3)
    for m, k, n in [(1, 1, 1), (33, 64, 35), (70, 129, 66), (0, 40, 40), (40, 0, 40)]:
        for high in (9, 1 << 28):
            a, b = draw.integers(-high, high, (m, k)), draw.integers(-high, high, (k, n))
            assert (hn.multiply(a, b) == a @ b).all()


def test_tables_without_anchors_or_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(1, 1, [1.0], "")], SCHEMA)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(100, 1, [1.0], "")], SCHEMA)).count() == 0
