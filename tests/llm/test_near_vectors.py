import numpy as np
import pytest

from ingestkit.llm import near_vectors as nv


def brute_force(rows, threshold=0.9):
    ok = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    ids = [i for i, _ in ok]
    unit = np.array([v / np.linalg.norm(v) for _, v in ok])
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    links, label = {i: 0 for i, _ in rows} | dict(zip(ids, near.sum(1).tolist())), {i: i for i, _ in rows}
    moved = True
    while moved:
        moved = False
        for a, b in zip(*np.nonzero(near)):
            low = min(label[ids[a]], label[ids[b]])
            if label[ids[a]] != low or label[ids[b]] != low:
                label[ids[a]] = label[ids[b]] = low
                moved = True
    return {i: (links[i], label[i], label[i] == i) for i in links}


def made_up(n_groups, copies, spread, seed=1):
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((n_groups, 64))
    rows = np.repeat(centres, copies, 0) + spread * draw.standard_normal((n_groups * copies, 64))
    return [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(rows)]


@pytest.mark.parametrize("block", [1024, 8])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nv, "BLOCK_ROWS", block)
    rows = made_up(40, 12, 0.15)
    n = len(rows)
    rows += [(n + i, rows[5][1]) for i in range(30)]  # equal vectors
    rows += [(n + 40, None), (n + 41, []), (n + 42, [0.0] * 64), (n + 43, [float("nan")] * 64), (n + 44, [None] * 64),
             (n + 45, [float("inf"), *[0.0] * 63]), (n + 46, [2 * x for x in rows[5][1]])]
    found = nv.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == brute_force(rows)


def test_recall_near_the_threshold(spark):
    rows = made_up(300, 2, 0.31)  # cosines of about 0.9, on both sides
    found = nv.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    true = brute_force(rows)
    assert all(r.n_links <= true[r.vec_id][0] for r in found)
    assert sum(r.n_links for r in found) >= 0.97 * sum(n for n, _, _ in true.values())


def test_empty_table(spark):
    assert nv.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, links int")).count() == 0
