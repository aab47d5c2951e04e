import hashlib
import random
from collections import Counter

import pytest

from ingestkit.llm import repeated_passages as rp


def brute_force(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    starts = Counter(hash(t[a:a + 400]) for _, t in texts for a in range(len(t) - 399))
    out = []
    for i, t in texts:
        gone = bytearray(len(t) + 1)
        for a in range(len(t) - 399):
            if starts[hash(t[a:a + 400])] > 1:
                gone[a:a + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(t)))
        out.append((i, len(t), len(t) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
    return sorted(out)


def made_up():
    """Made-up texts: copies with edits, passages around 400 bytes in new surroundings, periodic and odd ones."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefé") for _ in range(draw.randrange(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passages = prose(500), [prose(200)[:n] for n in (380, 399, 400, 401, 430, 700)]
    rows = [base, base, base[:700], base[300:], base[:399]]
    for _ in range(15):
        k = draw.randrange(len(base))
        rows.append(base[:k] + word() + base[k + 5:])
        rows.append(prose(30) + draw.choice(passages) + prose(30) + draw.choice(passages))
    return list(enumerate(rows + [None, "", "ab" * 600, "x" * 1000, "x" * 400, "ab" * 199, prose(300), passages[3], passages[2]]))


@pytest.mark.parametrize("most", [10_000, 3])
def test_equals_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(rp, "MOST_KINDS", most)
    rows = made_up()
    assert sorted(map(tuple, rp.passage_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == brute_force(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rp.passage_digests(docs).count() == rp.remove_repeated_passages(docs).count() == 0


def words_left(rows, n):
    """Texts after every window of ``n`` words that occurred before, in the order of the operator, is gone."""
    seen, out = {}, {}
    for row, text in sorted(rows):
        words = text.split()
        gone = set()
        for a in range(len(words) - n + 1):
            window = tuple(words[a:a + n])
            if window in seen:
                first = seen[window]
                gone |= set(range(max(a, first[1] + n) if first[0] == row else a, a + n))
            else:
                seen[window] = (row, a)
        out[row] = [w for k, w in enumerate(words) if k not in gone]
    return out


@pytest.mark.parametrize("limit,anchor", [(50, 12), (9, 3), (4, 12)])
def test_one_copy_of_repeated_words_stays(spark, monkeypatch, limit, anchor):
    monkeypatch.setattr(rp, "ANCHOR_WORDS", anchor)
    rows = [(i, t) for i, t in made_up() if t is not None] + [(900, "a " * 300), (901, "a b " * 90), (902, "é\n水 \t" * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", rp.row_key())
    wanted = words_left([(r.row, r.text) for r in docs.collect()], limit + 1)
    kept = {r.row: r.text.split() for r in rp.remove_repeated_passages(docs, limit).collect()}
    assert kept == wanted
    assert limit > 9 or sum(map(len, kept.values())) < 0.8 * sum(len(t.split()) for _, t in rows)


def test_short_repeats_side_by_side_repeated_rows_and_other_columns(spark):
    """Made-up texts: two repeats of 30 words stand next to each other in the third one, where they are no passage of 60."""
    one, two, long = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 30), ("b", 30), ("c", 60)))
    rows = [(1, f"x {one} y", 5, "s"), (2, f"x {two} y", 5, "s"), (3, f"{one} {two}", None, None), (4, long, 1, "s"), (4, long, 1, "s"), (None, long + " z", 1, "t"),
            (None, None, None, None), (7, "", None, None), (None, "short", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _spans int, at string")
    kept = rp.remove_repeated_passages(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows)
    # document 4 or the row without an id keeps the long passage
    texts = sorted(str(r.text) for r in kept.collect())
    assert texts in [sorted(str({full: left}.get(r[1], r[1])) for r in rows) for full, left in ((long, ""), (long + " z", "z"))]


@pytest.mark.parametrize("most,stretches", [(2, 500), (10_000, 5)])
def test_common_anchors_and_small_suffix_arrays_leave_the_same_words(spark, monkeypatch, most, stretches):
    monkeypatch.setattr(rp, "MOST_KINDS", most)
    monkeypatch.setattr(rp, "SHARD_STRETCHES", stretches)
    rows = [(i, t) for i, t in made_up() if t] + [(901, "a b " * 90), (902, "é\n水 \t" * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", rp.row_key())
    wanted = words_left([(r.row, r.text) for r in docs.collect()], 10)
    assert {r.row: r.text.split() for r in rp.remove_repeated_passages(docs, 9).collect()} == wanted


def test_suffix_array_tells_where_equal_windows_come_first():
    """Two made-up stretches around the anchor ``c``; the windows of three words are equal from ``b`` on."""
    stretches = {"anchor": [7, 7], "around": [1, 2], "before": [2, 1], "after": [3, 3], "copies": [1, 1], "_row": [5, 9], "at": [2, 1],
                 "words": [b"a b c d e", b"b c d e"]}
    assert list(rp.first_windows(3, stretches)) == [(7, 2, 1, -1, 0, None, -4)]
