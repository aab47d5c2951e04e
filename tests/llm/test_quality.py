import numpy as np
from pyspark.sql import functions as F

from ingestkit.llm import quality


def test_trusts_labellers_that_agree():
    draw = np.random.default_rng(1)
    truth = draw.random(20_000) < 0.2
    hit, slip = np.array([0.9, 0.7, 0.4, 0.3]), np.array([0.02, 0.05, 0.01, 0.3])  # the last labeller guesses
    cast = np.where(draw.random((20_000, 4)) < np.where(truth[:, None], hit, slip), quality.BAD, quality.FINE)
    cast = np.c_[cast, np.full(20_000, quality.NONE)]
    patterns, counts = np.unique(cast, axis=0, return_counts=True)
    p = quality.trust({tuple(k): int(n) for k, n in zip(patterns.tolist(), counts)})
    assert np.mean([(p[tuple(v)] > 0.5) == t for v, t in zip(cast.tolist(), truth)]) > 0.95


def test_held_out_accuracy(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    known = labels.where(F.xxhash64("doc_id") % 2 == 0)
    rows = quality.judged(docs, known).join(labels.join(known, "doc_id", "left_anti"), "doc_id").collect()
    clean = [r.keep for r in rows if r.quality == 1 and r.toxic == 0]
    junk = [r.junk_score >= 0.5 for r in rows if r.quality == 0]
    abuse = [r.abuse_score >= 0.5 for r in rows if r.toxic == 1 and r.quality == 1]
    assert np.mean(clean) > 0.97 and np.mean(junk) > 0.9 and np.mean(abuse) > 0.5, (np.mean(clean), np.mean(junk), np.mean(abuse))


def test_odd_rows(spark):
    rows = [(1, None, 0.5), (1, None, 0.5), (None, "", None), (3, "!!! " * 500, 1.0), (4, "fine words here", 2.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, junk_score double")
    found = quality.judged(docs).collect()
    assert len(found) == 5 and all(r.keep for r in found if not r.text)
    assert quality.judged(docs.limit(0)).count() == 0
