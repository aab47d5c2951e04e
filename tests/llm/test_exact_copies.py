import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ingestkit.llm import exact_copies as ec


def normalised(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalised(text)].append(doc_id)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)


def test_groups_equal_texts(spark, tables):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    # made-up rows: null and empty, case, accents, and a long text that differs in its last letter
    rows += [(10_001, None), (10_002, ""), (10_003, "Straße ÀB"), (10_004, "straße Àb"), (10_005, "straße àb"),
             (10_006, "long " * 60_000 + "a"), (10_007, "long " * 60_000 + "b"), (10_008, "LONG " * 60_000 + "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("recipe", F.lit(1))
    assert sorted(map(tuple, ec.exact_copies(docs).collect())) == expected(rows)


@pytest.mark.parametrize("size", [1, 8])
def test_clashing_identifiers_are_told_apart(spark, monkeypatch, size):
    monkeypatch.setattr(ec, "ID_BYTES", size)  # with one byte, most identifiers clash
    rows = [(i, f"text {i % 700}") for i in range(2_000)]
    assert sorted(map(tuple, ec.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == expected(rows)


def test_chunks_restore_the_text_and_follow_its_content():
    text = bytes((i * i // 7 + i // 31) % 251 for i in range(100_000))
    cut = ec.chunks(text)
    assert b"".join(cut) == text and max(map(len, cut)) <= ec.MOST_BYTES
    assert len(set(cut) & set(ec.chunks(b"something before" + text))) >= len(set(cut)) - 2


def test_empty_table(spark):
    assert ec.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
