import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingestkit.llm import languages as lg

VOCABULARY = ("a", "ab", "abc", "b", "bc", "c", "cab", "▁", "▁a", "▁ab")


def ways(text, places):
    """Every way to cut a text into pieces, as lists of their numbers."""
    if not text:
        return [[]]
    fits = [(1, places.get(text[0], 0))] + [(n, places[text[:n]]) for n in range(2, len(text) + 1) if text[:n] in places]
    return [[piece, *rest] for n, piece in fits for rest in ways(text[n:], places)]


def test_forward_pass_sums_over_all_ways_to_cut():
    places, size = {piece: i + 1 for i, piece in enumerate(VOCABULARY)}, len(VOCABULARY) + 1
    table = np.random.default_rng(1).random((size, 2))
    words = ["a", "abcab", "xabc", "ccc", "abxab"]
    cuts = [ways(lg.START + w, places) for w in words]
    assert len(cuts[1]) > 6
    wanted = [[sum(np.prod(table[cut, lang]) for cut in each) for lang in (0, 1)] for each in cuts]
    lattice = lg.Lattice(words, VOCABULARY)
    assert np.allclose(np.exp(lattice.log_chances(table)), wanted)
    language, copies = np.array([0, 1, 1, 0, 1]), np.array([1.0, 2, 3, 4, 5])
    expected = np.zeros(table.shape)
    for each, lang, n, total in zip(cuts, language, copies, wanted):
        for cut in each:
            for piece in cut:
                expected[piece, lang] += n * np.prod(table[cut, lang]) / total[lang]
    assert np.allclose(lattice.expected(table, language, copies), expected)


def test_held_out_accuracy(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = lg.document_languages(spark, tables)
    assert found.count() == docs.count()
    both = found.where("held_out").join(docs, "doc_id").where("text rlike '[a-z]{20}|[a-z]+ [a-z]+ [a-z]+'")
    right, n, low, high = both.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert n > 100 and right > 0.97 and 0 < low <= high <= 1
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in found.collect())


@pytest.fixture
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_odd_rows_and_labels_of_held_out_rows(spark, path):
    """Made-up texts in two languages; labels of held-out rows are wrong and must not be learned."""
    texts = {"en": "the house and the water of the mother", "de": "das haus und das wasser der mutter ist schön"}
    rows = [(i, texts[lang], "xx" if crc32(str(i).encode()) % 5 == 0 else lang, 0.5) for i, lang in enumerate(["en", "de"] * 30)]
    odd = [(100, None, "en"), (101, "", "de"), (102, "12 3 !? ½", "en"), (103, "DAS WASSER", None), (None, "the water", "en"), (104, "das" * 50_000, None),
           (105, "水" * 70, None), (106, "the water", None), (106, "the water", None)]
    frame = spark.createDataFrame(rows + [(*r, 0.1) for r in odd], "doc_id long, text string, lang string, score double")
    got = lg.identify_languages(frame, path).collect()
    assert len(got) == len(rows) + len(odd)
    found = {r.doc_id: r.lang_pred for r in got}
    assert all(found[i] == ("en", "de")[i % 2] for i in range(60))
    assert [found[i] for i in (100, 101, 102, 103, None, 104, 106)] == ["und", "und", "und", "de", "en", "de", "en"]
    assert found[105] in texts
    assert {(r.lang_pred, r.score) for r in lg.identify_languages(frame.withColumn("lang", F.lit(None).cast("string")), path).collect()} == {("und", 0.0)}
    assert lg.identify_languages(frame.where("false"), path).count() == 0
