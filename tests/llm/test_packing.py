import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ingestkit.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# made-up texts with odd white space, special-token strings and lengths around the capacity
ODD = [None, "", " ", "  two  spaces ", "a\n b", "a \nb", "x\n\n\ny  ", "\xa0nbsp \xa0 x", "it's 'll 12 345 <|endoftext|> b<|endoftext|>",
       "日本語 テキスト", "\x1c a\x1d", "word " * 31, "word " * 32, " word" * 15, " word" * 64 + " ", "tail　 "]


def test_pieces_equal_the_tokenizers_library_and_fill_sequences(spark, tables):
    library = Tokenizer.from_file(VOCABULARY)
    texts = ODD + [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").limit(200).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs, VOCABULARY, 16, keep_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for doc_id, text in enumerate(texts):
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == library.encode(text or "", add_special_tokens=False).ids + [2], repr(text)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.length == 16 for r in own[1:]) and own[0].length <= 16
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 16
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 16 + 1


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(0, 40), max_size=12))
def test_plan_places_every_piece_once_and_is_tight(counts):
    runs = packing.pack(counts, 30)
    ranks, bins = defaultdict(list), defaultdict(list)
    for r in runs:
        for i in range(r.count):
            ranks[r.length].append(r.first + i)
            bins[r.sequence + i].append((r.offset, r.length))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items() if n}
    for placed in bins.values():
        ends = [0, *(offset + length for offset, length in sorted(placed))]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 30
    # never worse than plain first-fit decreasing on the single pieces
    free: list[int] = []
    for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        i = next((i for i, gap in enumerate(free) if gap >= length), None)
        if i is None:
            free.append(30 - length)
        else:
            free[i] -= length
    assert len(bins) <= len(free) * 1.1 + 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, length int")
    assert packing.pack_documents(empty, VOCABULARY).count() == 0
