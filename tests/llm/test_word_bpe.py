import os

import pytest
from tokenizers import Tokenizer

from ingestkit.llm import word_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# made-up texts with odd characters, special-token strings and white space of every kind
ODD = ["", " ", "a", "  two  spaces ", "tab\tnew\nline\r\n", "it's WE'LL o'clock ''s", "İstanbul ΣΑΣ ΟΔΟΣ ς", "é é ̈x ẛ̣",
       "x<|endoftext|>y <|startoftext|> <|endoftext|>", "日本語 テキスト 123４５", "😀👩‍👩‍👧 ok", "\x00\x1c\x1d\x1e\x1f \x85 \xa0   ​ 　z", "a" * 5000,
       "!!!??? ... --- $$$&&&", "1234567 ¼ ² Ⅷ", "ǅ ﬁ ŉ ß ẞ"]


def test_equals_the_tokenizers_library(spark, tables):
    library = Tokenizer.from_file(VOCABULARY)
    texts = ODD + [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").limit(300).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in word_bpe.encode_and_decode(docs, VOCABULARY).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == " ".join(map(str, ids)), repr(texts[r.doc_id][:80])
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)


def test_nulls_repeats_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "y"), (None, "word", None)], "doc_id long, text string, ids string")
    rows = word_bpe.digests(docs, VOCABULARY).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 1), (1, 0), (1, 0)]
    assert word_bpe.digests(docs.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("word", ["banana", "aaaaaaa", "thththth"])
def test_merges_lowest_rank_first(word):
    bpe = word_bpe.WordBpe(__import__("json").load(open(VOCABULARY, encoding="utf-8")))
    symbols = [*word[:-1], word[-1] + bpe.end]
    while True:  # brute force: merge the best pair anywhere until none is left
        ranked = [(bpe.ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in bpe.ranks]
        if not ranked:
            break
        _, i = min(ranked)
        symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
    assert bpe.merge(word) == symbols
