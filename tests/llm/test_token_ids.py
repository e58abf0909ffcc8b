import os
from array import array

import pytest
from tokenizers import Tokenizer

from pixflat.llm import token_ids as T
from pixflat.llm.pieces import read_tokenizer

# Made up for the test: broken spacing, special strings, several scripts and very long texts.
TEXTS = [
    None, "", " ", "\n\n  \t", "plain words", " Leading and  double   spaces ", "end<|endoftext|>begin <|endoftext|>", "don't we'll I'M",
    "naïve café — “quotes” 漢字かな 😀👩‍👩‍👧", "a\u0000b c d　e\x1cf\x85g", "1234567890 12.5%", "x" * 70_000, "word é " * 60_000,
]


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_texts_match_the_tokenizer(spark, tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    docs = spark.createDataFrame([(i, t, "x", b"y") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, page binary")
    docs = docs.union(docs.where("doc_id = 4")).union(docs.where("doc_id = 5").selectExpr("null", "text", "ids", "page"))
    rows = T.decode_documents(T.encode_documents(docs, tokenizer_json), tokenizer_json).collect()
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == sorted([*range(len(TEXTS)), 4])
    for row in rows:
        text = TEXTS[5 if row.doc_id is None else row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert array("I", ids).tobytes() == row.ids
        assert row.text == library.decode(ids, skip_special_tokens=False) == text


def test_ids_that_cut_characters_decode_like_the_tokenizer(spark, tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    ids = library.encode("漢字 😀 é", add_special_tokens=False).ids
    cuts = [ids[i:j] for i in range(len(ids)) for j in range(i, len(ids) + 1)]
    rows = [(i, bytearray(array("I", c).tobytes())) for i, c in enumerate(cuts)] + [(-1, None)]
    found = {r.doc_id: r.text for r in T.decode_documents(spark.createDataFrame(rows, "doc_id long, ids binary"), tokenizer_json).collect()}
    assert found.pop(-1) is None
    assert [found[i] for i in range(len(cuts))] == [library.decode(c, skip_special_tokens=False) for c in cuts]


def test_no_documents(spark, tokenizer_json):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert T.decode_documents(T.encode_documents(empty, tokenizer_json), tokenizer_json).count() == 0
