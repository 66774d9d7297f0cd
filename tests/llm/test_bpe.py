"""Encoding and decoding compared with the ``tokenizers`` library."""

import random

import numpy as np
import pytest

from fieldsurvey.llm.bpe import PairMerges, decode_documents, default_vocabulary, encode_documents

# Texts made up for the test: special tokens, contractions, control and combining characters, long words.
ODD = [
    None, "", " \n\t", "it's DON'T <|endoftext|>a<|ENDOFTEXT|> b<|startoftext|>", "é é́x a b　c d\u0085",
    "\x1b[0m\x00 \x1c\x7f", "aaaa " * 4 + "a" * 3000, "ΟΔΟΣ İ ǅ", "日本語 \U0001f600\U0001f3fd", "1234 5a6b ½",
]


def _texts() -> list:
    pick = random.Random(3)
    letters = "ab c'sdé́\n<|>1 9 İΣ"
    return ODD + ["".join(pick.choice(letters) for _ in range(pick.randrange(80))) for _ in range(300)]


def test_ids_and_text_equal_those_of_the_library(spark):
    from tokenizers import Tokenizer

    library, texts = Tokenizer.from_file(default_vocabulary()), _texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    got = {row["doc_id"]: row for row in decode_documents(encode_documents(docs)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[k]["ids"], "<u4").tolist() == want, text
        assert got[k]["text"] == library.decode(want, skip_special_tokens=False)


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, "tide"), (7, "tide"), (7, "tide")], "doc_id long, text string")
    got = decode_documents(encode_documents(rows)).collect()
    assert sorted((row["doc_id"] or 0, row["text"]) for row in got) == [(0, "tide</w>"), (7, "tide</w>"), (7, "tide</w>")]
    assert encode_documents(rows.limit(0)).count() == 0
    missing = spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    assert decode_documents(missing).first()["text"] == ""


@pytest.mark.parametrize("merges, word, want", [
    ([("a", "a")], "aaaaa", ["aa", "aa", "a"]),
    # The second merge of a+b must wait: "abc" is made before it.
    ([("ab", "c"), ("a", "b"), ("b", "c")], "abcab", ["abc", "ab"]),
])
def test_order_of_merges(merges, word, want):
    names = ["a", "b", "c", "aa", "ab", "bc", "abc"]
    vocabulary = {name: k for k, name in enumerate(names)}
    ids, owner = PairMerges(vocabulary, merges).merge(np.array([vocabulary[c] for c in word]), np.zeros(len(word), np.int64))
    assert [names[k] for k in ids] == want and len(owner) == len(want)
