"""The token automaton against the tokenizers library, and odd inputs."""

import os
import random

import numpy as np
import pytest

from supplyledger.llm.bpe_automaton import TokenAutomaton, encode_decode, newer_characters

tokenizers = pytest.importorskip("tokenizers")
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Texts made up to meet each rule of the pre-splitting.
TEXTS = [
    "",
    " ",
    "a  b \n c",
    "it's we'll THEY'RE",
    "<|endoftext|>x <|endoftext|>",
    "aaaaaaaaaaaa" * 40,
    "=====-----" * 30,
    "\x1c a\x1d b",
    "꟎.꟎9",
    "日本語 😀é  ",
]


@pytest.fixture(scope="module")
def automaton():
    with open(FILE, encoding="utf-8") as f:
        text = f.read()
    return TokenAutomaton(text, newer_characters(text))


def test_equals_library(automaton):
    library = tokenizers.Tokenizer.from_file(FILE)
    pick = random.Random(7)
    texts = TEXTS + ["".join(pick.choice("abetion \n's1.é😀") for _ in range(80)) for _ in range(400)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        ids = automaton.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert automaton.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_rows_nulls_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "a b", "y"), (2, "a b", "y")], "doc_id long, text string, ids string")
    out = encode_decode(rows, FILE).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_tokens, r.decoded) for r in out] == [(1, 0, ""), (2, 2, "a b"), (2, 2, "a b")]
    assert bytes(out[0].ids) == b""
    assert encode_decode(rows.limit(0), FILE).count() == 0
