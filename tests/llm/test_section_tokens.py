"""Counts against the tokenizers library's offsets, and odd sections."""

import os
import random

import pytest

from supplyledger.llm.section_tokens import joined_fields, line_spans, section_tokens

tokenizers = pytest.importorskip("tokenizers")
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_lines_equal_library_offsets(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choices(["word ", "é", "😀", "\n", "\n\n", ". ", "x"], k=60)) for _ in range(80)]
    texts += ["", "\n", "a\n", "\n\n\n\nab", "<|endoftext|>\nz"]
    library = tokenizers.Tokenizer.from_file(FILE)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in section_tokens(rows, FILE).collect():
        spans, want = line_spans(r["text"]), {}
        assert "".join(r["text"][a:b] for _, a, b in spans) == r["text"]
        for start, end in library.encode(r["text"], add_special_tokens=False).offsets:
            shared = [min(b, end) - max(a, start) for _, a, b in spans]
            own = shared.index(max(shared))
            want[own] = want.get(own, 0) + 1
        assert [t["n_tokens"] for t in r["tokens"]] == [want.get(i, 0) for i in range(len(spans))]


def test_fields_and_tokens_outside(spark):
    rows = spark.createDataFrame([("One title", None, "Two words"), (None, None, None)], "title string, note string, body string")
    text, sections = joined_fields(["title", "note", "body"])
    out = section_tokens(rows.select(text.alias("text"), sections.alias("parts")), FILE, sections_col="parts").collect()
    assert [(t["section"], t["n_tokens"]) for t in out[0]["tokens"]][:3] == [("title", 2), ("note", 0), ("body", 2)]
    assert out[0]["tokens"][3]["section"] is None and out[0]["tokens"][3]["n_tokens"] >= 1
    assert sum(t["n_tokens"] for t in out[1]["tokens"] if t["section"]) == 0


def test_null_text_and_empty_table(spark):
    rows = spark.createDataFrame([(1, None, "old")], "doc_id long, text string, tokens string")
    assert [t["n_tokens"] for t in section_tokens(rows, FILE).first()["tokens"]] == [0]
    assert section_tokens(rows.limit(0), FILE).count() == 0
