"""Token counts of a document's fields or sections, from one encoding of the whole document.

Counting each section by itself gives other totals, as tokens may join text of
two sections. So the whole text is encoded once, every token is mapped to the
characters it covers, and its span is joined with the sections' spans. A token
that crosses a boundary belongs to the section that holds most of its
characters, the earlier one if they hold as many.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyledger.llm.batches import with_text_results
from supplyledger.llm.bpe_automaton import labels_of
from supplyledger.llm.retrieval_packing import tiktoken_encoder


def character_spans(data: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and end (exclusive) of each token, given the tokens' lengths in bytes.

    Tokens that share a character of several bytes cover it both.
    """
    character = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    ends = np.cumsum(lengths)
    return character[ends - lengths] - 1, character[ends - 1]


def owners(starts: np.ndarray, ends: np.ndarray, section_starts: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """The section of each token, -1 for none; sections are in order and don't overlap."""
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_starts, ends, "left") - 1
    out = np.where(first <= last, first, -1)
    for i in np.nonzero(first < last)[0].tolist():
        at = slice(first[i], last[i] + 1)
        shared = np.minimum(section_ends[at], ends[i]) - np.maximum(section_starts[at], starts[i])
        out[i] = first[i] + int(np.argmax(shared))
    return out


def line_spans(text: str) -> list[tuple[str, int, int]]:
    """Number, start and end of each line, its line feed included; an empty text is one line."""
    out, start = [], 0
    for line in text.split("\n"):
        end = min(start + len(line) + 1, len(text))
        out.append((str(len(out)), start, end))
        start = end
    return out[:-1] if len(out) > 1 and out[-1][1] == out[-1][2] else out


def joined_fields(fields: list[str], separator: str = "\n") -> tuple[Column, Column]:
    """One text of several columns, and the span of each in it; null fields are empty."""
    spans, start = [], F.lit(0)
    for name in fields:
        end = start + F.char_length(F.coalesce(F.col(f"`{name}`"), F.lit("")))
        spans.append(F.struct(F.lit(name).alias("section"), start.alias("start"), end.alias("end")))
        start = end + len(separator)
    return F.concat_ws(separator, *(F.coalesce(F.col(f"`{f}`"), F.lit("")) for f in fields)), F.array(*spans)


def section_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", sections_col: str | None = None) -> DataFrame:
    """Append ``tokens``: an array of (section, start, end, n_tokens) in order, spans in characters.

    ``sections_col`` holds an array of (section, start, end) that don't overlap;
    without it, or where it is null, the sections are the text's lines. Tokens
    outside all sections are counted in a last entry whose section is null. A
    null text is empty. Repeated rows are counted each; a column ``tokens`` is
    replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a few MB whatever the data

    def make():
        encode, labels = tiktoken_encoder(shared.value), labels_of(shared.value)
        length = np.zeros(max(labels) + 1, np.int64)
        length[list(labels)] = [len(x) for x in labels.values()]

        def count(text: str, sections) -> list[dict]:
            if sections is None:
                spans = line_spans(text)
            else:
                spans = sorted(((s["section"], s["start"], s["end"]) for s in sections), key=lambda s: s[1:])
            bounds = np.array([s[1:] for s in spans], np.int64).reshape(-1, 2)
            filled = np.nonzero(bounds[:, 0] < bounds[:, 1])[0]
            data = text.encode("utf-8", "surrogatepass")
            numbers = np.zeros(len(spans) + 1, np.int64)
            if data:
                starts, ends = character_spans(data, length[encode(text)])
                own = owners(starts, ends, *bounds[filled].T)
                numbers += np.bincount(np.append(filled, len(spans))[own], minlength=len(numbers))
            out = [{"section": n, "start": a, "end": b, "n_tokens": c} for (n, a, b), c in zip(spans, numbers.tolist(), strict=False)]
            outside = int(numbers[-1])
            return [*out, {"section": None, "start": None, "end": None, "n_tokens": outside}] if outside else out

        if sections_col:
            return lambda rows: [[count(text, sections) for text, sections in rows]]
        return lambda texts: [[count(text, None) for text in texts]]

    schema = "tokens array<struct<section:string,start:int,end:int,n_tokens:long>>"
    return with_text_results(docs, text_col, schema, make, sections_col)
