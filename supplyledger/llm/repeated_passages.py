"""Removal of long passages that occur more than once anywhere in a corpus, byte by byte.

A text is cut into runs of neighbouring windows that have the same anchor, the
part of a window whose hash is smallest. Equal windows have equal anchors, so
runs whose anchor occurs once hold nothing repeated, and runs with equal bytes
repeat each other as a whole. What is left, runs that share an anchor but differ,
is dealt into shards by anchor and sorted there by suffix: equal windows then
stand next to each other.
"""

from __future__ import annotations

import base64
import functools
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyledger.llm.batches import keeps_only_result, returns_memory, stored, with_text_results
from supplyledger.llm.hashing import mixed, window_hashes
from supplyledger.llm.suffix_array import repeated_starts

# Bytes of text that one task sorts at once, and runs whose anchors are compared in one task.
SHARD_BYTES, BUCKET_RUNS = 1 << 20, 1 << 19
# Runs that a task compares with each other before it sends them on.
COMBINED_RUNS = 1 << 18
# Marks of a run: its content is known to be repeated; it need not be compared any more.
REPEATED, DONE = 2, 4
# Scripts without spaces between words count by character, other unbroken strings as a word for every 20 characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,20}}")
# Signs around a word that don't make it another one.
SIGNS = string.punctuation + "“”‘’„«»…–—。，、"
# Characters that stand for a word, six bits of its hash each.
CODE_LENGTH = 8


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def anchored_runs(data: bytes, length: int) -> np.ndarray:
    """Rows of (anchor, content, start, number of windows, whether the anchor occurs again in this text)."""
    part = max(1, length * 5 // 8)
    width = length - part + 1
    hashes = window_hashes(data, part)
    least = _sliding(hashes, width, np.minimum)
    starts = np.nonzero(np.append(True, least[1:] != least[:-1]))[0]
    counts = np.diff(np.append(starts, len(least)))
    ends = starts + counts + length - 1
    contents = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    edge = np.zeros(width - 1, np.uint64)
    anchors = hashes[hashes == _sliding(np.concatenate([edge, least, edge]), width, np.maximum)]
    values, times = np.unique(anchors, return_counts=True)
    again = times[np.searchsorted(values, least[starts])] > 1
    columns = (least[starts], np.array(contents, np.uint64), starts, counts, again)
    return np.stack([c.astype(np.uint64) for c in columns], axis=1)


def _changes(rows: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    return np.append(True, (rows[1:] != rows[:-1]).any(1))[: len(rows)]


def covered(starts: np.ndarray, counts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal stretches of bytes that the windows cover."""
    out: list[list[int]] = []
    for i in np.argsort(starts, kind="stable").tolist():
        start, end = int(starts[i]), int(starts[i] + counts[i]) + length - 1
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def whole(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The stretch, widened to whole UTF-8 characters."""
    while start < len(data) and data[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    return start, end


@keeps_only_result
def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """By ``node``, a text's hash: start and number of the windows of ``length`` bytes that are repeated."""
    node = F.xxhash64("text")
    long_texts = texts.filter(F.octet_length("text") >= length)
    sizes = long_texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(1, sizes // (length // 6) // BUCKET_RUNS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs by bucket of their anchors, as rows of six integers.

        A task cuts copies of a text once. Of runs with equal bytes one stands
        for all, so that a passage of very many texts doesn't fill one bucket.
        """
        seen, held, size = set(), [], 0

        def dealt() -> pa.RecordBatch:
            rows = np.concatenate(held)
            rows = rows[np.lexsort((rows[:, 2], rows[:, 1]))]
            first = _changes(rows[:, 1:3])
            content = np.cumsum(first) - 1
            repeated = np.bincount(content)[content] > 1
            rows[repeated & first, 5] |= REPEATED
            rows[repeated & ~first, 5] |= DONE
            key = np.where(rows[:, 5] & DONE, rows[:, 0], rows[:, 1])
            bucket = (mixed(key.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            numbers, starts = np.unique(bucket[order], return_index=True)
            parts = [x.tobytes() for x in np.split(rows[order], starts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(parts, pa.binary())], names=["bucket", "runs"])

        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                for node, text in zip(part.column("node").to_pylist(), part.column("text").to_pylist(), strict=True):
                    if node in seen:
                        continue
                    seen.add(node)
                    runs = anchored_runs(text.encode("utf-8", "surrogatepass"), length).view(np.int64)
                    held.append(np.column_stack([np.full(len(runs), node), runs]))
                    size += len(runs)
                    if size >= COMBINED_RUNS:
                        yield dealt()
                        held, size = [], 0
        if held:
            yield dealt()

    def match(part: pa.Table) -> pa.Table:
        """Runs that are repeated as a whole, and one of each content where an anchor has several."""
        rows = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, 6) for x in part["runs"].to_pylist()])
        done = rows[:, 5] & DONE > 0
        done, rows = rows[done], rows[~done]
        rows = rows[np.lexsort((-rows[:, 5], rows[:, 3], rows[:, 0], rows[:, 2], rows[:, 1]))]
        rows = rows[_changes(rows[:, :4])]  # copies of a text are one
        new_anchor, new_content = _changes(rows[:, 1:2]), _changes(rows[:, 1:3])
        anchor, content = np.cumsum(new_anchor) - 1, np.cumsum(new_content) - 1
        whole = (np.bincount(content)[content] > 1) | (np.bincount(content, rows[:, 5] & REPEATED)[content] > 0)
        contents = np.bincount(anchor[new_content])[anchor]
        unsure = np.bincount(anchor, ~whole)[anchor] > 0
        sort = new_content & unsure & ((contents > 1) | (rows[:, 5] & 1 > 0))
        chosen = np.concatenate([done, rows[whole], rows[sort]])
        return pa.table(
            {
                "node": chosen[:, 0],
                "start": chosen[:, 3],
                "count": chosen[:, 4],
                "anchor": pa.array(chosen[:, 1], mask=np.arange(len(chosen)) < len(done) + whole.sum()),
            }
        )

    cuts = long_texts.select(node.alias("node"), "text").mapInArrow(returns_memory(cut), "bucket long, runs binary")
    runs = cuts.groupBy("bucket").applyInArrow(returns_memory(match), "node long, start long, count long, anchor long")
    runs = stored(runs, "repeated-runs")

    unsure = runs.filter(F.col("anchor").isNotNull())
    wanted = stored(unsure.groupBy("node").agg(F.collect_list(F.struct("start", "count", "anchor")).alias("runs")), "unsure-runs")
    total = unsure.agg(F.sum(F.col("count") + length)).first()[0] or 0
    shards = max(1, total // SHARD_BYTES)
    excerpts = (
        long_texts.select(node.alias("node"), F.encode("text", "UTF-8").alias("text"))
        .join(wanted, "node")
        .select("node", "text", F.explode("runs").alias("run"))
        .select(
            F.pmod(F.xxhash64("run.anchor"), F.lit(shards)).alias("shard"),
            "node",
            "run.start",
            F.substring("text", (F.col("run.start") + 1).cast("int"), (F.col("run.count") + length - 1).cast("int")).alias("excerpt"),
        )
    )

    def sort(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates(["node", "start"])
        begins = np.cumsum([0, *(len(x) + 1 for x in part["excerpt"])])[:-1]
        found = repeated_starts(b"\xff".join(part["excerpt"]), length)
        first = np.append(True, found[1:] != found[:-1] + 1)[: len(found)]
        starts, counts = found[first], np.diff(np.append(np.nonzero(first)[0], len(found)))
        at = np.searchsorted(begins, starts, "right") - 1
        node, offset = part["node"].to_numpy()[at], part["start"].to_numpy()[at] - begins[at]
        return pd.DataFrame({"node": node, "start": starts + offset, "count": counts})

    sorted_out = excerpts.groupBy("shard").applyInPandas(returns_memory(sort), "node long, start long, count long")
    repeated = runs.filter(F.col("anchor").isNull()).select("node", "start", "count").unionByName(sorted_out)
    copies = (
        long_texts.groupBy(node.alias("node"))
        .agg(F.count("*").alias("copies"), F.first(F.octet_length("text")).alias("size"))
        .filter("copies > 1")
        .select("node", F.lit(0).cast("long").alias("start"), (F.col("size") - length + 1).cast("long").alias("count"))
    )
    marks = repeated.join(copies.select("node"), "node", "left_anti").unionByName(copies)
    return marks.groupBy("node").agg(F.collect_list(F.struct("start", "count")).alias("repeats"))


def remove_repeats(docs: DataFrame, length: int = 400, text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """Append ``kept`` (the bytes left of the text), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    anywhere else, in the same text too; the first occurrence is no exception.
    Texts are UTF-8, a null one is empty, and matches don't cross texts. A text
    of repeated rows, if long enough, goes as a whole. Columns of those names
    are replaced. With ``whole_characters`` a character that is cut goes too.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    marks = repeated_windows(docs.select(text.alias("text")), length)
    marks = marks.select(F.col("node").alias("_text_hash"), F.col("repeats").alias("_repeats"))

    def make():
        def compute(rows):
            out = []
            for text, repeats in rows:
                data = text.encode("utf-8", "surrogatepass")
                starts, counts = (np.array([r[c] for r in repeats or []], np.int64) for c in ("start", "count"))
                spans = covered(starts, counts, length)
                if whole_characters:
                    spans = [whole(data, *span) for span in spans]
                bounds = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
                out.append((kept, len(data), len(data) - len(kept), len(spans)))
            return [list(c) for c in zip(*out, strict=True)] if out else [[], [], [], []]

        return compute

    marked = docs.withColumn("_text_hash", F.xxhash64(text))
    marked = marked.join(marks, "_text_hash", "left").drop("_text_hash")
    return with_text_results(marked, text_col, "kept binary, n_bytes long, n_removed long, n_spans long", make, "_repeats")


@functools.lru_cache(1 << 15)
def _word_code(word: str) -> str:
    word = word.strip(SIGNS) or word
    return base64.b64encode(xxhash.xxh3_64_digest(word.encode("utf-8", "surrogatepass"))[:6]).decode()


@keeps_only_result
def repeated_word_windows(texts: DataFrame, words: int) -> DataFrame:
    """By ``text_hash``: start and number of the repeated windows of ``words`` words, in the text's word codes."""

    def make():
        return lambda texts: [["".join(map(_word_code, WORD.findall(t))) for t in texts]]

    # Codes of equal length stand for the words, so that these can be compared as bytes.
    hashed = texts.select("text", F.xxhash64("text").alias("text_hash"))
    coded = stored(with_text_results(hashed, "text", "text string", make), "word-codes")
    marks = repeated_windows(coded.select("text"), words * CODE_LENGTH)
    nodes = coded.select("text_hash", F.xxhash64("text").alias("node"))
    marked = nodes.join(marks, "node").select("text_hash", "repeats")
    return marked.dropDuplicates(["text_hash"])


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words from each span's first to before its end, nor the space after them."""
    starts, bounds = [m.start() for m in WORD.finditer(text)], [0]
    starts[0] = 0
    for first, end in spans:
        bounds += [starts[first], starts[end] if end < len(starts) else len(text)]
    bounds.append(len(text))
    return "".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))


def remove_repeated_words(docs: DataFrame, words: int, text_col: str = "text") -> DataFrame:
    """Append ``kept``, the text without the passages of at least ``words`` words that also start anywhere else.

    Words are compared without the signs and the space around them.
    As in :func:`remove_repeats`, the first occurrence goes too, and so do
    repeats within a text; a null text is empty.
    """
    texts = docs.select(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    marks = repeated_word_windows(texts, words)
    marks = marks.select(F.col("text_hash").alias("_text_hash"), F.col("repeats").alias("_repeats"))

    def make():
        def compute(rows):
            kept = []
            for text, repeats in rows:
                if repeats:
                    starts, counts = (np.array([r[c] for r in repeats], np.int64) for c in ("start", "count"))
                    # A stretch may take in a few characters of the next word's code, never all.
                    spans = [(-(-a // CODE_LENGTH), b // CODE_LENGTH) for a, b in covered(starts, counts, words * CODE_LENGTH)]
                    text = without_words(text, spans)
                kept.append(text)
            return [kept]

        return compute

    marked = docs.withColumn("_text_hash", F.xxhash64(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))
    marked = marked.join(marks, "_text_hash", "left").drop("_text_hash")
    return with_text_results(marked, text_col, "kept string", make, "_repeats")
