"""Quality scores: gradient-boosted trees over statistics of each document's letters, words and lines.

The statistics say nothing of what a text is about or in which language, so a
few thousand labels suffice. Trees are grown on histograms of the statistics
and kept as flat arrays, which score many documents at once.
"""

from __future__ import annotations

import functools
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyledger.llm.batches import with_text_results

# Labelled rows that the model is fitted on at most, picked by a hash of their id.
TRAINING_ROWS = 10_000
TREES, DEPTH, BINS = 80, 4, 64
RATE, L2, LEAST_WEIGHT = 0.15, 1.0, 2.0

STATISTICS = (
    "log_words", "log_letters_per_word", "spread_of_word_length", "short_words", "long_words", "distinct_words",
    "most_common_word", "repeated_pairs", "word_after_itself", "capitalised_words", "words_without_letters",
    "words_with_sentence_mark", "letters", "upper_letters", "digits", "spaces", "marks", "symbols", "log_lines",
    "repeated_lines", "words_per_line", "lines_with_sentence_mark",
)
# Classes of characters: lower and other letters, upper letters, digits, spaces, sentence marks, symbols.
LOWER, UPPER, DIGIT, SPACE, MARK, SYMBOL = range(6)
SENTENCE_MARKS = ".!?,;:"


@functools.cache
def _classes() -> np.ndarray:
    """The class of every character, by code point."""

    def of(char: str) -> int:
        if char in SENTENCE_MARKS or char in "'\"()-":
            return MARK
        kind = unicodedata.category(char)
        if kind == "Lu":
            return UPPER
        if kind[0] in "LM":
            return LOWER
        if kind[0] == "N":
            return DIGIT
        return SPACE if char.isspace() else SYMBOL

    return np.fromiter(map(of, map(chr, range(0x110000))), np.uint8, 0x110000)


def statistics(text: str) -> list[float]:
    """``STATISTICS`` of a whole text; shares are 0 where there is nothing to share."""
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    if not words:
        return [0.0] * len(STATISTICS)
    n, pairs = len(words), max(1, len(words) - 1)
    sizes = np.fromiter(map(len, words), np.int64, n)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.bincount(_classes()[codes], minlength=6) / len(codes)
    counts = Counter(words)
    return [
        float(np.log(n)),
        float(np.log(sizes.mean())),
        float(sizes.std() / sizes.mean()),
        float((sizes <= 3).mean()),
        float((sizes > 12).mean()),
        len(counts) / n,
        max(counts.values()) / n,
        1 - len(set(zip(words, words[1:]))) / pairs,
        sum(map(str.__eq__, words, words[1:])) / pairs,
        sum(w[0].isupper() for w in words) / n,
        sum(not any(map(str.isalpha, w)) for w in counts) / len(counts),
        sum(w[-1] in SENTENCE_MARKS for w in words) / n,
        float(chars[LOWER] + chars[UPPER]),
        float(chars[UPPER] / max(chars[LOWER] + chars[UPPER], 1e-9)),
        *(float(chars[c]) for c in (DIGIT, SPACE, MARK, SYMBOL)),
        float(np.log(len(lines))),
        1 - len(set(lines)) / len(lines),
        float(np.log(n / len(lines))),
        sum(line.rstrip()[-1] in ".!?" for line in lines) / len(lines),
    ]


@dataclass(frozen=True)
class Forest:
    """Trees of equal depth in flat arrays: node ``i`` of a tree leads to ``2 i + 1`` and ``2 i + 2``."""

    features: np.ndarray  # trees x inner nodes
    limits: np.ndarray  # trees x inner nodes; greater values go right
    leaves: np.ndarray  # trees x leaves
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics, all trees at once."""
        trees = np.arange(len(self.features))
        place = np.zeros((len(rows), len(trees)), np.int64)
        each = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            right = rows[each, self.features[trees, place]] > self.limits[trees, place]
            place = 2 * place + 1 + right
        total = self.start + self.leaves[trees, place - (2**DEPTH - 1)].sum(axis=1)
        return 0.5 + 0.5 * np.tanh(total / 2)


def grow(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Fit a forest to rows of statistics and their labels (0 or 1); the order of rows makes no difference."""
    order = np.lexsort((*rows.T, labels))
    rows, labels = rows[order], labels[order].astype(float)
    n, width = rows.shape
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)  # (BINS - 1) x width
    bins = np.column_stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(width)])
    inner = 2**DEPTH - 1
    features, limits = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaves, total = np.zeros((TREES, 2**DEPTH)), np.full(n, start)
    for tree in range(TREES):
        chance = 0.5 + 0.5 * np.tanh(total / 2)
        slope, weight = chance - labels, chance * (1 - chance)
        place = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            cell = (((place - first)[:, None] * width + np.arange(width)) * BINS + bins).ravel()
            sums = [
                np.bincount(cell, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                for v in (slope, weight)
            ]
            g, h = (s[:, :, :-1] for s in sums)
            all_g, all_h = (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + L2) + (all_g - g) ** 2 / (all_h - h + L2) - all_g**2 / (all_h + L2)
            gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            split = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            features[tree, first : first + nodes] = feature
            limits[tree, first : first + nodes] = np.where(split, edges[cut, feature], np.inf)
            right = rows[np.arange(n), features[tree, place]] > limits[tree, place]
            place = 2 * place + 1 + right
        place -= inner
        g, h = (np.bincount(place, v, 2**DEPTH) for v in (slope, weight))
        leaves[tree] = -RATE * g / (h + L2)
        total += leaves[tree, place]
    return Forest(features, limits, leaves, start)


def fit_quality(examples: DataFrame, text_col: str = "text", label_col: str = "quality") -> Forest | None:
    """Fit on labelled texts (0 or 1), at most ``TRAINING_ROWS`` of them; null labels are left out.

    Returns None without any example. Statistics are computed where the texts
    are; only the sample's statistics go to the one task that grows the trees.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sample = (
        examples.filter(F.col(label_col).isNotNull())
        .select(text.alias("text"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("text"), "label")
        .limit(TRAINING_ROWS)
    )
    described = with_text_results(sample, "text", "statistics array<double>", lambda: _described)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("statistics").to_pylist(), b.column("label").to_pylist()) for b in batches]
        rows = np.array([r for part, _ in parts for r in part])
        if len(rows):
            forest = grow(rows, np.array([y for _, part in parts for y in part]))
            columns = (forest.features, forest.limits, forest.leaves)
            arrays = [pa.array(c.tolist(), pa.list_(pa.float64())) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(TREES), pa.int32()), *arrays, pa.array([forest.start] * TREES)],
                names=["tree", "features", "limits", "leaves", "start"],
            )

    shape = "tree int, features array<double>, limits array<double>, leaves array<double>, start double"
    trees = described.select("statistics", "label").repartition(1).mapInArrow(train, shape).orderBy("tree").collect()
    if not trees:
        return None
    parts = [np.array([t[name] for t in trees]) for name in ("features", "limits", "leaves")]
    return Forest(parts[0].astype(np.int64), parts[1], parts[2], trees[0]["start"])


def _described(texts: list[str]) -> list[list]:
    return [[statistics(t) for t in texts]]


def score_quality(docs: DataFrame, model: Forest | None, text_col: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1) of each whole text; a null text counts as empty, a column ``score`` is replaced.

    Without a model every text scores 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        forest = shared.value

        def scores(texts: list[str]) -> list[list]:
            if forest is None:
                return [[0.5] * len(texts)]
            return [forest.scores(np.array([statistics(t) for t in texts])).tolist()]

        return scores

    return with_text_results(docs, text_col, "score double", make)
