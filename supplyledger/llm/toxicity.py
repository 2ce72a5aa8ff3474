"""Toxicity scores: logistic regression over hashed word n-grams, fitted by follow-the-regularised-leader.

Features are single words, their stems, pairs of neighbours and pairs with one word between.
Each weight learns at its own rate, and those that the evidence doesn't lift
over the L1 penalty stay exactly zero, so the model is a short list that every
task can hold.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyledger.llm.batches import with_text_results

WORD = re.compile(r"\w+")
BITS = 20
# Labelled rows that the model is fitted on at most, picked by a hash of their text.
TRAINING_ROWS = 10_000
PASSES = 4
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 6.0, 0.1
# Letters at a word's start that stand for all its inflected forms.
STEM = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature; a text without any scores the intercept alone."""

    features: list[int]
    weights: list[float]
    intercept: float


def features(text: str) -> np.ndarray:
    """Hashed features of a whole text, repeated as they occur."""
    words = WORD.findall(text.lower())
    h = np.fromiter(map(zlib.crc32, map(str.encode, words)), np.uint32, len(words))
    stems = np.fromiter((zlib.crc32(w[:STEM].encode()) for w in words if len(w) > STEM), np.uint32)
    pairs = (h[:-1] * np.uint32(0x9E3779B1) ^ h[1:]) * np.uint32(0x85EBCA77)
    skips = (h[:-2] * np.uint32(0xC2B2AE3D) ^ h[2:]) * np.uint32(0x27D4EB2F)
    return np.concatenate([h * np.uint32(0x165667B1), stems * np.uint32(0xB5297A4D), pairs, skips]) >> np.uint32(32 - BITS)


def fit(texts: list[str], labels: list[int]) -> tuple[np.ndarray, float]:
    """Weights of all features and the intercept, after ``PASSES`` over the texts in random order."""
    last = 1 << BITS  # the intercept's place
    rows = [np.append(np.unique(features(t)), np.uint32(last)) for t in texts]
    z, n = np.zeros(last + 1), np.zeros(last + 1)
    free = np.full(last + 1, L1)
    free[last] = 0.0

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - free[at], 0)
        return -pull / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    order = np.random.default_rng(11)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / RATE * w
            n[at] += slope**2
    every = weights(slice(None))
    return every[:last], float(every[last])


def labelled_examples(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """Texts with their labels, for at most ``TRAINING_ROWS`` labels picked by a hash of the id.

    The labels are few by that bound, so they go to the documents and no text is shuffled.
    """
    chosen = labels.filter(F.col(label_col).isNotNull()).orderBy(F.xxhash64(id_col), label_col).limit(TRAINING_ROWS)
    return docs.drop(label_col).join(F.broadcast(chosen), id_col)


def fit_toxicity(examples: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on labelled texts (0 or 1), at most ``TRAINING_ROWS`` of them; null labels are left out.

    Without any example every text scores 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sample = (
        examples.filter(F.col(label_col).isNotNull())
        .select(text.alias("text"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("text"), "label")
        .limit(TRAINING_ROWS)
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)]
        if rows:
            weights, intercept = fit([t for t, _ in rows], [y for _, y in rows])
            at = np.nonzero(weights)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1, *at.tolist()], pa.int32()), pa.array([intercept, *weights[at].tolist()], pa.float64())],
                names=["feature", "weight"],
            )

    model = dict(map(tuple, sample.repartition(1).mapInArrow(train, "feature int, weight double").collect()))
    intercept = model.pop(-1, -np.inf)
    return ToxicityModel(list(model), list(model.values()), intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1) of each whole text; a null text counts as empty, a column ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        weights = np.zeros(1 << BITS)
        weights[model.features] = model.weights

        def score(text: str) -> float:
            found = features(text)
            found = np.unique(found[weights[found] != 0])
            return float(0.5 + 0.5 * np.tanh((weights[found].sum() + model.intercept) / 2))

        return lambda texts: [[score(t) for t in texts]]

    return with_text_results(docs, text_col, "score double", make)
