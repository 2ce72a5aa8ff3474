"""Suffix sorting by induction, with queues that go to disk when they grow.

A suffix is of type S if it is smaller than the next one, else of type L. The
leftmost S suffixes of each run (about a third of all) are sorted first. All
others follow by induction: taking the sorted suffixes in order, the suffix one
place to the left of each goes to the back of the queue of its first byte. The
queues are first in, first out and are emptied in byte order, which makes them
one priority queue; each is a file that stays in memory while it is small. A
queue's entries are handled at once, those of equal bytes in a row one step
after another.
"""

from __future__ import annotations

import tempfile

import numpy as np

from supplyledger.llm.hashing import substring_hashes

# Bytes that one queue may hold in memory.
QUEUE_BYTES = 1 << 20


class _Queues:
    """Suffix positions by first byte."""

    def __init__(self):
        self.files = [tempfile.SpooledTemporaryFile(QUEUE_BYTES) for _ in range(256)]

    def put(self, first: np.ndarray, suffixes: np.ndarray) -> None:
        order = np.argsort(first, kind="stable")
        values, starts = np.unique(first[order], return_index=True)
        if not len(values):
            return
        for value, part in zip(values.tolist(), np.split(suffixes[order], starts[1:]), strict=True):
            self.files[value].write(part.tobytes())

    def take(self, value: int) -> np.ndarray:
        with self.files[value] as f:
            f.seek(0)
            return np.frombuffer(f.read(), np.int64)


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is of type S; the last one is not."""
    step = np.append(np.sign(text[1:].astype(np.int16) - text[:-1]), -1)
    at = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost S suffixes in order."""

    def left_of(suffixes: np.ndarray, kind: bool) -> np.ndarray:
        before = suffixes[suffixes > 0] - 1
        return before[small[before] == kind]

    def spread(queues: _Queues, value: int, kind: bool) -> np.ndarray:
        """Empty one queue; what lies left of its entries joins this queue or later ones."""
        done, now = [], queues.take(value)
        while len(now):
            done.append(now)
            before = left_of(now, kind)
            here = text[before] == value
            queues.put(text[before[~here]], before[~here])
            now = before[here]
        return np.concatenate(done) if done else np.zeros(0, np.int64)

    starts = np.searchsorted(text[leftmost], np.arange(257))
    queues, large = _Queues(), []
    queues.put(text[-1:], np.array([len(text) - 1]))
    for value in range(256):
        large.append(spread(queues, value, False))
        before = left_of(leftmost[starts[value] : starts[value + 1]], False)
        queues.put(text[before], before)
    queues, order = _Queues(), []
    for value in reversed(range(256)):
        order += [spread(queues, value, True), large[value][::-1]]
        before = left_of(large[value][::-1], True)
        queues.put(text[before], before)
    return np.concatenate(order)[::-1]


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def suffix_order(data: bytes, depth: int) -> np.ndarray:
    """Start of every suffix, in the order of their first ``depth`` bytes at least."""
    text = np.frombuffer(data, np.uint8)
    small = _smaller_than_next(text)
    leftmost = np.nonzero(small[1:] & ~small[:-1])[0] + 1
    if len(leftmost) > 1:
        # Induction from their first bytes alone sorts the pieces between leftmost suffixes.
        rough = _induce(text, small, leftmost[np.argsort(text[leftmost], kind="stable")])
        number = np.full(len(text), -1)
        number[leftmost] = np.arange(len(leftmost))
        order = number[rough]
        order = order[order >= 0]
        ends = np.append(leftmost[1:] + 1, len(text))
        pieces = substring_hashes(data, leftmost, ends)[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(np.append(False, pieces[1:] != pieces[:-1]))
        # The pieces' ranks are a shorter text of the same order; each round doubles the pieces compared.
        covered = 1
        while covered <= depth and rank.max() < len(rank) - 1:
            later = np.append(rank[covered:] + 1, np.zeros(min(covered, len(rank)), np.int64))
            rank = _ranks(rank * (len(rank) + 1) + later)
            covered *= 2
        leftmost = leftmost[np.argsort(rank, kind="stable")]
    return _induce(text, small, leftmost)


def repeated_starts(data: bytes, length: int) -> np.ndarray:
    """Sorted starts of the strings of ``length`` bytes that start more than once; none holds byte 255."""
    if len(data) < length:
        return np.zeros(0, np.int64)
    order = suffix_order(data, length)
    padded = np.frombuffer(data + bytes([255]) * (length + 8), np.uint8)
    words = np.ndarray(len(padded) - 7, "<u8", padded.tobytes(), strides=(1,))  # eight bytes from every place
    a, b = order[:-1], order[1:]
    for at in [*range(0, length - 7, 8), length - 8]:
        same = words[a + at] == words[b + at]
        a, b = a[same], b[same]
    starts = np.unique(np.concatenate([a, b]))
    ends = np.append(np.nonzero(padded == 255)[0], len(padded))
    return starts[ends[np.searchsorted(ends, starts)] - starts >= length]
