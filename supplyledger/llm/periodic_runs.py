"""Finds runs of words that repeat with a fixed period, such as boilerplate lists and looping output.

A run is a stretch of words in which every word equals the one a period later,
that is at least two periods long and can't be extended. Short periods are
found by comparing the text with itself. For longer ones, hashes pick a sparse
set of positions at every power of two, in such a way that equal
surroundings pick equal positions. Two picked positions with the same
surroundings propose their distance as a period. Regions that already repeat
with a much shorter period hold no picked positions: where two of them meet,
the ways in which they fit together propose the periods. Each proposal is extended by
comparing hashes and then checked word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from supplyledger.llm.batches import with_text_results

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The fewest words that make a run.
LEAST_WORDS = 12
# The first scale; periods below three times it are found by direct comparison.
FIRST_SCALE = 4

RESULTS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Stretches:
    """Hashes of any stretch of a sequence: a polynomial over its items, modulo 2^64."""

    BASE = 0xD1342543DE82EF95  # odd, so that its powers have inverses

    def __init__(self, items: np.ndarray) -> None:
        self.size = len(items)
        letters = _spread(_spread(items.astype(np.uint64) + np.uint64(1)))
        steps = np.full(self.size + 1, self.BASE, np.uint64)
        steps[0] = 1
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(letters * np.cumprod(steps, dtype=np.uint64)[:-1], out=self.sums[1:], dtype=np.uint64)
        steps[1:] = pow(self.BASE, -1, 1 << 64)
        self.inverses = np.cumprod(steps, dtype=np.uint64)

    def at(self, starts: np.ndarray, length) -> np.ndarray:
        return _spread((self.sums[starts + length] - self.sums[starts]) * self.inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the stretch of ``length`` items at every position."""
        return _spread((self.sums[length:] - self.sums[:-length]) * self.inverses[: self.size - length + 1])

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many items agree from ``a`` and ``b`` (``a < b``) on, or before them."""
        found = np.zeros(len(a), np.int64)
        room = self.size - b if forward else a
        step = 1 << int(room.max(initial=1)).bit_length()
        while step := step >> 1:
            fits = np.flatnonzero(found + step <= room)
            shift = found[fits] if forward else -found[fits] - step
            same = self.at(a[fits] + shift, step) == self.at(b[fits] + shift, step)
            found[fits[same]] += step
        return found


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9FB21C651E98DF25)
    return x ^ x >> np.uint64(28)


def _with_period(items: np.ndarray, period: int) -> np.ndarray:
    """Start, end and period of every longest stretch of at least two periods, item by item."""
    same = np.flatnonzero(items[:-period] == items[period:])
    if not len(same):
        return np.empty((0, 3), np.int64)
    breaks = np.flatnonzero(np.diff(same) > 1)
    starts = same[np.append(0, breaks + 1)]
    ends = same[np.append(breaks, len(same) - 1)] + 1 + period
    rows = np.column_stack([starts, ends, np.full(len(starts), period)])
    return rows[ends - starts >= 2 * period]


def _inside(runs: np.ndarray, scale: int, size: int) -> np.ndarray:
    """Whether the window of ``scale`` items at each position repeats with at most a third of its length."""
    short = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, short[:, 0], 1)
    np.add.at(change, short[:, 1] - scale + 1, -1)
    return np.cumsum(change)[:size] > 0


def _synchronised(hashes: _Stretches, runs: np.ndarray, scale: int) -> np.ndarray:
    """Positions picked at ``scale``: their window, or the one that follows it, has the least hash around."""
    names = hashes.windows(scale)
    names[_inside(runs, scale, len(names))] = _NONE
    least, width = names, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    picked = (least != _NONE) & ((least == names[: len(least)]) | (least == names[scale:]))
    return np.flatnonzero(picked)


def _equal_surroundings(hashes: _Stretches, picked: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of picked positions, three to six scales apart, that the same words follow."""
    context = hashes.at(picked, 2 * scale)
    pairs = [np.empty((0, 2), np.int64)]
    near, gap = np.arange(len(picked)), 1
    while len(near):
        near = near[near + gap < len(picked)]
        apart = picked[near + gap] - picked[near]
        near, apart = near[apart < 6 * scale], apart[apart < 6 * scale]
        hit = near[(apart >= 3 * scale) & (context[near] == context[near + gap])]
        pairs.append(np.column_stack([picked[hit], picked[hit + gap]]))
        gap += 1
    a, b = np.concatenate(pairs).T
    return a, b


def _across_seams(hashes: _Stretches, runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs proposed where two regions of the same short period meet out of step."""
    length = runs[:, 1] - runs[:, 0]
    long = runs[(3 * runs[:, 2] <= scale) & (length >= 3 * scale)]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    left, right = long[:-1], long[1:]
    meet = (left[:, 2] == right[:, 2]) & (right[:, 0] <= left[:, 1]) & (right[:, 0] > left[:, 0])
    left, right = left[meet], right[meet]
    if not len(left):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    period = left[:, 2]
    # Where in the right region the last period of the left one comes round again.
    seam = np.repeat(np.arange(len(left)), period)
    turn = np.arange(len(seam)) - np.repeat(np.cumsum(period) - period, period)
    last = left[seam, 1] - period[seam]
    fits = hashes.at(last, period[seam]) == hashes.at(right[seam, 0] + turn, period[seam])
    seam, first = seam[fits], (right[seam, 0] + turn - last)[fits]
    left, right, period = left[seam], right[seam], period[seam]
    # All distances of that step between three and six scales.
    first = first + np.maximum(0, -((first - 3 * scale) // period)) * period
    times = np.maximum(0, (6 * scale - 1 - first) // period + 1)
    each = np.repeat(np.arange(len(left)), times)
    distance = first[each] + (np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times)) * period[each]
    a = np.maximum(left[each, 0], right[each, 0] - distance)
    possible = a < np.minimum(left[each, 1], right[each, 1] - distance)
    return a[possible], (a + distance)[possible]


def _checked(items: np.ndarray, runs: np.ndarray) -> Iterable[np.ndarray]:
    """The runs as they are; a period whose hashes misled is compared item by item."""
    wrong = set()
    for run in runs:
        start, end, period = run
        if np.array_equal(items[start : end - period], items[start + period : end]):
            yield run[None]
        elif period not in wrong:
            wrong.add(period)
            yield _with_period(items, int(period))


def find_runs(items: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Start, end and smallest period of every run of two periods or more, by start and end.

    ``longest`` is the length of the longest part that can hold a run, if the items consist of several.
    """
    size = len(items)
    longest = size if longest is None else longest
    found = [_with_period(items, p) for p in range(1, min(3 * FIRST_SCALE, size))]
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    scale = FIRST_SCALE
    hashes = _Stretches(items) if 6 * scale <= longest else None
    while 6 * scale <= longest:
        proposals = [_equal_surroundings(hashes, _synchronised(hashes, runs, scale), scale), _across_seams(hashes, runs, scale)]
        a, b = (np.concatenate(side) for side in zip(*proposals, strict=True))
        ends = b + hashes.common(a, b, forward=True)
        new = np.column_stack([a - hashes.common(a, b, forward=False), ends, b - a])
        new = np.unique(new[new[:, 1] - new[:, 0] >= 2 * new[:, 2]], axis=0)
        runs = np.concatenate([runs, *_checked(items, new)])
        scale *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch that repeats with a period does so with its multiples too.
    first = np.append(True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1))[: len(runs)]
    return runs[first]


def collapse_runs(texts: list[str], least_words: int = LEAST_WORDS) -> list[list]:
    """Number of words, runs and collapsed text of each text; all texts are searched at once."""
    words = [WORD.findall(t) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.append(0, np.cumsum(sizes + 1))
    names: dict[str, int] = {}
    items = np.empty(starts[-1], np.int64)
    for i, (start, found) in enumerate(zip(starts, words)):
        items[start : start + len(found)] = [names.setdefault(w, len(names)) for w in found]
        # A word of its own behind every text keeps runs from crossing.
        items[start + len(found)] = -2 - i
    runs = find_runs(items, int(sizes.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= least_words]
    change = np.zeros(len(items) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    listed: list[list[dict]] = [[] for _ in texts]
    for owner, (start, end, period) in zip(np.searchsorted(starts, runs[:, 0], "right") - 1, runs.tolist()):
        listed[owner].append({"start": start - int(starts[owner]), "length": end - start, "period": period})
    collapsed = [
        " ".join(found if (keep := kept[start : start + len(found)]).all() else [w for w, k in zip(found, keep) if k])
        for start, found in zip(starts, words)
    ]
    return [sizes.tolist(), listed, collapsed]


def periodic_runs(docs: DataFrame, text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Append ``n_words``, ``runs`` and ``collapsed`` of each whole text.

    Words are what white space of ASCII separates, numbered from 0. ``runs``
    lists every run of at least ``least_words`` words by start and then period.
    ``collapsed`` has the text's words, joined by one space, without those that lie in
    some run after its first period. A null or empty text has no words and
    no runs. Texts don't influence each other, so repeated rows give repeated results.
    Existing columns that bear the name of a result are replaced.
    """
    return with_text_results(docs, text_col, RESULTS, lambda: lambda texts: collapse_runs(texts, least_words))
