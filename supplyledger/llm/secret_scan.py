"""Secrets in text: known credential formats, and strings that look random rather than written.

Formats are found by pattern. Beyond them, every long unbroken string is read in
the narrowest encoding that holds it (hexadecimal, base 32, letters and digits,
base 64) and tested against a uniform random source: chi-squared for the use of
the alphabet, the number of runs above and below its middle, and the
correlation of neighbours. Keys pass such tests, but so do some written words.
So a string that passes is also tested against written text: how much likelier
the random source makes it than words run together, whose letter pairs are
counted over all documents. Words reach a ratio of t at most once in t strings,
so its inverse is a p-value, and Benjamini and Hochberg's procedure over all
long strings holds the share of words among those reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyledger.llm.batches import stored, with_text_results

# An assignment's value, the whole access key and the whole digest have a least length.
ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_LENGTH = 6
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# From narrow to wide; a string is read in the first that holds all its characters.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "upper hex": _DIGITS + "ABCDEF",
    "base 32": _UPPER + "234567",
    "lower": _LOWER + _DIGITS,
    "upper": _UPPER + _DIGITS,
    "letters and digits": _UPPER + _LOWER + _DIGITS,
    "base 64": _UPPER + _LOWER + _DIGITS + "+/",
    "url base 64": _UPPER + _LOWER + _DIGITS + "-_",
}
# Scores are minus the common logarithm of the smallest p-value, in steps of a quarter.
SCORE_STEPS = 80
# A truly random string scores more than this once in a hundred times.
HIGHEST_SCORE = 8
# Evidence against written text is minus the binary logarithm of its p-value, in whole bits up to this many.
MOST_BITS = 1000
# So many of a letter's followers, and this share of the counted ones, are taken to go by the letter frequencies
# alone: names and words of rare languages have pairs that the other texts lack.
PRIOR_PAIRS, PRIOR_SHARE = 8, 0.1
_NO_LETTER = 26
_LETTERS = np.full(256, _NO_LETTER, np.uint8)
_LETTERS[np.frombuffer(_LOWER.encode(), np.uint8)] = _LETTERS[np.frombuffer(_UPPER.encode(), np.uint8)] = np.arange(26)


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness_p(values: np.ndarray, size: int) -> float:
    """Bonferroni-adjusted smallest p-value of three tests that ``values`` are uniform on 0 to size - 1."""
    n = len(values)
    counts = np.bincount(values, minlength=size)
    chi = float(((counts - n / size) ** 2).sum()) * size / n
    # Wilson and Hilferty's cube-root form of the chi-squared tail; only too uneven use counts.
    free = size - 1
    z = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    uneven = 0.5 * math.erfc(z / math.sqrt(2))

    high = values >= size / 2
    ups = int(high.sum())
    downs = n - ups
    if ups and downs:
        runs = 1 + int((high[1:] != high[:-1]).sum())
        mean = 1 + 2 * ups * downs / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs_p = _normal_tail((runs - mean) / spread)
    else:
        runs_p = 2.0 ** (1 - n)

    centred = values - values.mean()
    power = float((centred**2).sum())
    serial = float((centred[1:] * centred[:-1]).sum()) / power if power else 1.0
    serial_p = _normal_tail((serial + 1 / n) * math.sqrt(n))
    return min(1.0, 3 * min(uneven, runs_p, serial_p))


def _score(text: str, alphabet: str) -> int:
    """The battery's score; characters outside the alphabet are folded onto it."""
    size = len(alphabet)
    place = {c: i for i, c in enumerate(alphabet)}
    values = np.array([place.get(c, ord(c) % size) for c in text])
    return min(SCORE_STEPS, int(-4 * math.log10(max(randomness_p(values, size), 1e-30))))


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind's number and end of each credential of a known format, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _letters(text: str) -> np.ndarray:
    """The text's letters from a to z as numbers, without case and whatever stands between them."""
    letters = _LETTERS[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    return letters[letters != _NO_LETTER].astype(np.int64)


def letter_pairs(text: str) -> np.ndarray:
    """How often each letter follows each other one in words; long unbroken strings don't count, as they may be keys."""
    letters = _letters(CANDIDATE.sub(" ", text))
    return np.bincount(letters[:-1] * 26 + letters[1:], minlength=26 * 26)


def pair_bits(pairs: np.ndarray) -> np.ndarray:
    """Bits of each letter after each other one, and in the last row of a first letter."""
    pairs = pairs.reshape(26, 26)
    single = (pairs.sum(0) + 1) / (pairs.sum() + 26)
    counted = pairs.sum(1, keepdims=True)
    prior = PRIOR_PAIRS + PRIOR_SHARE * counted
    after = (pairs + prior * single) / (counted + prior)
    return -np.log2(np.vstack([after, single]))


def bits_against_words(text: str, size: int, bits: np.ndarray) -> int:
    """Minus the binary logarithm of the p-value that ``text`` is written, against a random source of ``size`` characters.

    Written text may mix cases, digits and signs in any shares; its letters
    follow each other as in words.
    """
    letters = _letters(text)
    digits, upper = sum(c.isdigit() for c in text), sum(c.isupper() for c in text)
    kinds = (digits, upper, len(letters) - upper, len(text) - digits - len(letters))
    mixture = math.lgamma(len(text) + 4) - math.lgamma(4) - sum(math.lgamma(n + 1) for n in kinds)
    written = mixture / math.log(2) + digits * math.log2(10) + kinds[3] * 2
    written += float(bits[np.append(_NO_LETTER, letters[:-1]), letters].sum()) if len(letters) else 0
    # The encoding was chosen to fit the string, which costs a factor of their number.
    return max(0, min(MOST_BITS, int(written - len(text) * math.log2(size) - math.log2(len(ENCODINGS)))))


def random_candidates(text: str, known: list[tuple[int, int, int]], bits: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and bits against written text of each long string that no known secret meets; 0 if it isn't random."""
    found = []
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if any(a < end and start < b for a, _, b in known):
            continue
        alphabet = next((v for v in ENCODINGS.values() if set(m[0]) <= set(v)), None)
        against = 0 if alphabet is None else bits_against_words(m[0], len(alphabet), bits)
        found.append((start, end, against if against and _score(m[0], alphabet) <= HIGHEST_SCORE else 0))
    return found


def least_bits(counts: dict[int, int], false_share: float) -> int | None:
    """Benjamini and Hochberg's limit: the fewest bits at which strings are reported, given the number with each."""
    total, passing, limit = sum(counts.values()), 0, None
    for bits in sorted(counts, reverse=True):
        passing += counts[bits]
        if total * 2.0**-bits <= false_share * passing:
            limit = bits
    return limit


def count_letter_pairs(docs: DataFrame, text_col: str) -> np.ndarray:
    """:func:`letter_pairs` summed over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(26 * 26, np.int64)
        for batch in batches:
            for text in batch.column(0):
                pairs += letter_pairs(text.as_py() or "")
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs))), pa.array(pairs)], names=["pair", "n"])

    pairs = np.zeros(26 * 26, np.int64)
    counted = docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "pair long, n long")
    for row in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row["pair"]] = row["n"]
    return pairs


def scan_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """Append ``secrets``: an array of (kind, start, end) in code points, end exclusive, by start.

    ``kind`` is one of ``KINDS``. Of the strings of kind ``random`` at most
    ``false_share`` are expected to be words. The whole text is read, a null one as empty; repeated rows are scanned each for
    itself; an empty table gives an empty table.
    """
    spans = "array<struct<start:int,kind:int,end:int>>"
    tested = "array<struct<start:int,end:int,bits:int>>"
    bits = pair_bits(count_letter_pairs(docs, text_col))

    def make():
        def compute(texts):
            known = [known_secrets(t) for t in texts]
            as_dicts = [[{"start": a, "kind": k, "end": b} for a, k, b in x] for x in known]
            names = ("start", "end", "bits")
            maybe = [
                [dict(zip(names, x, strict=True)) for x in random_candidates(t, k, bits)]
                for t, k in zip(texts, known, strict=True)
            ]
            return [as_dicts, maybe]

        return compute

    scanned = stored(with_text_results(docs, text_col, f"_known {spans}, _tested {tested}", make), "secret-scan")

    counts = scanned.select(F.explode("_tested.bits").alias("bits")).groupBy("bits").count().collect()
    limit = least_bits({r["bits"]: r["count"] for r in counts}, false_share)

    def as_span(x, kind):
        return F.struct(x["start"].alias("start"), kind.alias("kind"), x["end"].alias("end"))

    secrets = F.col("_known")
    if limit is not None:
        random = F.filter("_tested", lambda x: x["bits"] >= limit)
        secrets = F.concat(secrets, F.transform(random, lambda x: as_span(x, F.lit(KINDS.index("random")))))
    names = F.array(*map(F.lit, KINDS))
    secrets = F.transform(
        F.sort_array(secrets),
        lambda x: F.struct(F.get(names, x["kind"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end")),
    )
    return scanned.drop("secrets").withColumn("secrets", secrets).drop("_known", "_tested")


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in the place of each secret; secrets that overlap share one."""

    def between(start: Column, end: Column | None = None) -> Column:
        return F.substring(text, start + 1, F.char_length(text) if end is None else end - start)

    def step(done: Column, x: Column) -> Column:
        fresh = x["start"] >= done["end"]
        added = F.when(fresh, F.concat(between(done["end"], x["start"]), F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.greatest(done["end"], x["end"]).alias("end"), F.concat(done["text"], added).alias("text"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    changed = F.aggregate(secrets, start, step, lambda done: F.concat(done["text"], between(done["end"])))
    return F.when(F.size(secrets) > 0, changed).otherwise(text)
