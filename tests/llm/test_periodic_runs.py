"""Runs of repeated words against a search of every period at every place."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from supplyledger.llm import periodic_runs as P


def brute_force(items) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run, by comparing every period at every place."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(items) // 2 + 1):
        start = 0
        for i in range(len(items) - period + 1):
            if i == len(items) - period or items[i] != items[i + period]:
                if i - start >= period:
                    runs.setdefault((start, i + period), period)
                start = i + 1
    return sorted((s, e, p) for (s, e), p in runs.items())


def found(items) -> list[tuple[int, int, int]]:
    return [tuple(r) for r in P.find_runs(np.array(items, np.int64)).tolist()]


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 4), st.integers(1, 6))
def test_same_runs_as_brute_force(seed, letters, parts):
    pick = random.Random(seed)
    items: list[int] = []
    for _ in range(parts):
        block = [pick.randrange(letters) for _ in range(pick.randint(1, 60))]
        items += (block * pick.randint(1, 6))[: pick.randint(1, 200)]
    assert found(items) == brute_force(items)


def test_short_periods_that_meet_out_of_step():
    """Around the seam of two regions of period 3 lies a run for every third distance."""
    items = [0, 1, 2] * 40 + [1, 2, 0] * 40
    assert found(items) == brute_force(items)
    mirrored = [0, 1] * 60 + [1, 0] * 60
    assert found(mirrored) == brute_force(mirrored)
    assert len(found(mirrored)) > 30


def test_sequence_that_misleads_polynomial_hashes():
    """Words of the Thue-Morse sequence collide modulo 2^64; the check by words mends it."""
    items = [bin(i).count("1") % 2 for i in range(2500)]
    assert found(items) == brute_force(items)
    assert found(items * 2) == brute_force(items * 2)


def test_texts_of_one_batch_stay_apart(spark):
    loop = "a b c d " * 4
    rows = [
        (1, loop, "x"),
        (2, loop.strip(), "y"),
        (3, None, None),
        (4, "", "z"),
        (5, "one two\u00a0three\tfour", ""),
        (6, "x " * 12 + "end", ""),
        (7, "x " * 11 + "end", ""),
        (8, "lead " + "p q r s t u v " * 2000 + "tail", ""),
        (8, "lead " + "p q r s t u v " * 2000 + "tail", ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)
    out = P.periodic_runs(docs).collect()
    by_id = {r["doc_id"]: r for r in out}
    assert [(r["start"], r["length"], r["period"]) for r in by_id[1]["runs"]] == [(0, 16, 4)]
    assert by_id[1]["collapsed"] == by_id[2]["collapsed"] == "a b c d"
    assert (by_id[3]["n_words"], by_id[3]["runs"], by_id[3]["collapsed"]) == (0, [], "")
    assert by_id[4]["collapsed"] == ""
    assert by_id[5]["collapsed"] == "one two\u00a0three four" and by_id[5]["n_words"] == 3
    assert by_id[6]["collapsed"] == "x end" and by_id[7]["runs"] == []
    assert by_id[8]["collapsed"] == "lead p q r s t u v tail"
    assert len(out) == len(rows)
    assert P.periodic_runs(docs.limit(0)).count() == 0
