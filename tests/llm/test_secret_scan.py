"""Known formats by rule, random strings by the test battery; all credentials here are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplyledger.llm.secret_scan import ENCODINGS, _score, known_secrets, least_bits, randomness_p, redacted, scan_secrets


def test_known_formats():
    text = 'Token = "abc123" password:short token=token=abcdef AKIA' + "A1" * 8 + " " + "0f" * 12 + " AKIA12 " + "0f" * 11
    found = [(k, text[a:b]) for a, k, b in known_secrets(text)]
    assert found == [
        (0, 'Token = "abc123'),
        (0, "token=token=abcdef"),
        (1, "AKIA" + "A1" * 8),
        (2, "0f" * 12),
    ]


def test_battery_separates_keys_from_words():
    pick = random.Random(3)
    alphabet = ENCODINGS["letters and digits"]
    keys = [_score("".join(pick.choices(alphabet, k=40)), alphabet) for _ in range(200)]
    words = [_score("".join(pick.choices(["the", "and", "tion", "ing", "her"], k=12))[:40], alphabet) for _ in range(200)]
    assert sorted(keys)[180] < sorted(words)[10]


@pytest.mark.parametrize("size", [16, 32, 64])
def test_p_values_hold_for_random_strings(size):
    pick = np.random.default_rng(size)
    found = np.array([randomness_p(pick.integers(0, size, 48), size) for _ in range(4000)])
    # The smallest of three adjusted values lies below a level about as often as that, never much more.
    for level in (0.3, 0.1, 0.03):
        assert 0.4 * level < (found <= level).mean() < 1.3 * level
    uneven = np.repeat(np.arange(3), 16)[pick.permutation(48)]
    few_runs = np.sort(pick.integers(0, size, 48))
    many_runs = np.tile([0, size - 1], 24) + np.tile([1, -1], 24) * pick.integers(0, size // 2, 48)
    assert all(randomness_p(x, size) < 1e-4 for x in (uneven, few_runs, many_runs))


def test_random_strings_are_found_and_words_are_not(spark):
    pick = random.Random(5)
    alphabet = ENCODINGS["letters and digits"]
    prose = " ".join(pick.choices(["there", "motion", "being", "other", "under"], k=60))
    keys = ["".join(pick.choices(alphabet, k=40)) + "Zz9" for _ in range(60)]
    rows = [(i, f"{prose} {key} {prose}", "old") for i, key in enumerate(keys)]
    rows += [(100, None, ""), (101, "", ""), (102, "Thereunderotherbeingmotionthereother " * 3, ""), (103, "key " * 50_000, "")]
    out = {r["doc_id"]: r["secrets"] for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string")).collect()}
    assert len(out) == len(rows)
    hits = sum([(s.kind, s.start) for s in out[i]] == [("random", len(prose) + 1)] for i in range(60))
    assert hits >= 50
    assert all(not out[i] for i in (100, 101, 102, 103))
    assert scan_secrets(spark.createDataFrame([], "text string")).count() == 0


@pytest.mark.parametrize("encoding", ["upper hex", "base 32", "letters and digits", "base 64"])
def test_one_key_is_found_in_a_corpus_of_any_size(spark, encoding):
    pick = random.Random(8)
    key = "".join(pick.choices(ENCODINGS[encoding], k=40))
    words = ["there", "motion", "being", "other", "under", "weather", "quick", "brown", "house", "value"]
    for size in (1, 400):
        rows = [(i, " ".join(pick.choices(words, k=80)) + " " + "".join(pick.choices(words, k=6))) for i in range(size)]
        rows[0] = (0, f"{rows[0][1]} {key}")
        out = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).filter("size(secrets) > 0").collect()
        assert [(r["doc_id"], [r["text"][s.start : s.end] for s in r["secrets"]]) for r in out] == [(0, [key])]


def test_limit_holds_the_share_of_words():
    assert least_bits({0: 1000, 3: 5, 20: 1}, 0.05) == 20
    assert least_bits({0: 1000, 14: 1}, 0.05) is None
    assert least_bits({0: 1000, 14: 2}, 0.05) == 14
    assert least_bits({}, 0.05) is None


def test_redaction(spark):
    rows = [("é token=abcdef1 x " + "0f" * 12,), ("token=" + "0f" * 12,), ("plain",), ("",)]
    out = scan_secrets(spark.createDataFrame(rows, "text string")).select(redacted(F.col("text"), F.col("secrets")).alias("t"))
    assert [r["t"] for r in out.collect()] == ["é [secret] x [secret]", "[secret]", "plain", ""]
