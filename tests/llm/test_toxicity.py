"""Held-out accuracy on made-up texts, and odd inputs."""

import math
import random

import numpy as np

from supplyledger.llm.toxicity import L1, L2, PASSES, RATE, SMOOTHING, features, fit, fit_toxicity, score_toxicity


def test_held_out_accuracy(spark):
    pick = random.Random(4)
    plain, rude = [f"word{i}" for i in range(300)], ["grobian", "lummox", "dunderhead"]

    def text(toxic: int) -> str:
        words = pick.choices(plain, k=pick.randint(5, 200)) + pick.choices(rude, k=3) * toxic
        pick.shuffle(words)
        return " ".join(words)

    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    model = fit_toxicity(spark.createDataFrame([*rows[:600], (None, 0), ("", 0), ("lummox", None)], "text string, toxic int"))
    scored = score_toxicity(spark.createDataFrame(rows[600:], "text string, toxic int"), model).collect()
    assert sum((r["score"] >= 0.3) == (r["toxic"] == 1) for r in scored) >= 0.97 * len(scored)
    assert len(model.features) < 2000

    odd = spark.createDataFrame([(None, "a"), ("", "b"), ("word1 " * 100_000, "c")], "text string, score string")
    assert all(0 <= r["score"] < 0.3 for r in score_toxicity(odd, model).collect())
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_no_examples_score_zero(spark):
    empty = spark.createDataFrame([], "text string, toxic int")
    model = fit_toxicity(empty)
    assert [r["score"] for r in score_toxicity(spark.createDataFrame([("any",)], "text string"), model).collect()] == [0.0]


def test_weights_minimise_the_regularised_leader():
    pick = random.Random(9)
    texts = [" ".join(pick.choices(["calm", "plain", "quiet", "lummox"], k=6)) for _ in range(60)]
    labels = [int("lummox" in t) for t in texts]
    weights, intercept = fit(texts, labels)

    # Each weight is worked out anew from all slopes so far, which are kept one by one.
    slopes, pulls = {}, {}

    def weight(f):
        past = slopes.get(f, [])
        rate = (SMOOTHING + math.sqrt(sum(g * g for g in past))) / RATE + L2
        z, free = sum(past) - sum(pulls.get(f, [])), 0 if f == "intercept" else L1
        return 0.0 if abs(z) <= free else -math.copysign(abs(z) - free, z) / rate

    order = np.random.default_rng(11)
    for _ in range(PASSES):
        for i in order.permutation(len(texts)):
            held = {f: weight(f) for f in [*set(features(texts[i]).tolist()), "intercept"]}
            slope = 1 / (1 + math.exp(-sum(held.values()))) - labels[i]
            for f, w in held.items():
                past = slopes.setdefault(f, [])
                before = math.sqrt(sum(g * g for g in past))
                past.append(slope)
                pulls.setdefault(f, []).append((math.sqrt(sum(g * g for g in past)) - before) / RATE * w)
    assert any(weights)
    assert math.isclose(intercept, weight("intercept"), rel_tol=1e-6)
    assert all(math.isclose(weights[f], weight(f), rel_tol=1e-6, abs_tol=1e-9) for f in slopes if f != "intercept")
    assert set(np.nonzero(weights)[0].tolist()) <= set(slopes)
