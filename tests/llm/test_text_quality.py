"""Held-out accuracy on made-up texts, trees against a walk node by node, and odd inputs."""

import random

import numpy as np

from supplyledger.llm import text_quality as Q


def made_up_text(pick: random.Random, good: bool) -> str:
    """Sentences, or one of three kinds of junk; all words are invented."""
    words = ["".join(pick.choices("abcdefghinorst", k=pick.randint(2, 9))) for _ in range(pick.randint(30, 300))]
    if good:
        return " ".join(w.capitalize() + "." if i % 12 == 11 else w for i, w in enumerate(words))
    kind = pick.randrange(3)
    if kind == 0:
        return " ".join(w + pick.choice(["###", "%%%"]) for w in words)
    return " ".join(words[:2] * 80) if kind == 1 else " | ".join(w.upper() for w in words)


def test_held_out_accuracy(spark):
    pick = random.Random(3)
    rows = [(made_up_text(pick, i % 4 > 0), int(i % 4 > 0)) for i in range(900)]
    examples = spark.createDataFrame([*rows[:600], (None, 0), ("", None)], "text string, quality int")
    model = Q.fit_quality(examples)
    scored = Q.score_quality(spark.createDataFrame(rows[600:], "text string, quality int"), model).collect()
    assert sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in scored) >= 0.97 * len(scored)


def test_scores_equal_a_walk_through_each_tree():
    pick = np.random.default_rng(5)
    rows = pick.normal(size=(400, 6)).round(1)
    labels = (rows[:, 0] * rows[:, 1] > 0.1).astype(int)
    forest = Q.grow(rows, labels)

    def walk(row) -> float:
        total = forest.start
        for features, limits, leaves in zip(forest.features, forest.limits, forest.leaves):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > limits[node] else 1)
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))

    scores = forest.scores(rows)
    assert np.allclose(scores, [walk(r) for r in rows])
    assert ((scores >= 0.5) == labels).mean() > 0.97
    again = Q.grow(rows[::-1], labels[::-1])
    assert np.array_equal(again.leaves, forest.leaves)


def test_odd_inputs(spark):
    odd = spark.createDataFrame(
        [(None, "a"), ("", "b"), (" \n\t ", "c"), ("word " * 300_000, "d"), (" x", "e")], "text string, score string"
    )
    pick = random.Random(1)
    rows = [(made_up_text(pick, i % 2 > 0), i % 2) for i in range(60)]
    model = Q.fit_quality(spark.createDataFrame(rows, "text string, quality int"))
    out = Q.score_quality(odd, model)
    assert out.columns == ["text", "score"]
    assert all(0 <= r["score"] <= 1 for r in out.collect())
    assert Q.score_quality(odd.limit(0), model).count() == 0
    assert Q.fit_quality(spark.createDataFrame([], "text string, quality int")) is None
    assert [r["score"] for r in Q.score_quality(odd.limit(1), None).collect()] == [0.5]
    one_label = Q.fit_quality(spark.createDataFrame([("a b c", 1)], "text string, quality int"))
    assert Q.score_quality(odd, one_label).filter("score < 0.5").count() == 0
