"""The join against brute force over texts that share passages, and odd texts."""

import random

from pyspark.sql import functions as F

from supplyledger.llm import shingle_join as join
from supplyledger.llm.batches import maybe_listed


def sets(text, words=5):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = [w for w in low.replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def texts(seed):
    pick = random.Random(seed)
    made = []
    for group in range(25):
        base = [f"w{pick.randrange(5000)}" for _ in range(pick.choice([3, 5, 8, 60, 200]))]
        shared = [f"Common{i}" for i in range(40)] if group % 4 == 0 else []
        for _ in range(pick.choice([1, 2, 12])):
            copy = [w if pick.random() > 0.02 else f"w{pick.randrange(5000)}" for w in base]
            made.append(pick.choice([" ", "  ", "\n"]).join(copy + shared))
    return [*made, *made[:20], None, "", " \t", "É x", "é x", "One two", "one TWO", "a\x1cb c", "long " * 40_000]


def test_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(join, "BLOCK_ROWS", 5)
    rows = [(i * 3, t, "x") for i, t in enumerate(texts(1))]
    found = {i: sets(t) for i, t, _ in rows}
    component = {i: i for i in found}
    changed = True
    while changed:
        changed = False
        for a in found:
            for b in found:
                common = len(found[a] & found[b])
                if common and 100 * common >= 75 * len(found[a] | found[b]) and component[a] > component[b]:
                    component[a], changed = component[b], True
    out = join.near_documents(spark.createDataFrame(rows, "doc_id long, text string, node string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out} == {i: (len(found[i]), component[i]) for i in found}
    assert len(set(component.values())) < len(component) - 30


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert join.near_documents(empty).count() == 0
    rows = spark.createDataFrame([(7, "a b"), (7, "a b"), (9, "a b"), (9, "c")], "doc_id long, text string")
    assert sorted(map(tuple, join.near_documents(rows).collect())) == [(7, 1, 7), (7, 1, 7), (9, 1, 7), (9, 1, 9)]


def test_shared_passages_gather_no_unlike_documents(spark):
    """Pairs of near copies, where each pair shares a passage with the next: only the pairs are compared."""
    rows = []
    for i in range(40):
        own, passages = [f"w{i}x{j}" for j in range(200)], [f"p{k}x{j}" for k in (i, i + 1) for j in range(30)]
        rows += [(2 * i, own + passages), (2 * i + 1, ["new", *own[1:], *passages])]
    sets = [(i, bytearray(join.shingles(" ".join(words), 5).tobytes())) for i, words in rows]
    links = join.rarest_in_common(spark.createDataFrame(sets, "node long, found binary"), 3, 75).collect()
    assert {(r["a"], r["b"]) for r in links} == {(2 * i, 2 * i + 1) for i in range(40)}


def test_every_listed_id_is_marked(spark):
    marked = maybe_listed(spark.range(3000), "id", spark.range(0, 3000, 7))
    counts = marked.filter("maybe_listed").agg(F.count_if(F.col("id") % 7 == 0), F.count("*")).first()
    assert counts[0] == 429 and counts[1] < 450
