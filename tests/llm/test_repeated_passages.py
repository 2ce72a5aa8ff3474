"""Suffix order and removed bytes against brute force."""

import random
from collections import Counter

import pytest

from supplyledger.llm import repeated_passages as repeats
from supplyledger.llm.suffix_array import suffix_order


def test_suffix_order():
    pick = random.Random(1)
    for i in range(150):
        data = bytes(pick.choices(b"ab" if i % 2 else b"abcde", k=pick.randint(1, 50))) * (1 + i % 3)
        assert suffix_order(data, len(data)).tolist() == sorted(range(len(data)), key=lambda j: data[j:])


def texts(seed):
    pick = random.Random(seed)
    passages = ["".join(pick.choices("abcdefg é", k=pick.choice([20, 45, 90]))) for _ in range(12)]
    made = []
    for _ in range(80):
        parts = [pick.choice(passages) if pick.random() < 0.4 else "".join(pick.choices("abcdefg é", k=30)) for _ in range(pick.randint(0, 6))]
        made.append("".join(parts))
    return [*made, made[0], made[0], None, "", "=" * 500, "xyz" * 60, "q" * 40]


@pytest.mark.parametrize("combined", [1, 60, 1 << 18])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, combined):
    length = 40
    monkeypatch.setattr(repeats, "COMBINED_RUNS", combined)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 500)
    monkeypatch.setattr(repeats, "BUCKET_RUNS", 20)
    rows = [(i, t, "mine") for i, t in enumerate(texts(3))]
    data = {i: (t or "").encode() for i, t, _ in rows}
    times = Counter(d[s : s + length] for d in data.values() for s in range(len(d) - length + 1))
    out = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, node string"), length).collect()
    assert len(out) == len(rows)
    for r in out:
        d, gone = data[r["doc_id"]], set()
        for s in range(len(d) - length + 1):
            if times[d[s : s + length]] > 1:
                gone.update(range(s, s + length))
        spans = sum(i - 1 not in gone for i in gone)
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["node"]) == (len(d), len(gone), spans, "mine")


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "text string")).count() == 0


def test_passages_are_measured_in_words(spark):
    pick = random.Random(4)

    def words(n, longest):
        return ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(1, longest))) for _ in range(n)]

    short, long, fifty = words(51, 2), words(51, 12), words(50, 12)
    chinese = "".join(chr(pick.randint(0x4E00, 0x9000)) for _ in range(60))
    rows, expected = [], []
    for i in range(2):
        a, b, c, d = (" ".join(["x" + str(i), *words(30, 9), "y" + str(i)]) for _ in range(4))
        rows.append((i, f"{a} {(' ', chr(10))[i].join(short)} {b} {' '.join(long)}{',.'[i]}\n{c} {' '.join(fifty)} {d} {chinese}"))
        expected.append(f"{a} {b} {c} {' '.join(fifty)} {d} ")
    copy = " ".join(words(70, 5))
    rows += [(2, copy), (3, copy), (4, None), (5, ""), (6, " ")]
    expected += ["", "", "", "", " "]
    out = repeats.remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string"), 51)
    assert [r["kept"] or "" for r in out.orderBy("doc_id").collect()] == expected
