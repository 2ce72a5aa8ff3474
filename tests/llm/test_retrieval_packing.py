"""Every token lies in one piece, windows are full, and neighbours are related."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from supplyledger.llm.retrieval_packing import Corpus, Index, corpus_statistics, pack, pack_documents, token_frequency

tokenizers = pytest.importorskip("tokenizers")
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip_and_padding(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["stone", "river", "Ünder", "42", "light"], k=pick.choice([1, 40, 300, 3000]))) for _ in range(150)]
    texts += [None, "", "<|endoftext|>", texts[0], texts[0], "x" * 30_000]
    rows = [(i, t, "old") for i, t in enumerate(texts)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), FILE).collect()

    library = tokenizers.Tokenizer.from_file(FILE)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert len(by_doc) == len(texts)
    for i, text in enumerate(texts):
        got, at = [], 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            assert p["start"] == at and len(p["ids"]) == 4 * p["length"]
            got += np.frombuffer(bytes(p["ids"]), "<u4").tolist()
            at += p["length"]
        assert got == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {p["doc_tokens"] for p in by_doc[i]} == {len(got)}
    sizes = []
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        sizes.append(at)
    assert max(sizes) == 2048 and sum(s < 2048 for s in sizes) <= 1


def test_neighbours_are_related():
    pick = np.random.default_rng(1)
    docs = [pick.integers(t * 100, t * 100 + 100, 100) for t in range(10) for _ in range(8)]
    topics = defaultdict(set)
    for doc, _, _, sequence, _ in pack(docs, 400, Corpus(len(docs), 100, token_frequency(docs))):
        topics[sequence].add(doc // 8)
    assert np.mean([len(t) for t in topics.values()]) < 1.3


def test_scores_equal_plain_bm25(spark):
    pick = np.random.default_rng(4)
    corpus = [pick.geometric(0.02, pick.integers(1, 90)).astype("<u2") for _ in range(60)]
    rows = [(d.tobytes(), len(d)) for d in corpus] + [(np.array([70_000, 3], "<u4").tobytes(), 2)]
    known = corpus_statistics(spark.createDataFrame(rows, "ids binary, tokens long").repartition(4))
    corpus = [d.tolist() for d in corpus] + [[70_000, 3]]
    mean = sum(map(len, corpus)) / len(corpus)

    def score(seed: list[int], doc: list[int]) -> float:
        out = 0.0
        for term in set(seed):
            holds, times = sum(term in d for d in corpus), doc.count(term)
            rarity = max(0.0, math.log((len(corpus) - holds + 0.5) / (holds + 0.5)))
            out += rarity * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(doc) / mean))
        return out

    shard = corpus[:20]  # weighted by the whole corpus all the same
    index = Index([np.array(d) for d in shard], known)
    for i, seed in enumerate(shard):
        assert np.allclose(index.scores(i), [score(seed, d) for d in shard])


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
