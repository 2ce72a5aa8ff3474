"""Training sequences packed with related documents, found by BM25.

Documents are encoded once and dealt into shards of bounded size, those with the
same telling token next to each other. Each shard holds an inverted index of its
documents, weighted by how many documents of the whole corpus hold a term. The longest unused document starts a window; its best unused
neighbours follow in order of score while they fit, and the best one that is too
long is cut to fill the rest. Only a shard's last window can stay short.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyledger.llm.batches import stored, with_text_results
from supplyledger.llm.bpe_automaton import SPLIT, byte_letters

K1, B = 1.2, 0.75
# Neighbours fetched at once; a window that they don't fill asks again.
NEIGHBOURS = 32
SHARD_TOKENS = 1 << 21
# Tokens of the first merges are in nearly every text and tell little about it.
COMMON_TOKENS = 3000


def tiktoken_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """The encoder of a byte-level BPE tokenizer file, special tokens in the text included."""
    import tiktoken

    spec, letters = json.loads(tokenizer_json), byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    pattern = SPLIT.format(letter=r"\p{L}", digit=r"\p{N}", letter_or_digit=r"\p{L}\p{N}")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    encoding = tiktoken.Encoding("file", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


@dataclass(frozen=True)
class Corpus:
    """What BM25 needs to know of all documents: their number, mean length and how many hold each token."""

    documents: int
    mean_tokens: float
    frequency: np.ndarray

    def rarity(self) -> np.ndarray:
        """Weight of each token; one in over half of the documents weighs nothing."""
        return np.maximum(np.log((self.documents - self.frequency + 0.5) / (self.frequency + 0.5)), 0)


def token_frequency(docs: Iterable[np.ndarray]) -> np.ndarray:
    """How many of the documents hold each token."""
    out = np.zeros(0, np.int64)
    for doc in docs:
        held = np.unique(doc)
        if held[-1] >= len(out):
            out = np.pad(out, (0, int(held[-1]) + 1 - len(out)))
        out[held] += 1
    return out


class Index:
    """Postings with BM25 weights over the documents of one shard."""

    def __init__(self, docs: list[np.ndarray], corpus: Corpus):
        rarity = corpus.rarity()
        sizes = np.array([len(d) for d in docs])
        docs = [d[rarity[d] > 0] for d in docs]
        keys = np.repeat(np.arange(len(docs)) << 32, [len(d) for d in docs]) | np.concatenate(docs)
        keys, counts = np.unique(keys, return_counts=True)
        doc, self.terms = keys >> 32, keys & 0xFFFFFFFF
        weight = rarity[self.terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[doc] / corpus.mean_tokens))
        self.bounds = np.searchsorted(doc, np.arange(len(docs) + 1))
        order = np.argsort(self.terms, kind="stable")
        self.posted, self.weights = doc[order], weight[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(self.terms, minlength=len(rarity)))])

    def scores(self, seed: int) -> np.ndarray:
        """Every document's score for all distinct terms of the seed."""
        terms = self.terms[self.bounds[seed] : self.bounds[seed + 1]]
        starts = self.starts[terms]
        lengths = self.starts[terms + 1] - starts
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(self.posted[at], self.weights[at], len(self.bounds) - 1)


def pack(docs: list[np.ndarray], window: int, corpus: Corpus) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once."""
    sizes = np.array([len(d) for d in docs])
    sequence = 0
    for doc, size in enumerate(sizes):
        for start in range(0, size - window + 1, window):
            yield doc, start, window, sequence, 0
            sequence += 1
    left = sizes % window
    index = Index(docs, corpus)
    for seed in np.argsort(-left, kind="stable").tolist():
        if not left[seed]:
            continue
        filled = 0

        def take(doc: int, length: int) -> tuple[int, int, int, int, int]:
            piece = (doc, int(sizes[doc] - left[doc]), length, sequence, filled)
            left[doc] -= length
            return piece

        length = int(left[seed])
        yield take(seed, length)
        filled = length
        scores = index.scores(seed) if filled < window else None
        while filled < window:
            unused = np.nonzero(left)[0]
            if not len(unused):
                break
            known = scores[unused]
            if len(unused) > NEIGHBOURS:
                best = np.argpartition(-known, NEIGHBOURS)[:NEIGHBOURS]
                unused, known = unused[best], known[best]
            too_long = None
            for doc in unused[np.argsort(-known, kind="stable")].tolist():
                length = int(left[doc])
                if length <= window - filled:
                    yield take(doc, length)
                    filled += length
                elif too_long is None:
                    too_long = doc
            if too_long is not None and filled < window:
                length = window - filled
                yield take(too_long, length)
                filled = window
        sequence += 1


def unpacked(ids: bytes, tokens: int) -> np.ndarray:
    """Token ids stored in two bytes each, or in four where one needs them."""
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * tokens else "<u4")


def corpus_statistics(encoded: DataFrame) -> Corpus:
    """Counted over all rows of ``ids`` and ``tokens``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64)
        for batch in batches:
            docs = zip(batch.column("ids").to_pylist(), batch.column("tokens").to_pylist(), strict=True)
            part = token_frequency(unpacked(*x) for x in docs)
            size = max(len(held), len(part))
            held = np.pad(held, (0, size - len(held))) + np.pad(part, (0, size - len(part)))
        token = np.nonzero(held)[0]
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(held[token])], names=["token", "held"])

    total = encoded.agg(F.count("*"), F.sum("tokens")).first()
    counted = encoded.select("ids", "tokens").mapInArrow(count, "token long, held long").groupBy("token").agg(F.sum("held").alias("held"))
    rows = counted.toPandas()
    frequency = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 0, np.int64)
    frequency[rows["token"].to_numpy(np.int64)] = rows["held"].to_numpy(np.int64)
    return Corpus(total[0], (total[1] or 0) / max(total[0], 1), frequency)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit. Each document ends with
    ``end_id``, so a null or empty text is one token. Repeated rows are packed
    each; an empty table gives no pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a few MB whatever the data

    def make():
        encode = tiktoken_encoder(shared.value)
        telling = np.random.default_rng(5).integers(0, 1 << 31, 1 << 20)
        telling[:COMMON_TOKENS] += 1 << 31

        def compute(texts):
            ids = [np.append(encode(t), end_id).astype(np.uint32) for t in texts]
            narrow = [i.astype("<u2") if i.max() < 1 << 16 else i for i in ids]
            return [[int(telling[i].min()) for i in ids], [len(i) for i in ids], [i.tobytes() for i in narrow]]

        return compute

    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    encoded = with_text_results(docs, "text", "telling long, tokens long, ids binary", make).drop("text")
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded-documents")
    corpus = corpus_statistics(encoded)
    shared_corpus = docs.sparkSession.sparkContext.broadcast(corpus)  # a number for each token of the vocabulary
    shards = max(1, -(-round(corpus.documents * corpus.mean_tokens) // SHARD_TOKENS))
    sharded = encoded.repartitionByRange(shards, "telling", F.xxhash64("row")).select("id", "row", "tokens", "ids")
    id_type = encoded.schema["id"].dataType.simpleString()

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(batches, None) if (batches := list(batches)) else None
        if not table:
            return
        table = table.sort_by("row")
        docs = [unpacked(*x) for x in zip(table["ids"].to_pylist(), table["tokens"].to_pylist(), strict=True)]
        first = TaskContext.get().partitionId() << 32
        pieces = np.array(list(pack(docs, window, shared_corpus.value)), np.int64)
        for start in range(0, len(pieces), 4096):
            doc, begin, length, sequence, offset = pieces[start : start + 4096].T
            rows = table.select(["id", "tokens"]).take(pa.array(doc)).combine_chunks()
            ids = [docs[d][b : b + n].astype("<u4").tobytes() for d, b, n in zip(doc, begin, length, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    rows["id"].combine_chunks(),
                    pa.array(begin),
                    pa.array(length),
                    rows["tokens"].combine_chunks(),
                    pa.array(sequence + first),
                    pa.array(offset),
                    pa.array(ids, pa.binary()),
                ],
                names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    schema = f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return sharded.mapInArrow(pack_shard, schema).withColumnRenamed("id", id_col)
