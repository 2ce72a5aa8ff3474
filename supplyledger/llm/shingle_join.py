"""Near-duplicate documents: a Jaccard self-join over word shingles with adaptive prefixes.

All shingles are put in one order, rare ones first. Two sets that are similar
enough must share at least m shingles among the first ``size - least overlap +
m`` of each, for any m. A longer prefix costs more postings but leaves fewer
candidates, so each document takes the m that its shingles' estimated
frequencies make cheapest, and a pair is verified only if it shares the smaller
m of the two.

Documents with equal sets are one node. A node too few of whose prefix shingles
occur in any other prefix has no partner and goes. Among the rest, shingles are
counted exactly, and nodes that share one of their rarest are gathered into
cells, so that a passage found in many texts joins none. Each cell is compared
block by block, so that a large group of near copies is spread over tasks and
its pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyledger.llm.batches import keeps_only_result, maybe_listed, returns_memory, stored
from supplyledger.llm.components import connected_components, spanning_links
from supplyledger.llm.hashing import mixed, substring_hashes

# Frequencies are counted in this many cells, whatever the number of shingles.
FREQUENCY_BITS, SEGMENTS = 20, 16
# Every set asks for one match and one more for each so many shingles, at most twice that.
MATCH_SHARE = 8
# What verifying a candidate costs, in postings read.
VERIFY_COST = 20.0
BLOCK_ROWS = 512
# Prefix shingles whose postings are put together in one task.
POSTINGS = 1 << 21


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A to Z in lower case; a shorter text is one run."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    k = min(words, len(found)) - 1
    return np.unique(substring_hashes(b" ".join(found), starts[: len(starts) - k], ends[k:]))


def node_of(found: np.ndarray) -> int:
    """A hash of a set's elements, so that equal sets are one node."""
    return int(mixed(np.array([mixed(found).sum(dtype=np.uint64)], np.uint64)).view(np.int64)[0])


def least_overlap(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def in_order(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The set in the global order: by estimated frequency, then by hash."""
    return found[np.argsort(counts[found >> np.uint64(64 - FREQUENCY_BITS)], kind="stable")]


def matches_needed(found: np.ndarray, counts: np.ndarray, percent: int) -> tuple[int, int]:
    """The cheapest number of shared prefix shingles to ask for, and the prefix's length."""
    rest = len(found) - least_overlap(len(found), percent)
    matches = np.arange(1 + len(found) // MATCH_SHARE, 2 + len(found) // MATCH_SHARE * 2)
    postings = np.cumsum(counts[found[: rest + matches[-1]] >> np.uint64(64 - FREQUENCY_BITS)].astype(float))
    # A candidate that shares m shingles uses up m postings.
    cost = postings[rest + matches - 1] * (1 + VERIFY_COST / matches)
    m = int(matches[np.argmin(cost)])
    return m, rest + m


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shared elements of every left with every right set."""
    out = np.zeros((len(left), len(right)), np.float32)
    flat = [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (left, right)]
    shared = np.intersect1d(*flat)
    sides = []
    for sets, values in zip((left, right), flat, strict=True):
        row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        at = np.minimum(np.searchsorted(shared, values), max(len(shared) - 1, 0))
        hit = shared[at] == values if len(shared) else np.zeros(len(values), bool)
        order = np.argsort(at[hit], kind="stable")
        sides.append((row[hit][order], at[hit][order]))
    for start in range(0, len(shared), 4096):
        width = min(4096, len(shared) - start)
        parts = []
        for sets, (row, at) in zip((left, right), sides, strict=True):
            s, e = np.searchsorted(at, [start, start + width])
            part = np.zeros((len(sets), width), np.float32)
            part[row[s:e], at[s:e] - start] = 1
            parts.append(part)
        out += parts[0] @ parts[1].T
    return out


def _texts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            yield part, [t or "" for t in part.column(column).to_pylist()]


def dealt(keys: np.ndarray, buckets: int, *columns: np.ndarray) -> pa.Table:
    """The rows of ``columns`` as one block of bytes for each bucket that their keys fall into."""
    bucket = (mixed(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    parts = [b"".join(c[at].tobytes() for c in columns) for at in np.split(order, starts[1:])] if len(order) else []
    return pa.table({"bucket": pa.array(numbers, pa.int32()), "postings": pa.array(parts, pa.binary())})


def gathered(part: pa.Table, *types: type) -> list[np.ndarray]:
    """The columns of all blocks that :func:`dealt` made for one bucket."""
    widths = [np.dtype(t).itemsize for t in types]
    columns = [[] for _ in types]
    for block in part["postings"].to_pylist():
        rows, at = len(block) // sum(widths), 0
        for column, kind, width in zip(columns, types, widths, strict=True):
            column.append(np.frombuffer(block, kind, rows, at))
            at += rows * width
    return [np.concatenate(c) for c in columns]


def by_shingle(token: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the postings in order of shingle and node, each once; where a shingle's begin; how many it has."""
    order = np.lexsort((node, token))
    t, n = token[order], node[order]
    order = order[np.append(True, (t[1:] != t[:-1]) | (n[1:] != n[:-1]))]  # copies are one node
    t = token[order]
    starts = np.nonzero(np.append(True, t[1:] != t[:-1]))[0]
    return order, starts, np.diff(np.append(starts, len(order)))


def rarest_in_common(sets: DataFrame, buckets: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes of ``sets`` (``node``, ``found``) that can be similar.

    Two similar sets share one of the first ``size - least overlap + 1`` shingles
    of each, in any common order. Here it is the number of sets that hold a
    shingle, counted exactly, then its hash.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x, np.uint64) for x in batch.column("found").to_pylist()]
            sizes = np.array([len(x) for x in found], np.int32)
            if sizes.sum():
                node = np.repeat(batch.column("node").to_numpy(), sizes)
                token = np.concatenate(found)
                yield from dealt(token, buckets, node, token, np.repeat(sizes, sizes)).to_batches()

    def count(part: pa.Table) -> pa.Table:
        """Shingles of more than one node with their number of nodes, by node."""
        node, token, size = gathered(part, np.int64, np.uint64, np.int32)
        order, _, lengths = by_shingle(token, node)
        sets = np.repeat(lengths, lengths).astype(np.int32)
        order, sets = order[sets > 1], sets[sets > 1]
        by_node = np.argsort(node[order], kind="stable")  # equal neighbours take little room when compressed
        order, sets = order[by_node], sets[by_node]
        return dealt(node[order], buckets, node[order], token[order], size[order], sets)

    def choose(part: pa.Table) -> pa.Table:
        """The rarest shingles of each node, without those that no other has."""
        node, token, size, sets = gathered(part, np.int64, np.uint64, np.int32, np.int32)
        order = np.lexsort((token, sets, node))
        node, token, size = node[order], token[order], size[order].astype(np.int64)
        starts = np.nonzero(np.append(True, node[1:] != node[:-1]))[0]
        shared = np.diff(np.append(starts, len(node)))
        rank = np.arange(len(node)) - np.repeat(starts, shared)
        # Shingles of no other node come first and take up places.
        chosen = rank <= np.repeat(shared, shared) - least_overlap(size, percent)
        return dealt(token[chosen], buckets, node[chosen], token[chosen])

    def link(part: pa.Table) -> pa.Table:
        node, token = gathered(part, np.int64, np.uint64)
        order, starts, lengths = by_shingle(token, node)
        pairs = np.stack([np.repeat(node[order][starts], lengths), node[order]], 1)
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    blocks = "bucket int, postings binary"
    posted = sets.select("node", "found").mapInArrow(returns_memory(post), blocks)
    for step in (count, choose):
        posted = posted.groupBy("bucket").applyInArrow(returns_memory(step), blocks)
    return posted.groupBy("bucket").applyInArrow(returns_memory(link), "a long, b long")


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """Estimated document frequency by the leading bits of a shingle's hash, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FREQUENCY_BITS, np.uint32)
        for _, texts in _texts(batches, "text"):
            found = np.concatenate([shingles(t, words) for t in texts]) if texts else np.zeros(0, np.uint64)
            cells = (found >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)
            counts += np.bincount(cells, minlength=len(counts)).astype(np.uint32)
        if counts.any():
            parts = [x.tobytes() for x in np.split(counts, SEGMENTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(SEGMENTS), pa.int32()), pa.array(parts)], names=["segment", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, np.uint32) for x in part["counts"].to_pylist()], axis=0, dtype=np.uint64)
        total = np.minimum(total, (1 << 32) - 1).astype(np.uint32)
        return pa.table({"segment": part["segment"][:1].cast(pa.int32()), "counts": pa.array([total.tobytes()])})

    schema = "segment int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).groupBy("segment").applyInArrow(add, schema).collect()
    out = np.zeros((SEGMENTS, (1 << FREQUENCY_BITS) // SEGMENTS), np.uint32)
    for part in parts:
        out[part["segment"]] = np.frombuffer(part["counts"], np.uint32)
    return out.ravel()


@keeps_only_result
def near_documents(docs: DataFrame, words: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_shingles`` and ``component_id``, the smallest id reachable over similar documents.

    Two documents are linked when their shared shingles are at least ``percent``
    per cent of those that either has. A text of fewer than ``words`` words is
    one shingle; one without words, or null, has none and is linked with
    nothing. Repeated rows give a row each. Whole texts are read.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    spark = docs.sparkSession
    counts = shingle_counts(docs, words)
    buckets = max(1, int(counts.sum(dtype=np.int64)) * (100 - percent) // 100 // POSTINGS)
    shared = spark.sparkContext.broadcast(counts)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, and its prefix shingles in rows of their own, by bucket.

        A task posts a set once, however many copies it reads.
        """
        counts = shared.value
        tokens, nodes, held, seen = [], [], 0, set()
        schema = pa.schema(
            [("id", pa.int64()), ("node", pa.int64()), ("size", pa.int64()), ("bucket", pa.int32()), ("postings", pa.binary())]
        )

        def posted() -> pa.RecordBatch:
            """By bucket: how many nodes, then each node, its number of shingles, and all shingles."""
            token = np.concatenate(tokens)
            owner = np.repeat(np.arange(len(nodes)), list(map(len, tokens)))
            bucket = (mixed(token) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            numbers, starts = np.unique(bucket[order], return_index=True)
            parts = []
            for at in np.split(order, starts[1:]):
                own, size = np.unique(owner[at], return_counts=True)
                head = np.concatenate([[len(own)], np.array(nodes, np.int64)[own], size])
                parts.append(head.tobytes() + token[at].tobytes())
            none = pa.nulls(len(parts), pa.int64())
            columns = [none, none, none, pa.array(numbers, pa.int32()), pa.array(parts, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for part, texts in _texts(batches, "text"):
            ids, sizes = [], []
            for text in texts:
                found = shingles(text, words)
                node = node_of(found)
                ids.append(node)
                sizes.append(len(found))
                if len(found) and node not in seen:
                    seen.add(node)
                    found = in_order(found, counts)
                    prefix = found[: matches_needed(found, counts, percent)[1]]
                    tokens.append(prefix)
                    nodes.append(node)
                    held += len(prefix)
            none = len(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(ids, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.nulls(none, pa.int32()),
                    pa.nulls(none, pa.binary()),
                ],
                schema=schema,
            )
            if held >= POSTINGS:
                yield posted()
                tokens, nodes, held = [], [], 0
        if held:
            yield posted()

    prepared = stored(docs.mapInArrow(returns_memory(prepare), "id long, node long, size long, bucket int, postings binary"), "shingle-prefixes")
    members = prepared.filter(F.col("bucket").isNull()).select("id", "node", "size")

    def meet(part: pa.Table) -> pa.Table:
        """How many of a node's shingles other nodes have too."""
        token, node = [], []
        for x in part["postings"].to_pylist():
            numbers = np.frombuffer(x, np.int64)
            n = numbers[0]
            node.append(np.repeat(numbers[1 : n + 1], numbers[n + 1 : 2 * n + 1]))
            token.append(numbers[2 * n + 1 :])
        token, node = np.concatenate(token), np.concatenate(node)
        order, _, lengths = by_shingle(token, node)
        nodes, shared = np.unique(node[order][np.repeat(lengths > 1, lengths)], return_counts=True)
        return pa.table({"node": nodes, "shared": shared})

    met = prepared.filter(F.col("bucket").isNotNull()).groupBy("bucket").applyInArrow(returns_memory(meet), "node long, shared long")
    # The smallest set that can be a partner asks for this many matches.
    asked = F.expr(f"1 + (size * {percent} + 99) div 100 div {MATCH_SHARE}")
    alive = (
        met.groupBy("node")
        .agg(F.sum("shared").alias("shared"))
        .join(members.groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size")), "node")
        .filter(F.col("shared") >= asked)
        .select("node", "id", "size")
    )
    alive = stored(alive, "shingle-nodes")
    candidates = maybe_listed(docs, "id", alive).filter("maybe_listed").join(alive.select("node", "id"), "id")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for part, texts in _texts(batches, "text"):
            sets, needed = [], []
            for text, node in zip(texts, part.column("node").to_pylist(), strict=True):
                found = shingles(text, words)
                if node_of(found) != node:  # another text under the same id
                    sets.append(None)
                    needed.append(None)
                    continue
                found = in_order(found, counts)
                needed.append(matches_needed(found, counts, percent)[0])
                sets.append(found.tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array(needed, pa.int32()), pa.array(sets, pa.binary())], names=["node", "needed", "found"]
            )

    sets = candidates.select("node", "text").mapInArrow(returns_memory(full_sets), "node long, needed int, found binary")
    sets = stored(sets.filter("found is not null"), "shingle-sets")
    buckets_of_sets = 1 + (alive.agg(F.sum("size")).first()[0] or 0) // POSTINGS
    cells = connected_components(rarest_in_common(sets, buckets_of_sets, percent)).withColumnRenamed("component", "cell")
    blocks = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    cells = stored(cells.join(blocks, "cell"), "shingle-cells")
    rows = maybe_listed(sets, "node", cells).filter("maybe_listed").drop("maybe_listed").join(cells, "node")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)")).withColumn("other", other)
    rows = rows.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other")

    def verify(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("node")
        sets = [np.frombuffer(x, np.uint64) for x in part["found"]]
        needed, node = part["needed"].to_numpy(), part["node"].to_numpy()
        sizes = np.array([len(x) for x in sets])
        first = (part["block"] == part["i"]).to_numpy()
        same = part["i"].iat[0] == part["j"].iat[0]
        left = np.arange(len(part)) if same else np.nonzero(first)[0]
        right = left if same else np.nonzero(~first)[0]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []})
        heads = [x[: len(x) - least_overlap(len(x), percent) + m] for x, m in zip(sets, needed, strict=True)]
        maybe = overlaps([heads[i] for i in left], [heads[i] for i in right]) >= np.minimum.outer(needed[left], needed[right])
        if same:
            maybe = np.triu(maybe, 1)
        rows, columns = np.nonzero(maybe.any(1))[0], np.nonzero(maybe.any(0))[0]
        common = overlaps([sets[left[i]] for i in rows], [sets[right[i]] for i in columns]).astype(np.int64)
        union = sizes[left[rows]][:, None] + sizes[right[columns]] - common
        a, b = np.nonzero((100 * common >= percent * union) & maybe[np.ix_(rows, columns)])
        links = spanning_links(len(part), zip(left[rows[a]].tolist(), right[columns[b]].tolist(), strict=True))
        links = np.array(links, int).reshape(-1, 2)
        return pd.DataFrame({"a": node[links[:, 0]], "b": node[links[:, 1]]})

    links = rows.groupBy("cell", "i", "j").applyInPandas(verify, "a long, b long")
    groups = connected_components(links)
    # Grouped by node first, so that copies are counted where they are.
    least = members.filter("size > 0").groupBy("node").agg(F.min("id").alias("id")).join(groups, "node", "left")
    least = least.withColumn("component", F.coalesce("component", "node"))
    roots = least.groupBy("component").agg(F.min("id").alias("component_id"))
    least = least.join(roots, "component").select("node", "component_id")
    return members.join(least, "node", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
