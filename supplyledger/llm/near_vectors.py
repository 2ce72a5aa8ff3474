"""Near-duplicate embeddings through binary codes of randomly rotated vectors.

A rotated unit vector is stored as its signs and one correction factor, its
inner product with those signs. Signs times another vector, divided by the
factor, estimate the cosine without bias, and the factor also bounds how far the
estimate of a similar pair can fall short. Only pairs that reach the threshold
within that bound are computed exactly, and no similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyledger.llm.batches import keeps_only_result, stored
from supplyledger.llm.components import connected_components, spanning_links

# Distinct vectors of a group that meet those of another block at once.
BLOCK_ROWS = 1024


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(20_240_501).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of very small or large numbers get lost
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs, packed into bits, and correction factors of rotated unit vectors."""
    return np.packbits(units >= 0, axis=1), np.abs(units).sum(axis=1) / np.sqrt(units.shape[1])


def shortfall(factors: np.ndarray, threshold: float) -> np.ndarray:
    """The most by which an estimate lies below ``threshold`` if the cosine reaches it.

    The angles from the signs to their vector and from there to the partner add up at most.
    """
    return np.sqrt(np.maximum(1 / factors**2 - 1, 0) * (1 - threshold**2))


def near_pairs(
    left: np.ndarray, codes: np.ndarray, factors: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs whose cosine is at least ``threshold``, computed exactly only where needed.

    ``codes`` and ``factors`` are those of the ``left`` vectors.
    """
    dims = left.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1
    turned = unit(right) @ rotation(dims)
    estimates = signs @ turned.T.astype(np.float32) / (np.sqrt(dims) * factors[:, None])
    rounding = 1e-6 * dims
    i, j = np.nonzero(estimates >= (threshold - shortfall(factors, threshold))[:, None] - rounding)
    near = np.zeros(len(i), bool)
    for s in range(0, len(i), 1 << 16):
        part = slice(s, s + (1 << 16))
        a, b = left[i[part]], right[j[part]]
        near[part] = (a * b).sum(1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)) >= threshold
    return i[near], j[near]


def with_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Append ``code`` and ``factor`` of each row's ``vector``."""
    for rows in batches:
        code, factor = np.empty(len(rows), object), np.zeros(len(rows))
        for dims, at in rows.groupby("dims").indices.items():
            codes, factors = encode(unit(np.stack(rows["vector"].to_numpy()[at]).astype(np.float64)) @ rotation(dims))
            code[at], factor[at] = [c.tobytes() for c in codes], factors
        yield rows.assign(code=code, factor=factor)


@keeps_only_result
def near_vectors(
    vectors: DataFrame, threshold: float, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label"
) -> DataFrame:
    """Per row: id, ``n_links``, ``component_id`` (smallest id reachable by links) and ``kept`` (it is that id).

    Only rows of the same non-null group and vector length are compared. Null,
    zero and non-finite vectors link with nothing. Equal vectors are one node
    with a count, so a vector that many rows share costs no pairs among them;
    a group is compared block by block, so a large one is spread over tasks.
    """
    rows = vectors.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"), F.col(f"`{group_col}`").alias("group")
    )
    limit = F.lit(float("inf"))
    valid = (
        F.col("group").isNotNull()
        & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)), F.lit(False))
        & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    )
    distinct = rows.filter(valid).groupBy("group", "vector").agg(F.min("id").alias("node"), F.count("*").alias("rows"))
    distinct = distinct.withColumn("dims", F.size("vector"))
    coded = T.StructType([*distinct.schema, T.StructField("code", T.BinaryType()), T.StructField("factor", T.DoubleType())])
    distinct = stored(distinct.mapInPandas(with_codes, coded), "vectors")

    blocks = distinct.groupBy("group", "dims").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = distinct.join(blocks, ["group", "dims"]).withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    met = met.drop("blocks", "other")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        first = (part["block"] == part["i"]).to_numpy()
        matrix = np.stack(part["vector"].to_numpy()).astype(np.float64)
        same = part["i"].iat[0] == part["j"].iat[0]
        at = np.arange(len(part))
        left, right = (at, at) if same else (at[first], at[~first])
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": [], "links": []})
        codes = np.stack([np.frombuffer(c, np.uint8) for c in part["code"].to_numpy()[left]])
        a, b = near_pairs(matrix[left], codes, part["factor"].to_numpy()[left], matrix[right], threshold)
        a, b = left[a], right[b]
        if same:
            a, b = a[a < b], b[a < b]
        count = part["rows"].to_numpy()
        links = np.bincount(a, count[b], len(part)) + np.bincount(b, count[a], len(part))
        forest = np.array(spanning_links(len(part), zip(a.tolist(), b.tolist(), strict=True)), int).reshape(-1, 2)
        node, linked = part["node"].to_numpy(), np.nonzero(links)[0]
        return pd.DataFrame(
            {
                "a": np.concatenate([node[forest[:, 0]], node[linked]]),
                "b": np.concatenate([node[forest[:, 1]], node[linked]]),
                "links": np.concatenate([np.zeros(len(forest)), links[linked]]),
            }
        )

    # Where a = b the row holds a node's number of links, else a link that connects.
    found = stored(met.groupBy("group", "dims", "i", "j").applyInPandas(compare, "a long, b long, links long"), "near-vectors")
    components = connected_components(found.filter("a <> b").select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = (
        distinct.select("group", "vector", "node", "rows")
        .join(links, "node", "left")
        .join(components, "node", "left")
        .select(
            "group",
            "vector",
            (F.col("rows") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component = F.coalesce("component", "id")
    return rows.join(nodes, ["group", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
