"""Exact top-k search by integer inner product, one term at a time.

Rows are sparse: a term is a component's place, its weight the component. In
each block the candidates' weights are kept as postings by term. For every term
of a query the weighted postings are added into a dense array of scores, the
best of each block are selected by partition, and blocks are merged by rank.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidates and queries that meet in one task.
CANDIDATE_ROWS, QUERY_ROWS = 4096, 1024
# Queries whose score arrays are filled side by side.
SIDE_BY_SIDE = 32


def postings(rows: list[np.ndarray]) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """By term: the rows that have it, and their weights. Shorter rows lack the last terms."""
    table = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        table[i, : len(row)] = row
    out = []
    for weights in table.T:
        at = np.nonzero(weights)[0]
        out.append((slice(None), np.ascontiguousarray(weights)) if len(at) == len(rows) else (at, weights[at]))
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.nonzero(scores >= np.partition(scores, -k)[-k])[0]
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def top_products(rows: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", weights_col: str = "weights") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the candidate's id and ``score`` of each query's ``k`` best rows.

    ``weights_col`` holds an array of long. Rows without one take no part, a
    query is no candidate of its own, and a query with fewer candidates gets
    all of them. Repeated rows are candidates each; a repeated query is asked once.
    """
    rows = rows.filter(F.col(weights_col).isNotNull() & F.col(id_col).isNotNull())
    queries = rows.filter(is_query).dropDuplicates([id_col])
    n_rows, n_queries = rows.count(), queries.count()
    blocks, query_blocks = max(1, -(-n_rows // CANDIDATE_ROWS)), max(1, -(-n_queries // QUERY_ROWS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Both sides number blocks in one type: Spark deals equal numbers of int and long to different tasks.
    number = F.monotonically_increasing_id()
    candidates = rows.select(
        F.col(id_col).alias("id"),
        F.col(weights_col).alias("weights"),
        (number % blocks).cast("int").alias("block"),
        every(query_blocks).alias("ask"),
    )
    asked = queries.select(
        F.col(id_col).alias("id"),
        F.col(weights_col).alias("weights"),
        F.pmod(F.xxhash64(id_col), F.lit(query_blocks)).cast("int").alias("ask"),
        every(blocks).alias("block"),
    )

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        by_term = postings(candidates["weights"].tolist())
        ids, query_ids = candidates["id"].to_numpy(), queries["id"].to_numpy()
        terms = postings(queries["weights"].tolist())
        table = np.zeros((len(terms), len(queries)), np.int64)
        for row, (at, weights) in zip(table, terms, strict=True):
            row[at] = weights
        for start in range(0, len(queries) if len(ids) else 0, SIDE_BY_SIDE):
            part = table[:, start : start + SIDE_BY_SIDE]
            scores = np.zeros((part.shape[1], len(ids)), np.int64)
            for weights, (at, posted) in zip(part, by_term, strict=False):
                if weights.any():
                    scores[:, at] += weights[:, None] * posted
            for query, row in zip(query_ids[start:], scores, strict=False):
                others = np.nonzero(ids != query)[0]
                top = others[best(row[others], ids[others], k)]
                found.append(pd.DataFrame({"query_id": query, "id": ids[top], "score": row[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = (
        asked.groupBy("block", "ask")
        .cogroup(candidates.groupBy("block", "ask"))
        .applyInPandas(search, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def whole_weights(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for vectors that are null or hold null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
