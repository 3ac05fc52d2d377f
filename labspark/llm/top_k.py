"""Exact search for the largest inner products, with bounds from a table of pivots.

The distance of every vector to a fixed set of pivots is computed once.  By the
triangle inequality the distances of two vectors to one pivot differ by at most
their own distance, so the largest difference over all pivots bounds their
inner product from above.  The candidates with the highest bounds are scored first;
those that cannot reach the scores found then are left out of the ranking.  The
products of a block are computed all at once; the bounds only decide which of them
count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.llm import tables

PIVOTS = 16


def matrix(column: pd.Series, kind: type) -> np.ndarray:
    """Rows stored as bytes, shorter ones filled with zeros, which change no inner product."""
    rows = [np.frombuffer(row, kind) for row in column]
    found = np.zeros((len(rows), max(map(len, rows), default=0)), kind)
    for i, row in enumerate(rows):
        found[i, : len(row)] = row
    return found


def best(queries: pd.DataFrame, others: pd.DataFrame, k: int, first: int = 256, together: int = 64) -> pd.DataFrame:
    """The ``k`` highest scores of each query among ``others``, ties to the smaller id."""
    others = others.sort_values("vec_id")
    ids, own = others["vec_id"].to_numpy(), matrix(others["vector"], np.float64)
    asked, wanted = queries["vec_id"].to_numpy(), matrix(queries["vector"], np.float64)
    width = max(own.shape[1], wanted.shape[1])
    own, wanted = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (own, wanted))
    to_pivots, from_pivots = matrix(others["distances"], np.float64), matrix(queries["distances"], np.float64)
    norms, found = (own**2).sum(1), []
    for start in range(0, len(asked), together):
        rows = slice(start, start + together)
        q, apart = wanted[rows], np.zeros((len(asked[rows]), len(ids)))
        for mine, theirs in zip(from_pivots[rows].T, to_pivots.T, strict=True):
            np.maximum(apart, np.abs(mine[:, None] - theirs), out=apart)
        bounds = ((q**2).sum(1)[:, None] + norms - apart**2) / 2 + 1e-3  # more than any rounding of the distances
        itself = asked[rows][:, None] == ids
        bounds[itself] = -np.inf
        scores = np.full(bounds.shape, -np.inf)
        if len(ids) > first:
            top = np.argpartition(-bounds, first, axis=1)[:, :first]
            np.put_along_axis(scores, top, np.einsum("qd,qcd->qc", q, own[top]), axis=1)
            scores[itself] = -np.inf
            reached = np.partition(scores, -k, axis=1)[:, -k]
        else:
            reached = np.full(len(q), -np.inf)
        scores = np.where(bounds >= reached[:, None], q @ own.T, scores)
        scores[itself] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(q), -np.inf)
        for i, query in enumerate(asked[rows]):
            near = np.flatnonzero((scores[i] >= least[i]) & (scores[i] > -np.inf))
            near = near[np.argsort(-scores[i, near], kind="stable")[:k]]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": scores[i, near].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, query_block: int = 4096, block: int = 16384) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, exactly.

    ``vectors`` and ``queries`` have ``vec_id`` and ``vector``, an array of whole
    numbers as doubles; neither has nulls.  A vector with the query's own id is
    no candidate.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; fewer than ``k`` rows if there are fewer candidates, none for an
    empty table.  Both sides are cut into blocks of about the given sizes by a
    hash of the id, and every pair of blocks is one group.
    """
    # Any vectors serve as pivots; distinct ones with the smallest hashes are the same in every run.
    chosen = vectors.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS)
    pivots = [np.array(row[0]) for row in chosen.collect()]

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [np.asarray(v, float) for v in batch["vector"]]
            apart = [[distance(row, pivot) for pivot in pivots] for row in rows]
            yield pd.DataFrame(
                {"vec_id": batch["vec_id"], "vector": [r.tobytes() for r in rows], "distances": [np.array(d).tobytes() for d in apart]}
            )

    kind = "vec_id long, vector binary, distances binary"
    table, asked = (t.select("vec_id", "vector").mapInPandas(measured, kind) for t in (vectors, queries))
    blocks = max(1, math.ceil(vectors.count() / block))
    query_blocks = max(1, math.ceil(queries.count() / query_block))
    part, query_part = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (blocks, query_blocks))
    every, every_query = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, query_blocks))
    left = asked.select("*", query_part.alias("q"), every.alias("c")).groupBy("q", "c")
    right = table.select("*", part.alias("c"), every_query.alias("q")).groupBy("q", "c")
    found = left.cogroup(right).applyInPandas(lambda a, b: best(a, b, k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def distance(a: np.ndarray, b: np.ndarray) -> float:
    """The Euclidean distance, the shorter vector filled with zeros."""
    n = min(len(a), len(b))
    return math.sqrt(((a[:n] - b[:n]) ** 2).sum() + (a[n:] ** 2).sum() + (b[n:] ** 2).sum())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the largest inner product with every twentieth one, in steps of 1/64."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = tables.read(spark, root, "embeddings").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    vectors = whole.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
