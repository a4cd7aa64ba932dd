"""Exact top-k inner-product search by term-at-a-time accumulation.

Vectors are sparse rows of integer weights, one term per dimension.  A block of
candidates is turned into one posting list per term; each query term scatters
its weight times the postings into a dense array of scores.  Every task keeps
only the best ``k`` of its own candidates for each query, and those are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
QUERY_BATCH = 8192


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of integers; shorter vectors are filled up with zeros, which add nothing to a score."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), np.int64)
    rows = np.repeat(np.arange(len(column)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out[:, :width]


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all ``queries`` against all ``candidates``, one term at a time."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(queries.shape[1]):
        asking, posted = np.flatnonzero(queries[:, term]), np.flatnonzero(candidates[:, term])
        weights = np.multiply.outer(queries[asking, term], candidates[posted, term])
        if len(asking) == len(queries) and len(posted) == len(candidates):
            scores += weights
        else:
            scores[np.ix_(asking, posted)] += weights
    return scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(ids) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        tied = np.flatnonzero(scores == least)
        places = np.concatenate([above, tied[np.argsort(ids[tied], kind="stable")[: k - len(above)]]])
    else:
        places = np.arange(len(ids))
    return places[np.lexsort((ids[places], -scores[places]))]


def quantised(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and weights (floor of ``scale`` times each component) of the rows whose vector is whole and finite."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole).select(
        F.col("vec_id").cast("bigint"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("weights"),
    )


def _scored(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The best k candidates of each task for each query of one batch."""

    def score(batches):
        kept: list[list[np.ndarray]] = [[np.zeros(0, np.int64), np.zeros(0, np.int64)] for _ in ids]
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                part = batch.slice(low, BLOCK)
                own = part.column("vec_id").to_numpy()
                scores = accumulate(queries, _matrix(part.column("weights"), queries.shape[1]))
                for q, row in enumerate(scores):
                    others = own != ids[q]
                    row, found = (row, own) if others.all() else (row[others], own[others])
                    top = _best(found, row, k)
                    both = np.concatenate([kept[q][0], found[top]]), np.concatenate([kept[q][1], row[top]])
                    best = _best(*both, k)
                    kept[q] = [both[0][best], both[1][best]]
        sizes = [len(found) for found, _ in kept]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids, sizes)),
                    pa.array(np.concatenate([found for found, _ in kept])),
                    pa.array(np.concatenate([row for _, row in kept])),
                ],
                names=["query_id", "vec_id", "score"],
            )

    return candidates.mapInArrow(score, "query_id bigint, vec_id bigint, score bigint")


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 10, query_batch: int = QUERY_BATCH) -> DataFrame:
    """The ``k`` rows of ``candidates`` with the highest inner product for each of ``queries``.

    Both tables have vec_id and weights (see ``quantised``).  Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id, and a
    query's own vec_id is left out.  Queries are taken in batches of bounded
    size, each against all candidates.  Vectors of different length agree on
    their common part.  Repeated candidates take a rank each; a repeated query
    counts once.  Empty tables give an empty result.
    """
    queries = queries.dropDuplicates(["vec_id"])
    batches = max(1, -(-queries.count() // query_batch))
    found = None
    for number in range(batches):
        mine = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == number).toArrow()
        column = mine.column("weights").combine_chunks() if mine.num_rows else pa.array([], pa.list_(pa.int64()))
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        width = int(np.diff(column.offsets.to_numpy()).max(initial=0))
        part = _scored(candidates, mine.column("vec_id").to_numpy(), _matrix(column, width), k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
