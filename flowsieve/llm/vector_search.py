"""Exact top-k search by inner product with Fagin's threshold algorithm.

The vectors are dealt out in blocks.  Each block keeps, for every dimension,
its vectors in order of that component.  A query walks down all these lists
together, from the top where its own component is positive and from the bottom
where it is negative, and scores every vector that it meets.  What it has not
met yet can score at most the sum of the components at the current depth;
once that is below the k-th best score, the block is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.llm.tables import read, stored

FOUND = "query_id long, vec_id long, score long"
FIRST_DEPTH = 16


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    rows = [np.asarray(v, dtype=np.int64) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


class SortedLists:
    """One block of vectors with its list for every dimension, highest component first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.lists = np.argsort(-self.vectors, axis=0, kind="stable")

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best other vectors; equal scores go to smaller ids."""
        n = len(self.ids)
        width = min(len(query), self.vectors.shape[1])
        weights = query[:width]
        dims = np.flatnonzero(weights)
        down = weights[dims] > 0
        met = np.zeros(n, dtype=bool)
        places, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        done, depth = 0, FIRST_DEPTH
        while done < n:
            depth = min(depth, n)
            steps = np.arange(done, depth)[:, None]
            rows = self.lists[np.where(down, steps, n - 1 - steps), dims]
            fresh = np.zeros(n, dtype=bool)
            fresh[rows.ravel()] = True
            if depth == n:
                fresh[:] = True  # also for a query of zeros, which has no list to walk
            fresh &= ~met
            met |= fresh
            new = np.flatnonzero(fresh)
            new = new[self.ids[new] != query_id]
            places = np.concatenate([places, new])
            scores = np.concatenate([scores, self.vectors[new, :width] @ weights])
            best = np.lexsort((places, -scores))[:k]
            places, scores = places[best], scores[best]
            bound = int((self.vectors[rows[-1], dims] * weights[dims]).sum())
            if len(scores) == k and scores[-1] > bound:
                break
            done, depth = depth, depth * 4
        return self.ids[places], scores


def _search_blocks(k: int):
    def search(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in blocks:
            for block in batch.itertuples():
                if last != (block.ids, block.vectors):  # a block meets all blocks of queries in turn
                    last = (block.ids, block.vectors)
                    ids = np.frombuffer(block.ids, dtype=np.int64)
                    lists = SortedLists(ids, np.frombuffer(block.vectors, dtype=np.int64).reshape(len(ids), -1))
                queries = np.frombuffer(block.queries, dtype=np.int64).reshape(block.n_queries, -1)
                for query_id, query in zip(np.frombuffer(block.query_ids, dtype=np.int64), queries):
                    found, scores = lists.search(query_id, query, k)
                    yield pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores})

    return search


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Packs rows into blocks of at most ``size``: ``n``, ``ids`` and ``vectors`` as 64-bit integers."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def block(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({
                "n": [len(rows)], "ids": [rows["id"].to_numpy(np.int64).tobytes()],
                "vectors": [_matrix(rows["vector"]).tobytes()],
            })

        for batch in batches:
            waiting.append(batch)
            while sum(map(len, waiting)) >= size:
                rows = pd.concat(waiting)
                yield block(rows[:size])
                waiting = [rows[size:]]
        rows = pd.concat(waiting) if waiting else []
        if len(rows):
            yield block(rows)

    return vectors.mapInPandas(pack, "n int, ids binary, vectors binary")


def top_k_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
    block_rows: int = 8192,
) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Components become ``floor(scale * x)``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores go to the smaller id, and a
    query never finds rows with its own id.  With fewer than ``k`` other
    vectors, all are returned.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows with a null id.  Of vectors of different lengths the shared
    dimensions count.  Rows that repeat an id are candidates of their own, and
    a repeated query is answered once.  Other columns are ignored.

    Blocks of queries meet blocks of vectors, so memory does not depend on the
    number of either.
    """
    whole = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ).withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long")))
    asked = stored(_blocks(whole(queries).dropDuplicates(["id"]), 1024), "search-queries")
    asked = asked.select(F.col("n").alias("n_queries"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    pairs = _blocks(whole(vectors), block_rows).crossJoin(asked)
    found = pairs.mapInPandas(_search_blocks(k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth embedding."""
    vectors = read(spark, folder, "embeddings")
    return top_k_inner_product(vectors, vectors.where(F.col("vec_id") % 100 == 0))
