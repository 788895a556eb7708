"""Exact top-k search by inner product with segment statistics as a filter.

A vector is cut into equal segments, each summed up by its mean and standard
deviation. These bound the distance of two vectors from below, and so their
inner product from above, at a fraction of the cost of the full product. A
block of vectors is first compared over a few long segments, the survivors
over more and shorter ones, and only what still could enter a query's top k
is multiplied in full. The bounds never drop a true result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.numbering import with_running_total
from tallyloom.llm.staging import staged

#: Segments per vector, coarse to fine.
LEVELS = (4, 16)
_TILE = 128  # queries compared with a block at a time
_ROWS = 4096  # vectors of a block compared at a time


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """Whole numbers floor(scale * x) of a vector, or null.

    Null for a null vector and for one with a null or non-finite component.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width: shorter vectors end in zeros, longer ones are cut."""
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector[:width]
    return matrix


def segment_statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that the product of two
    rows bounds the inner product of their vectors from above."""
    parts = matrix.reshape(len(matrix), segments, -1).astype(np.float64)
    return np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1) * np.sqrt(parts.shape[2])


class BestMatches:
    """The k best scores of a set of queries over the blocks seen so far.

    Matches are cut to the k best after each tile of queries, so memory is
    bounded by one tile and one block, however many queries there are.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = query_ids, queries, k
        self.statistics = [segment_statistics(queries, s) for s in LEVELS]
        self.tiles = [np.arange(i, min(i + _TILE, len(query_ids))) for i in range(0, len(query_ids), _TILE)]
        self.best = [np.empty((3, 0), np.int64) for _ in self.tiles]  # query, vec_id and score
        self.least = np.full(len(query_ids), -np.inf)

    def add(self, ids: np.ndarray, block: np.ndarray) -> None:
        for start in range(0, len(ids), _ROWS):
            self._add(ids[start : start + _ROWS], block[start : start + _ROWS])

    def found(self) -> pd.DataFrame:
        query, vec_id, score = np.concatenate([np.empty((3, 0), np.int64), *self.best], axis=1)
        return pd.DataFrame({"query_id": self.ids[query], "vec_id": vec_id, "score": score})

    def _add(self, ids: np.ndarray, block: np.ndarray) -> None:
        coarse, fine = (segment_statistics(block, s) for s in LEVELS)
        for i, tile in enumerate(self.tiles):
            bounds = self.statistics[0][tile] @ coarse.T
            least = np.maximum(self.least[tile], self._reached(tile, bounds, ids, block))
            rows = np.flatnonzero((bounds >= _slack(least)[:, None]).any(axis=0))
            near = self.statistics[1][tile] @ fine[rows].T >= _slack(least)[:, None]
            rows, near = rows[near.any(axis=0)], near[:, near.any(axis=0)]
            scores = _products(self.queries[tile], block[rows])
            query, row = np.nonzero(near & (scores >= least[:, None]) & (ids[rows] != self.ids[tile][:, None]))
            if len(query):
                self._keep(i, np.stack([tile[query], ids[rows[row]], scores[query, row]]))

    def _keep(self, i: int, matches: np.ndarray) -> None:
        """Put matches of a tile among its best."""
        matches = np.concatenate([self.best[i], matches], axis=1)
        query, vec_id, _ = matches = matches[:, np.lexsort((~matches[2], matches[1], matches[0]))]
        again = (query[1:] == query[:-1]) & (vec_id[1:] == vec_id[:-1])
        matches = matches[:, np.append(True, ~again)]
        query, _, score = matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.best[i] = matches[:, place < self.k]
        last = place == self.k - 1
        self.least[query[last]] = score[last]

    def _reached(self, tile: np.ndarray, bounds: np.ndarray, ids: np.ndarray, block: np.ndarray) -> np.ndarray:
        """A score that k vectors of the block reach: the k-th best among the most promising."""
        tried = self.k + 1  # one of them may be the query itself
        if len(np.unique(ids)) < len(ids) or len(ids) < tried:
            return np.full(len(tile), -np.inf)
        top = np.argpartition(-bounds, tried - 1, axis=1)[:, :tried]
        scores = np.einsum("ij,ikj->ik", self.queries[tile], block[top]).astype(np.float64)
        scores[ids[top] == self.ids[tile][:, None]] = -np.inf
        return np.sort(scores, axis=1)[:, tried - self.k]


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows, in floating point where that is exact."""
    largest = [float(np.abs(side.astype(np.float64)).max(initial=0)) for side in (left, right)]
    if largest[0] * largest[1] * left.shape[1] < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _slack(least: np.ndarray) -> np.ndarray:
    """Room for rounding in the bounds."""
    return least - 1e-9 * np.abs(least) - 1e-6


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, queries_per_pass: int = 8192) -> DataFrame:
    """The ``k`` highest inner products of each query vector with all others.

    ``vectors`` needs vec_id (integer) and embedding (array of whole numbers,
    as ``fixed_point`` gives; sums of products must fit 64 bits). Rows with a
    null in either take no part. Queries are the rows where ``is_query``
    holds. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id. Fewer candidates than ``k`` are all returned. A repeated
    vec_id counts once, and missing components count as zero.

    Queries are sent to the tasks in passes of at most ``queries_per_pass``,
    which bounds what is broadcast; each pass reads all vectors. Its matches are
    written before the next one begins, so that no more queries are held at once.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select("vec_id", "embedding")
    queries = with_running_total(usable.where(is_query).dropDuplicates(["vec_id"]), [], ["vec_id"], F.lit(1), "number")
    total = usable.where(is_query).agg(F.count_distinct("vec_id")).first()[0]
    passes = []
    for start in range(0, max(total, 1), queries_per_pass):
        chosen = queries.where(F.col("number").between(start, start + queries_per_pass - 1)).toPandas()
        passes.append(staged(usable.mapInPandas(_searcher(chosen, k), "query_id bigint, vec_id bigint, score bigint"), "matches"))
    found = reduce(DataFrame.union, passes).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(queries: pd.DataFrame, k: int):
    longest = max(map(len, queries.embedding), default=0)
    width = max(LEVELS) * max(1, -(-longest // max(LEVELS)))
    ids, matrix = queries.vec_id.to_numpy(np.int64), as_matrix(queries.embedding, width)

    def search(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestMatches(ids, matrix, k)
        for block in blocks:
            best.add(block.vec_id.to_numpy(np.int64), as_matrix(block.embedding, width))
        yield best.found()

    return search
