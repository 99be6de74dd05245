"""Exact nearest vectors by inner product, from sorted lists that are only read from their tops."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vectors import best_of, integer_vectors, matrix, meet_in_blocks, width_of

#: Each list is read in so many equal runs.
RUNS = 10

FOUND = ["query", "query_id", "row", "vec_id", "score"]


class SortedLists:
    """One list for each component and direction: all rows, from the greatest value down and from the least up."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        n, width = vectors.shape
        up = np.argsort(vectors.T, axis=1, kind="stable")
        self.rows = np.concatenate([up[:, ::-1], up])
        self.values = np.take_along_axis(np.concatenate([vectors.T, vectors.T]), self.rows, 1)
        self.places = np.empty((2 * width, n), np.int32)
        np.put_along_axis(self.places, self.rows, np.arange(n, dtype=np.int32)[None, :], 1)

    def best(self, query: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows that can be among the ``k`` best besides ``own``, ties included, and their scores.

        All lists are read to the same depth.  What a row was seen with is summed; components not seen yet add at most
        the value last read in their list and at least its last value.  Reading ends when a row seen in no
        list could not reach the k-th greatest lower bound.  Rows whose upper bound reaches it get their final scores.
        """
        n = len(self.vectors)
        used = np.flatnonzero(query)
        if n - (own is not None) <= k or not len(used):
            rows = np.delete(np.arange(n), own) if own is not None else np.arange(n)
            return rows, self.vectors[rows] @ query
        weight = query[used]
        lists = np.where(weight > 0, used, used + len(query))
        least = weight * self.values[lists, -1]
        sums = np.zeros(n)
        cuts = np.linspace(0, n, min(RUNS, n) + 1).astype(int)
        for start, stop in zip(cuts[:-1], cuts[1:]):
            seen = weight[:, None] * self.values[lists, start:stop]
            sums += np.bincount(self.rows[lists, start:stop].ravel(), seen.ravel(), n)
            most = seen[:, -1]
            unseen = self.places[lists] >= stop
            upper, lower = np.stack([most, least]) @ unseen + sums
            if own is not None:
                upper[own] = lower[own] = -np.inf
            floor = np.partition(lower, n - k)[n - k]
            if most.sum() < floor or stop == n:
                break
        rows = np.flatnonzero(upper >= floor)
        return rows, self.vectors[rows] @ query


def _search(k: int) -> Callable[[pa.Table, pa.Table], list]:
    def search(queries: pa.Table, rows: pa.Table) -> list:
        width = width_of(queries["vector"], rows["vector"])
        ids, numbers = rows["vec_id"].to_numpy(), rows["row"].to_numpy()
        place = {row: i for i, row in enumerate(numbers.tolist())}
        lists, found = SortedLists(matrix(rows["vector"], width)), []
        for number, query_id, query in zip(queries["row"].to_pylist(), queries["vec_id"].to_pylist(), matrix(queries["vector"], width)):
            some, scores = lists.best(query, k, place.get(number))
            top = np.lexsort((numbers[some], ids[some], -scores))[:k]
            some, scores = some[top], scores[top].astype(np.int64)
            found.append(np.stack([np.full(len(top), number), np.full(len(top), query_id), numbers[some], ids[some], scores]))
        return list(np.concatenate(found, axis=1))

    return search


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, vector: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the highest inner products, exactly.

    ``table`` is a stored table with ``vec_id`` and vectors, whose components become floor(scale * x).  Returns query_id,
    ``rank`` from 1, vec_id and ``score``; ties go to the smaller vec_id.  A query has fewer rows where
    the table has.  Rows without a vec_id, and vectors that are null or hold a null or non-finite component, take no part.  Rows are
    told apart by their place, so repeated rows are candidates of each other, and each is a query.  A shorter vector
    counts as filled with zeros.  Scores are exact up to 2**53.  An empty table gives no rows.

    Each task holds a block of rows as sorted lists and reads them for a block of queries; a query's best
    rows of all blocks are merged.
    """
    rows = integer_vectors(table.where("vec_id is not null").withColumn("__query", F.coalesce(is_query, F.lit(False))), vector, scale, "vec_id", "__query")
    found = meet_in_blocks(rows.where("__query").drop("__query"), rows.drop("__query"), _search(k), FOUND)
    return best_of(found, ["query", "query_id"], k, "vec_id").select("query_id", "rank", "vec_id", "score")
