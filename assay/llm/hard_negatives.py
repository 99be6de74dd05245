"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives, found exactly.

Both searches, for positives and for negatives, use trees of split points.  Every row goes to its nearest split
point, and each split point keeps the range of its distances to the rows of every subtree beside it.  A query asks for
a window of scores, which is a ring of distances around it; a subtree whose range lies outside the ring, as seen
from any split point, is left out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .vectors import best_of, integer_vectors, matrix, meet_in_blocks, width_of

#: Split points of a node, rows that a leaf holds, and levels after which a leaf holds any number.
SPLITS, LEAF_ROWS, LEVELS = 12, 256, 40
#: Scores compared together.
STEP = 4_000_000

ASKED = ["row", "vec_id", "positive_row", "positive_id", "positive_score"]
FOUND = ["anchor", "anchor_id", "positive_row", "positive_id", "positive_score", "row", "vec_id", "score"]


@dataclass
class Node:
    rows: np.ndarray
    points: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    children: list[Node] = field(default_factory=list)
    nearest: np.ndarray | None = None  # [i, j]: least distance from point i to a row of child j
    farthest: np.ndarray | None = None


class SplitPointTree:
    """Rows by distance.  Each gets one more component, which gives all of them the same length: the
    distance to a query then follows from the inner product alone."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.square = squares.max(initial=0.0)
        self.level = np.sqrt(self.square - squares)
        self.slack = 1e-6 * np.sqrt(self.square) + 1e-9  # far above the rounding of a distance
        self.root = Node(np.arange(len(vectors)))
        waiting = [(self.root, 0)]
        while waiting:
            node, depth = waiting.pop()
            if len(node.rows) > LEAF_ROWS and depth < LEVELS and self._split(node):
                waiting += [(child, depth + 1) for child in node.children]

    def _distances(self, point: int, rows: np.ndarray) -> np.ndarray:
        inner = self.vectors[rows] @ self.vectors[point] + self.level[rows] * self.level[point]
        return np.sqrt(np.maximum(2 * self.square - 2 * inner, 0))

    def _split(self, node: Node) -> bool:
        """Take split points that lie far apart, and give every row to the nearest; False where all rows are alike."""
        rows = node.rows
        points, apart = [int(rows[0])], [self._distances(int(rows[0]), rows)]
        closest = apart[0].copy()
        while len(points) < SPLITS and closest.max() > self.slack:
            points.append(int(rows[closest.argmax()]))
            apart.append(self._distances(points[-1], rows))
            np.minimum(closest, apart[-1], out=closest)
        if len(points) == 1:
            return False
        distances = np.stack(apart)
        home = distances.argmin(axis=0)
        members = [home == j for j in range(len(points))]  # each has its split point at least
        node.points = np.array(points)
        node.nearest = np.stack([distances[:, m].min(axis=1) for m in members], axis=1)
        node.farthest = np.stack([distances[:, m].max(axis=1) for m in members], axis=1)
        node.children = [Node(rows[m]) for m in members]
        return True


class Search:
    """The ``k`` best rows of each query with a score from ``low`` to ``high`` among those that ``allowed`` tells."""

    def __init__(self, tree: SplitPointTree, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, allowed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        self.tree, self.queries, self.high, self.k, self.allowed = tree, queries, high, k, allowed
        self.floor = low.copy()
        squares = np.einsum("ij,ij->i", queries, queries)
        # Rows rank the same for a longer query; one as long as the rows lies among them, where rings tell most.
        self.stretch = np.sqrt(np.divide(tree.square, squares, out=np.ones(len(squares)), where=squares > 0))
        self.square = self.stretch**2 * squares + tree.square
        self.hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._visit(tree.root, np.arange(len(queries)))

    def _distances(self, some: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How far rows with these scores are from the queries."""
        return np.sqrt(np.maximum(self.square[some, None] - 2 * self.stretch[some, None] * scores, 0))

    def _visit(self, node: Node, some: np.ndarray) -> None:
        if not len(some) or not len(node.rows):
            return
        if not node.children:
            for part in np.array_split(some, len(some) * len(node.rows) // STEP + 1):
                self._read(node.rows, part)
            return
        to_points = self._distances(some, self.queries[some] @ self.tree.vectors[node.points].T)
        first = to_points.argmin(axis=1)
        for j, child in enumerate(node.children):  # the nearest subtree first, which raises the floor for the others
            self._visit(child, some[(first == j) & self._meets(node, j, some, to_points)])
        for j, child in enumerate(node.children):
            self._visit(child, some[(first != j) & self._meets(node, j, some, to_points)])

    def _meets(self, node: Node, j: int, some: np.ndarray, to_points: np.ndarray) -> np.ndarray:
        """Whether the query's ring and the range of child ``j`` meet, as seen from every split point."""
        inner, outer = self._distances(some, self.high[some, None]), self._distances(some, self.floor[some, None])
        least = np.maximum(to_points - outer, inner - to_points) - self.tree.slack
        most = to_points + outer + self.tree.slack
        return ((least <= node.farthest[:, j]) & (most >= node.nearest[:, j])).all(axis=1)

    def _read(self, rows: np.ndarray, some: np.ndarray) -> None:
        scores = self.queries[some] @ self.tree.vectors[rows].T
        usable = self.allowed(some, rows) & (scores >= self.floor[some, None]) & (scores <= self.high[some, None])
        if len(rows) > self.k:
            kth = np.partition(np.where(usable, scores, -np.inf), len(rows) - self.k, axis=1)[:, len(rows) - self.k]
            self.floor[some] = np.maximum(self.floor[some], kth)
            usable &= scores >= self.floor[some, None]
        query, row = np.nonzero(usable)
        first = query.searchsorted(query)  # rows of a leaf are in order, so of equal scores the first k are enough
        best = np.lexsort((row, -scores[query, row], query))
        best = best[np.arange(len(best)) - first < self.k]
        query, row = query[best], row[best]
        self.hits.append((some[query], rows[row], scores[query, row]))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of the best rows, ties to the row that comes first."""
        if not self.hits:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        query, row, score = (np.concatenate(c) for c in zip(*self.hits))
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        kept = np.arange(len(query)) - query.searchsorted(query) < self.k
        return query[kept], row[kept], score[kept]


def _search(k: int, same_label: bool) -> Callable[[pa.Table, pa.Table], list]:
    def search(queries: pa.Table, rows: pa.Table) -> list:
        rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        width = width_of(queries["vector"], rows["vector"])
        number = lambda table, name: table[name].to_numpy()
        low = queries["low"].fill_null(-np.inf).to_numpy()
        high = queries["high"].fill_null(np.inf).to_numpy()
        mine, anchors, labels, numbers = number(queries, "label"), number(queries, "row"), number(rows, "label"), number(rows, "row")

        def allowed(some: np.ndarray, of: np.ndarray) -> np.ndarray:
            same = mine[some, None] == labels[of]
            return same & (anchors[some, None] != numbers[of]) if same_label else ~same

        tree = SplitPointTree(matrix(rows["vector"], width))
        query, row, score = Search(tree, matrix(queries["vector"], width), low, high, k, allowed).results()
        asked = queries.select(ASKED).take(pa.array(query))
        return [*asked.columns, numbers[row], number(rows, "vec_id")[row], score.astype(np.int64)]

    return search


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    label: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    vector: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best rows of other labels
    whose score is at most the positive's and at least ``percent`` hundredths of it.

    ``table`` is a stored table with ``vec_id`` and vectors, whose components become floor(scale * x); scores are inner
    products with the anchor.  Returns anchor_id, positive_id, ``rank`` from 1, negative_id, positive_score and
    negative_score; ties go to the smaller vec_id, and there are fewer rows where the table has fewer.  Rows without vec_id
    or label, and vectors that are null or hold a null or non-finite component, take no part.  Rows are told apart by their
    place, so repeated rows are each other's positives.  A shorter vector counts as filled with zeros.  Scores
    are exact up to 2**53.  A positive with a score below 0 has no such negatives; an empty table gives no rows.
    """
    marked = table.withColumns({"__anchor": F.coalesce(is_anchor, F.lit(False)), "__label": label.cast("long")})
    rows = integer_vectors(marked.where("vec_id is not null and __label is not null"), vector, scale, "vec_id", "__label", "__anchor")
    rows = rows.withColumnRenamed("__label", "label")
    anchors, rows = rows.where("__anchor").drop("__anchor"), rows.drop("__anchor")

    unknown = {name: F.lit(None).cast("long") for name in ASKED[2:]} | {name: F.lit(None).cast("double") for name in ("low", "high")}
    found = meet_in_blocks(anchors.withColumns(unknown), rows, _search(positives, same_label=True), FOUND)
    best = best_of(found, ["anchor"], positives, "vec_id").where("score >= 0").select(
        F.col("anchor").alias("row"), F.col("row").alias("positive_row"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    low = F.expr(f"({percent} * positive_score + 99) div 100").cast("double")
    asked = stored(anchors.join(best, "row").withColumns({"low": low, "high": F.col("positive_score").cast("double")}), "positives")
    found = meet_in_blocks(asked, rows, _search(negatives, same_label=False), FOUND)
    return best_of(found, ["anchor", "positive_row"], negatives, "vec_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
