"""K-means clustering, nearest-centroid labelling and the elbow table.

Rows are first counted in the cells of a grid, whose number is bounded.  The driver runs k-means
on the cells' means and weights, which takes no further look at the rows.  From there on, most rows lie
far from any border between clusters and cannot change sides, so their sums are enough; the driver
moves the borders with the rows near them, of which it takes a bounded number.  Passes over all
rows then confirm a fixed point: centroids that are the means of their rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of the grid at most (two to a feature at least), and starts that are tried on them.
CELLS, STARTS = 16_384, 3
#: Rows near a border that the driver takes at most.
BORDER_ROWS = 50_000


@dataclass
class KMeansFit:
    features: list[str]
    centers: list[list[float]]  # numbered 0..k-1 in ascending order of the features
    sizes: list[int]
    wcss: list[float]
    iterations: int

    @property
    def total_wcss(self) -> float:
        return float(sum(self.wcss))


def nearest(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Struct (d2, cluster) of the closest centre by squared Euclidean distance; ties
    go to the lower cluster number.  Null when any feature is null."""
    cands = []
    for j, c in enumerate(centers):
        d2 = None
        for f, v in zip(features, c):
            diff = F.col(f).cast("double") - F.lit(float(v))
            d2 = diff * diff if d2 is None else d2 + diff * diff
        cands.append(F.struct(d2.alias("d2"), F.lit(j).alias("cluster")))
    best = cands[0] if len(cands) == 1 else F.least(*cands)
    anynull = F.lit(False)
    for f in features:
        anynull = anynull | F.col(f).isNull()
    return F.when(~anynull, best)


def assign_clusters(
    df: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]], alias: str = "cluster", distance: str | None = "distance"
) -> DataFrame:
    """Add the number of the nearest centre (and optionally its distance) to every row."""
    s = nearest(features, centers)
    out = df.withColumn("__near", s).withColumn(alias, F.col("__near.cluster").cast("int"))
    if distance:
        out = out.withColumn(distance, F.sqrt(F.col("__near.d2")))
    return out.drop("__near")


def _complete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return df.select(*[F.col(f).cast("double").alias(f) for f in features]).where(cond)


def _lloyd_pass(data: DataFrame, features: Sequence[str], centers: list[list[float]]):
    s = nearest(features, centers)
    a = data.select(*features, s.alias("__s"))
    rows = a.groupBy(F.col("__s.cluster").alias("c")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("__s.d2").alias("w"), *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]
    ).collect()
    return a, {r["c"]: r for r in rows}


def _distinct_points(data: DataFrame, k: int) -> list[list[float]]:
    """The distinct rows in order, or more than ``k`` of them; usually a look at a few rows tells."""
    few = {tuple(r) for r in data.limit(100 * k).collect()}
    if len(few) <= k:
        few = {tuple(r) for r in data.distinct().limit(k + 1).collect()}
    return sorted(map(list, few))


def grid_cells(data: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows and mean of each filled cell of an even grid over the middle of the data; the outer cells hold what lies beyond."""
    stats = data.agg(*[F.avg(f) for f in features], *[F.stddev_pop(f) for f in features]).first()
    n = len(features)
    levels = max(2, int(CELLS ** (1 / n)))
    place = lambda f, mean, sd: F.least(F.greatest(F.floor((F.col(f) - (mean - 3 * sd)) * (levels / (6 * sd))), F.lit(0)), F.lit(levels - 1))
    places = [place(f, m, sd).alias(f"c{i}") for i, (f, m, sd) in enumerate(zip(features, stats[:n], stats[n:])) if sd]
    cells = data.groupBy(*places).agg(F.count(F.lit(1)), *[F.avg(f) for f in features]).toPandas().to_numpy(float)[:, len(places) :]
    cells = cells[np.lexsort(cells.T)]
    return cells[:, 0], cells[:, 1:]


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances, by differences: exact also far from the origin."""
    return sum((points[:, i, None] - centers[None, :, i]) ** 2 for i in range(points.shape[1]))


def fit_cells(weights: np.ndarray, points: np.ndarray, k: int, seed: int) -> list[list[float]]:
    """K-means on weighted points: the best of several starts.  May give fewer centroids than ``k``."""
    random, best = np.random.default_rng(seed), (np.inf, points[:1])
    for _ in range(STARTS):
        centers = points[random.choice(len(points), 1, p=weights / weights.sum())]
        for _ in range(min(k, len(points)) - 1):  # each next one far from the others
            far = _distances(points, centers).min(axis=1) * weights
            if not far.sum():
                break
            centers = np.append(centers, points[random.choice(len(points), 1, p=far / far.sum())], axis=0)
        cost = np.inf
        while True:
            apart = _distances(points, centers)
            near, now = apart.argmin(axis=1), float(apart.min(axis=1) @ weights)
            if not now < cost * (1 - 1e-6):
                break
            cost, mass = now, np.bincount(near, weights, len(centers))
            sums = np.stack([np.bincount(near, weights * x, len(centers)) for x in points.T], axis=1)
            centers = sums[mass > 0] / mass[mass > 0, None]
        if cost < best[0]:
            best = cost, centers
    return best[1].tolist()


def move_borders(data: DataFrame, features: Sequence[str], centers: list[list[float]]) -> list[list[float]]:
    """Lloyd steps in which only rows near a border change sides.

    A row's margin is how much farther its second centroid is than its first.  While no centroid has moved by half of
    it, the row stays where it is.  Rows with the greatest margins count by their sums, and steps end where they
    might change sides.
    """
    if len(centers) < 2:
        return centers
    apart = [F.sqrt(sum(((F.col(f) - F.lit(v)) * (F.col(f) - F.lit(v)) for f, v in zip(features, c)), F.lit(0.0))) for c in centers]
    ranked = F.array_sort(F.array(*apart))
    rows = data.select(*features, nearest(features, centers)["cluster"].alias("__c"), (ranked[1] - ranked[0]).alias("__margin"))
    n, margin = rows.count(), np.inf
    if n > BORDER_ROWS:
        margin = rows.agg(F.percentile_approx("__margin", 0.8 * BORDER_ROWS / n, 10_000)).first()[0]
    firm = rows.where(F.col("__margin") >= margin).groupBy("__c").agg(F.count(F.lit(1)), *[F.sum(f) for f in features]).collect()
    border = rows.where(F.col("__margin") < margin).groupBy(*features).agg(F.count(F.lit(1))).toPandas().to_numpy(float)
    points, weights = border[:, :-1], border[:, -1]
    held = np.zeros((len(centers), len(features) + 1))
    for row in firm:
        held[row[0]] = row[1:]

    start = now = np.array(centers)
    before = None
    while True:
        near = _distances(points, now).argmin(axis=1)
        if before is not None and (near == before).all() or np.linalg.norm(now - start, axis=1).max() >= margin / 2:
            return now.tolist()
        sums = held + np.stack([np.bincount(near, weights * x, len(centers)) for x in (np.ones(len(points)), *points.T)], axis=1)
        filled = sums[:, 0] > 0
        now, before = np.where(filled[:, None], sums[:, 1:] / np.where(filled, sums[:, 0], 1)[:, None], now), near


def kmeans_fit(df: DataFrame, features: Sequence[str], k: int, seed: int = 42, persist: bool = True) -> KMeansFit:
    """Fit k-means on the rows of ``df`` with every feature present.

    Returns centroids numbered in ascending order of their features, with each
    cluster's size and within-cluster sum of squares.  Passes go on until the
    centroids are the means of their rows.  An emptied cluster is restarted at
    the row farthest from its centre, so no cluster is empty; with no more than
    ``k`` distinct rows, each of these is a cluster.  With ``persist`` the
    feature rows are kept in executor memory (spilling to disk) for the
    iterations; pass False when the caller has persisted ``df`` already.
    """
    features = list(features)
    data = _complete(df, features)
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centers = _distinct_points(data, k)
        wanted = min(k, len(centers))
        if len(centers) > k:
            centers = sorted(fit_cells(*grid_cells(data, features), k, seed))
        iterations = 0
        while centers:
            a, stats = _lloyd_pass(data, features, centers)
            iterations += 1
            found = [c for j, c in enumerate(centers) if j in stats]
            if len(found) < wanted:
                far = a.orderBy(F.col("__s.d2").desc()).first()
                centers = sorted([*found, [float(far[f]) for f in features]])
                continue
            new = [[float(stats[j][f"m{i}"]) for i in range(len(features))] for j in range(len(centers))]
            moved = max(abs(a_ - b_) / (1.0 + abs(b_)) for c0, c1 in zip(centers, new) for a_, b_ in zip(c0, c1))
            if moved <= 1e-12:
                break
            centers = sorted(move_borders(data, features, new))
        sizes = [int(stats[j]["n"]) for j in range(len(centers))]
        wcss = [float(stats[j]["w"]) for j in range(len(centers))]
        return KMeansFit(features, centers, sizes, wcss, iterations)
    finally:
        if persist:
            data.unpersist()


def kmeans_fits(df: DataFrame, jobs: Sequence[tuple[Sequence[str], int]], seed: int = 42) -> list[KMeansFit]:
    """Several independent fits (feature list, k) over one persisted table.

    The fits are submitted together as concurrent Spark jobs, so the short
    iterations of one fit overlap with those of the others.
    """
    cols = sorted({f for feats, _k in jobs for f in feats})
    shared = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shared.count()  # materialise once, before the fits read it concurrently
        with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
            futures = [pool.submit(kmeans_fit, shared, feats, k, seed, persist=False) for feats, k in jobs]
            return [f.result() for f in futures]
    finally:
        shared.unpersist()


def kmeans_table(spark, fit: KMeansFit) -> DataFrame:
    """One row per cluster: cluster, the centroid's features, n and wcss."""
    rows = [(j, *c, n, w) for j, (c, n, w) in enumerate(zip(fit.centers, fit.sizes, fit.wcss))]
    ddl = ", ".join(["cluster int", *[f"{f} double" for f in fit.features], "n bigint", "wcss double"])
    return spark.createDataFrame(rows, ddl)


def _shared_pass(data: DataFrame, features: Sequence[str], fits: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """One Lloyd pass of several fits over the same rows: their next centroids, and the cost of the given ones."""
    n = len(features)
    names = [f"s{i}" for i in range(n)]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((len(c), n + 2)) for c in fits]
        for some in batches:
            points = some.to_numpy(float)
            for total, centers in zip(sums, fits):
                apart = _distances(points, centers)
                near = apart.argmin(axis=1)
                for i, values in enumerate((np.ones(len(points)), apart.min(axis=1), *points.T)):
                    total[:, i] += np.bincount(near, values, len(centers))
        for fit, total in enumerate(sums):
            yield pd.DataFrame(total, columns=["n", "cost", *names]).assign(fit=fit, cluster=range(len(total)))

    schema = ", ".join(f"{c} double" for c in ("n", "cost", *names))
    rows = data.select(*features).mapInPandas(assign, f"{schema}, fit int, cluster int")
    got = rows.groupBy("fit", "cluster").agg(*[F.sum(c).alias(c) for c in ("n", "cost", *names)]).toPandas()
    costs, after = np.zeros(len(fits)), [c.copy() for c in fits]
    for row in got.itertuples(index=False):
        costs[row.fit] += row.cost
        if row.n:
            after[row.fit][row.cluster] = np.array(row[4:]) / row.n
    return after, costs


def kmeans_elbow(df: DataFrame, features: Sequence[str], k_min: int = 1, k_max: int = 10, seed: int = 42) -> DataFrame:
    """WCSS for each k in k_min..k_max, with the drop to the next k (0 places) and the
    percent drop (1 place); one row per k below k_max.

    Each pass over the rows moves the centroids of every k.  The table serves to pick k, so passes stop when
    no cost falls by a thousandth any more, short of a fixed point.
    """
    data = _complete(df, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        costs = np.zeros(k_max - k_min + 1)
        if not data.isEmpty():
            cells = grid_cells(data, features)
            fits = [np.array(fit_cells(*cells, k, seed)) for k in range(k_min, k_max + 1)]
            before = np.full(len(fits), np.inf)
            while True:
                fits, costs = _shared_pass(data, features, fits)
                if (costs >= 0.999 * before).all():
                    break
                before = costs
    finally:
        data.unpersist()
    rows = []
    for k, cost, after in zip(range(k_min, k_max), costs.tolist(), costs[1:].tolist()):
        drop = cost - after
        rows.append((k, cost, float(round(drop, 0)), float(round(drop / cost * 100, 1)) if cost else None))
    return df.sparkSession.createDataFrame(rows, "k int, wcss double, delta double, pct_delta double")
