"""Price clusters of each book side: k-means on (price, volume).

Each side is clustered on its own, unscaled and unweighted, into
k = min(max_clusters, number of levels) groups (fewer when the side has fewer
distinct points). The fit runs on the nested book row, one side's arrays at a
time, in a Python worker fed Arrow batches, with NumPy: Lloyd's algorithm from
k-means++ starts, best of `n_init` by total squared error. The result is always
a k-means fixed point: every level is at least as close to its own cluster's
mean as to any other. Labels are renumbered by ascending mean price, so label 0
is the cheapest cluster, and rows are sorted by position before fitting with a
fixed seed, so partitioning cannot change the answer.

A side holds at most one book's levels (the exchange caps a side at 5,000), so
a group never grows with the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

# The fit ships to Python workers by value, so workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CLUSTERS = 3
N_INIT = 10
SEED = 42
_MAX_ITER = 500


def _distances(cols: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """For each start, the squared distance of every point to its centre."""
    return sum((col - center[:, None]) ** 2 for col, center in zip(cols, centers.T))


def _first_centers(cols: np.ndarray, k: int, n_init: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ centres of `n_init` starts (start, centre, coordinate), drawn for all starts at once."""
    n = cols.shape[1]
    draws = [(rng.integers(n), rng.random(k - 1)) for _ in range(n_init)]
    centers = [cols.T[[first for first, _ in draws]]]
    nearest = _distances(cols, centers[0])
    for shares in np.array([later for _, later in draws]).T:
        sums = nearest.cumsum(1)
        chosen = [np.searchsorted(row, share * row[-1], side="right") for row, share in zip(sums, shares)]
        centers.append(cols.T[np.minimum(chosen, n - 1)])
        nearest = np.minimum(nearest, _distances(cols, centers[-1]))
    return np.stack(centers, axis=1)


def _assign(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """For each start, the nearest centre of every point; `points` end with a row of ones.

    x * c - c * c / 2 is greatest for the nearest centre c. `_refine_exact` corrects its rounding.
    """
    starts, k, _ = centers.shape
    terms = np.append(centers, -(centers ** 2).sum(-1, keepdims=True) / 2, axis=-1)
    near = (terms.reshape(starts * k, -1) @ points).reshape(starts, k, -1)
    labels, best = np.zeros((starts, points.shape[1]), dtype=np.min_scalar_type(k)), near[:, 0]
    for i in range(1, k):
        np.maximum(labels, (near[:, i] > best) * labels.dtype.type(i), out=labels)
        best = np.maximum(best, near[:, i]) if i < k - 1 else best
    return labels


def _sums(points: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """For each start and cluster, the sums over its points; the last one is their number."""
    members = np.empty((len(labels), k, labels.shape[1]))
    for i in range(k):
        np.equal(labels, i, out=members[:, i])
    return (members.reshape(len(labels) * k, -1) @ points.T).reshape(len(labels), k, -1)


def _fill_empty(cols: np.ndarray, labels: np.ndarray, centers: np.ndarray) -> None:
    """Gives each empty cluster the point farthest from its centre among clusters that can spare one."""
    own = ((cols.T - centers[labels]) ** 2).sum(1)
    counts = np.bincount(labels, minlength=len(centers))
    for empty in np.flatnonzero(counts == 0):
        i = int(np.where(counts[labels] <= 1, -1.0, own).argmax())
        counts[labels[i]] -= 1
        labels[i], own[i], counts[empty] = empty, 0.0, 1


def _means(x: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    counts = np.bincount(labels, minlength=k).astype(np.float64)
    return np.column_stack([np.bincount(labels, weights=x[:, j], minlength=k) / counts
                            for j in range(x.shape[1])])


def _refine_exact(x: np.ndarray, labels: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd steps with exact distances until every point is at least as close to its
    own mean as to any other (a point tied with its own mean keeps its label).

    Each step lowers the sum of distances, so the steps come to an end. A cluster that all
    its points would leave keeps the one nearest to its mean."""
    rows, last = np.arange(len(x)), np.inf
    while True:
        centers = _means(x, labels, k)
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
        own = d[rows, labels]
        best = d.argmin(1)
        move = own > d[rows, best]
        if not move.any() or own.sum() >= last:  # no gain is left beyond rounding
            return labels, centers
        last = own.sum()
        new = np.where(move, best, labels)
        for j in np.setdiff1d(labels, new):
            new[np.where(labels == j, own, np.inf).argmin()] = j
        labels = new


def _lloyd(cols: np.ndarray, centers: np.ndarray) -> list[np.ndarray]:
    """The different labellings in which Lloyd's algorithm ends from several starts, in the order of the starts.

    All starts take each step together. Most soon come to the same few centres, so a start that
    meets those which another has had is dropped: it would end where that one ends.
    """
    k, starts = centers.shape[1], np.arange(len(centers))
    points = np.vstack([cols, np.ones(cols.shape[1])])
    labels, ended, met = np.full((len(centers), cols.shape[1]), -1), {}, set()
    for _ in range(_MAX_ITER):
        new = _assign(points, centers)
        sums = _sums(points, new, k)
        if not sums[..., -1].all():
            for row in np.flatnonzero((sums[..., -1] == 0).any(1)):
                _fill_empty(cols, new[row], centers[row])
            sums = _sums(points, new, k)
        centers = sums[..., :-1] / sums[..., -1:]
        going = (new != labels).any(1)
        ended |= dict(zip(starts[~going].tolist(), new[~going]))
        for row in np.flatnonzero(going):
            place = frozenset(map(tuple, centers[row].tolist()))
            going[row] = place not in met
            met.add(place)
        starts, centers, labels = starts[going], centers[going], new[going]
        if not len(starts):
            break
    ended |= dict(zip(starts.tolist(), labels))
    return [ended[start] for start in sorted(ended)] or [new[0]]  # starts that tie can lead to one another


def _distinct(x: np.ndarray, most: int) -> int:
    """The number of different rows, counted up to `most`."""
    count = 0
    while len(x) and count < most:
        x = x[(x != x[0]).any(1)]
        count += 1
    return count


def kmeans_labels(x: np.ndarray, max_clusters: int = MAX_CLUSTERS, n_init: int = N_INIT,
                  seed: int = SEED) -> np.ndarray:
    """Cluster labels of the rows of `x`, renumbered by ascending mean of column 0."""
    n = len(x)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    k = _distinct(x, max_clusters)
    if k <= 1:
        return np.zeros(n, dtype=np.int64)
    x = x - x.mean(0)
    rng = np.random.default_rng(seed)
    best, best_inertia = None, np.inf
    cols = np.ascontiguousarray(x.T)
    for labels in _lloyd(cols, _first_centers(cols, k, n_init, rng)):
        labels, centers = _refine_exact(x, labels, k)
        inertia = float(((x - centers[labels]) ** 2).sum())
        if best is None or inertia < best_inertia:
            best, best_inertia = labels, inertia
    means = np.array([x[best == j, 0].mean() for j in range(k)])
    rank = np.empty(k, dtype=np.int64)
    rank[np.argsort(means, kind="stable")] = np.arange(k)
    return rank[best]


def _labels_of(prices: pd.Series, volumes: pd.Series, max_clusters: int, n_init: int,
               seed: int) -> pd.Series:
    out = []
    for p, v in zip(prices, volumes):
        if p is None or v is None:
            out.append(None)
            continue
        x = np.column_stack([np.asarray(p, dtype=np.float64), np.asarray(v, dtype=np.float64)])
        out.append(kmeans_labels(x, max_clusters, n_init, seed))
    return pd.Series(out, dtype=object)


def cluster_labels(prices: Column, volumes: Column, max_clusters: int = MAX_CLUSTERS,
                   n_init: int = N_INIT, seed: int = SEED) -> Column:
    """Label array for one book side, from its price and volume arrays in position order.

    A scalar Arrow UDF over the nested row: it adds a column and keeps the row's partitioning.
    """
    @F.pandas_udf(ArrayType(LongType()))
    def fit(p: pd.Series, v: pd.Series) -> pd.Series:
        return _labels_of(p, v, max_clusters, n_init, seed)

    return fit(prices, volumes)


def _profiles_of(prices: pd.Series, volumes: pd.Series, counts: pd.Series, max_clusters: int,
                 n_init: int, seed: int) -> pd.Series:
    out = []
    for p, v, c in zip(prices, volumes, counts):
        if p is None or len(p) == 0:
            out.append(None)
            continue
        p = np.asarray(p, dtype=np.float64)
        v = np.asarray(v, dtype=np.float64)
        c = np.asarray(c, dtype=np.float64)
        labels = kmeans_labels(np.column_stack([p, v]), max_clusters, n_init, seed)
        k = int(labels.max()) + 1
        out.append([{"price": float(p[labels == j].mean()), "vol": float(v[labels == j].sum()),
                     "cnt": float(c[labels == j].sum())} for j in range(k)])
    return pd.Series(out, dtype=object)


def cluster_profile(prices: Column, volumes: Column, counts: Column,
                    max_clusters: int = MAX_CLUSTERS, n_init: int = N_INIT,
                    seed: int = SEED) -> Column:
    """Per-cluster (mean price, summed volume, summed count), sorted by price, for one
    side given its arrays in position order."""
    @F.pandas_udf(ArrayType(StructType([StructField("price", DoubleType()),
                                        StructField("vol", DoubleType()),
                                        StructField("cnt", DoubleType())])))
    def profile(p: pd.Series, v: pd.Series, c: pd.Series) -> pd.Series:
        return _profiles_of(p, v, c, max_clusters, n_init, seed)

    return profile(prices, volumes, counts)
