"""Approximate nearest-context scoring with an inverted-file index.

For a large context, computing every query's distance to every context row is
the cost of scoring. The index groups the standardized context into about
sqrt(n) lists around centroids (a few rounds of k-means from deterministic
starting points); a query computes exact distances only to the members of its
``n_probe`` nearest lists, keeps the ``k`` nearest of those, and predicts the
kernel-weighted mean of their targets. With n = 100,000 context rows that is
about 1,300 distances per query instead of 100,000.

The index is built once on the driver from the bounded context and shipped to
the executors with the scoring function, like the context itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contextcast.operators.kernel import KernelModel, valid_matrix
from contextcast.session import ship_package


@dataclass
class NearestIndex:
    model: KernelModel
    centroids: np.ndarray
    lists: list
    k: int
    n_probe: int

    def _standardize(self, X: np.ndarray) -> np.ndarray:
        active = self.model.std > 0
        return (X[:, active] - self.model.mean[active]) / self.model.std[active]

    def predict(self, Q: np.ndarray) -> np.ndarray:
        """Kernel-weighted mean over each query's nearest indexed rows. Lists are
        visited one at a time, with all queries that probe them."""
        Zq, Zc = self._standardize(Q), self._standardize(self.model.X)
        near = nearest_centroids(Zq, self.centroids, self.n_probe)
        best = np.full((len(Q), self.k), np.inf)
        target = np.zeros((len(Q), self.k))
        for c, members in enumerate(self.lists):
            asking = np.flatnonzero((near == c).any(axis=1))
            if not len(asking) or not len(members):
                continue
            D = np.hstack([best[asking], squared_distances(Zq[asking], Zc[members])])
            y = np.hstack([target[asking], np.broadcast_to(self.model.y[members], (len(asking), len(members)))])
            top = np.argpartition(D, self.k - 1, axis=1)[:, :self.k]
            best[asking] = np.take_along_axis(D, top, axis=1)
            target[asking] = np.take_along_axis(y, top, axis=1)
        W = np.exp((best.min(axis=1, keepdims=True) - best) / (2.0 * self.model.h ** 2))
        return (W * target).sum(axis=1) / W.sum(axis=1)


def squared_distances(A: np.ndarray, B: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``A`` to all rows of ``B``, feature by feature."""
    D = np.zeros((len(A), len(B)))
    for a, b in zip(A.T, B.T):
        D += (a[:, None] - b[None, :]) ** 2
    return D


def nearest_centroids(Z: np.ndarray, centroids: np.ndarray, n: int, block: int = 4096) -> np.ndarray:
    """The ``n`` nearest centroids of each row, ``block`` rows at a time."""
    return np.vstack([np.argsort(squared_distances(Z[i:i + block], centroids), axis=1, kind="stable")[:, :n]
                      for i in range(0, max(len(Z), 1), block)])


def build_index(model: KernelModel, k: int = 32, n_probe: int = 4, n_lists: int | None = None,
                rounds: int = 8) -> NearestIndex:
    """Cluster the standardized context into lists (deterministic k-means)."""
    active = model.std > 0
    Z = (model.X[:, active] - model.mean[active]) / model.std[active]
    n = Z.shape[0]
    n_lists = max(1, min(n, n_lists or int(np.ceil(np.sqrt(n)))))
    # Evenly spaced rows in key order as starting centroids.
    start = np.linspace(0, n - 1, n_lists).round().astype(int)
    centroids = Z[start].copy()
    for _ in range(rounds):
        assign = nearest_centroids(Z, centroids, 1)[:, 0]
        for c in range(n_lists):
            members = Z[assign == c]
            if len(members):
                centroids[c] = members.mean(axis=0)
    assign = nearest_centroids(Z, centroids, 1)[:, 0]
    lists = [np.nonzero(assign == c)[0] for c in range(n_lists)]
    return NearestIndex(model, centroids, lists, int(k), int(min(n_probe, n_lists)))


def nearest_predict_column(index: NearestIndex, *cols) -> Column:
    """Approximate prediction from the indexed nearest context rows (null for bad rows)."""

    def score(*series: pd.Series) -> pd.Series:
        Q, ok = valid_matrix(series)
        out = np.full(Q.shape[0], np.nan)
        if ok.any():
            out[ok] = index.predict(Q[ok])
        values = pd.array(out, dtype="Float64")
        values[~ok] = pd.NA
        return pd.Series(values)

    ship_package()
    udf = F.pandas_udf(score, T.DoubleType())
    return udf(*[F.col(c) if isinstance(c, str) else c for c in (cols or index.model.features)])
