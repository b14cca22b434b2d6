"""The in-context kernel predictor.

A model is its context: a small set of labeled rows plus the per-feature mean
and population standard deviation of that context. Nothing is trained.

For a query row ``q`` and context row ``i``, with features standardized by the
context statistics (a feature with zero deviation is ignored)::

    d_i = sum_f (q_f - x_if)^2
    w_i = exp(-(d_i - min_j d_j) / (2 h^2))
    prediction = sum_i w_i y_i / sum_i w_i

This is Nadaraya-Watson kernel regression with a Gaussian kernel; subtracting
the minimum distance keeps the weights from underflowing, so a query far from
every context row still gets the target of its nearest rows. An ensemble of
``E`` members averages members that each keep the ``ceil(0.8 n)`` context rows
smallest by ``md5('<seed>:member:<e>:<key>')`` (all rows when ``E`` is 1).

Execution: the context is bounded (``max_rows``, checked before it is
collected) and shipped to the executors with the scoring function. Query rows
are scored where they lie, in Arrow batches, with NumPy: a block of query rows
against the whole context is one distance matrix and one fixed-order weighted
sum per ensemble member, so scoring adds no shuffle and no per-row Python, and
a row's prediction does not depend on the batch it arrives in. Contexts of
many tasks beyond the bound are scored by a salted cogroup instead
(``predict_by_task``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contextcast.functions.columns import FEATURES, TARGET, all_finite, all_valid, seeded_digest
from contextcast.session import ship_package

# Largest context collected into one model; beyond it a context is refused
# rather than silently sampled.
MAX_CONTEXT_ROWS = 100_000

# Cells of the (query rows x context rows) matrix handled at once per task.
_BLOCK_CELLS = 2_000_000

# Below this, a member's weight sum is recomputed with its own minimum distance.
_UNDERFLOW = 1e-250


class ContextError(ValueError):
    """The context is empty or larger than the configured bound."""


def member_size(n: int) -> int:
    """ceil(0.8 n), computed exactly in integers."""
    return (4 * n + 4) // 5


@dataclass
class KernelModel:
    """A fitted context: examples, statistics, ensemble membership, bandwidth."""

    features: list[str]
    ids: np.ndarray
    X: np.ndarray
    y: np.ndarray
    mean: np.ndarray
    std: np.ndarray
    members: np.ndarray
    h: float = 0.5
    labels: np.ndarray | None = None
    meta: dict = field(default_factory=dict)
    signed: bool = False

    @property
    def n(self) -> int:
        return int(self.ids.shape[0])

    @property
    def n_estimators(self) -> int:
        return int(self.members.shape[0])

    # ---- numerics -------------------------------------------------------
    def _standardize(self, Q: np.ndarray):
        active = self.std > 0
        Zc = (self.X[:, active] - self.mean[active]) / self.std[active]
        Zq = (Q[:, active] - self.mean[active]) / self.std[active]
        return Zq, Zc

    def distances(self, Q: np.ndarray) -> np.ndarray:
        Zq, Zc = self._standardize(Q)
        D = np.zeros((Q.shape[0], self.n))
        for f in range(Zc.shape[1]):
            diff = Zq[:, f][:, None] - Zc[:, f][None, :]
            D += diff * diff
        return D

    def weights(self, D: np.ndarray) -> np.ndarray:
        scale = 1.0 / (2.0 * self.h * self.h)
        return np.exp(-(D - D.min(axis=1, keepdims=True)) * scale)

    def _predict_block(self, Q: np.ndarray) -> np.ndarray:
        D = self.distances(Q)
        W = self.weights(D)
        M = self.members.T.astype(np.float64)
        # einsum without BLAS sums each row in a fixed order, so a row's
        # prediction is bit-for-bit the same whatever batch it arrives in.
        num = np.einsum("bn,ne->be", W, M * self.y[:, None], optimize=False)
        den = np.einsum("bn,ne->be", W, M, optimize=False)
        low = den < _UNDERFLOW
        if low.any():
            scale = 1.0 / (2.0 * self.h * self.h)
            for b, e in zip(*np.nonzero(low)):
                keep = self.members[e]
                d = D[b, keep]
                w = np.exp(-(d - d.min()) * scale)
                num[b, e] = (w * self.y[keep]).sum()
                den[b, e] = w.sum()
        return (num / den).mean(axis=1)

    def _rows(self, n_rows: int) -> int:
        return max(1, _BLOCK_CELLS // max(1, self.n))

    def predict(self, Q: np.ndarray) -> np.ndarray:
        """Predictions for a matrix of raw feature values (one row per query)."""
        out = np.empty(Q.shape[0])
        step = self._rows(Q.shape[0])
        for start in range(0, Q.shape[0], step):
            out[start:start + step] = self._predict_block(Q[start:start + step])
        return out

    def predict_nearest(self, Q: np.ndarray, k: int) -> np.ndarray:
        """Whole-context kernel prediction from only the ``k`` nearest context
        rows of each query. The weights of farther rows are at most
        exp(-(d_k - d_1) / 2h^2) each, so with a sharp kernel the result is close
        to the full prediction, at a fraction of the exp/sum work."""
        k = min(int(k), self.n)
        out = np.empty(Q.shape[0])
        scale = 1.0 / (2.0 * self.h * self.h)
        step = self._rows(Q.shape[0])
        for start in range(0, Q.shape[0], step):
            D = self.distances(Q[start:start + step])
            idx = np.argpartition(D, k - 1, axis=1)[:, :k] if k < self.n else np.argsort(D, axis=1)
            Dk = np.take_along_axis(D, idx, axis=1)
            W = np.exp(-(Dk - Dk.min(axis=1, keepdims=True)) * scale)
            out[start:start + step] = (W * self.y[idx]).sum(axis=1) / W.sum(axis=1)
        return out

    def class_probabilities(self, Q: np.ndarray) -> np.ndarray:
        """Normalized whole-context weights summed per class (columns follow ``classes``)."""
        classes = self.classes
        onehot = (self.labels[:, None] == classes[None, :]).astype(np.float64)
        out = np.empty((Q.shape[0], len(classes)))
        step = self._rows(Q.shape[0])
        for start in range(0, Q.shape[0], step):
            W = self.weights(self.distances(Q[start:start + step]))
            probs = np.einsum("bn,nc->bc", W, onehot, optimize=False)
            out[start:start + step] = probs / W.sum(axis=1, keepdims=True)
        return out

    @property
    def classes(self) -> np.ndarray:
        return np.array(sorted(set(self.labels.tolist())), dtype=object)

    def top_weights(self, Q: np.ndarray, k: int):
        """Indices and normalized weights of the ``k`` heaviest context rows per query
        (ties go to the smaller key)."""
        by_key = np.argsort(self.ids, kind="stable")
        idx = np.empty((Q.shape[0], min(k, self.n)), dtype=np.int64)
        wts = np.empty(idx.shape)
        step = self._rows(Q.shape[0])
        for start in range(0, Q.shape[0], step):
            W = self.weights(self.distances(Q[start:start + step]))
            W = W / W.sum(axis=1, keepdims=True)
            Wk = W[:, by_key]
            order = np.argsort(-Wk, axis=1, kind="stable")[:, :idx.shape[1]]
            idx[start:start + step] = by_key[order]
            wts[start:start + step] = np.take_along_axis(Wk, order, axis=1)
        return idx, wts


def valid_matrix(frames, signed: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Stack feature Series into a matrix and flag rows that can be scored: all values
    are finite and, unless ``signed``, not negative."""
    Q = np.column_stack([pd.to_numeric(s, errors="coerce").to_numpy(dtype=np.float64, na_value=np.nan)
                         for s in frames])
    ok = np.isfinite(Q).all(axis=1) & (signed | (Q >= 0).all(axis=1))
    return Q, ok


def _masked(values: np.ndarray, ok: np.ndarray) -> pd.Series:
    out = pd.array(values, dtype="Float64")
    out[~ok] = pd.NA
    return pd.Series(out)


def collect_context(context: DataFrame, features=FEATURES, target: str = TARGET,
                    key: str = "block_id", n_estimators: int = 1, seed=42,
                    label_col: str | None = None, extra=(),
                    max_rows: int = MAX_CONTEXT_ROWS, signed: bool = False) -> pd.DataFrame:
    """Collect a bounded context (at most ``max_rows`` rows, checked) as pandas.

    Rows with a null, NaN, infinite or negative feature (or target, for a
    regression context) are left out; ``signed`` allows negative ones. Ensemble membership digests are computed
    in Spark from each key. ``extra`` columns are carried along, e.g. a task or
    an ordering digest.
    """
    features = list(features)
    cols = [F.col(key).alias("_key")]
    cols += [F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)]
    cols.append(F.col(target).cast("double").alias("_y"))
    if label_col is not None:
        cols.append(F.col(label_col).cast("string").alias("_label"))
    cols.append(F.array(*[seeded_digest(seed, f"member:{e}", F.col(key))
                          for e in range(1, int(n_estimators) + 1)]).alias("_members"))
    cols += [F.col(c) for c in extra]
    checked = features + ([target] if label_col is None else [])
    usable = all_finite(checked) if signed else all_valid(checked)
    rows = context.where(usable).select(*cols).limit(max_rows + 1).toPandas()
    if len(rows) > max_rows:
        raise ContextError(f"context has more than {max_rows} rows")
    return rows


def fit(context: DataFrame, features=FEATURES, target: str = TARGET, key: str = "block_id",
        n_estimators: int = 1, seed=42, h: float = 0.5, label_col: str | None = None,
        max_rows: int = MAX_CONTEXT_ROWS, signed: bool = False) -> KernelModel:
    """Fit a model from a context DataFrame (bounded, checked, then collected)."""
    rows = collect_context(context, features, target, key, n_estimators, seed, label_col,
                           max_rows=max_rows, signed=signed)
    return model_from_pandas(rows, features, n_estimators, h, signed)


def model_from_pandas(rows: pd.DataFrame, features, n_estimators: int = 1,
                      h: float = 0.5, signed: bool = False) -> KernelModel:
    """Build a model from collected context rows (see ``collect_context``)."""
    if len(rows) == 0:
        raise ContextError("context is empty")
    rows = rows.sort_values("_key", kind="stable").reset_index(drop=True)
    ids = rows["_key"].to_numpy(dtype=np.int64)
    X = rows[[f"_x{i}" for i in range(len(features))]].to_numpy(dtype=np.float64)
    y = rows["_y"].to_numpy(dtype=np.float64, na_value=np.nan) if "_y" in rows else np.zeros(len(ids))
    labels = rows["_label"].to_numpy(dtype=object) if "_label" in rows else None
    mean = X.mean(axis=0)
    std = X.std(axis=0)
    std[np.ptp(X, axis=0) == 0] = 0.0
    n = len(ids)
    members = np.ones((max(1, n_estimators), n), dtype=bool)
    if n_estimators > 1:
        k = member_size(n)
        digests = np.array([list(d) for d in rows["_members"]], dtype=object)
        for e in range(n_estimators):
            order = sorted(range(n), key=lambda i: (digests[i][e], ids[i]))
            mask = np.zeros(n, dtype=bool)
            mask[order[:k]] = True
            members[e] = mask
    return KernelModel(list(features), ids, X, y, mean, std, members, float(h), labels, signed=signed)


# ---- Spark surface -----------------------------------------------------------

def predict_column_udf(model: KernelModel):
    """The vectorized scoring function of ``model`` as a pandas UDF."""

    def score(*series: pd.Series) -> pd.Series:
        Q, ok = valid_matrix(series, model.signed)
        out = np.full(Q.shape[0], np.nan)
        if ok.any():
            out[ok] = model.predict(Q[ok])
        return _masked(out, ok)

    ship_package()
    return F.pandas_udf(score, T.DoubleType())


def predict_column(model: KernelModel, *cols) -> Column:
    """A column with the model's prediction for the given feature columns.

    Null when any feature is null, NaN, infinite or, for a model of unsigned values,
    negative.
    """
    args = [F.col(c) if isinstance(c, str) else c for c in (cols or model.features)]
    return predict_column_udf(model)(*args)


def predict(model: KernelModel, df: DataFrame, features=None, out: str = "prediction") -> DataFrame:
    """Append the model's prediction to every row of ``df`` (no shuffle)."""
    return df.withColumn(out, predict_column(model, *(features or model.features)))


def probability_column(model: KernelModel, *cols) -> Column:
    """Struct of class probabilities, one double field per class in sorted order."""
    classes = [str(c) for c in model.classes]
    schema = T.StructType([T.StructField(f"p_{c}", T.DoubleType()) for c in classes])

    def score(*series: pd.Series) -> pd.DataFrame:
        Q, ok = valid_matrix(series)
        P = np.full((Q.shape[0], len(classes)), np.nan)
        if ok.any():
            P[ok] = model.class_probabilities(Q[ok])
        return pd.DataFrame({f"p_{c}": _masked(P[:, j], ok) for j, c in enumerate(classes)})

    ship_package()
    udf = F.pandas_udf(score, schema)
    args = [F.col(c) if isinstance(c, str) else c for c in (cols or model.features)]
    return udf(*args)


def per_task_column(models: dict, task, *cols) -> Column:
    """Prediction from the context of each row's own task; null for an unknown task.

    ``models`` maps task -> KernelModel; each context is bounded. When ``cols`` are
    names, a model reads its own features among them, in its own order; otherwise
    all models read all columns.
    """
    def places(model: KernelModel) -> list[int] | None:
        if not all(isinstance(c, str) for c in cols):
            return list(range(len(cols)))
        return [cols.index(f) for f in model.features] if set(model.features) <= set(cols) else None

    reads = {name: places(model) for name, model in models.items()}

    def score(tasks: pd.Series, *series: pd.Series) -> pd.Series:
        out, scored = np.full(len(tasks), np.nan), np.zeros(len(tasks), dtype=bool)
        codes, names = pd.factorize(tasks)
        order = np.argsort(codes, kind="stable")
        bounds = np.searchsorted(codes[order], np.arange(len(names) + 1))
        for name, lo, hi in zip(names, bounds, bounds[1:]):
            if reads.get(name) is None:
                continue
            rows = order[lo:hi]
            Q, ok = valid_matrix([series[i].iloc[rows] for i in reads[name]])
            if ok.any():
                out[rows[ok]] = models[name].predict(Q[ok])
                scored[rows[ok]] = True
        return _masked(out, scored)

    ship_package()
    udf = F.pandas_udf(score, T.DoubleType())
    task = F.col(task) if isinstance(task, str) else task
    return udf(task, *[F.col(c) if isinstance(c, str) else c for c in cols])


def nearest_rows(model: KernelModel, df: DataFrame, key: str, k: int = 3,
                 features=None) -> DataFrame:
    """Rows ``(key, rank, block_id, MedHouseVal, weight)``: the ``k`` context rows
    with the greatest normalized weight for each query (ties: smaller block_id).
    Queries with any bad feature give no rows."""
    features = list(features or model.features)
    schema = T.StructType([
        T.StructField(key, df.schema[key].dataType),
        T.StructField("rank", T.IntegerType()),
        T.StructField("block_id", T.LongType()),
        T.StructField("MedHouseVal", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ])

    def explain(batches):
        for pdf in batches:
            Q, ok = valid_matrix([pdf[f] for f in features])
            if not ok.any():
                continue
            idx, wts = model.top_weights(Q[ok], k)
            keys = pdf[key].to_numpy()[ok]
            kk = idx.shape[1]
            yield pd.DataFrame({
                key: np.repeat(keys, kk),
                "rank": np.tile(np.arange(1, kk + 1, dtype=np.int32), len(keys)),
                "block_id": model.ids[idx].reshape(-1),
                "MedHouseVal": model.y[idx].reshape(-1),
                "weight": wts.reshape(-1),
            })

    ship_package()
    return df.select(key, *features).mapInPandas(explain, schema)


def predict_by_task(queries: DataFrame, contexts: DataFrame, task: str, key: str = "block_id",
                    features=FEATURES, target: str = TARGET, h: float = 0.5, seed=42,
                    n_estimators: int = 1, out: str = "prediction",
                    max_rows: int = MAX_CONTEXT_ROWS, rows_per_group: int = 200_000) -> DataFrame:
    """Append each query's prediction from its own task's context.

    Contexts within ``max_rows`` in total are collected (checked) and shipped
    with the scoring function, so query rows are not shuffled. Beyond that the
    job runs as a salted cogroup: each task's queries are split into
    ``ceil(n_task / rows_per_group)`` buckets by key hash, the task's context
    is copied to each of its buckets, and every (task, bucket) group is scored
    on its own -- no group holds more than ``rows_per_group`` query rows or
    one task's context, however skewed the tasks are. A query whose task has
    no context, or with a bad feature, gets a null prediction.
    """
    features = list(features)
    try:
        rows = collect_context(contexts, features, target, key, n_estimators, seed,
                               extra=[task], max_rows=max_rows)
    except ContextError:
        rows = None
    if rows is not None:
        models = {t: model_from_pandas(r.drop(columns=[task]), features, n_estimators, h)
                  for t, r in rows.groupby(task, sort=False)}
        return queries.withColumn(out, per_task_column(models, task, *features))
    return _predict_by_task_cogroup(queries, contexts, task, key, features, target, h, seed,
                                    n_estimators, out, rows_per_group)


def _predict_by_task_cogroup(queries, contexts, task, key, features, target, h, seed,
                             n_estimators, out, rows_per_group) -> DataFrame:
    keyed = queries.withColumn("_task", F.col(task))
    sizes = keyed.groupBy("_task").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_group)).cast("int").alias("_buckets"))
    q = (keyed.join(sizes, "_task")
         .withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.col("_buckets")).cast("int"))
         .drop("_buckets"))
    ctx_cols = [F.col(task).alias("_task"), F.col(key).alias("_key")]
    ctx_cols += [F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)]
    ctx_cols += [F.col(target).cast("double").alias("_y"),
                 F.array(*[seeded_digest(seed, f"member:{e}", F.col(key))
                           for e in range(1, n_estimators + 1)]).alias("_members")]
    c = (contexts.where(all_valid(features + [target])).select(*ctx_cols)
         .join(sizes, "_task")
         .withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)))
         .drop("_buckets"))
    schema = T.StructType(queries.schema.fields + [T.StructField(out, T.DoubleType())])
    names = [f.name for f in queries.schema.fields]

    def score(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        result = qpdf[names].copy()
        preds = np.full(len(qpdf), np.nan)
        Q, ok = valid_matrix([qpdf[f] for f in features])
        if len(cpdf) and ok.any():
            model = model_from_pandas(cpdf.drop(columns=["_task", "_bucket"]).reset_index(drop=True),
                                      features, n_estimators, h)
            preds[ok] = model.predict(Q[ok])
        result[out] = _masked(preds, ~np.isnan(preds)).to_numpy()
        return result

    ship_package()
    scored = (q.groupBy("_task", "_bucket")
              .cogroup(c.groupBy("_task", "_bucket"))
              .applyInPandas(score, schema))
    # Queries with a null task meet no context; keep them with a null prediction.
    unmatched = queries.where(F.col(task).isNull()).withColumn(out, F.lit(None).cast("double"))
    return scored.unionByName(unmatched)
