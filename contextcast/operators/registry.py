"""Model registry operators: versions as integers, latest version, pinned models.

A registry is two tables: one row per (model, version) with status, signature
JSON and a string parameter map, and the saved context rows of each version.
Versions are compared as integers ('10' > '9'); exported copies of a version
row count once.
"""

from __future__ import annotations

import json
from hashlib import md5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contextcast.functions.columns import FEATURES, TARGET, version_number
from contextcast.operators import kernel as K


#: Context rows that the models of one job may have together.
MAX_TOGETHER = 1_000_000


class RegistryError(LookupError):
    """A model or version the job needs is not registered or has no context."""


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per (model, integer version); copies of a version row collapse."""
    typed = versions.withColumn("version", version_number("version"))
    return typed.dropDuplicates(["model", "version"])


def latest_versions(versions: DataFrame, name: str | None = None) -> DataFrame:
    """Per model, the row with the greatest integer version, whatever its status.

    ``max_by`` is combined map-side, so a model with many versions never
    gathers in one task.
    """
    typed = versions.withColumn("version", version_number("version"))
    if name is not None:
        typed = typed.where(F.col("model") == F.lit(name))
    others = [c for c in typed.columns if c not in ("model", "version")]
    best = typed.groupBy("model").agg(
        F.max_by(F.struct("version", *others), F.col("version")).alias("_v"))
    return best.select("model", "_v.*")


def signature_inputs(col) -> "F.Column":
    """Ordered input names of a signature JSON ``{"inputs": [{"name", "type"}...]}``."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.from_json(c, "struct<inputs: array<struct<name: string, type: string>>>")
    return F.transform(parsed["inputs"], lambda x: x["name"])


def inferred_signature(rows: DataFrame, features, target: str = TARGET) -> str:
    """Signature JSON with the types that the features and the target have in ``rows``."""
    kind = lambda c: rows.schema[c].dataType.simpleString()
    return json.dumps({"inputs": [{"name": f, "type": kind(f)} for f in features],
                       "outputs": [{"type": kind(target), "tensor-spec": None}]})


def resolve_version(versions: DataFrame, model: str, version: int | None = None) -> dict:
    """The registry row of ``model`` at ``version`` (default: latest) as a dict."""
    rows = distinct_versions(versions).where(F.col("model") == F.lit(model))
    if version is None:
        picked = latest_versions(rows).collect()
    else:
        picked = rows.where(F.col("version") == F.lit(int(version))).collect()
    if not picked:
        raise RegistryError(f"model {model!r} has no version {version if version is not None else ''}".strip())
    row = picked[0].asDict()
    row["params"] = dict(row.get("params") or {})
    return row


def model_features(params: dict) -> list[str]:
    names = [f.strip() for f in (params.get("features") or "").split(",") if f.strip()]
    return names or list(FEATURES)


def version_contexts(contexts: DataFrame, model: str, version: int) -> DataFrame:
    return contexts.where((F.col("model") == F.lit(model)) & (F.col("version") == F.lit(int(version))))


def pinned_model(versions: DataFrame, contexts: DataFrame, model: str = "house_value_icl",
                 version: int | None = None, h: float = 0.5,
                 max_rows: int = K.MAX_CONTEXT_ROWS) -> K.KernelModel:
    """The kernel model of a registered version (default: the latest), of at most
    ``max_rows`` context rows.

    Features come from the version's ``features`` parameter, ensemble size and
    seed from ``n_estimators`` and ``seed``. A version without saved context
    rows (a failed registration) is an error.
    """
    row = resolve_version(versions, model, version)
    params = row["params"]
    features = model_features(params)
    n_est = int(params.get("n_estimators") or 1)
    seed = params.get("seed") or "42"
    ctx = version_contexts(contexts, model, row["version"])
    rows = K.collect_context(ctx, features, TARGET, "block_id", n_est, seed, max_rows=max_rows)
    if len(rows) == 0:
        raise RegistryError(f"{model} version {row['version']} has no saved context")
    m = K.model_from_pandas(rows, features, n_est, h)
    m.meta.update({"model": model, "version": int(row["version"]), "params": params})
    return m


def saved_models(versions: DataFrame, contexts: DataFrame, h: float = 0.5, by_task: bool = False,
                 max_rows: int = K.MAX_CONTEXT_ROWS) -> dict[tuple, K.KernelModel]:
    """The kernel models of all ``versions`` that have a saved context, keyed by
    (model, version, task), with contexts collected in one job.

    Each version keeps its own features, ensemble size and seed; context rows that
    lack one of its features are left out. The task is null unless ``by_task`` is
    set, where every task of a version gets a model of its own. One version may have
    ``max_rows`` context rows and all together ``MAX_TOGETHER``; more are refused
    before any are collected.
    """
    params = {(r["model"], r["version"]): dict(r["params"] or {})
              for r in distinct_versions(versions).select("model", "version", "params").collect()}
    if not params:
        return {}
    wanted = F.struct("model", "version").isin(*[
        F.struct(F.lit(m).alias("model"), F.lit(v).alias("version")) for m, v in params])
    chosen = contexts.where(wanted)
    sizes = chosen.groupBy("model", "version").count().collect()
    large = sorted({r["model"] for r in sizes if r["count"] > max_rows})
    if large:
        raise K.ContextError(f"the contexts of {', '.join(large)} have more than {max_rows} rows")
    if sum(r["count"] for r in sizes) > MAX_TOGETHER:
        raise K.ContextError(f"the contexts of {len(sizes)} versions have more than {MAX_TOGETHER} rows together")
    used = list(dict.fromkeys(f for p in params.values() for f in model_features(p)))
    rows = chosen.select("model", "version", F.col("task") if by_task else F.lit(None).alias("task"),
                         F.col("block_id").alias("_key"), F.col(TARGET).cast("double").alias("_y"),
                         *[F.col(f).cast("double").alias(f) for f in used]).toPandas()
    models = {}
    for (model, version, task), part in rows.groupby(["model", "version", "task"], sort=False, dropna=False):
        settings = params[model, version]
        features, members = model_features(settings), int(settings.get("n_estimators") or 1)
        values = part[[*features, "_y"]].to_numpy(dtype=float, na_value=float("nan"))
        part = part[((values >= 0) & (values < float("inf"))).all(axis=1)]
        if part.empty:
            continue
        frame = part[["_key", "_y", *features]].rename(columns={f: f"_x{i}" for i, f in enumerate(features)})
        seed = settings.get("seed") or "42"
        frame["_members"] = [[md5(f"{seed}:member:{e}:{key}".encode()).hexdigest() for e in range(1, members + 1)]
                             for key in frame["_key"]]
        fitted = K.model_from_pandas(frame, features, members, h)
        fitted.meta.update({"model": model, "version": int(version), "params": settings})
        models[model, int(version), task if isinstance(task, str) else None] = fitted
    return models


def pinned_models(versions: DataFrame, contexts: DataFrame, h: float = 0.5,
                  skip_task_models: bool = True, max_rows: int = K.MAX_CONTEXT_ROWS) -> tuple[dict, dict]:
    """Latest version of every registered model, and the kernel model of each.

    Returns ``({model: version}, {model: KernelModel})``. Models served per
    task (a ``task_column`` parameter) and versions without a saved context
    get no kernel model.
    """
    latest = latest_versions(versions)
    numbers = {r["model"]: int(r["version"]) for r in latest.select("model", "version").collect()}
    if skip_task_models:
        latest = latest.where(F.col("params")["task_column"].isNull())
    return numbers, {m: k for (m, _, _), k in saved_models(latest, contexts, h, max_rows=max_rows).items()}


RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("logged_at", T.TimestampType()),
])
