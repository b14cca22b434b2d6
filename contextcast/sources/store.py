"""Durable tables the jobs write: the model store and snapshot tables.

Everything is plain Parquet under one root, written with Spark's commit
protocol, so the store lives on any shared filesystem and survives the loss of
an executor mid-write (a failed write leaves no committed files).

* ``ModelStore`` keeps versioned contexts. A version's context rows are written
  first (partitioned by model and version, so loading one version prunes all
  others); its version row is appended last. Both carry the id of their save, and
  only context rows whose save finished are read, so a save that was interrupted
  and repeated leaves no rows behind. Versions are immutable integers from 1 and
  each model has one writer.
* ``SnapshotTable`` gives a table, or one part of it, atomic replacement: each
  write creates a new snapshot folder and then appends one row to the table's
  snapshot log; readers take the newest logged snapshot and the parts replaced
  since. A crashed write is never visible.
* ``MergeOnReadTable`` takes keyed upserts as appended deltas (O(batch) each)
  and merges them when read, compacting every few deltas into a new base.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contextcast.operators.registry import RUN_SCHEMA, RegistryError, distinct_versions

VERSION_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("input_example", T.StringType()),
    T.StructField("save_id", T.StringType()),
])

CONTEXT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("task", T.StringType()),
    T.StructField("block_id", T.LongType()),
    T.StructField("MedInc", T.DoubleType()),
    T.StructField("HouseAge", T.DoubleType()),
    T.StructField("AveRooms", T.DoubleType()),
    T.StructField("AveOccup", T.DoubleType()),
    T.StructField("Population", T.DoubleType()),
    T.StructField("MedHouseVal", T.DoubleType()),
])

#: Where context rows of tables with other columns keep their features and label.
OTHER_VALUES = [T.StructField("inputs", T.MapType(T.StringType(), T.DoubleType())), T.StructField("label", T.DoubleType())]

SAVE_ID = T.StructField("save_id", T.StringType())


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder with a schema; an absent folder reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class ModelStore:
    """Versioned contexts, version rows and run records under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def contexts_path(self) -> str:
        return f"{self.root}/contexts"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    # ---- reading ------------------------------------------------------------
    def versions(self) -> DataFrame:
        return read_or_empty(self.spark, self.versions_path, VERSION_SCHEMA)

    def contexts(self) -> DataFrame:
        """Context rows of finished saves."""
        rows = read_or_empty(self.spark, self.contexts_path, T.StructType([*CONTEXT_SCHEMA.fields, SAVE_ID]))
        keys = ["model", "version", "save_id"]
        return rows.join(self.versions().select(*keys), keys, "left_semi").select(*CONTEXT_SCHEMA.fieldNames())

    def runs(self) -> DataFrame:
        return read_or_empty(self.spark, self.runs_path, RUN_SCHEMA)

    def next_version(self, model: str) -> int:
        top = (self.versions().where(F.col("model") == F.lit(model))
               .agg(F.max("version").alias("v")).collect()[0]["v"])
        return 1 if top is None else int(top) + 1

    def load(self, model: str, version: int | None = None) -> DataFrame:
        """Context rows of a version (default: latest), with its ensemble size and
        seed. Naming an older version is a rollback."""
        versions = self.versions().where(F.col("model") == F.lit(model))
        if version is None:
            top = versions.agg(F.max("version").alias("v")).collect()[0]["v"]
            if top is None:
                raise RegistryError(f"model {model!r} has no version")
            version = int(top)
        return load_version(versions, self.contexts(), model, int(version))

    def load_examples(self, model: str, version: int) -> tuple[DataFrame, dict, list[str]]:
        """Context rows of a version of any table, its parameters and its example rows.

        The rows have the key, the features and the label under their own names; the
        features have the types of the signature.
        """
        row = self.versions().where((F.col("model") == F.lit(model)) & (F.col("version") == F.lit(int(version)))).first()
        if row is None:
            raise RegistryError(f"model {model!r} has no version {version}")
        params, inputs = row["params"], json.loads(row["signature"])["inputs"]
        stored = read_or_empty(self.spark, self.contexts_path, T.StructType([*CONTEXT_SCHEMA.fields, SAVE_ID, *OTHER_VALUES]))
        own = stored.where((F.col("model") == F.lit(model)) & (F.col("version") == F.lit(int(version)))
                           & (F.col("save_id") == F.lit(row["save_id"])))
        rows = own.select(F.col("block_id").alias(params["key"]),
                          *[F.col("inputs")[i["name"]].cast(i["type"]).alias(i["name"]) for i in inputs],
                          F.col("label").alias(params["target"]))
        return rows, params, [json.dumps(e) for e in json.loads(row["input_example"])]

    # ---- writing ------------------------------------------------------------
    def import_registry(self, versions: DataFrame, contexts: DataFrame) -> "ModelStore":
        """Seed the store from exported registry tables (copies collapse)."""
        save_id = F.lit(uuid.uuid4().hex).alias("save_id")
        contexts.select(*[F.col(f.name).cast(f.dataType) for f in CONTEXT_SCHEMA.fields], save_id) \
            .write.mode("append").partitionBy("model", "version").parquet(self.contexts_path)
        distinct_versions(versions).select(
            *[F.col(f.name).cast(f.dataType) for f in VERSION_SCHEMA.fields[:-2]],
            F.lit(None).cast("string").alias("input_example"), save_id) \
            .write.mode("append").parquet(self.versions_path)
        return self

    def save(self, model: str, context: DataFrame, params: dict, signature: str,
             status: str = "READY", task_col: str | None = None) -> int:
        """Save ``context`` as the next version of ``model``; returns the version.

        Context rows are committed before the version row, so the version is
        never visible without its context. An existing version is never
        overwritten, and an empty context is refused. The version row keeps the
        first three context rows, without the label, as an input example.
        """
        inputs = [f.name for f in CONTEXT_SCHEMA.fields[4:-1] if f.name in context.columns]
        example = context.orderBy("block_id").select(F.to_json(F.struct(*inputs)).alias("row")).limit(3).collect()
        if not example:
            raise RegistryError(f"the context of {model!r} has no rows")
        save_id = uuid.uuid4().hex
        version = self.next_version(model)
        cols = []
        for f in CONTEXT_SCHEMA.fields:
            if f.name == "model":
                cols.append(F.lit(model).alias("model"))
            elif f.name == "version":
                cols.append(F.lit(version).cast("int").alias("version"))
            elif f.name == "task":
                src = F.col(task_col) if task_col else F.lit(None)
                cols.append(src.cast("string").alias("task"))
            elif f.name in context.columns:
                cols.append(F.col(f.name).cast(f.dataType))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        context.select(*cols, F.lit(save_id).alias("save_id")).write.mode("append").partitionBy("model", "version") \
            .parquet(self.contexts_path)
        self._publish(model, version, status, signature, params, [r["row"] for r in example], save_id)
        return version

    def save_examples(self, model: str, context: DataFrame, key: str, features, target: str, params: dict,
                      signature: str, examples: list[str]) -> int:
        """Save context rows of a table with any columns as the next version of ``model``.

        ``examples`` are JSON objects of the features, kept with the version so that a
        reloaded one can be tried out. Commits like ``save``.
        """
        if context.isEmpty():
            raise RegistryError(f"the context of {model!r} has no rows")
        save_id, version = uuid.uuid4().hex, self.next_version(model)
        values = F.create_map(*[x for f in features for x in (F.lit(f), F.col(f"`{f}`").cast("double"))])
        context.select(
            F.lit(model).alias("model"), F.lit(version).alias("version"), F.col(f"`{key}`").cast("long").alias("block_id"),
            values.alias("inputs"), F.col(f"`{target}`").cast("double").alias("label"), F.lit(save_id).alias("save_id")) \
            .write.mode("append").partitionBy("model", "version").parquet(self.contexts_path)
        self._publish(model, version, "READY", signature, {**params, "key": key, "target": target}, examples, save_id)
        return version

    def _publish(self, model: str, version: int, status: str, signature: str, params: dict, examples: list[str],
                 save_id: str) -> None:
        """Append the version row, which makes the context rows of ``save_id`` visible."""
        row = [(model, version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, signature,
                {str(k): str(v) for k, v in params.items()}, "[" + ", ".join(examples) + "]", save_id)]
        self.spark.createDataFrame(row, VERSION_SCHEMA).write.mode("append").parquet(self.versions_path)

    def append_run(self, run_name: str, model: str, version: int, metrics: dict,
                   params: dict) -> str:
        """Append one run record; earlier records are never changed."""
        run_id = uuid.uuid4().hex
        row = [(run_id, run_name, model, int(version), {k: float(v) for k, v in metrics.items()},
                {str(k): str(v) for k, v in params.items()},
                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, RUN_SCHEMA).write.mode("append").parquet(self.runs_path)
        return run_id


def load_version(versions: DataFrame, contexts: DataFrame, model: str, version: int) -> DataFrame:
    """Context rows of (model, version) with ``n_estimators`` and ``seed`` as integers.

    The version row is joined to its context rows; an absent version or one
    without saved context fails the job.
    """
    vrow = (distinct_versions(versions)
            .where((F.col("model") == F.lit(model)) & (F.col("version") == F.lit(version)))
            .select("model", "version",
                    F.col("params")["n_estimators"].try_cast("int").alias("n_estimators"),
                    F.col("params")["seed"].try_cast("int").alias("seed")))
    ctx = contexts.where((F.col("model") == F.lit(model)) & (F.col("version") == F.lit(version)))
    out = ctx.join(F.broadcast(vrow), ["model", "version"], "inner")
    if out.limit(1).count() == 0:
        raise RegistryError(f"{model} version {version} has no saved context")
    return out.select("model", "version", "task", "block_id", "MedInc", "HouseAge", "AveRooms",
                      "AveOccup", "Population", "MedHouseVal", "n_estimators", "seed")


class SnapshotTable:
    """A table replaced atomically, whole or by the rows of one value of
    ``partition_by``: snapshot folders plus an append-only log."""

    LOG_SCHEMA = T.StructType([
        T.StructField("snapshot", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("part", T.StringType()),
    ])

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by

    @property
    def log_path(self) -> str:
        return f"{self.root}/_snapshots"

    def _live(self) -> tuple:
        """The newest whole snapshot, and per replaced part its newest snapshot since."""
        log = read_or_empty(self.spark, self.log_path, self.LOG_SCHEMA)
        newest = log.groupBy("part").agg(F.max_by("path", "snapshot").alias("path"),
                                         F.max("snapshot").alias("snapshot")).collect()
        whole = next((r for r in newest if r["part"] is None), None)
        return whole, [r for r in newest if r["part"] is not None and r["snapshot"] > whole["snapshot"]]

    def exists(self) -> bool:
        return self._live()[0] is not None

    def read(self) -> DataFrame:
        whole, parts = self._live()
        if whole is None:
            return self.spark.createDataFrame([], self.schema)

        def rows(path):
            # Partition columns come back last from a partitioned folder: keep schema order.
            return self.spark.read.schema(self.schema).parquet(path).select(*self.schema.fieldNames())

        out = rows(whole["path"])
        if parts:
            out = out.where(~F.coalesce(F.col(self.partition_by).isin([p["part"] for p in parts]), F.lit(False)))
        for p in parts:
            out = out.unionByName(rows(p["path"]))
        return out

    def create_if_absent(self) -> "SnapshotTable":
        if not self.exists():
            self.replace(self.spark.createDataFrame([], self.schema))
        return self

    def adopt(self, path: str) -> int:
        """Take the Parquet files at ``path`` as the table's content, where they are.
        They are read, never changed."""
        return self._log(path)

    def replace(self, df: DataFrame, part: str | None = None) -> int:
        """Write ``df`` as the new content, or as the new rows of ``part`` (a value of
        ``partition_by``, which all of ``df`` has); visible only once fully committed."""
        path = f"{self.root}/snapshot-{uuid.uuid4().hex}"
        writer = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write
        if self.partition_by and part is None:
            # Readers filtering on the partition column read only its folders.
            writer = writer.partitionBy(self.partition_by)
        writer.mode("errorifexists").parquet(path)
        return self._log(path, part)

    def _log(self, path: str, part: str | None = None) -> int:
        whole, parts = self._live()
        snapshot = 1 + max([r["snapshot"] for r in [whole, *parts] if r], default=0)
        log = [(snapshot, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), part)]
        self.spark.createDataFrame(log, self.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        return snapshot


class MergeOnReadTable:
    """A keyed table upserted by appending deltas and merged when read.

    Each ``apply`` writes one delta folder and then logs it under its epoch, so
    an upsert costs O(batch) and a replayed epoch is skipped. ``read`` merges
    the newest base with the deltas logged after it by ``merge`` (for the
    curated block table: the greatest row per key, which makes order and
    batching irrelevant). ``compact`` folds the deltas into a new base once
    there are more than ``max_deltas``; unlogged folders left by a crash are
    never read.
    """

    LOG_SCHEMA = T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ])

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge,
                 max_deltas: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.max_deltas = max_deltas

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def _log(self):
        return read_or_empty(self.spark, self.log_path, self.LOG_SCHEMA).collect()

    def _append_log(self, kind: str, epoch: int, path: str) -> None:
        row = [(kind, int(epoch), path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, self.LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    def _live(self, log):
        bases = [r for r in log if r["kind"] == "base"]
        base = max(bases, key=lambda r: r["epoch"]) if bases else None
        floor = base["epoch"] if base else -1
        deltas = sorted((r for r in log if r["kind"] == "delta" and r["epoch"] > floor),
                        key=lambda r: r["epoch"])
        return base, deltas

    def apply(self, rows: DataFrame, epoch: int) -> bool:
        """Append ``rows`` as the delta of ``epoch``; False when already applied."""
        if any(r["kind"] == "delta" and r["epoch"] == epoch for r in self._log()):
            return False
        path = f"{self.root}/delta-{int(epoch):010d}-{uuid.uuid4().hex[:8]}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("errorifexists").parquet(path)
        self._append_log("delta", epoch, path)
        return True

    def read(self) -> DataFrame:
        base, deltas = self._live(self._log())
        paths = ([base["path"]] if base else []) + [d["path"] for d in deltas]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths))

    def compact(self, force: bool = False) -> bool:
        """Fold the deltas into a new base when there are more than ``max_deltas``."""
        base, deltas = self._live(self._log())
        if not deltas or (len(deltas) <= self.max_deltas and not force):
            return False
        path = f"{self.root}/base-{int(deltas[-1]['epoch']):010d}-{uuid.uuid4().hex[:8]}"
        self.read().write.mode("errorifexists").parquet(path)
        self._append_log("base", deltas[-1]["epoch"], path)
        return True
