"""Data-quality jobs over the raw block loads: scan, projection, signature
conformance, curation with quarantine, validation and load latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contextcast.functions.columns import FEATURES, TARGET, invalid_reason, normalize_name, utc_date
from contextcast.operators import blocks as B
from contextcast.operators.registry import resolve_version
from contextcast.plans import sql_parts as S
from contextcast.session import run_folder
from contextcast.sources.store import SnapshotTable
from contextcast.sources.tables import labeled_scan as scan_files
from contextcast.sources.tables import check_columns_of_files, read_table, schema_of, table_path

CURATED_SCHEMA = T.StructType(
    schema_of("housing_blocks").fields
    + [T.StructField("labeled", T.BooleanType()), T.StructField("valid", T.BooleanType())])

QUARANTINE_SCHEMA = T.StructType(
    schema_of("housing_blocks").fields + [T.StructField("reason", T.StringType())])


def labeled_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The labeled block table exactly as stored, read with an explicit schema;
    a file whose columns differ by name or type fails the job."""
    return scan_files(spark, table_path(tables, "housing_blocks"), schema_of("housing_blocks"))


class MissingColumn(KeyError):
    """A requested column is not in the table."""


def project_features(df: DataFrame, key: str, features, target: str | None = None) -> DataFrame:
    """Key, features in the given order and target, cast to double; every other
    column dropped. Names match in any letter case and are output as requested;
    values (nulls, NaN, infinity) pass through unchanged."""
    by_lower = {c.lower(): c for c in df.columns}

    def find(name):
        if name.lower() not in by_lower:
            raise MissingColumn(f"column {name!r} not found among {df.columns}")
        return F.col(by_lower[name.lower()])

    cols = [find(key).alias(key)] + [find(f).cast("double").alias(f) for f in features]
    if target is not None:
        cols.append(find(target).cast("double").alias(target))
    return df.select(*cols)


def feature_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Block key, the four features in order and the target, as doubles."""
    return project_features(read_table(spark, tables, "housing_blocks"), "block_id", FEATURES, TARGET)


def signature_reason(cols) -> "F.Column":
    """'<name>:null|nan|infinite|negative' for the first failing column, else null."""
    out = None
    for c in cols:
        v = F.col(c)
        cond = (F.when(v.isNull(), F.lit(f"{c}:null"))
                .when(F.isnan(v), F.lit(f"{c}:nan"))
                .when((v == float("inf")) | (v == float("-inf")), F.lit(f"{c}:infinite"))
                .when(v < 0, F.lit(f"{c}:negative")))
        out = cond if out is None else F.coalesce(out, cond)
    return out


def conform_to_signature(df: DataFrame, inputs, keep=("block_id", "ingested_at")) -> DataFrame:
    """Columns found by name (any case, any position), cast to double in
    signature order, with a reason for every row that cannot be scored."""
    by_lower = {c.lower(): c for c in df.columns}
    absent = [i for i in inputs if i.lower() not in by_lower]
    if absent:
        raise MissingColumn(f"columns {absent} of the signature are not in the table")
    cols = [F.col(by_lower[i.lower()]).cast("double").alias(i) for i in inputs]
    return df.select(*[F.col(k) for k in keep], *cols).withColumn("reason", signature_reason(inputs))


def signature_check(spark: SparkSession, tables: str, model: str = "house_value_icl",
                    version: int = 8) -> DataFrame:
    """Every block row conformed to a version's input signature, with a reason
    for rows that cannot be scored. No row is dropped."""
    row = resolve_version(read_table(spark, tables, "model_versions"), model, version)
    parsed = spark.createDataFrame([(row["signature"],)], "s string").select(
        F.from_json("s", "struct<inputs: array<struct<name: string, type: string>>>")["inputs"]
        .alias("inputs")).collect()[0]["inputs"]
    inputs = [r["name"] for r in parsed]
    # The stored schema, not the declared one: a column that the files, or only some
    # of them, lack must fail the job instead of reading as nulls.
    path = table_path(tables, "housing_blocks")
    checked = conform_to_signature(spark.read.parquet(path), inputs)
    check_columns_of_files(spark, path, inputs)
    return checked


# ---- curation -------------------------------------------------------------------------------

def normalize_loads(loads: DataFrame) -> DataFrame:
    """Raw loads with district normalized and validity flags added."""
    return (loads.withColumn("district", normalize_name("district"))
            .withColumn("labeled", F.col(TARGET).isNotNull())
            .withColumn("valid", invalid_reason(FEATURES).isNull()))


def merge_current(curated: DataFrame, loads: DataFrame) -> DataFrame:
    """Upsert: per block, the greatest of the stored row and the new loads by
    (ingested_at, MedHouseVal with nulls last, then the remaining columns).

    The rule is a maximum, so applying loads in any order or batching, or
    twice, ends in the same table as one rebuild. It is an aggregate combined
    map-side, so a block loaded many times never gathers in one task.
    """
    union = curated.select(*CURATED_SCHEMA.fieldNames()).unionByName(
        normalize_loads(loads).select(*CURATED_SCHEMA.fieldNames()))
    return B.latest_per_key(union, ["block_id"], ["ingested_at", TARGET])


def quarantine_rows(curated: DataFrame) -> DataFrame:
    return curated.where(~F.col("valid")).withColumn("reason", invalid_reason(FEATURES)).select(
        *QUARANTINE_SCHEMA.fieldNames())


def curate(spark: SparkSession, loads: DataFrame, table: SnapshotTable,
           quarantine: SnapshotTable) -> DataFrame:
    """Upsert ``loads`` into the curated ``table`` and rewrite the quarantine."""
    table.create_if_absent()
    merged = merge_current(table.read(), loads)
    table.replace(merged)
    current = table.read()
    quarantine.replace(quarantine_rows(current))
    return current


def curate_labeled_blocks(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Raw block loads merged into one current row per block with normalized
    district; invalid blocks are also written to a quarantine with a reason."""
    root = root or run_folder(spark, "curated-blocks")
    table = SnapshotTable(spark, f"{root}/curated", CURATED_SCHEMA)
    quarantine = SnapshotTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    return curate(spark, read_table(spark, tables, "housing_blocks"), table, quarantine)


def validation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Current blocks counted by normalized district and scoring reason
    ('null_feature' .. 'negative_feature', 'unlabeled' or 'ok')."""
    current = B.current_blocks(read_table(spark, tables, "housing_blocks"), "block_id", [*FEATURES, TARGET, "district"])
    reason = F.coalesce(invalid_reason(FEATURES),
                        F.when(F.col(TARGET).isNull(), "unlabeled"), F.lit("ok"))
    return (current.select(normalize_name("district").alias("district"), reason.alias("reason"))
            .groupBy("district", "reason").agg(F.count(F.lit(1)).alias("n_blocks")))


def label_latency_report(spark: SparkSession, tables: str, cutoff_hours: float = 168.0) -> DataFrame:
    """Per UTC observation day: rows, rows loaded after the cutoff, and the
    maximum and mean load lag in hours. Every row counts, repeats included."""
    rows = read_table(spark, tables, "housing_blocks")
    lag = (F.unix_micros("ingested_at") - F.unix_micros("observed_at")) / F.lit(3_600_000_000.0)
    lagged = rows.select(utc_date("observed_at").alias("day"), lag.alias("lag"))
    return lagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag") > cutoff_hours).alias("n_late"),
        F.max("lag").alias("max_lag_hours"), F.avg("lag").alias("mean_lag_hours"))


# ---- reference SQL (DuckDB) restating each job's rule -------------------------------


_ALL_COLS = ("block_id, district, MedInc, HouseAge, AveRooms, AveBedrms, Population, AveOccup, "
             "MedHouseVal, observed_at, ingested_at")

LABELED_SCAN_SQL = f"SELECT {_ALL_COLS} FROM housing_blocks"

FEATURE_PROJECTION_SQL = "SELECT block_id, MedInc, HouseAge, AveRooms, AveOccup, MedHouseVal FROM housing_blocks"

_SIGNATURE = ["MedInc", "HouseAge", "AveRooms", "AveOccup", "Population"]

SIGNATURE_CHECK_SQL = f"""SELECT block_id, ingested_at, {', '.join(_SIGNATURE)},
  CASE {' '.join(
      f"WHEN {c} IS NULL THEN '{c}:null' WHEN isnan({c}) THEN '{c}:nan' "
      f"WHEN isinf({c}) THEN '{c}:infinite' WHEN {c} < 0 THEN '{c}:negative'" for c in _SIGNATURE)} END AS reason
FROM housing_blocks"""

CURATE_LABELED_BLOCKS_SQL = f"""WITH {S.CURRENT}
SELECT block_id, {S.district()} AS district, MedInc, HouseAge, AveRooms, AveBedrms, Population, AveOccup,
       MedHouseVal, observed_at, ingested_at, MedHouseVal IS NOT NULL AS labeled,
       {S.all_ok(S.FEATURES)} AS valid
FROM current_blocks"""

VALIDATION_SUMMARY_SQL = f"""WITH {S.CURRENT}
SELECT {S.district()} AS district,
       coalesce({S.reason(S.FEATURES)}, CASE WHEN MedHouseVal IS NULL THEN 'unlabeled' END, 'ok') AS reason,
       count(*) AS n_blocks
FROM current_blocks GROUP BY ALL"""

LABEL_LATENCY_REPORT_SQL = """WITH lagged AS (
  SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day,
         (epoch_us(ingested_at) - epoch_us(observed_at)) / 3600000000.0 AS lag FROM housing_blocks)
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE lag > 168) AS n_late,
       max(lag) AS max_lag_hours, avg(lag) AS mean_lag_hours
FROM lagged GROUP BY day"""
