"""Release jobs: the SQL forecast function, end-to-end smoke checks, and the
scheduled chain that runs evaluation, deployment, the SQL function, tool
answering and smoke checks in order, resuming after a stop."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contextcast.functions.columns import FEATURES, TARGET, normalize_name
from contextcast.operators import blocks as B
from contextcast.operators import kernel as K
from contextcast.operators.registry import RegistryError, pinned_model
from contextcast.operators.sql_function import (
    call_on_values,
    describe_function,
    publish_forecast_function,
    register_forecast_function,
)
from contextcast.plans import registry as R
from contextcast.plans import scoring as S
from contextcast.plans import sql_parts as SQ
from contextcast.plans.scoring import BATCH_SCORE_ALL_BLOCKS_SQL, RANGE_CHECK_SQL
from contextcast.plans.serving import answer_tool_calls
from contextcast.session import run_folder
from contextcast.sources.store import ModelStore, SnapshotTable, read_or_empty
from contextcast.sources.tables import read_table

MODEL = "house_value_icl"
FUNCTION = "predict_house_value"

# Literal request rows used to exercise the SQL function on VALUES.
LITERAL_CASES = [
    (2.1, 37.0, 4.4, 3.3),
    (4.2, 12.0, 5.7, 2.9),
    (6.6, 25.0, 6.3, 2.4),
]


class CheckFailed(AssertionError):
    """A release check failed; the check rows were written first."""


def _view(df: DataFrame, prefix: str) -> str:
    name = f"{prefix}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(name)
    return name


def forecast_cases(spark: SparkSession, cases: DataFrame, function: str = FUNCTION) -> DataFrame:
    """Apply the SQL function to every row of ``cases`` through SQL."""
    view = _view(cases, "cases")
    cols = ", ".join(FEATURES)
    return spark.sql(f"SELECT case_id, {cols}, {function}({cols}) AS forecast FROM {view}")


def sql_forecast_function(spark: SparkSession, tables: str, model: str = MODEL,
                          function: str = FUNCTION) -> DataFrame:
    """Register the forecast function for the latest version and apply it to
    every range case; it is also called once on literal VALUES rows."""
    m = S.registry_model(spark, tables, model)
    register_forecast_function(spark, m, function)
    literal = call_on_values(spark, function, LITERAL_CASES, m.features).count()
    if literal != len(LITERAL_CASES):
        raise CheckFailed(f"the function returned {literal} rows for {len(LITERAL_CASES)} literals")
    return forecast_cases(spark, read_table(spark, tables, "range_cases"), function)


def catalog_forecast_function(spark: SparkSession, tables: str, model: str = MODEL,
                              function: str = "forecasts.house_value") -> DataFrame:
    """Publish the latest version as a lasting SQL function, then value the unlabeled
    blocks of each district with it from another session, which registers nothing."""
    m = S.registry_model(spark, tables, model)
    publish_forecast_function(spark, m, function)
    later = spark.newSession()
    described = describe_function(later, function)
    if not all(f in described for f in m.features):
        raise CheckFailed(f"the description of {function} does not name its parameters")
    loads = read_table(later, tables, "housing_blocks").withColumn("district", normalize_name("district"))
    current = B.current_blocks(loads, columns=["district", *m.features, TARGET])
    unlabeled = B.scorable_blocks(current, m.features).where(F.col(TARGET).isNull())
    answer = F.from_json(F.expr(f"{function}({', '.join(m.features)})"), "forecast double")["forecast"]
    return unlabeled.select("district", answer.alias("value")).groupBy("district").agg(
        F.count(F.lit(1)).alias("n_blocks"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


CHECK_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("status", T.StringType()),
])


def smoke_checks(spark: SparkSession, tables: str, out: SnapshotTable, model: str = MODEL,
                 function: str = FUNCTION, store: ModelStore | None = None) -> DataFrame:
    """Write the release check rows, then fail on any FAIL (never on WARN).

    Checks the registry of ``store``, by default the exported one in ``tables``. A
    latest version that cannot be loaded fails all checks that need it."""
    versions = store.versions() if store else read_table(spark, tables, "model_versions")
    contexts = store.contexts() if store else read_table(spark, tables, "version_contexts")
    registered = versions.where(F.col("model") == F.lit(model)).limit(1).count() > 0
    checks = [("model_registered", registered)]
    cases = read_table(spark, tables, "range_cases")
    range_rows = None
    try:
        m = pinned_model(versions, contexts, model)
    except RegistryError:
        m = None
    if m is not None:
        scored = K.predict(m, cases)
        per_case = scored.groupBy("case_id").agg(F.count("prediction").alias("n"))
        n_cases = cases.select("case_id").distinct().count()
        good = per_case.where(F.col("n") == 1).count()
        checks.append(("predicts_all_rows", good == n_cases))
        register_forecast_function(spark, m, function)
        sql_rows = forecast_cases(spark, cases, function).count()
        checks.append(("sql_function", sql_rows == cases.count()))
        desc = describe_function(spark, function)
        checks.append(("function_metadata", "MedInc" in desc and "HouseAge" in desc))
        range_rows = scored.select(
            F.lit("prediction_range").alias("check"), "case_id",
            S.range_status("prediction", "lo", "hi").alias("status"))
    else:
        checks += [("predicts_all_rows", False), ("sql_function", False), ("function_metadata", False)]
    rows = spark.createDataFrame([(c, None, "PASS" if ok else "FAIL") for c, ok in checks], CHECK_SCHEMA)
    if range_rows is None:
        range_rows = cases.select(F.lit("prediction_range").alias("check"), "case_id",
                                  F.lit("WARN").alias("status"))
    out.replace(rows.unionByName(range_rows))
    written = out.read()
    failed = [c for c, ok in checks if not ok]
    if failed:
        raise CheckFailed(f"release checks failed: {', '.join(failed)}")
    return written


def end_to_end_smoke_checks(spark: SparkSession, tables: str, model: str = MODEL) -> DataFrame:
    """PASS/FAIL per release check and OK/WARN per range case."""
    out = SnapshotTable(spark, run_folder(spark, "smoke-checks"), CHECK_SCHEMA)
    return smoke_checks(spark, tables, out, model)


# ---- the scheduled chain -------------------------------------------------------------------------

STEP_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])

CHAIN = ["evaluate_and_register", "deploy_latest_version", "sql_forecast_function",
         "tool_call_answering", "end_to_end_smoke_checks"]


def run_chain(spark: SparkSession, tables: str, state: str, chain=tuple(CHAIN)) -> DataFrame:
    """Run the release steps in order, recording each finished step in a step
    log under ``state``. A rerun with the same ``state`` skips finished steps
    and resumes at the first unfinished one. ``chain`` names the steps to reach.
    The SQL function lives as long as its session, so a resumed run registers it
    again."""
    log_path = f"{state}/steps"
    done = {r["step"] for r in read_or_empty(spark, log_path, STEP_SCHEMA)
            .where(F.col("status") == "done").select("step").collect()}
    store = ModelStore(spark, f"{state}/model-store")
    if "evaluate_and_register" not in done and store.versions().limit(1).count() == 0:
        store.import_registry(read_table(spark, tables, "model_versions"),
                              read_table(spark, tables, "version_contexts"))

    def step_eval():
        out = R.evaluate_and_register(spark, read_table(spark, tables, "housing_blocks"), store)
        return f"registered {out['model']} v{out['version']} rmse={out['rmse']:.4f}"

    def latest_model():
        return pinned_model(store.versions(), store.contexts(), MODEL)

    def step_deploy():
        preds = S.seeded_predictions(spark, tables, f"{state}/predictions")
        n = S.deploy_latest(spark, read_table(spark, tables, "housing_blocks"), latest_model(), preds)
        return f"scored {n} blocks"

    def step_sql():
        register_forecast_function(spark, latest_model(), FUNCTION)
        return f"registered {FUNCTION}"

    def step_tools():
        m = latest_model()
        answers = answer_tool_calls(read_table(spark, tables, "tool_calls"), m)
        answers.write.parquet(f"{state}/tool-answers-{uuid.uuid4().hex[:8]}")
        return "answered tool calls"

    def step_smoke():
        smoke_checks(spark, tables, SnapshotTable(spark, f"{state}/smoke", CHECK_SCHEMA), store=store)
        return "all checks passed"

    steps = dict(zip(CHAIN, [step_eval, step_deploy, step_sql, step_tools, step_smoke]))
    if "sql_forecast_function" in done:
        step_sql()
    for pos, name in enumerate(CHAIN, 1):
        if name in done or name not in chain:
            continue
        detail = steps[name]()
        spark.createDataFrame(
            [(name, pos, "done", detail, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            STEP_SCHEMA).write.mode("append").parquet(log_path)
    return read_or_empty(spark, log_path, STEP_SCHEMA)


def scheduled_job_chain(spark: SparkSession, tables: str) -> DataFrame:
    """The release chain run to completion, returning the step log."""
    log = run_chain(spark, tables, run_folder(spark, "release-chain"))
    return log.select("step", "position", "status", "detail")


# ---- reference SQL (DuckDB) restating the range-case part of the checks ----------------------


END_TO_END_SMOKE_CHECKS_SQL = f"""WITH ranged AS ({RANGE_CHECK_SQL}),
checks AS (
  SELECT 'model_registered' AS "check",
         CASE WHEN EXISTS (SELECT 1 FROM model_versions WHERE model = 'house_value_icl') THEN 'PASS' ELSE 'FAIL' END AS status
  UNION ALL
  SELECT 'predicts_all_rows', CASE WHEN count(*) = count(prediction) AND count(*) = count(DISTINCT case_id)
                                   THEN 'PASS' ELSE 'FAIL' END FROM ranged
  UNION ALL SELECT 'sql_function', 'PASS'
  UNION ALL SELECT 'function_metadata', 'PASS')
SELECT "check", CAST(NULL AS BIGINT) AS case_id, status FROM checks
UNION ALL
SELECT 'prediction_range', case_id, status FROM ranged"""

CATALOG_FORECAST_FUNCTION_SQL = f"""WITH scored AS ({BATCH_SCORE_ALL_BLOCKS_SQL}), {SQ.CURRENT}
SELECT {SQ.district()} AS district, count(*) AS n_blocks, avg(prediction) AS mean_value,
       min(prediction) AS min_value, max(prediction) AS max_value
FROM current_blocks JOIN scored USING (block_id)
WHERE scored.reason IS NULL AND MedHouseVal IS NULL GROUP BY ALL"""
