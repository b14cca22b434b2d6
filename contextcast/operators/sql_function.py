"""A SQL function that forecasts from a pinned model version.

``register_forecast_function`` creates (or replaces) a temporary SQL function
of the model's features, each a DOUBLE with a comment, returning the JSON text
``{"forecast": p}`` -- or SQL null when any argument is null, NaN, infinite or
negative. The body calls a vectorized scoring UDF, so a query over a table is
scored in Arrow batches on the executors.

``publish_forecast_function`` stores the same function in a catalog schema, where
later sessions find it. A lasting function may not call a session UDF, so its body is
plain SQL with the model's context written into it.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from contextcast.operators import kernel as K
from contextcast.sources.inline import inline_values

# Parameter comments for the house-value features.
FEATURE_COMMENTS = {
    "MedInc": "income of the middle household, 1.0 = 10,000 a year",
    "HouseAge": "age of the middle house in years, 52 = 52 or older",
    "AveRooms": "rooms divided by households",
    "AveOccup": "people divided by households",
    "Population": "people living in the block",
}


def _create(spark: SparkSession, model: K.KernelModel, kind: str, name: str, prediction: str) -> str:
    """Create or replace function ``name``, which returns ``prediction``, a SQL expression, as JSON text."""
    feats = model.features
    params = ",\n  ".join(
        f"{f} DOUBLE COMMENT '{FEATURE_COMMENTS.get(f, f)}'" for f in feats)
    bad = " OR ".join(f"{f} IS NULL OR isnan({f}) OR {f} IN (double('inf'), double('-inf')) OR {f} < 0"
                      for f in feats)
    description = (f"Value of a block in hundreds of thousands by {model.meta.get('model', 'the model')} "
                   f"version {model.meta.get('version', 0)}, as JSON text; null when an argument is not usable.")
    spark.sql(f"""
CREATE OR REPLACE {kind} {name}(
  {params}
)
RETURNS STRING
COMMENT '{description}'
RETURN CASE WHEN {bad} THEN CAST(NULL AS STRING)
            ELSE to_json(named_struct('forecast', {prediction})) END
""")
    return name


def register_forecast_function(spark: SparkSession, model: K.KernelModel,
                               name: str = "predict_house_value") -> str:
    """Create or replace the function for this session; returns its name."""
    kernel_name = f"{name}_kernel_v{model.meta.get('version', 0)}"
    spark.udf.register(kernel_name, K.predict_column_udf(model))
    return _create(spark, model, "TEMPORARY FUNCTION", name, f"{kernel_name}({', '.join(model.features)})")


def publish_forecast_function(spark: SparkSession, model: K.KernelModel,
                              name: str = "forecasts.house_value", max_rows: int = 5_000) -> str:
    """Create or replace the function ``schema.function`` in the catalog; returns its name.

    The definition grows with the context, so one of more than ``max_rows`` rows is refused."""
    if model.n > max_rows:
        raise K.ContextError(f"a context of {model.n} rows is too large for a function definition ({max_rows})")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")
    return _create(spark, model, "FUNCTION", name, kernel_sql(model))


def kernel_sql(model: K.KernelModel) -> str:
    """The model's prediction as a SQL expression over columns named as its features.

    ``d`` holds the squared distance to every context row; each member averages its own
    rows' targets, weighted by how much farther they are than its nearest one."""
    def constant(values, kind):
        return f"from_json('{json.dumps(values)}', '{kind}')"

    used = [i for i in range(len(model.features)) if model.std[i] > 0]
    rows = constant(((model.X[:, used] - model.mean[used]) / model.std[used]).tolist(), "array<array<double>>")
    targets = constant(model.y.tolist(), "array<double>")
    members = constant([np.flatnonzero(m).tolist() for m in model.members], "array<array<int>>")
    distance = " + ".join(
        f"power(({model.features[i]} - double('{float(model.mean[i])!r}')) / double('{float(model.std[i])!r}') - r[{k}], 2)"
        for k, i in enumerate(used)) or "0D"
    spread = f"double('{2 * model.h ** 2!r}')"
    return f"""transform(array(transform({rows}, r -> {distance})), d ->
  aggregate({members}, 0D, (total, ids) -> total +
    transform(array(array_min(transform(ids, i -> d[i]))), low ->
      aggregate(transform(ids, i -> named_struct('w', exp((low - d[i]) / {spread}), 'y', {targets}[i])),
                named_struct('w', 0D, 'wy', 0D),
                (s, x) -> named_struct('w', s.w + x.w, 'wy', s.wy + x.w * x.y),
                s -> s.wy / s.w))[0],
    total -> total / {model.n_estimators}))[0]"""


def describe_function(spark: SparkSession, name: str) -> str:
    """The function's extended description as one text."""
    rows = spark.sql(f"DESCRIBE FUNCTION EXTENDED {name}").collect()
    return "\n".join(str(r[0]) for r in rows)


def call_on_values(spark: SparkSession, name: str, rows, features) -> DataFrame:
    """Call the function on literal ``VALUES`` rows."""
    cols = ", ".join(features)
    return inline_values(spark, rows, features, select=f"{cols}, {name}({cols}) AS forecast")
