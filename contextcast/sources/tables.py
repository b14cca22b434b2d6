"""Readers for the tables the jobs consume, always with an explicit schema.

Each table is a Parquet file or folder ``<root>/<name>.parquet``. Reading with
a declared schema keeps types stable across files and lets Catalyst push
filters and column pruning into the scan.
"""

from __future__ import annotations

from urllib.parse import quote

import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contextcast.session import ship_package

_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "timestamp": T.TimestampType(), "date": T.DateType(),
    "boolean": T.BooleanType(), "map<string,string>": T.MapType(T.StringType(), T.StringType()),
}


def struct(spec: str) -> T.StructType:
    """A struct from ``"name type, name type, ..."`` with the simple types used here."""
    fields = []
    for part in spec.split(", "):
        name, dtype = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[dtype.strip()]))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "housing_blocks": struct(
        "block_id bigint, district string, MedInc double, HouseAge double, "
        "AveRooms double, AveBedrms double, Population double, AveOccup double, "
        "MedHouseVal double, observed_at timestamp, ingested_at timestamp"),
    "model_versions": struct(
        "model string, version string, created_at timestamp, status string, "
        "signature string, params map<string,string>"),
    "version_contexts": struct(
        "model string, version int, task string, block_id bigint, MedInc double, "
        "HouseAge double, AveRooms double, AveOccup double, Population double, "
        "MedHouseVal double"),
    "predictions": struct(
        "block_id bigint, model string, version int, prediction double, scored_at timestamp"),
    "score_requests": struct("request_id bigint, received_at timestamp, model string, payload string"),
    "response_log": struct("request_id bigint, pos int, response string, logged_at timestamp"),
    "response_versions": struct("request_id bigint, pos int, model string, version int"),
    "range_cases": struct(
        "case_id bigint, MedInc double, HouseAge double, AveRooms double, "
        "AveOccup double, lo double, hi double"),
    "tool_calls": struct(
        "call_id bigint, called_at timestamp, session_id string, tool string, arguments string"),
    "questions": struct("question_id bigint, asked_at timestamp, session_id string, text string"),
}


def schema_of(name: str) -> T.StructType:
    return SCHEMAS[name]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class SchemaMismatch(ValueError):
    """The stored files do not carry the declared columns and types."""


def check_stored_schema(spark: SparkSession, path: str, expected: T.StructType) -> None:
    """Fail when any file under ``path`` disagrees with ``expected``.

    ``mergeSchema`` makes Spark read every file footer (in a distributed job
    when there are many files) and finds an extra or retyped column in any of
    them. It hides a column that only some files lack, so those are looked for
    file by file.
    """
    stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    want = {f.name: f.dataType for f in expected.fields}
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for col, dtype in want.items():
        if col not in have:
            problems.append(f"missing column {col}")
        elif have[col] != dtype:
            problems.append(f"{col} is {have[col].simpleString()}, expected {dtype.simpleString()}")
    for col in have:
        if col not in want:
            problems.append(f"unexpected column {col}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    check_columns_of_files(spark, path, list(want))


def footer_columns(file: str) -> list[str]:
    """Column names in the footer of one Parquet file, given by the path that Spark shows."""
    if file.startswith("file:"):
        return pyarrow.parquet.read_schema("/" + file.removeprefix("file:").lstrip("/")).names
    store, inner = pyarrow.fs.FileSystem.from_uri(quote(file, safe=":/@"))
    return pyarrow.parquet.read_schema(inner, filesystem=store).names


def check_columns_of_files(spark: SparkSession, path: str, columns) -> None:
    """Fail when a Parquet file under ``path`` lacks one of ``columns``, in any letter case.

    The executors read the footers, and only the first few findings come back. The
    store must be one that Arrow can open: local or shared folders, HDFS, S3, GCS, Azure.
    """
    wanted = {c.lower(): c for c in columns}

    def lacking(batches):
        for batch in batches:
            have = batch["path"].map(lambda file: {c.lower() for c in footer_columns(file)})
            batch["absent"] = [", ".join(c for low, c in wanted.items() if low not in names) for names in have]
            yield batch[batch["absent"] != ""]

    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path")
    found = files.mapInPandas(lacking, "path string, absent string").limit(5).collect()
    if found:
        raise SchemaMismatch("; ".join(f"{r['path']}: missing column {r['absent']}" for r in found))


def labeled_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Load a labeled table exactly as stored, after checking its schema.

    Every stored row is kept: repeats, restatements, nulls, NaN and infinity
    are returned unchanged.
    """
    if schema is None:
        schema = schema_of("housing_blocks")
    elif isinstance(schema, str):
        schema = struct(schema)
    if fmt == "parquet":
        check_stored_schema(spark, path, schema)
    return spark.read.format(fmt).schema(schema).load(path)
