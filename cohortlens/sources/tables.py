"""Declared schemas and readers for the patient-record tables.

Tables are Parquet or, where there is none, delimited text with a header row.
They are read with a declared schema, never an inferred one, so that a file with
a surprising type fails at the scan instead of changing a query.  Saved visit
sheets alone bring their own columns: all text but for the patient id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists, path_join

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("PatientID", T.LongType()),
        T.StructField("RecordTime", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Value", T.DoubleType()),
    ]
)

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("PatientID", T.LongType()),
        T.StructField("RecordTime", T.StringType()),
        T.StructField("Outcome", T.IntegerType()),
        T.StructField("LOS", T.DoubleType()),
    ]
)

RISK_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("main_metric", T.StringType()),
        T.StructField("risk_bias", T.DoubleType()),
        T.StructField("los_bias", T.DoubleType()),
        T.StructField("trained_at", T.TimestampNTZType()),
    ]
)

MODEL_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("risk_weight", T.DoubleType()),
        T.StructField("los_weight", T.DoubleType()),
    ]
)

SCHEMAS = {
    "lab_tests": OBSERVATION_SCHEMA,
    "patient_events": OBSERVATION_SCHEMA,
    "visit_targets": TARGET_SCHEMA,
    "risk_models": RISK_MODELS_SCHEMA,
    "model_features": MODEL_FEATURES_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` or else ``<root>/<name>.csv``."""
    path, text = path_join(root, f"{name}.parquet"), path_join(root, f"{name}.csv")
    as_text = not path_exists(spark, path) and path_exists(spark, text)
    if name == "visit_sheet":
        return read_sheet(spark, text if as_text else path, as_text)
    reader = spark.read.schema(SCHEMAS[name])
    return reader.option("header", True).csv(text) if as_text else reader.parquet(path)


def quoted(name: str) -> str:
    """A column name as Spark reads it back, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def read_sheet(spark: SparkSession, path: str, as_text: bool = False) -> DataFrame:
    """A saved visit sheet with all its columns, such as the merged table of an export.

    Columns of delimited text whose names differ only by case get their position
    appended to the name.
    """
    sheet = spark.read.option("header", True).csv(path) if as_text else spark.read.parquet(path)
    kinds = {"PatientID": "bigint"}
    return sheet.select(*[F.col(quoted(c)).cast(kinds.get(c, "string")).alias(c) for c in sheet.columns])


class RawTables:
    """The three raw delivery tables of one data folder, read lazily."""

    def __init__(self, labs: DataFrame, events: DataFrame, targets: DataFrame):
        self.labs = labs
        self.events = events
        self.targets = targets

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(
            read_table(spark, root, "lab_tests"),
            read_table(spark, root, "patient_events"),
            read_table(spark, root, "visit_targets"),
        )
