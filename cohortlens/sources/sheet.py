"""Saved visit sheets: visit tables written as text by an earlier run.

Every cell of a sheet is text and ``na`` marks a missing cell.  Reloading
types the sheet in three steps: read with the marker as null, decide which
columns are numeric by a pattern test over all cells (one aggregation over
the whole table, whose one-row result says how to cast), and turn the saved
instants back into visit dates in the zone they were written from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_ZONE, instant_to_date
from .tables import quoted

MISSING = "na"
NUMERIC_PATTERN = r"^[0-9.]+$"
KEYS = ("PatientID", "RecordTime")
LABELS = ("Outcome", "LOS")


def read_standard_tables(sheet: DataFrame) -> DataFrame:
    """The sheet with exactly ``na`` read as null; all other text kept byte for byte."""
    return sheet.select(
        *[F.col(c) if c == "PatientID" else F.nullif(F.col(quoted(c)), F.lit(MISSING)).alias(c) for c in sheet.columns]
    )


def text_columns(sheet: DataFrame) -> list[str]:
    return [f.name for f in sheet.schema.fields if f.dataType.simpleString() == "string" and f.name != "RecordTime"]


def infer_numeric_columns(reloaded: DataFrame, pattern: str = NUMERIC_PATTERN) -> DataFrame:
    """One row per text column: numeric (every non-null cell matches ``pattern``), non_null, lost.

    ``lost`` counts cells of a numeric column that match the pattern but do not
    read as a decimal number (such as ``1.2.3``) and so become null.
    """
    cols = text_columns(reloaded)
    aggs = []
    for c in cols:
        x = F.col(quoted(c))
        matches = x.rlike(pattern)
        aggs += [
            F.coalesce(F.bool_and(F.when(x.isNotNull(), matches)), F.lit(True)).alias(f"{c}__numeric"),
            F.count(x).alias(f"{c}__non_null"),
            F.sum(F.when(matches & F.expr(f"try_cast({quoted(c)} AS DOUBLE)").isNull(), 1).otherwise(0)).alias(f"{c}__lost"),
        ]
    one = reloaded.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(quoted(f"{c}__numeric")).alias("numeric"),
                F.col(quoted(f"{c}__non_null")).cast("long").alias("non_null"),
                F.when(F.col(quoted(f"{c}__numeric")), F.col(quoted(f"{c}__lost"))).otherwise(0).cast("long").alias("lost"),
            )
            for c in cols
        ]
    )
    return one.select(F.inline(rows))


@dataclass(frozen=True)
class SheetTypes:
    numeric: tuple[str, ...]
    text: tuple[str, ...]


def decide_types(reloaded: DataFrame, pattern: str = NUMERIC_PATTERN) -> SheetTypes:
    """Run the pattern test once and read its small result (one row per column)."""
    rows = infer_numeric_columns(reloaded, pattern).collect()
    numeric = tuple(r.column_name for r in rows if r.numeric)
    text = tuple(r.column_name for r in rows if not r.numeric)
    return SheetTypes(numeric, text)


def type_sheet(reloaded: DataFrame, types: SheetTypes, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Cast numeric columns to double and RecordTime to the visit date in ``zone``."""
    out = []
    for c in reloaded.columns:
        if c == "RecordTime":
            out.append(instant_to_date(F.col(c), zone).alias(c))
        elif c in types.numeric:
            out.append(F.expr(f"try_cast({quoted(c)} AS DOUBLE)").alias(c))
        else:
            out.append(F.col(quoted(c)))
    return reloaded.select(*out)


def labels_as_numbers(typed: DataFrame) -> DataFrame:
    """Outcome and LOS as doubles, whatever the pattern test decided, so that 0.7 is no match for 0."""
    return typed.withColumn("Outcome", F.expr("try_cast(Outcome AS DOUBLE)")).withColumn(
        "LOS", F.expr("try_cast(LOS AS DOUBLE)")
    )


def _visit_match(sheet: DataFrame, targets: DataFrame, with_labels: bool):
    cond = [sheet["PatientID"] == targets["_t_pid"], sheet["RecordTime"].eqNullSafe(targets["_t_date"])]
    if with_labels:
        cond += [sheet["Outcome"].eqNullSafe(targets["_t_outcome"]), sheet["LOS"].eqNullSafe(targets["_t_los"])]
    return cond


def _target_side(first_targets: DataFrame) -> DataFrame:
    return first_targets.select(
        F.col("PatientID").alias("_t_pid"), F.col("RecordTime").alias("_t_date"),
        F.col("Outcome").alias("_t_outcome"), F.col("LOS").alias("_t_los"),
    )


def attach_target(typed: DataFrame, first_targets: DataFrame) -> DataFrame:
    """Sheet rows whose key, Outcome and LOS agree with the visit's target row (null matches null)."""
    t = _target_side(first_targets)
    return typed.join(t, _visit_match(typed, t, True), "left_semi").withColumn("Outcome", F.col("Outcome").cast("int"))


def append_target_columns(typed: DataFrame, first_targets: DataFrame) -> DataFrame:
    """Every sheet row with its visit's target Outcome and LOS beside it (null when none)."""
    t = _target_side(first_targets)
    joined = typed.join(t, _visit_match(typed, t, False), "left")
    return joined.select(
        "PatientID", "RecordTime", F.col("Outcome").cast("int").alias("Outcome"), "LOS",
        F.col("_t_outcome").alias("target_outcome"), F.col("_t_los").alias("target_los"),
    )
