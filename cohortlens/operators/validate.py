"""Arrival checks on raw deliveries: which rows cannot be used and how late rows arrive.

Rows are only reported, never removed.  Checks are row-wise expressions;
only failing rows are shuffled, to report a row delivered twice once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import visit_date
from .prepare import EVENTS, LABTEST, TARGET


def _time_reasons() -> list[tuple[str, Column]]:
    rt = F.col("RecordTime")
    missing = rt.isNull() | (F.trim(rt) == "")
    return [("missing_time", missing), ("bad_time", ~missing & visit_date(rt).isNull())]


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())


def validate_raw_inputs(labs: DataFrame, events: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per distinct raw row and failed check: source, batch_id, line_no, PatientID, RecordTime, reason."""
    v = F.col("Value")
    obs_checks = _time_reasons() + [
        ("missing_name", F.col("Name").isNull()),
        ("missing_value", v.isNull() | F.isnan(v)),
    ]
    tgt_checks = _time_reasons() + [("missing_label", F.col("Outcome").isNull() | F.col("LOS").isNull())]
    cols = ["batch_id", "line_no", "PatientID", "RecordTime"]

    def failing(df: DataFrame, source: str, checks) -> DataFrame:
        return df.select(F.lit(source).alias("source"), *cols, F.explode(_reasons(checks)).alias("reason"))

    report = (
        failing(labs, LABTEST, obs_checks)
        .unionByName(failing(events, EVENTS, obs_checks))
        .unionByName(failing(targets, TARGET, tgt_checks))
    )
    return report.dropDuplicates(["source", "batch_id", "line_no", "reason"])


DEFAULT_LATE_DAYS = 7


def delivery_lateness(labs: DataFrame, events: DataFrame, targets: DataFrame, max_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Per source and delivery: how many rows arrived more than ``max_days`` after their visit date.

    Lateness is the calendar days from a row's visit date to the date its
    delivery was received.  The largest lateness bounds how far back an
    incremental upsert has to recompute visits.  A delivery loaded twice repeats
    its rows exactly, so each (batch_id, line_no) is counted once.  Rows without
    a usable visit date count in ``row_count`` but not as dated or late.

    Returns source, batch_id, received_at, row_count, dated_row_count,
    late_row_count and max_days_late (null when no row of the delivery is dated).
    """

    def rows(df: DataFrame, source: str) -> DataFrame:
        late = F.datediff(F.to_date("received_at"), visit_date("RecordTime"))
        return df.select(F.lit(source).alias("source"), "batch_id", "line_no", "received_at", late.alias("days_late"))

    once = (
        rows(labs, LABTEST)
        .unionByName(rows(events, EVENTS))
        .unionByName(rows(targets, TARGET))
        .dropDuplicates(["source", "batch_id", "line_no"])
    )
    days = F.col("days_late")
    return once.groupBy("source", "batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count(days).alias("dated_row_count"),
        F.count(F.when(days > max_days, 1)).alias("late_row_count"),
        F.max(days).alias("max_days_late"),
    )
