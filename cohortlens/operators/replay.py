"""What a scorer could have known: visits from only the rows delivered soon after them.

Every visit has a cut-off of its own, some days after its date. A row belongs to one visit,
so that one filter on the raw rows gives all visits as they stood at their cut-offs, without
building the table again for every day. Only Sex comes from other visits; its few readings
are looked up as they were known at each visit's cut-off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import clean_value, visit_date
from .prepare import VISIT_KEY, dedup_observations, dedup_target, merge_tables


def known_in_time(raw: DataFrame, days: int) -> DataFrame:
    """Rows of dated visits that were received at most ``days`` after the visit date."""
    return raw.where(F.col("received_at").cast("date") <= F.date_add(visit_date("RecordTime"), days))


def _sex_then(visits: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """The last Sex known at each visit's cut-off, from the visit, earlier ones and the undated one."""
    readings = events.where("Name = 'Sex'").select(
        F.col("PatientID").alias("_patient"), visit_date("RecordTime").alias("_date"), F.col("received_at").cast("date").alias("_received"),
        F.struct("batch_id", "line_no").alias("_order"), clean_value("Value").alias("_value"),
    )
    # Of the readings of one visit that arrive on one day, only the first can count.
    readings = readings.groupBy("_patient", "_date", "_received").agg(F.min(F.struct("_order", "_value")).alias("_first"))
    is_known = (
        (F.col("PatientID") == F.col("_patient"))
        & (F.col("_received") <= F.date_add("RecordTime", days))
        & (F.col("_date").isNull() | (F.col("_date") <= F.col("RecordTime")))
    )
    known = visits.select(*VISIT_KEY).join(readings, is_known)
    by_visit = known.groupBy(*VISIT_KEY, "_date").agg(F.min("_first").alias("_first")).where("_first._value is not null")
    latest = F.max(F.struct(F.col("_date").isNotNull().alias("dated"), "_date", F.col("_first._value").alias("value")))
    return by_visit.groupBy(*VISIT_KEY).agg(latest.alias("_latest")).select(*VISIT_KEY, F.col("_latest.value").alias("Sex"))


def visits_then(labs: DataFrame, events: DataFrame, targets: DataFrame, days: int) -> DataFrame:
    """Every dated visit as the visit table would show it from the rows received by ``days`` after its date."""
    known = [known_in_time(raw, days) for raw in (labs, events, targets)]
    visits = merge_tables(dedup_observations(known[0]), dedup_observations(known[1]), dedup_target(known[2])).drop("Sex")
    return visits.join(_sex_then(visits, events, days), VISIT_KEY, "left")


def count_missing(flags: Column | str) -> Column:
    return F.size(F.filter(flags, lambda missing: missing))


def replay_scores(scored_now: DataFrame, scored_then: DataFrame) -> DataFrame:
    """Risk and number of missing inputs of every dated visit, from complete data and from what was known in time."""
    then = scored_then.select(*VISIT_KEY, F.col("risk").alias("risk_then"), count_missing("missing").alias("missing_then"))
    now = scored_now.where("RecordTime is not null").select(*VISIT_KEY, F.col("risk").alias("risk_now"), count_missing("missing").alias("missing_now"))
    return now.join(then, VISIT_KEY, "left").select(*VISIT_KEY, "risk_then", "risk_now", "missing_then", "missing_now")
