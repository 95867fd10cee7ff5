"""Per-patient views of the visit table: numbering, picking and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import bucketed_rank
from .prepare import patient_window


def number_visits(visits: DataFrame) -> DataFrame:
    """Add ``visit_index`` (1-based, null date first) and ``visit_count`` per patient.

    The window is partitioned by patient; a patient's visits are bounded by
    the number of distinct calendar dates, so no task holds more than one
    patient's history at a time.
    """
    whole = Window.partitionBy("PatientID")
    return visits.withColumn("visit_index", F.row_number().over(patient_window()).cast("int")).withColumn(
        "visit_count", F.count(F.lit(1)).over(whole).cast("int")
    )


def with_first_age(visits: DataFrame) -> DataFrame:
    """Add ``first_age``: the Age at the patient's first visit, null where that visit has none."""
    return visits.withColumn("first_age", F.first("Age").over(patient_window()))


def visit_gaps(visits: DataFrame) -> DataFrame:
    """Each visit's position and the days since the patient's previous dated visit.

    ``days_since_previous`` is null for a patient's first dated visit and for
    the null-date visit.  Irregular sampling is the input that time-aware
    sequence models weight by.  Numbering and the gap share one window over
    the patient partitioning, so the plan has a single exchange by patient.
    """
    ordered = patient_window()
    return visits.select(
        "PatientID",
        "RecordTime",
        F.row_number().over(ordered).cast("int").alias("visit_index"),
        F.datediff("RecordTime", F.lag("RecordTime").over(ordered)).alias("days_since_previous"),
    )


def visit_at(numbered: DataFrame, time_index: int = -1) -> DataFrame:
    """Rows of one time step per patient.

    Positive ``time_index`` counts from the first visit (1 is first), negative
    from the last (-1 is last).  Patients without such a visit are absent.
    """
    if time_index == 0:
        raise ValueError("time_index counts from 1 or from -1; 0 names no visit")
    if time_index > 0:
        return numbered.where(F.col("visit_index") == time_index)
    return numbered.where(F.col("visit_index") == F.col("visit_count") + 1 + time_index)


def patient_outcome(visits: DataFrame) -> DataFrame:
    """Each patient's Outcome at their earliest labelled visit (null date first), else null."""
    labelled = F.when(F.col("Outcome").isNotNull(), F.struct(F.col("RecordTime").isNotNull().alias("_has"), "RecordTime", "Outcome"))
    return visits.groupBy("PatientID").agg(F.min(labelled).alias("_first")).select(
        "PatientID", F.col("_first.Outcome").alias("Outcome")
    )


def select_patient(
    numbered: DataFrame, patient_id: int | None = None, patient_index: int | None = None
) -> DataFrame:
    """All visits of one patient, by id or by 1-based position among distinct ids.

    ``patient_index`` wins when both are given; with neither, the first patient.
    The position is an exact rank computed with windows over equal-count id
    buckets, so no task gathers the ids that precede it.
    """
    if patient_index is None and patient_id is None:
        patient_index = 1
    if patient_index is not None:
        if patient_index < 1:
            return numbered.limit(0)
        ids = numbered.select("PatientID").distinct().withColumn("_k", F.col("PatientID").cast("double"))
        ranked = bucketed_rank(ids, "_k", ["PatientID"], out="_rank", uniform=False)
        chosen = ranked.where(F.col("_rank") == patient_index).select("PatientID")
        return numbered.join(chosen, "PatientID", "left_semi")
    return numbered.where(F.col("PatientID") == F.lit(patient_id))


def cohort_visits(visits: DataFrame, chosen: DataFrame) -> DataFrame:
    """Visits of the chosen patients (a semi join; chosen ids without visits add nothing)."""
    return visits.join(chosen.select("PatientID").distinct(), "PatientID", "left_semi")
