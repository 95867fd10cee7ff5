"""Quarterly backtests of a scorer, against one visit table and one refit per quarter."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortlens.operators import backtest, prepare, refit
from cohortlens.plans import jobs
from cohortlens.sources.tables import RawTables


def test_visits_stand_until_rows_of_the_patient_arrive(spark):
    """Made-up readings of one patient that arrive in the first and third quarter of 2020."""
    columns = "batch_id long, line_no int, received_at timestamp_ntz, PatientID long, RecordTime string, Name string, Value double"
    labs = spark.sql("""
        select * from values
          (1L, 1, timestamp_ntz'2020-01-05 10:00:00', 1L, '2020/1/2', 'crp', 5D),
          (2L, 1, timestamp_ntz'2020-07-01 00:00:00', 1L, '2020/1/2', 'wbc', 7D),
          (3L, 1, timestamp_ntz'2021-02-01 00:00:00', 1L, '2020/1/2', 'late', 1D)
        as t(batch_id, line_no, received_at, PatientID, RecordTime, Name, Value)""")
    events = spark.createDataFrame([], columns)
    targets = spark.createDataFrame([], columns.replace("Name string, Value double", "Outcome int, LOS double"))
    first, last = 2020 * 4 + 1, 2020 * 4 + 4
    rows = backtest.rows_by_quarter(labs, events, targets, first, last)
    found = {(r.since, r.until): r.labs for r in backtest.visits_over_time(rows, last).collect()}
    assert found == {(first + 1, last): {"crp": 5.0}, (last, last + 1): {"crp": 5.0, "wbc": 7.0}}


def test_backtest_without_dated_visits_is_empty(spark, small_dir, tmp_path):
    raw = RawTables.load(spark, small_dir)
    for name, df in (("lab_tests", raw.labs), ("patient_events", raw.events), ("visit_targets", raw.targets)):
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("risk_models", "model_features"):
        jobs.read_table(spark, small_dir, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.backtest_scorer(spark, str(tmp_path)).isEmpty()


def test_visits_are_cut_only_where_another_sex_carries_over(spark):
    """Made-up readings of one patient, whose Sex is told at every visit and corrected once for the first."""
    columns = "batch_id long, line_no int, received_at timestamp_ntz, PatientID long, RecordTime string, Name string, Value double"
    events = spark.sql("""
        select * from values
          (2L, 1, timestamp_ntz'2020-01-05 10:00:00', 1L, '2020/1/2', 'Sex', 1D),
          (3L, 1, timestamp_ntz'2020-04-05 10:00:00', 1L, '2020/4/2', 'Sex', 1D),
          (1L, 1, timestamp_ntz'2020-07-05 10:00:00', 1L, '2020/1/2', 'Sex', 0D),
          (4L, 1, timestamp_ntz'2020-04-06 10:00:00', 1L, '2020/2/3', 'drug', 1D)
        as t(batch_id, line_no, received_at, PatientID, RecordTime, Name, Value)""")
    labs = spark.createDataFrame([], columns)
    targets = spark.createDataFrame([], columns.replace("Name string, Value double", "Outcome int, LOS double"))
    first, last = 2020 * 4 + 1, 2020 * 4 + 4
    rows = backtest.rows_by_quarter(labs, events, targets, first, last)
    found = sorted((str(r.RecordTime), r.since, r.until, r.Sex) for r in backtest.visits_over_time(rows, last).collect())
    assert found == [
        ("2020-01-02", first + 1, last, 1.0), ("2020-01-02", last, last + 1, 0.0),
        ("2020-02-03", first + 2, last, 1.0), ("2020-02-03", last, last + 1, 0.0),
        ("2020-04-02", first + 2, last + 1, 1.0),
    ]


def test_visits_of_the_last_quarter_hold_what_arrived_later(spark, small_dir):
    raw = RawTables.load(spark, small_dir)
    first = last = 2000 * 4 + 1
    rows = backtest.rows_by_quarter(raw.labs, raw.events, raw.targets, first, last, whole=True)
    found = backtest.visits_over_time(rows, last).select(*prepare.VISIT_COLUMNS)
    wanted = prepare.build_visits(raw.labs, raw.events, raw.targets)
    as_text = lambda df: sorted(df.select(F.to_json(F.struct("*"))).toPandas().iloc[:, 0])
    assert as_text(found) == as_text(wanted)
