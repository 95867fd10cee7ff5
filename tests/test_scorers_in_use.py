"""Refitting, replaying and monitoring scorers, against direct computations."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from cohortlens.operators import prepare, replay
from cohortlens.operators.features import input_values
from cohortlens.plans import jobs
from cohortlens.sources.tables import RawTables


def direct_solution(x, y, penalty, logistic):
    """Newton's method on all rows at once."""
    x = np.c_[x, np.ones(len(x))]
    ridge = np.diag(np.r_[np.full(x.shape[1] - 1, penalty), 0.0])
    w = np.zeros(x.shape[1])
    for _ in range(100 if logistic else 1):
        p = 1 / (1 + np.exp(-x @ w)) if logistic else x @ w
        bend = p * (1 - p) if logistic else np.ones(len(y))
        w = w - np.linalg.lstsq(x.T @ (x * bend[:, None]) / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ w, rcond=None)[0]
    return w


def test_refitted_weights_equal_a_direct_solution_and_can_be_scored(spark, small_dir, tmp_path):
    fitted = jobs.refit_scorer(spark, small_dir, out=str(tmp_path)).orderBy("position").collect()
    rows = jobs.visit_table(spark, small_dir).select("Outcome", "LOS", input_values([r.feature for r in fitted]).alias("x")).collect()
    x = np.array([[math.nan if v is None else v for v in r.x] for r in rows])
    for i, r in enumerate(fitted):
        values = x[~np.isnan(x[:, i]), i]
        if len(values) > 1:
            assert np.allclose((r.mean, r.std), (values.mean(), values.std(ddof=1)))
        x[:, i] = np.nan_to_num((x[:, i] - r.mean) / r.std) if r.std else 0
    for label, weight, bias in (("Outcome", "risk_weight", "risk_bias"), ("LOS", "los_weight", "los_bias")):
        y = np.array([math.nan if r[label] is None else r[label] for r in rows], float)
        want = direct_solution(x[~np.isnan(y)], y[~np.isnan(y)], 0.01, label == "Outcome")
        found = [r[weight] for r in fitted] + [fitted[0][bias]]
        assert np.allclose(found, want, rtol=1e-5, atol=1e-6)
    scored = jobs.score_visits(spark, small_dir, str(tmp_path))
    assert scored.where("risk is null or los_pred is null").isEmpty()
    assert abs(scored.agg(F.avg("risk")).first()[0] - scored.agg(F.avg("Outcome")).first()[0]) < 0.05


def test_replay_equals_tables_built_at_each_cut_off(spark, small_dir):
    raw = RawTables.load(spark, small_dir)
    days = 3
    scorer = jobs.load_scorer(spark, small_dir)
    found = jobs.replay_scores(spark, small_dir, days=days).cache()
    assert found.count() == jobs.visit_table(spark, small_dir).where("RecordTime is not null").count()
    # Visits whose Sex was sent late, contradicted, or without a date, and others.
    patients = [r[0] for r in found.groupBy("PatientID").count().where("count between 2 and 9").orderBy(F.xxhash64("PatientID")).limit(4).collect()]
    own = [df.where(F.col("PatientID").isin(patients)).cache() for df in (raw.labs, raw.events, raw.targets)]
    visits = found.where(F.col("PatientID").isin(patients)).collect()
    for visit in visits:
        cut_off = visit.RecordTime + timedelta(days=days)
        table = prepare.build_visits(*(df.where(F.col("received_at").cast("date") <= F.lit(cut_off)) for df in own))
        table = table.where((F.col("PatientID") == visit.PatientID) & (F.col("RecordTime") == F.lit(visit.RecordTime))).withColumn("visit_index", F.lit(1))
        then = scorer.score(table).collect()
        assert (visit.risk_then is None) == (not then)
        if then:
            assert math.isclose(visit.risk_then, then[0].risk) and visit.missing_then == sum(then[0].missing)


def test_replay_with_sex_from_other_visits(spark):
    """Made-up readings of one patient: the first one counts once it is known, and an undated one is the earliest."""
    columns = "batch_id long, line_no int, received_at timestamp_ntz, PatientID long, RecordTime string, Name string, Value double"
    at = lambda day: datetime(2020, 1, day, 12)
    events = spark.createDataFrame([
        (1, 1, at(9), 1, "2020/1/2", "Sex", 0.0), (2, 1, at(4), 1, "2020/1/2", "Sex", 1.0), (3, 1, at(1), 1, "N/A", "Sex", 0.0), (4, 1, at(8), 1, "2020/1/5", "Sex", None),
    ], columns)
    labs = spark.createDataFrame([(1, d, at(d), 1, f"2020/1/{d}", "crp", 1.0) for d in (1, 2, 4, 7, 10)], columns)
    targets = spark.createDataFrame([], "batch_id long, line_no int, received_at timestamp_ntz, PatientID long, RecordTime string, Outcome int, LOS double")
    found = {r.RecordTime.day: r.Sex for r in replay.visits_then(labs, events, targets, 0).collect()}
    assert found == {1: 0.0, 2: 0.0, 4: 1.0, 7: 1.0, 10: 0.0}


def test_late_rows_change_nothing_then_and_all_rows_agree_with_now(spark, small_dir):
    late = jobs.replay_scores(spark, small_dir, days=3000)
    assert late.where("abs(risk_then - risk_now) > 1e-12 or risk_then is null or missing_then != missing_now").isEmpty()


def test_monitored_months_add_up(spark, small_dir):
    found = jobs.monitor_scorer_inputs(spark, small_dir).cache()
    visits = jobs.visit_table(spark, small_dir)
    assert {r[0] for r in found.groupBy("model_id", "position").agg(F.sum("visits")).select("sum(visits)").collect()} == {visits.count()}
    assert found.count() == found.select("model_id", "position").distinct().count() * visits.select(F.trunc("RecordTime", "month")).distinct().count()
    one = found.where("feature = 'crp' and month is not null").orderBy("month", "model_id").first()
    values = [r[0] for r in visits.where(F.trunc("RecordTime", "month") == F.lit(one.month)).select(F.try_element_at("labs", F.lit("crp"))).collect()]
    known = np.array([v for v in values if v is not None])
    assert one.visits == len(values) and math.isclose(one.missing_pct, 100 * (1 - len(known) / len(values)))
    assert math.isclose(one["mean"], known.mean())
    assert one["std"] is None if len(known) == 1 else math.isclose(one["std"], known.std(ddof=1))
