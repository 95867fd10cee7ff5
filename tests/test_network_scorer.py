"""A saved network scores and explains visits like a deployed scorer."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.ml import network, pipelines
from cohortlens.ml.trainer import Z_CLIP, load_model, score
from cohortlens.plans import jobs


@pytest.fixture(scope="module")
def model(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("network"))
    trained = jobs.train_multitask(spark, small_dir, epochs=2, out=out)
    again = jobs.score_visits(spark, small_dir, out + "/model")
    assert trained.exceptAll(again).count() == 0 and again.exceptAll(trained).count() == 0
    return out + "/model"


def test_importance_and_risk_curve_take_a_saved_network(spark, small_dir, model):
    visits = jobs.score_visits(spark, small_dir, model)
    patients = visits.select("PatientID").distinct().count()
    names = load_model(spark, model)[0].names
    for job in (jobs.feature_importance, jobs.risk_curve):
        rows = job(spark, small_dir, model)
        assert rows.count() == patients * (len(names) - 2)
        assert rows.groupBy("PatientID").agg(F.countDistinct("rank").alias("n")).where(F.col("n") != len(names) - 2).count() == 0


def test_advice_of_a_network_matches_brute_force(spark, small_dir, model):
    spec, params, extra = load_model(spark, model)
    last = jobs.score_visits(spark, small_dir, model).groupBy("PatientID").agg(F.max_by("z", "visit_index").alias("z"))
    rows = jobs.explain_network(spark, small_dir, model).join(last, "PatientID").orderBy("PatientID", "rank").take(60)
    assert len(rows) == 60
    for r in rows:
        i = spec.names.index(r.feature)
        current = min(max(r.z[i], -3.0), 3.0)
        tried = np.repeat(np.array(r.z)[None, :], 41, axis=0)
        tried[:, i] = np.linspace(max(-3.0, current - 1), min(3.0, current + 1), 41)
        risks = network.forward(spec, params, np.clip(tried, -Z_CLIP, Z_CLIP))[0]["risk"]
        assert abs(r.new_risk - risks.min()) < 1e-9


def test_saved_network_explains_every_patient_from_their_own_values(spark, small_dir, model, tmp_path):
    curves = jobs.explain_saved_network(spark, small_dir, model, out=str(tmp_path))
    names = load_model(spark, model)[0].names
    assert curves.columns == ["PatientID", "feature", "times", "risk", "values", "attention", "missing", "importance", "rank"]
    visits = jobs.visit_table(spark, small_dir)
    assert curves.count() == visits.select("PatientID").distinct().count() * (len(names) - 2)
    labs = {(r.PatientID, r.RecordTime): r.labs for r in visits.collect()}
    risks = {(r.PatientID, r.RecordTime): r.risk for r in jobs.score_visits(spark, small_dir, model).collect()}
    for r in curves.where("feature = 'crp'").collect():
        for day, risk, value, missing in zip(r.times, r.risk, r["values"], r.missing):
            own = labs[r.PatientID, day].get("crp")
            assert risks[r.PatientID, day] == risk and missing == (own is None) and (missing or value == own)
    assert {p.name for p in tmp_path.iterdir()} >= {"explained-scores", "feature_importance", "risk_curves", "advice"}


def test_visits_with_other_names_are_scored(spark, small_dir, model):
    scorer = jobs.load_scorer(spark, small_dir, model)
    renamed = jobs.visit_table(spark, small_dir).withColumn("labs", F.create_map(F.lit("new name"), F.lit(1.0))).withColumn("visit_index", F.lit(1))
    scored = scorer.score(renamed)
    assert scored.where(F.size(F.filter("missing", lambda m: ~m)) > 4).isEmpty() and scored.where("risk is null").isEmpty()


def test_only_inputs_and_outputs_pass_through_python(spark):
    spec = network.NetworkSpec(n_in=2, hidden=(3,), gate=True, names=("a", "b"))
    params, x = network.init_params(spec), [[0.5, -1.0], [9.0, 0.0], [0.1, 0.2]]
    frame = spark.createDataFrame([(i, "kept", v) for i, v in enumerate(x)], "id int, note string, x array<double>")
    scored = score(frame, spec, params).where("risk > 0")
    nodes = [line for line in scored._jdf.queryExecution().executedPlan().toString().splitlines() if "Python" in line or "Pandas" in line]
    assert len([n for n in nodes if "EvalPython" in n and "[run(x#" in n]) == 1 and not any("MapInPandas" in n for n in nodes)
    want = network.forward(spec, params, np.clip(np.array(x), -Z_CLIP, Z_CLIP))[0]
    for r in scored.collect():
        assert r.note == "kept" and r.x == x[r.id] and r.los_out is None and np.isclose(r.risk, want["risk"][r.id])
        assert np.allclose(r.embedding, want["embedding"][r.id]) and np.allclose(r.attention, want["attention"][r.id])


def test_a_network_without_attention_is_refused():
    spec = network.NetworkSpec(n_in=1, names=("Age",))
    with pytest.raises(ValueError, match="attention"):
        pipelines.NetworkScorer(pipelines.FittedNetwork(spec, {}, [(0.0, 1.0)]))


def test_inputs_of_many_rows_are_varied_at_once(monkeypatch):
    spec = network.NetworkSpec(n_in=2, hidden=(3,), gate=True, names=("a", "b"))
    params, calls = network.init_params(spec), []
    monkeypatch.setattr(pipelines, "forward", lambda *given: calls.append(1) or network.forward(*given))
    rows = pd.DataFrame({"z": [[0.5, -1.0]] * 3, "i": [0, 1, 1], "grid": [[0.0, 1.0], [2.0], [0.5, 0.0, 9.0]]})
    found = pipelines.varied_risks(spec, params, rows)
    tried = [[[0.0, -1.0], [1.0, -1.0]], [[0.5, 2.0]], [[0.5, 0.5], [0.5, 0.0], [0.5, pipelines.Z_CLIP]]]
    assert len(calls) == 1
    assert all(np.allclose(got, network.forward(spec, params, np.array(x))[0]["risk"]) for got, x in zip(found, tried, strict=True))
