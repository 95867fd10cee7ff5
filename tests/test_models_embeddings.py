"""Trained networks (held-out quality against a logistic baseline) and embedding projections."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cohortlens.ml import network
from cohortlens.ml import pipelines as ml_pipelines
from cohortlens.plans import jobs


def test_gradients_match_finite_differences():
    spec = network.NetworkSpec(n_in=4, hidden=(5, 3), gate=True, risk_head=True, los_head=True, seed=3)
    p = network.init_params(spec)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6, 4))
    yr = (rng.random(6) > 0.5).astype(float)
    yl = rng.normal(size=6)
    ones = np.ones(6)

    def loss(params):
        out, cache = network.forward(spec, params, x)
        return network.gradients(spec, params, out, cache, yr, ones, yl, ones)[0]

    out, cache = network.forward(spec, p, x)
    _, g = network.gradients(spec, p, out, cache, yr, ones, yl, ones)
    for k in p:
        flat = p[k].ravel()
        for idx in range(min(flat.size, 4)):
            bumped = {kk: vv.copy() for kk, vv in p.items()}
            bumped[k].ravel()[idx] += 1e-6
            lowered = {kk: vv.copy() for kk, vv in p.items()}
            lowered[k].ravel()[idx] -= 1e-6
            numeric = (loss(bumped) - loss(lowered)) / 2e-6
            assert abs(numeric - g[k].ravel()[idx]) < 1e-5 * max(1.0, abs(numeric)), k


def test_unknown_model_type_is_an_error():
    with pytest.raises(ValueError):
        ml_pipelines.network_spec("transformer", 3)


def _baseline_auroc(spark, sf_dir):
    rows, names = jobs._model_rows(spark, sf_dir)
    fitted = ml_pipelines.fit_network(rows, ml_pipelines.network_spec("MLP", len(names)), epochs=1)
    inputs = ml_pipelines.with_inputs(rows.where(F.col("Outcome").isNotNull()), fitted.stats).select(
        "split", array_to_vector("x").alias("v"), F.col("Outcome").cast("double").alias("y")
    )
    lr = LogisticRegression(featuresCol="v", labelCol="y").fit(inputs.where(F.col("split") == "train"))
    test = lr.transform(inputs.where(F.col("split") == "test"))
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="y").evaluate(test)


def _auroc(df, score):
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y")
    return ev.evaluate(df.select(F.col(score).alias("s"), F.col("Outcome").cast("double").alias("y")))


def test_mlp_learns_outcome(spark, sf_dir):
    risks = jobs.train_mlp(spark, sf_dir)
    assert risks.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    labelled = risks.join(jobs.visit_table(spark, sf_dir).select("PatientID", "RecordTime", "Outcome"), ["PatientID", "RecordTime"])
    if _baseline_auroc(spark, sf_dir) >= 0.7:
        assert _auroc(labelled, "risk") >= 0.6


def test_regressor_beats_the_mean(spark, sf_dir):
    preds = jobs.train_regressor(spark, sf_dir)
    visits = jobs.visit_table(spark, sf_dir)
    rows, _ = jobs._model_rows(spark, sf_dir)
    train_mean = rows.where((F.col("split") == "train") & F.col("LOS").isNotNull()).agg(F.avg("LOS")).first()[0]
    joined = preds.join(visits.select("PatientID", "RecordTime", "LOS"), ["PatientID", "RecordTime"])
    got = joined.agg(
        F.avg((F.col("los_pred") - F.col("LOS")) ** 2).alias("model"),
        F.avg((F.lit(train_mean) - F.col("LOS")) ** 2).alias("mean"),
    ).first()
    assert got["model"] < got["mean"]


def test_multitask_scores_every_visit(spark, sf_dir):
    scored = jobs.train_multitask(spark, sf_dir)
    assert scored.count() == jobs.visit_table(spark, sf_dir).count()
    sums = scored.select(F.aggregate("attention", F.lit(0.0), lambda a, b: a + b).alias("s"), "risk").collect()
    assert all(abs(r.s - 1) < 1e-9 and 0 <= r.risk <= 1 for r in sums)
    rows, _ = jobs._model_rows(spark, sf_dir)
    test = scored.join(rows.where(F.col("split") == "test").select("PatientID").distinct(), "PatientID")
    if _baseline_auroc(spark, sf_dir) >= 0.7:
        assert _auroc(test.where(F.col("Outcome").isNotNull()), "risk") >= 0.6


def test_best_epoch_flag(spark, sf_dir):
    rows = jobs.select_best_epoch(spark, sf_dir).orderBy("epoch").collect()
    assert [r.epoch for r in rows] == list(range(1, 21))
    best = [r for r in rows if r.best]
    assert len(best) == 1
    top = max(r.value for r in rows)
    assert best[0].value == top and best[0].epoch == min(r.epoch for r in rows if r.value == top)


def test_sheet_mlp_metrics(spark, sf_dir):
    got = {r.metric: r.value for r in jobs.train_and_evaluate_mlp(spark, sf_dir).collect()}
    assert set(got) == {"auroc", "auprc", "gini", "logloss", "mse", "rmse", "mean_per_class_error"}
    assert 0 <= got["auroc"] <= 1 and abs(got["gini"] - (2 * got["auroc"] - 1)) < 1e-12
    assert abs(got["rmse"] - got["mse"] ** 0.5) < 1e-12


def test_projection_jobs_keep_every_visit(spark, sf_dir):
    n = jobs.score_visits(spark, sf_dir).count()
    for job in (jobs.embedding_pca, jobs.cohort_embedding_pca):
        df = job(spark, sf_dir)
        assert df.count() == n
        assert df.where(F.size("coords") != 2).count() == 0


def test_model_save_load_round_trip(spark, tmp_path):
    from cohortlens.ml.trainer import load_model, save_model

    spec = network.NetworkSpec(n_in=3, hidden=(4,), gate=True, los_head=True, names=("a", "b", "c"))
    params = network.init_params(spec)
    save_model(spark, str(tmp_path / "m"), spec, params, {"los_mean": 1.5})
    spec2, params2, meta = load_model(spark, str(tmp_path / "m"))
    assert spec2 == spec and meta["los_mean"] == 1.5
    assert all(np.array_equal(params[k], params2[k]) for k in params)


def test_training_repeats_with_the_same_seed(spark):
    from cohortlens.ml.trainer import DataParallelTrainer

    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(float)
    rows = [(i, None, [float(v) for v in x[i]], float(y[i]), None) for i in range(600)]
    frame = spark.createDataFrame(rows, "PatientID long, RecordTime date, x array<double>, y_risk double, y_los double")
    spec = network.NetworkSpec(n_in=3, hidden=(8,), seed=3)
    a = DataParallelTrainer(spec, epochs=20, rows_per_task=200).fit(frame)
    b = DataParallelTrainer(spec, epochs=20, rows_per_task=200).fit(frame.repartition(5))
    assert all(np.allclose(a[k], b[k]) for k in a)
    out, _ = network.forward(spec, a, x)
    acc = np.mean((out["risk"] > 0.5) == (y == 1))
    assert acc > 0.8


def test_tsne_job_keeps_every_visit(spark, small_dir):
    scored = jobs.score_visits(spark, small_dir)
    got = jobs.embedding_tsne(spark, small_dir)
    assert got.count() == scored.count()
    assert got.where(F.size("coords") != 2).count() == 0
    assert got.where(F.exists("coords", lambda c: F.isnan(c))).count() == 0
