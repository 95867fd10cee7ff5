"""Laws for jobs whose results are open or approximate."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortlens.operators.profile import visit_profile_rows
from cohortlens.plans import jobs


def test_prepare_training_data_laws(spark, sf_dir):
    prepared = jobs.prepare_training_data(spark, sf_dir)
    kept = jobs.attach_target(spark, sf_dir)
    n = kept.count()
    assert prepared.count() == n
    assert {r.split for r in prepared.select("split").distinct().collect()} <= {"train", "valid"}
    train = prepared.where(F.col("split") == "train").count()
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(n * 0.16)
    _, types = jobs.typed_sheet(spark, sf_dir)
    keys = {r[0] for r in prepared.select(F.explode(F.map_keys("features"))).distinct().collect()}
    text = {r[0] for r in prepared.select(F.explode(F.map_keys("text_features"))).distinct().collect()}
    labels = {"PatientID", "RecordTime", "Outcome", "LOS"}
    assert keys == set(types.numeric) - labels and text == set(types.text) - labels
    # Rows saved twice stay twice, and each draws its own split.
    dupes = prepared.groupBy("PatientID", "RecordTime").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("split").alias("s")).where("n > 1")
    twice = dupes.count()
    assert twice > 0 and abs(dupes.where("s > 1").count() - 0.32 * twice) <= 4 * math.sqrt(twice * 0.22)


def test_approximate_median_rank(spark, sf_dir):
    approx = {r.name: r for r in jobs.approx_profile_columns(spark, sf_dir).collect()}
    exact = {r.name: r for r in jobs.profile_visits(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    long = visit_profile_rows(jobs.visit_table(spark, sf_dir)).where(F.col("value").isNotNull())
    for name in ("Age", "LOS", "PatientID", "crp"):
        m = approx[name].median
        row = long.where(F.col("name") == name).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("value") < m, 1).otherwise(0)).alias("lt"),
            F.sum(F.when(F.col("value") <= m, 1).otherwise(0)).alias("le"),
        ).first()
        middle = row["n"] / 2
        assert row["lt"] - 0.01 * row["n"] <= middle <= row["le"] + 0.01 * row["n"], name
        assert (approx[name]["count"], approx[name].missing, approx[name].mean) == (
            exact[name]["count"], exact[name].missing, exact[name].mean
        )


def test_explain_cohort_writes_every_report(spark, sf_dir, tmp_path):
    report = {r.report: r for r in jobs.explain_cohort(spark, sf_dir, out=str(tmp_path)).collect()}
    assert set(report) == {"feature_importance", "risk_curve", "top_features", "embedding_pca", "counterfactual_advice"}
    assert report["feature_importance"].row_count == jobs.feature_importance(spark, sf_dir).count()
    assert report["embedding_pca"].row_count == jobs.score_visits(spark, sf_dir).count()
    assert spark.read.parquet(report["risk_curve"].path).count() == report["risk_curve"].row_count
