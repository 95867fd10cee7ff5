"""The scorer and the explanation jobs against their reference SQL, plus laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import scoring_sql
from cohortlens.plans import jobs

from .compare import assert_same, duck

CASES = [
    ("score_visits", jobs.score_visits, scoring_sql.SCORE_VISITS_SQL),
    ("adaptive_feature_importance", jobs.adaptive_feature_importance, scoring_sql.ADAPTIVE_FEATURE_IMPORTANCE_SQL),
    ("denormalize", jobs.denormalize, scoring_sql.DENORMALIZE_SQL),
    ("top_features", jobs.top_features, scoring_sql.TOP_FEATURES_SQL),
    ("feature_importance", jobs.feature_importance, scoring_sql.FEATURE_IMPORTANCE_SQL),
    ("task_loss", jobs.task_loss, scoring_sql.TASK_LOSS_SQL),
    ("evaluate_los", jobs.evaluate_los, scoring_sql.EVALUATE_LOS_SQL),
    ("evaluate_outcome", jobs.evaluate_outcome, scoring_sql.EVALUATE_OUTCOME_SQL),
    ("los_info", jobs.los_info, scoring_sql.LOS_INFO_SQL),
    ("static_dynamic_split", jobs.static_dynamic_split, scoring_sql.STATIC_DYNAMIC_SPLIT_SQL),
    ("bin_values", jobs.bin_values, scoring_sql.BIN_VALUES_SQL),
    ("risk_value_histogram", jobs.risk_value_histogram, scoring_sql.RISK_VALUE_HISTOGRAM_SQL),
    ("attention_by_value", jobs.attention_by_value, scoring_sql.ATTENTION_BY_VALUE_SQL),
    ("risk_value_attention_histogram", jobs.risk_value_attention_histogram, scoring_sql.RISK_VALUE_ATTENTION_HISTOGRAM_SQL),
    ("risk_curve", jobs.risk_curve, scoring_sql.RISK_CURVE_SQL),
    ("counterfactual_advice", jobs.counterfactual_advice, scoring_sql.COUNTERFACTUAL_ADVICE_SQL),
    ("variable_importance", jobs.variable_importance, scoring_sql.VARIABLE_IMPORTANCE_SQL),
    ("unpad_sequences", jobs.unpad_sequences, scoring_sql.UNPAD_SEQUENCES_SQL),
    ("nearest_patients", jobs.nearest_patients, scoring_sql.NEAREST_PATIENTS_SQL),
    ("to_sequences", jobs.to_sequences, scoring_sql.TO_SEQUENCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql, places=6)


def test_attention_is_a_distribution(spark, sf_dir):
    scored = jobs.score_visits(spark, sf_dir)
    sums = scored.select(F.aggregate("attention", F.lit(0.0), lambda a, b: a + b).alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_denormalize_returns_original_values(spark, sf_dir):
    scorer = jobs.load_scorer(spark, sf_dir)
    visits = jobs.visit_table(spark, sf_dir)
    back = jobs.denormalize(spark, sf_dir).where(F.col("feature") == "Age")
    std = [f.std for f in scorer.features if f.name == "Age"][0]
    assert std > 0
    joined = back.join(visits.select("PatientID", "RecordTime", "Age"), ["PatientID", "RecordTime"])
    for r in joined.where(F.col("Age").isNotNull()).limit(200).collect():
        assert math.isclose(r.value, r.Age, rel_tol=1e-9, abs_tol=1e-9)


def test_histogram_laws(spark, sf_dir):
    binned = jobs.bin_values(spark, sf_dir)
    hist = jobs.risk_value_histogram(spark, sf_dir)
    cube = jobs.risk_value_attention_histogram(spark, sf_dir)
    n = binned.count()
    assert hist.count() == 255
    assert hist.agg(F.sum("visits")).first()[0] == n
    assert cube.agg(F.sum("visits")).first()[0] == n
    flat = cube.groupBy("band", "value_bin").agg(F.sum("visits").alias("v"))
    joined = hist.join(flat, ["band", "value_bin"], "left").where(F.coalesce("v", F.lit(0)) != F.col("visits"))
    assert joined.count() == 0
    assert binned.agg(F.max("value_bin")).first()[0] == 51


def test_sequences_round_trip(spark, sf_dir):
    scored = jobs.score_visits(spark, sf_dir).select("PatientID", "visit_index", "z", "Outcome")
    back = jobs.unpad_sequences(spark, sf_dir)
    assert scored.exceptAll(back).count() == 0 and back.exceptAll(scored).count() == 0


def test_counterfactual_matches_brute_force(spark, sf_dir):
    scorer = jobs.load_scorer(spark, sf_dir)
    scored = jobs.score_visits(spark, sf_dir)
    advice = jobs.counterfactual_advice(spark, sf_dir)
    assert advice.groupBy("PatientID").count().where(F.col("count") > 3).count() == 0
    last = scored.groupBy("PatientID").agg(F.max_by("z", "visit_index").alias("z"))
    names = scorer.names
    weights = scorer.risk_weights()
    for r in advice.join(last, "PatientID").orderBy("PatientID", "rank").limit(150).collect():
        i = names.index(r.feature)
        z0 = r.z[i]
        logit = (scorer.risk_bias or 0.0) + sum(w * z for w, z in zip(weights, r.z))
        c = min(max(z0, -3.0), 3.0)
        lo, hi = max(-3.0, c - 1), min(3.0, c + 1)
        best = None
        for j in range(41):
            zc = lo + j * (hi - lo) / 40
            t = logit - weights[i] * z0 + weights[i] * zc
            risk = 1 / (1 + math.exp(-t)) if t > -700 else 0.0
            cand = (risk, abs(zc - z0), zc)
            best = cand if best is None or cand < best else best
        f = scorer.features[i]
        assert math.isclose(r.new_risk, best[0], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.new_value, best[2] * f.std + f.mean, rel_tol=1e-9, abs_tol=1e-9)


def test_variable_importance_ranks(spark, sf_dir):
    vi = jobs.variable_importance(spark, sf_dir).orderBy("rank").collect()
    assert [r.rank for r in vi] == list(range(1, len(vi) + 1))
    assert all(a.importance >= b.importance for a, b in zip(vi, vi[1:]))
