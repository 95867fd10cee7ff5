"""Hand-made edge cases for bins, advice, metrics, projections and saved dates."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from cohortlens.functions.dates import date_to_instant_text, instant_to_date
from cohortlens.operators import explain
from cohortlens.operators.scoring import Feature, LinearScorer

SCORED = (
    "PatientID long, RecordTime date, visit_index int, Outcome double, LOS double, z array<double>, "
    "missing array<boolean>, risk double, los_pred double, embedding array<double>, attention array<double>"
)


def _scorer(weights=(1.0, 0.5, 2.0), std=(1.0, 10.0, 2.0)):
    names = ["Sex", "Age", "crp"]
    feats = tuple(Feature(i + 1, n, 0.0 if n != "Age" else 50.0, s, w, None) for i, (n, w, s) in enumerate(zip(names, weights, std)))
    return LinearScorer(1, "made-up", "outcome", "auprc", 0.0, None, feats)


def _row(pid, idx, z, risk, att, outcome=0.0):
    return (pid, dt.date(2021, 1, idx), idx, outcome, 1.0, z, [False] * len(z), risk, None, z, att)


def test_bands_bins_and_last_bin_closed(spark):
    scorer = _scorer()
    rows = [
        _row(1, 1, [0.0, 0.0, 0.0], 0.0, [0.2, 0.3, 0.5]),      # risk 0 -> band 1, least value -> bin 1, 30 -> bin 31
        _row(2, 1, [0.0, 1.0, 0.0], 0.2, [0.2, 1.0, 0.5]),      # risk 0.2 -> band 1, value 60 -> bin 11, 100 -> bin 100
        _row(3, 1, [0.0, 5.1, 0.0], 1.0, [0.2, 0.005, 0.5]),    # risk 1 -> band 5, greatest value -> bin 51
    ]
    scored = spark.createDataFrame(rows, SCORED)
    binned, lo, hi = explain.bin_values(scored, scorer, "Age")
    got = {r.PatientID: (r.band, r.value_bin, r.attention_bin) for r in binned.collect()}
    assert (lo, hi) == (50.0, 101.0)
    assert got == {1: (1, 1, 31), 2: (1, 11, 100), 3: (5, 51, 1)}
    hist = explain.risk_value_histogram(binned, lo, hi)
    assert hist.count() == 255 and hist.agg(F.sum("visits")).first()[0] == 3


def test_constant_feature_is_bin_one(spark):
    scored = spark.createDataFrame([_row(i, 1, [0.0, 2.0, 0.0], 0.5, [0.3, 0.3, 0.4]) for i in range(4)], SCORED)
    binned, lo, hi = explain.bin_values(scored, _scorer(), "Age")
    assert {r.value_bin for r in binned.collect()} == {1} and lo == hi == 70.0


def test_advice_moves_down_a_positive_weight(spark):
    scorer = _scorer(weights=(3.0, 0.0, 0.0))
    scored = spark.createDataFrame(
        [_row(1, 1, [0.0, 0.0, 0.0], 0.5, [0.9, 0.05, 0.05]), _row(2, 1, [-2.5, 0.0, 0.0], 0.0005, [0.9, 0.05, 0.05])],
        SCORED,
    )
    advice = explain.counterfactual_advice(scored, scorer, k=1).collect()
    new_z = {r.PatientID: r.new_value for r in advice}  # Sex has mean 0 and std 1
    assert math.isclose(new_z[1], -1.0) and math.isclose(new_z[2], -3.0)


def test_saved_instant_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 9),)], "d date")
    text = df.select(date_to_instant_text("d", "+08:00").alias("t")).first().t
    assert text == "2021-03-08T16:00:00Z"
    back = spark.createDataFrame([(text,), ("na",), ("2021-03-08",)], "t string").select(instant_to_date("t", "+08:00").alias("d"))
    assert [r.d for r in back.collect()] == [dt.date(2021, 3, 9), None, None]


def test_exact_medians_match_numpy(spark):
    from cohortlens.functions import quantiles

    rng = np.random.default_rng(3)
    rows = [("wide", float(x)) for x in rng.normal(size=30001)]
    rows += [("ties", float(x)) for x in rng.integers(0, 3, size=5000)]
    rows += [("even", x) for x in (1.0, 2.0, 3.0, 10.0)] + [("even", None)]
    rows += [("one", 7.0), ("none", None)]
    df = spark.createDataFrame(rows, "name string, value double")
    old = quantiles.SMALL
    quantiles.SMALL = 50  # force several refinement passes on this small input
    try:
        got = quantiles.exact_medians(df)
    finally:
        quantiles.SMALL = old
    for name in ("wide", "ties"):
        xs = np.array([v for n, v in rows if n == name])
        assert got[name] == float(np.median(xs))
    assert got["even"] == 2.5 and got["one"] == 7.0 and got.get("none") is None


def test_saved_instants_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2021-03-08T16:00:00Z",), ("2021-12-31T16:00:00Z",)], "t string")
        dates = [r.d for r in df.select(instant_to_date("t", "+08:00").alias("d")).collect()]
        assert dates == [dt.date(2021, 3, 9), dt.date(2022, 1, 1)]
        back = spark.createDataFrame([(dt.date(2021, 3, 9),)], "d date").select(date_to_instant_text("d", "+08:00").alias("t"))
        assert back.first().t == "2021-03-08T16:00:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
