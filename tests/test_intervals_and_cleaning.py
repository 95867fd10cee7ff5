"""Metric intervals against a plain bootstrap, and cleaned lab readings against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np
from cohortlens.operators import clean, intervals
from cohortlens.plans import jobs


def made_up_scores(spark):
    rng = np.random.default_rng(1)
    rows = []
    for patient in range(150):
        outcome = int(rng.random() < 0.4)
        for _ in range(rng.integers(1, 6)):
            risk = round(float(np.clip(rng.normal(0.4 + 0.2 * outcome, 0.25), 0, 1)), 2)
            rows.append((patient, float(outcome), float(rng.integers(1, 20)), risk, float(rng.integers(1, 20))))
    return rows, spark.createDataFrame(rows, "PatientID long, Outcome double, LOS double, risk double, los_pred double")


def area(y, s):
    pos, neg = s[y == 1], s[y == 0]
    return ((pos[:, None] > neg).mean() + (pos[:, None] >= neg).mean()) / 2 if len(pos) and len(neg) else math.nan


def test_resampling_is_dealt_by_visits_and_any_dealing_gives_the_same(spark, monkeypatch):
    _, scored = made_up_scores(spark)
    whole = intervals.metric_intervals(scored, True, False, 50).collect()
    tasks, per_task = [], intervals._per_task
    monkeypatch.setattr(intervals, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(intervals, "_per_task", lambda rows, *a: tasks.append(rows.rdd.getNumPartitions()) or per_task(rows, *a))
    dealt = intervals.metric_intervals(scored, True, False, 50).collect()
    assert min(tasks) >= scored.count() // 40
    for a, b in zip(whole, dealt):
        assert a.metric == b.metric and np.allclose((a.low, a.high), (b.low, b.high), rtol=1e-12)


def test_times_drawn_follow_the_chances():
    drawn = intervals.times_drawn(np.arange(3000), 1000, 3)
    shares = np.bincount(drawn.astype(int).ravel(), minlength=6)[:6] / drawn.size
    assert np.allclose(shares, np.diff(intervals.DRAWN_AT_MOST[:6], prepend=0), atol=1e-3)


def test_intervals_match_a_plain_bootstrap(spark):
    rows, scored = made_up_scores(spark)
    found = {(r.task, r.metric): r for r in intervals.metric_intervals(scored, True, True).collect()}
    assert len(found) == 10
    data = np.array(rows)
    by_patient = [np.flatnonzero(data[:, 0] == p) for p in range(150)]
    rng = np.random.default_rng(2)
    samples = defaultdict(list)
    for _ in range(1500):
        _, y, los, s, pred = data[np.concatenate([by_patient[p] for p in rng.integers(0, 150, 150)])].T
        samples["outcome", "auroc"].append(area(y, s))
        samples["outcome", "mse"].append(((y - s) ** 2).mean())
        samples["los", "mae"].append(abs(los - pred).mean())
    for key, values in samples.items():
        r = found[key]
        assert np.quantile(values, 0.002) <= r.low <= np.quantile(values, 0.05) < r.value < np.quantile(values, 0.95) <= r.high <= np.quantile(values, 0.998), key
    for r in intervals.metric_intervals(scored.repartition(5), True, True).collect():
        assert np.allclose(r[2:], found[r.task, r.metric][2:])


def test_cleaned_readings(spark, small_dir, tmp_path):
    changed = {(r.batch_id, r.line_no): tuple(r)[3:] for r in jobs.clean_lab_tests(spark, small_dir, out=str(tmp_path)).collect()}
    labs = spark.read.parquet(small_dir + "/lab_tests.parquet")
    readings = {(r.batch_id, r.line_no): (r.Name, None if r.Value is None or math.isnan(r.Value) else r.Value) for r in labs.where("Name is not null").collect()}
    key = lambda name: "".join(c for c in name.lower() if c.isalnum()) or "=" + name
    counts, values = defaultdict(Counter), defaultdict(list)
    for name, value in readings.values():
        counts[key(name)][name] += 1
        values[key(name)] += [value] if value is not None else []
    want = {}
    for place, (name, value) in readings.items():
        best = min(counts[key(name)].items(), key=lambda item: (-item[1], item[0]))[0]
        middle = median(values[key(name)]) if values[key(name)] else 0
        new = value / 1000 if value is not None and middle > 0 and value > middle * math.sqrt(1000) else value
        if (best, new) != (name, value):
            want[place] = (name, best, value, new)
    assert changed == want and want
    cleaned = spark.read.parquet(str(tmp_path / "lab_tests.parquet"))
    assert cleaned.columns == labs.columns and cleaned.count() == labs.count()


def test_names_without_letters_stay(spark):
    names = spark.createDataFrame([("--",), ("-",), ("A b",), ("a.B",), ("ab",), ("ab",)], "Name string")
    assert {r.old_name: r.new_name for r in clean.spellings(names).collect()} == {"--": "--", "-": "-", "A b": "ab", "a.B": "ab", "ab": "ab"}
