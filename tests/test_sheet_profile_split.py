"""Sheet reload, profiles, features, arrival checks and splits."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import profile_sql
from cohortlens.operators.profile import percent_text, profile_long
from cohortlens.operators.split import split_patients
from cohortlens.plans import jobs
from cohortlens.sources import sheet_sql

from .compare import assert_same, duck

CASES = [
    ("read_standard_tables", jobs.read_standard_tables, sheet_sql.READ_STANDARD_TABLES_SQL),
    ("visit_date", jobs.visit_date, sheet_sql.VISIT_DATE_SQL),
    ("infer_numeric_columns", jobs.infer_numeric_columns, sheet_sql.INFER_NUMERIC_COLUMNS_SQL),
    ("profile_columns", jobs.profile_columns, sheet_sql.PROFILE_COLUMNS_SQL),
    ("attach_target", jobs.attach_target, sheet_sql.ATTACH_TARGET_SQL),
    ("append_target_columns", jobs.append_target_columns, sheet_sql.APPEND_TARGET_COLUMNS_SQL),
    ("profile_visits", jobs.profile_visits, profile_sql.PROFILE_VISITS_SQL),
    ("standardize", jobs.standardize, profile_sql.STANDARDIZE_SQL),
    ("assemble_features", jobs.assemble_features, profile_sql.ASSEMBLE_FEATURES_SQL),
    ("validate_raw_inputs", jobs.validate_raw_inputs, profile_sql.VALIDATE_RAW_INPUTS_SQL),
    ("delivery_lateness", jobs.delivery_lateness, profile_sql.DELIVERY_LATENESS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql, places=6)


def test_numeric_pattern_cases(spark):
    # Made-up cells covering the pattern's edge cases.
    from cohortlens.sources.sheet import infer_numeric_columns

    df = spark.createDataFrame(
        [(1, "x", "-1", "0.001", "1.2.3", None), (2, "y", "2", "5", "4", None)],
        "PatientID long, RecordTime string, a string, b string, c string, d string",
    )
    got = {r.column_name: (r.numeric, r.non_null, r.lost) for r in infer_numeric_columns(df).collect()}
    assert got == {"a": (False, 2, 0), "b": (True, 2, 0), "c": (True, 2, 1), "d": (True, 0, 0)}


def test_profile_hand_case(spark):
    long = spark.createDataFrame(
        [("x", v, 1, 0) for v in (1.0, 2.0, 3.0, 10.0, None)] + [("y", 5.0, 1, 1)] + [("y", None, 1, 1)] * 4,
        "name string, value double, present int, order int",
    )
    got = {r.name: r for r in profile_long(long).collect()}
    x = got["x"]
    assert (x["count"], x.missing, x.mean, x.median, x.std) == (4, "20%", 4.0, 2.5, 4.08)
    y = got["y"]
    assert y["count"] == 1 and y.std is None and y.missing == "80%"
    pct = spark.range(1).select(percent_text(F.lit(100.0 / 3)).alias("p")).first().p
    assert pct == "33.33%"


def test_split_patients_sizes_and_laws(spark, sf_dir):
    visits = jobs.visit_table(spark, sf_dir)
    a = split_patients(visits)
    b = split_patients(visits.repartition(17))
    assert a.exceptAll(b).count() == 0
    per = {(r.stratum, r.split): r["count"] for r in a.groupBy("stratum", "split").count().collect()}
    for stratum in {s for s, _ in per}:
        n = sum(v for (s, _), v in per.items() if s == stratum)
        assert per.get((stratum, "train"), 0) == round(n * 0.7)
        assert per.get((stratum, "val"), 0) == round(n * 0.1)
    with pytest.raises(ValueError):
        split_patients(visits, 70, 10, 10)


def test_hundred_patients_forty_positive(spark):
    rows = [(i, None, 1 if i < 40 else 0) for i in range(100)]
    visits = spark.createDataFrame(rows, "PatientID long, RecordTime date, Outcome int")
    got = split_patients(visits).where(F.col("stratum") == "1").groupBy("split").count().collect()
    assert {r.split: r["count"] for r in got} == {"train": 28, "val": 4, "test": 8}


def test_split_visit_dataset_keeps_patients_whole(spark, sf_dir):
    df = jobs.split_visit_dataset(spark, sf_dir)
    assert df.groupBy("PatientID").agg(F.countDistinct("split").alias("k")).where("k > 1").count() == 0
    assert df.count() == jobs.visit_table(spark, sf_dir).count()


def test_row_splits(spark, sf_dir):
    n = jobs.visit_table(spark, sf_dir).count()
    approx = jobs.split_rows(spark, sf_dir).where(F.col("split") == "train").count()
    assert abs(approx - 0.8 * n) <= 4 * math.sqrt(n * 0.16)
    exact = jobs.split_rows_exact(spark, sf_dir)
    assert exact.where(F.col("split") == "train").count() == math.floor(0.8 * n)
    assert exact.count() == n


def test_weighted_sample_laws(spark, sf_dir):
    visits = jobs.visit_table(spark, sf_dir)
    from cohortlens.operators.split import cohort_difference, weighted_patient_sample
    from cohortlens.operators.visits import patient_outcome

    drawn = weighted_patient_sample(visits, n=100)
    assert drawn.distinct().count() == 100
    zero = patient_outcome(visits).where(F.coalesce("Outcome", F.lit(0)) == 0).select("PatientID")
    assert drawn.join(zero, "PatientID").count() == 0
    rest = cohort_difference(visits, drawn)
    assert rest.count() + 100 == visits.select("PatientID").distinct().count()
    assert rest.join(drawn, "PatientID").count() == 0
    positive = patient_outcome(visits).where(F.col("Outcome") > 0).count()
    assert weighted_patient_sample(visits).distinct().count() == round(0.7 * positive)
    with pytest.raises(ValueError):
        weighted_patient_sample(visits, n=positive + 1)


def test_export_writes_four_tables(spark, sf_dir, tmp_path):
    report = {r.table_name: r for r in jobs.export_standard_tables(spark, sf_dir, out=str(tmp_path)).collect()}
    assert set(report) == {"labtest", "events", "target", "merged"}
    merged = spark.read.option("header", True).csv(str(tmp_path / "merged"))
    assert merged.count() == report["merged"].row_count == jobs.visit_table(spark, sf_dir).count()
    assert merged.columns[:6] == ["PatientID", "RecordTime", "Outcome", "LOS", "Sex", "Age"]
    text = spark.read.text(str(tmp_path / "target")).where(F.col("value").contains(",na")).count()
    assert text > 0


def test_delivery_lateness_brute_force(spark):
    import datetime as dt

    from cohortlens.operators.validate import delivery_lateness

    obs = "batch_id long, line_no int, received_at timestamp_ntz, PatientID long, RecordTime string, Name string, Value double"
    tgt = "batch_id long, line_no int, received_at timestamp_ntz, PatientID long, RecordTime string, Outcome int, LOS double"
    t1 = dt.datetime(2021, 3, 20, 23, 59)
    t2 = dt.datetime(2021, 4, 2, 0, 0)
    # Made-up delivery rows for the test: a replayed row, an empty and an impossible
    # date, a time after the date, a visit dated after its arrival and exactly 7 days late.
    lab_rows = [
        (1, 1, t1, 1, "2021/3/9", "crp", 1.0),
        (1, 1, t1, 1, "2021/3/9", "crp", 1.0),
        (1, 2, t1, 1, "2021/3/13 08:00", "crp", 2.0),
        (1, 3, t1, 2, "", "crp", 3.0),
        (1, 4, t1, 2, "2021/2/30", "crp", 4.0),
        (2, 1, t2, 3, "2021/4/5", "crp", 5.0),
    ]
    event_rows = [(5, 1, t2, 1, "2021/3/1", "Age", 60.0)]
    target_rows = [(7, 1, t1, 3, None, 1, 2.0)]
    labs = spark.createDataFrame(lab_rows, obs)
    events = spark.createDataFrame(event_rows, obs)
    targets = spark.createDataFrame(target_rows, tgt)
    got = sorted(tuple(r) for r in delivery_lateness(labs, events, targets, max_days=7).collect())

    def late(received, text):
        try:
            y, m, d = (int(x) for x in text.split(" ")[0].split("/"))
            return (received.date() - dt.date(y, m, d)).days
        except (AttributeError, ValueError):
            return None

    want = []
    for source, rows in (("labtest", lab_rows), ("events", event_rows), ("target", target_rows)):
        once = {(r[0], r[1]): r for r in rows}
        for batch in sorted({b for b, _ in once}):
            in_batch = [r for (b, _), r in once.items() if b == batch]
            days = [late(r[2], r[4]) for r in in_batch]
            dated = [x for x in days if x is not None]
            want.append(
                (source, batch, min(r[2] for r in in_batch), len(in_batch), len(dated),
                 sum(1 for x in dated if x > 7), max(dated) if dated else None)
            )
    assert got == sorted(want)
    assert ("labtest", 1, t1, 4, 2, 1, 11) in got
