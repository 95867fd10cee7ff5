"""Small hand-made cases for clauses that large tables rarely exercise."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.dates import instant_to_date, visit_date
from cohortlens.ml import pipelines
from cohortlens.ml.network import NetworkSpec, flatten
from cohortlens.ml.trainer import DataParallelTrainer
from cohortlens.operators import  profile, validate
from cohortlens.operators.features import catalogue_order
from cohortlens.plans import jobs
from cohortlens.sources import sheet

VISITS = "PatientID long, RecordTime date, Outcome int, LOS double, Sex double, Age double, labs map<string,double>, events map<string,double>"
RAW = "batch_id long, line_no int, received_at timestamp_ntz, PatientID long, RecordTime string, Name string, Value double"
TARGETS = "batch_id long, line_no int, received_at timestamp_ntz, PatientID long, RecordTime string, Outcome int, LOS double"
DAY = dt.date(2021, 3, 9)
ARRIVED = dt.datetime(2021, 3, 9, 12)


def test_names_shared_by_labs_and_events_cost_no_feature(spark):
    rows = [("labtest", f"n{i}", i) for i in range(30)] + [("events", f"n{i}", i) for i in range(20, 40)]
    assert catalogue_order(spark.createDataFrame(rows, "source string, name string, position int")) == ["Sex", "Age", *(f"n{i}" for i in range(40))]


def test_only_exact_date_texts_parse(spark):
    texts = ["2021/3/9", "2021/3/9 08:15", "2021/3/9\n", "2021/3/9x", "2022/2/29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.d for r in df.select(visit_date("t").alias("d")).collect()] == [DAY, DAY, None, None, None]
    texts = ["2021-03-08T16:00:00Z", "2021-03-08T16:00:00+08:00", "2021-03-08T16:00:00Z\n", "na"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.d for r in df.select(instant_to_date("t").alias("d")).collect()] == [DAY, None, None, None]


def test_profile_counts_a_shared_name_once_per_visit(spark):
    rows = [(1, DAY, 0, 2.0, 1.0, 50.0, {"bp": 3.0}, {"bp": 9.0, "e": 1.0}), (2, DAY, 1, 1.0, 0.0, 60.0, {"bp": 5.0}, {})]
    found = {r.name: r for r in profile.profile_visits(spark.createDataFrame(rows, VISITS)).collect()}
    assert (found["bp"]["count"], found["bp"]["mean"], found["e"]["count"]) == (2, 4.0, 1)


def test_sheet_outcome_matches_as_a_number(spark):
    typed = sheet.labels_as_numbers(spark.createDataFrame([(1, DAY, "0.7", "2"), (2, DAY, "1", "3"), (3, DAY, None, None)], "PatientID long, RecordTime date, Outcome string, LOS string"))
    targets = spark.createDataFrame([(1, DAY, 0, 2.0), (2, DAY, 1, 3.0), (3, DAY, None, None)], "PatientID long, RecordTime date, Outcome int, LOS double")
    assert {(r.PatientID, r.Outcome) for r in sheet.attach_target(typed, targets).collect()} == {(2, 1), (3, None)}


def write_folder(spark, root, labs):
    """A made-up data folder with one target and one event."""
    spark.createDataFrame(labs, RAW).write.mode("append").parquet(f"{root}/lab_tests.parquet")


@pytest.fixture
def folder(spark, tmp_path):
    root = str(tmp_path / "data")
    write_folder(spark, root, [(1, 1, ARRIVED, 7, "2021/3/9", "crp", 2.0)])
    spark.createDataFrame([(1, 1, ARRIVED, 7, "2021/3/9", "Sex", 1.0)], RAW).write.parquet(f"{root}/patient_events.parquet")
    spark.createDataFrame([(1, 1, ARRIVED, 7, "2021/3/9", 1, 2.0)], TARGETS).write.parquet(f"{root}/visit_targets.parquet")
    return root


def test_a_new_delivery_changes_the_next_build(spark, folder):
    assert jobs.build_visits(spark, folder).count() == 1
    write_folder(spark, folder, [(2, 1, ARRIVED, 7, "2021/3/10", "crp", 3.0)])
    assert jobs.build_visits(spark, folder).count() == 2


def test_exported_text_loads_again_and_prepares_training_data(spark, folder, tmp_path):
    write_folder(spark, folder, [(2, 1, ARRIVED, 7, "2021/3/9", "hs.crp", 0.5), (2, 2, ARRIVED, 7, "2021/3/9", " wbc", 4.0)])
    jobs.export_standard_tables(spark, folder, out=str(tmp_path / "out"))
    again = tmp_path / "again"
    shutil.copytree(tmp_path / "out" / "merged", again / "visit_sheet.csv")
    shutil.copytree(f"{folder}/visit_targets.parquet", again / "visit_targets.parquet")
    (row,) = jobs.prepare_training_data(spark, str(again)).collect()
    assert (row.PatientID, row.RecordTime, row.Outcome, row.LOS) == (7, DAY, 1, 2.0)
    assert {name.strip(): value for name, value in row.features.items()} == {"Sex": 1.0, "Age": None, "crp": 2.0, "hs.crp": 0.5, "wbc": 4.0}


def test_raw_rows_that_cannot_be_used_are_reported(spark):
    good = (1, 1, ARRIVED, 7, "2021/3/9", "crp", 2.0)
    labs = spark.createDataFrame([good, (1, 2, ARRIVED, 7, "pending", "crp", 2.0), (1, 3, ARRIVED, 7, "2021/3/9", None, 2.0)], RAW)
    targets = spark.createDataFrame([(1, 1, ARRIVED, 7, "2021/3/9", 1, 2.0)], TARGETS)
    found = validate.validate_raw_inputs(labs, spark.createDataFrame([good], RAW), targets)
    assert found.count() >= 2


def training_rows(spark, n=600):
    """Made-up rows whose label follows the first input; a fifth has no label."""
    rows = spark.range(n).select(
        F.col("id").alias("PatientID"),
        F.lit(DAY).alias("RecordTime"),
        F.when(F.col("id") % 5 > 0, (F.col("id") % 2).cast("int")).alias("Outcome"),
        F.lit(1.0).alias("LOS"),
        F.when(F.col("id") % 10 == 7, "val").otherwise("train").alias("split"),
        F.array((F.col("id") % 2).cast("double"), F.when(F.col("id") % 5 > 0, 1.0).otherwise(11.0)).alias("features"),
    )
    return rows


def test_statistics_cover_unlabelled_train_rows(spark):
    spec = pipelines.network_spec("dropout_mlp", 2)
    fitted = pipelines.fit_network(training_rows(spark), spec, epochs=2)
    train = training_rows(spark).where("split = 'train'")
    assert fitted.stats[1][0] == pytest.approx(train.agg(F.avg(F.col("features")[1])).first()[0])


def test_held_out_rows_pick_the_weights(spark):
    frame = spark.range(400).select(F.col("id").alias("PatientID"), F.lit(DAY).alias("RecordTime"), F.array((F.col("id") % 2) * 2.0 - 1).alias("x"), (F.col("id") % 2).cast("double").alias("y_risk"), F.lit(None).cast("double").alias("y_los"))
    spec = NetworkSpec(n_in=1, hidden=(4,), activation="relu", lr=0.05)
    seen = []
    wrong = frame.withColumn("y_risk", 1 - F.col("y_risk"))  # what is learned makes these rows worse
    kept = DataParallelTrainer(spec, epochs=4).fit(frame, on_epoch=lambda _, p: seen.append(flatten(p)), held_out=wrong)
    assert (flatten(kept) == seen[0]).all()
