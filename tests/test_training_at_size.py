"""Training on tables with many visits: what reaches the driver, and how many tasks an epoch takes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.ml import network
from cohortlens.ml.pipelines import fit_network, network_spec
from cohortlens.ml.trainer import SHARDS_PER_TASK, DataParallelTrainer
from cohortlens.plans import jobs


@pytest.mark.parametrize("train", [jobs.train_dropout_mlp, jobs.train_mlp, jobs.train_regressor])
def test_visits_are_not_broadcast(spark, small_dir, train):
    predicted = train(spark, small_dir, epochs=1)
    predicted.collect()
    plan = predicted._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [PatientID" in line]
    assert joins and not any("Broadcast" in line for line in joins)


def test_one_task_trains_many_shards(spark):
    rows = spark.range(640).select(
        F.col("id").alias("PatientID"), F.lit(None).cast("date").alias("RecordTime"), F.array(F.col("id") % 2 * 2.0 - 1).alias("x"),
        (F.col("id") % 2).cast("double").alias("y_risk"), F.lit(None).cast("double").alias("y_los"),
    )
    context = spark.sparkContext
    context.setJobGroup("epochs", "one epoch")
    try:
        DataParallelTrainer(network.NetworkSpec(n_in=1, hidden=(4,)), epochs=1, rows_per_task=10).fit(rows)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {i for job in tracker.getJobIdsForGroup("epochs") for i in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert 64 // SHARDS_PER_TASK in tasks and max(tasks) < 64


def test_shards_side_by_side_learn_what_each_learns_alone():
    rng = np.random.default_rng(2)
    spec = network.NetworkSpec(n_in=3, hidden=(5, 4), gate=True, los_head=True, weight_decay=0.01)
    sizes, params = np.array([40, 70, 1, 64]), network.init_params(spec)
    x = rng.normal(size=(sizes.sum(), 3))
    columns = [x, (x[:, 0] > 0) * 1.0, (x[:, 1] > -1) * 1.0, x[:, 2], np.ones(len(x))]
    together = network.local_epoch(spec, params, *columns, sizes, [np.random.default_rng(i) for i in range(4)])
    parts = [np.split(column, np.cumsum(sizes)[:-1]) for column in columns]
    alone = [network.local_epoch(spec, params, *[p[i] for p in parts], sizes[i : i + 1], [np.random.default_rng(i)]) for i in range(4)]
    assert np.allclose(together, sum(alone))


@pytest.mark.parametrize("train", [jobs.train_mlp, jobs.train_regressor])
def test_patients_are_ranked_once_for_their_splits(spark, small_dir, train):
    plan = train(spark, small_dir, epochs=1)._jdf.queryExecution().executedPlan().toString()
    assert "row_number" not in plan


@pytest.mark.parametrize("judge", [False, True])
def test_training_rows_are_computed_once(spark, judge):
    seen = []
    on_epoch = (lambda epoch, fitted, predicted: seen.append(predicted.where("risk > 0").count())) if judge else None
    computed = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def features(i):
        computed.add(1)
        return [float(i % 2), float(i)]

    rows = spark.range(40).select(
        F.col("id").alias("PatientID"), F.lit(None).cast("date").alias("RecordTime"), (F.col("id") % 2).cast("int").alias("Outcome"),
        F.lit(None).cast("double").alias("LOS"), F.when(F.col("id") < 30, "train").otherwise("val").alias("split"), features("id").alias("features"),
    )
    fit_network(rows, network_spec("MLP", 2), epochs=2, on_epoch=on_epoch)
    assert computed.value == 40
    assert seen == ([10, 10] if judge else [])
