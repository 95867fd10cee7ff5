"""Confidence intervals of scorer metrics, with patients as the independent units.

A resample gives every patient a weight, how often it is drawn, which follows from the seed,
the patient and the resample's number alone. Drawing each patient a Poisson number of times
stands for drawing as many patients as there are, since no patient weighs much. All resamples
are computed side by side as columns of NumPy arrays, so that the scored visits are read
twice, however many resamples there are.

Ranking metrics need running sums in order of the score. Visits are dealt to tasks by ranges of
the score; a first pass adds up each range, and a second starts where the ranges before it end.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, factorial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grouped import whole_groups
from ..session import checkpoint_root, ship_package
from .metrics import EPS_LOGLOSS, evaluate_los, evaluate_outcome

OUTCOME_METRICS = ("auroc", "auprc", "gini", "logloss", "mse", "rmse", "mean_per_class_error")
LOS_METRICS = ("mse", "rmse", "mae")

#: Visits whose weights are held at once, for all resamples; the arrays made of them stay in a core's cache.
ROWS_AT_ONCE = 50

#: Visits that one task resamples, about. They are few bytes each, so tasks cut by bytes would be few and long.
ROWS_PER_TASK = 100_000

#: Chances of being drawn at most 0, 1, 2, ... times.
DRAWN_AT_MOST = np.cumsum([exp(-1) / factorial(k) for k in range(12)])

#: Times drawn by the first 16 bits of a random number; -1 where the other bits decide.
DRAWN_BY_START = np.searchsorted(DRAWN_AT_MOST, np.arange(2**16 + 1) / 2.0**16, side="right").astype(float)
DRAWN_BY_START = np.where(DRAWN_BY_START[:-1] == DRAWN_BY_START[1:], DRAWN_BY_START[:-1], -1.0)


def times_drawn(patients: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """How often each patient is drawn in each resample (patients, replicates)."""
    with np.errstate(over="ignore"):
        mixed = patients.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
        mixed = mixed + (np.arange(replicates, dtype=np.uint64) + np.uint64(seed) * np.uint64(1_000_003)) * np.uint64(0xD1B54A32D192ED03)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed ^= mixed >> np.uint64(shift)
            mixed *= np.uint64(factor)
        mixed ^= mixed >> np.uint64(31)
    drawn = DRAWN_BY_START[(mixed >> np.uint64(48)).view(np.int64)]
    open_ones = drawn < 0
    drawn[open_ones] = np.searchsorted(DRAWN_AT_MOST, mixed[open_ones] / 2.0**64, side="right")
    return drawn


def _weighted(pdf: pd.DataFrame, columns: list[np.ndarray], replicates: int, seed: int) -> np.ndarray:
    """Sums of each column over rows, weighted for each resample (columns, replicates)."""
    total, patients = np.zeros((len(columns), replicates)), pdf["PatientID"].to_numpy()
    for start in range(0, len(pdf), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        total += np.stack([column[part] for column in columns]) @ times_drawn(patients[part], replicates, seed)
    return total


def _per_task(rows: DataFrame, compute, shape: tuple[int, int]) -> dict[int, np.ndarray]:
    """``compute`` of each task's batches, an array of fixed ``shape``, by task number."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "sums": [compute(batches).ravel()]})

    return {row.task: np.array(row.sums).reshape(shape) for row in rows.mapInPandas(run, "task int, sums array<double>").collect()}


def _outcome_samples(scored: DataFrame, replicates: int, seed: int) -> dict[str, np.ndarray]:
    rows = scored.where("Outcome is not null and risk is not null").select("PatientID", F.col("Outcome").cast("double").alias("y"), (-F.col("risk")).alias("key"))
    checkpoint_root(scored.sparkSession)
    tasks = max(1, ceil(rows.count() / ROWS_PER_TASK))
    rows = rows.repartitionByRange(tasks, "key").sortWithinPartitions("key").checkpoint()

    def totals(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        sums = np.zeros((4, replicates))
        for pdf in batches:
            y, p = pdf["y"].to_numpy(), -pdf["key"].to_numpy()
            q = np.clip(p, EPS_LOGLOSS, 1 - EPS_LOGLOSS)
            sums += _weighted(pdf, [y, 1 - y, -(y * np.log(q) + (1 - y) * np.log(1 - q)), (p - y) ** 2], replicates, seed)
        return sums

    by_task = _per_task(rows, totals, (4, replicates))
    total = sum(by_task.values(), np.zeros((4, replicates)))
    before, running = {}, np.zeros((2, replicates))
    for task in sorted(by_task):
        before[task], running = running, running + by_task[task][:2]
    before = scored.sparkSession.sparkContext.broadcast(before)
    positives, negatives = total[:2]

    def areas(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        """Sums for both areas, then the best F1 of the task with its true and false positives."""
        tp, fp = summed_tp, summed_fp = before.value[TaskContext.get().partitionId()]
        found = np.zeros((5, replicates))
        found[2] = -1
        for pdf in whole_groups(batches, "key"):
            y, key, patients = (pdf[c].to_numpy() for c in ("y", "key", "PatientID"))
            ends = np.append(key[1:] != key[:-1], True)  # one threshold for equal scores
            for start in range(0, len(pdf), ROWS_AT_ONCE):
                part = slice(start, start + ROWS_AT_ONCE)
                drawn = times_drawn(patients[part], replicates, seed)
                positive = drawn * y[part, None]
                tps = summed_tp + positive.cumsum(axis=0)
                fps = summed_fp + (drawn - positive).cumsum(axis=0)
                summed_tp, summed_fp = tps[-1], fps[-1]
                if not ends[part].any():
                    continue
                tps, fps = np.vstack([tp, tps[ends[part]]]), np.vstack([fp, fps[ends[part]]])
                pos, neg, predicted = np.diff(tps, axis=0), np.diff(fps, axis=0), tps + fps
                precision = tps / np.maximum(predicted, 1)
                precision_before = np.where(predicted[:-1] > 0, precision[:-1], precision[1:])
                found[0] += (neg * (tps[:-1] + pos / 2)).sum(axis=0)
                found[1] += (pos * (precision[1:] + precision_before)).sum(axis=0) / 2
                f1 = 2 * tps[1:] / np.maximum(predicted[1:] + positives, 1)
                best = f1.argmax(axis=0), np.arange(replicates)
                found[2:] = np.where(f1[best] > found[2], [f1[best], tps[1:][best], fps[1:][best]], found[2:])
                tp, fp = tps[-1], fps[-1]
        return found

    by_task = _per_task(rows, areas, (5, replicates))
    before.unpersist()
    parts = np.stack([by_task[task] for task in sorted(by_task)]) if by_task else np.zeros((1, 5, replicates))
    _, tp, fp = parts[parts[:, 2].argmax(axis=0), 2:, np.arange(replicates)].T
    with np.errstate(divide="ignore", invalid="ignore"):
        auroc = parts[:, 0].sum(axis=0) / (positives * negatives)
        auprc = np.where(negatives > 0, parts[:, 1].sum(axis=0) / positives, np.nan)
        mse, logloss = total[3] / (positives + negatives), total[2] / (positives + negatives)
        error = ((positives - tp) / positives + fp / negatives) / 2
    return dict(zip(OUTCOME_METRICS, (auroc, auprc, 2 * auroc - 1, logloss, mse, np.sqrt(mse), error)))


def _los_samples(scored: DataFrame, replicates: int, seed: int) -> dict[str, np.ndarray]:
    error = F.col("los_pred") - F.col("LOS")
    # All of a patient's visits are drawn together, so their sums are enough.
    rows = scored.where("LOS is not null and los_pred is not null").groupBy("PatientID").agg(
        F.count(error).cast("double").alias("n"), F.sum(error * error).alias("squares"), F.sum(F.abs(error)).alias("sizes")
    )

    def totals(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        sums = np.zeros((3, replicates))
        for pdf in batches:
            sums += _weighted(pdf, [pdf[c].to_numpy() for c in ("n", "squares", "sizes")], replicates, seed)
        return sums

    n, squares, sizes = sum(_per_task(rows, totals, (3, replicates)).values(), np.zeros((3, replicates)))
    with np.errstate(divide="ignore", invalid="ignore"):
        return dict(zip(LOS_METRICS, (squares / n, np.sqrt(squares / n), sizes / n)))


def metric_intervals(scored: DataFrame, has_risk: bool, has_los: bool, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """(task, metric, value, low, high) for each head: the metric and the middle 95% of it over resamples of patients.

    Resamples in which a metric is undefined are left out; both ends are null where the metric itself is.
    """
    rows = []
    for task, wanted, evaluate, sample in (("outcome", has_risk, evaluate_outcome, _outcome_samples), ("los", has_los, evaluate_los, _los_samples)):
        if wanted:
            values = {row.metric: row.value for row in evaluate(scored).collect()}
            for metric, samples in sample(scored, replicates, seed).items():
                known = samples[np.isfinite(samples)]
                ends = (None, None) if values[metric] is None or not len(known) else map(float, np.quantile(known, (0.025, 0.975)))
                rows.append((task, metric, values[metric], *ends))
    return scored.sparkSession.createDataFrame(rows, "task string, metric string, value double, low double, high double")
